"""What-if intervention scoring: hold a cohort out, train on the rest, score the cohort.

For a cohort K and an as-of date D the job

1. loads usable history (:mod:`riskscope.operators.history`) and K's candidate rows,
2. turns the candidates into what-if rows (goal reached, placeholder label, age at D),
3. stacks both into the model table, leaving out candidate rows with a missing input,
4. encodes categories by the outcomes of subjects outside K,
5. trains the forest on those subjects' rows and scores K's candidate and history rows.

A cohort of one subject is the single-subject request; a larger cohort trains one forest
with all of its members held out together.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscope.operators.forest import ForestParams, OutcomeModel, fit_outcome_model
from riskscope.operators.history import history_with_age, usable_history
from riskscope.operators.model_table import (
    complete_features, flag_cohort, flagged_scoring_side, flagged_split_counts,
    flagged_training_side, incomplete_features, model_table, what_if_rows)
from riskscope.operators.model_table import MODEL_TABLE_COLUMNS
from riskscope.operators.profiles import candidates
from riskscope.plans import DEFAULT_AS_OF
from riskscope.plans.cohorts import latest_scorable_subject, recently_reported, single_subject
from riskscope.session import scratch_path, stored
from riskscope.sources.tables import SourceTables, load_sources

PREDICTION_COLUMNS = ("option_id", "subject_id", "case_id", "score_parent_id", "score",
                      "goal_reached", "is_candidate", "p_reoffend", "predicted_label")


@dataclass
class ScoringRun:
    """Result of one scoring request.

    scored:      one row per scored row (candidate and history rows of the cohort), with
                 the model columns, p_no, p_reoffend and predicted_label.
    counts:      total, training-side and scoring-side row counts of the model table.
    left_out:    the cohort's candidate rows not scored because an input is NULL.
    model:       the fitted encoder and forest.
    """

    @property
    def predictions(self) -> DataFrame:
        return self.scored.select(*PREDICTION_COLUMNS)

    scored: DataFrame
    counts: DataFrame
    left_out: DataFrame
    model: OutcomeModel


def cohort_model_table(tables: SourceTables, cohort: DataFrame,
                       as_of: dt.date | str | None) -> DataFrame:
    history = usable_history(tables.outcome_history)
    cand = candidates(tables.subjects, tables.reports, tables.cases, tables.area_scores,
                      tables.intervention_options, cohort)
    return model_table(history, what_if_rows(cand, as_of), as_of)


def history_model_rows(history: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Usable history as model rows (age at as_of, is_candidate false)."""
    return complete_features(
        history_with_age(history, as_of).withColumn("is_candidate", F.lit(False)))


def score_cohort(tables: SourceTables, cohort: DataFrame, as_of: dt.date | str | None = None,
                 params: ForestParams = ForestParams(), model_dir: str | None = None) -> ScoringRun:
    """Hold ``cohort`` out, train on everyone else's usable history, score the cohort's rows.

    The model table is flagged for cohort membership and written once; encoder, forest and
    scoring read it, and nothing is kept in memory afterwards. With ``model_dir``, a model saved
    there is used instead of a new one, and a new one is saved there.
    """
    table = cohort_model_table(tables, cohort, as_of)
    flagged = stored(flag_cohort(complete_features(table), cohort), "model-table")
    if model_dir is not None and _is_written(tables.subjects.sparkSession, f"{model_dir}/risks"):
        model = OutcomeModel.load(model_dir)
    else:
        model = fit_outcome_model(flagged, flagged_training_side(flagged), params)
        if model_dir is not None:
            model.save(model_dir)
    scored = model.score(flagged_scoring_side(flagged))
    left_out = incomplete_features(table.where(F.col("is_candidate")))
    return ScoringRun(scored, flagged_split_counts(flagged), left_out, model)


def probability_json(predictions: DataFrame) -> DataFrame:
    """One JSON object per row: option_id, probability {type, values: [P(Nee), P(Ja)]},
    prediction (1.0 when 'Ja' is likelier, else 0.0)."""
    probability = F.struct(F.lit(1).alias("type"),
                           F.array(F.col("p_no"), F.col("p_reoffend")).alias("values"))
    prediction = F.when(F.col("p_reoffend") > F.col("p_no"), F.lit(1.0)).otherwise(F.lit(0.0))
    return predictions.select(F.to_json(F.struct(
        F.col("option_id"), probability.alias("probability"), prediction.alias("prediction")
    )).alias("json"))


# ---------------------------------------------------------------------------------------
# Jobs over a folder of source tables.


def subject_and_tables(tables: SourceTables, subject: DataFrame | None) -> tuple[DataFrame, SourceTables]:
    """The subject to score, and the tables with only that subject's person and report rows.

    Without a subject given, the default one is looked up once, and its id becomes a filter that
    the scans can use. The history keeps everyone: the forest learns from the others.
    """
    if subject is not None:
        return subject, tables
    found = latest_scorable_subject(tables).first()
    if found is None:
        return latest_scorable_subject(tables), tables
    own = F.col("subject_id") == found.subject_id
    return (single_subject(tables.subjects.sparkSession, found.subject_id),
            dataclasses.replace(tables, subjects=tables.subjects.where(own),
                                reports=tables.reports.where(own)))


def suggest_interventions(spark: SparkSession, source_dir: str, subject: DataFrame | None = None,
                          as_of=DEFAULT_AS_OF, params: ForestParams = ForestParams(),
                          output_dir: str | None = None, run_id: str = "suggestions") -> DataFrame:
    """Scores for one subject (default: the most recently reported subject with candidates).

    They are read back from the scores table that :func:`write_scores` keeps in ``output_dir``
    (default: a new folder under the shared checkpoint folder), beside the run's row counts.
    """
    tables = load_sources(spark, source_dir)
    who, tables = subject_and_tables(tables, subject)
    folder = output_dir or scratch_path(spark, "suggestions")
    write_scores(tables, who, folder, run_id, as_of, params, batches=1)
    return written_scores(spark, folder, run_id).select(*PREDICTION_COLUMNS)


def suggest_interventions_json(spark: SparkSession, source_dir: str,
                               subject: DataFrame | None = None, as_of=DEFAULT_AS_OF,
                               params: ForestParams = ForestParams(),
                               output_dir: str | None = None) -> DataFrame:
    """The single-subject scores as JSON objects; optionally also written as JSON lines."""
    tables = load_sources(spark, source_dir)
    who, tables = subject_and_tables(tables, subject)
    out = probability_json(score_cohort(tables, who, as_of, params).scored)
    if output_dir is not None:
        out.write.mode("overwrite").text(output_dir)
    return out


def cohort_suggest_interventions(spark: SparkSession, source_dir: str,
                                 cohort: DataFrame | None = None, as_of=DEFAULT_AS_OF,
                                 params: ForestParams = ForestParams(),
                                 output_dir: str | None = None,
                                 run_id: str = "suggestions") -> DataFrame:
    """Scores for a cohort held out together (default: recently reported subjects), read back
    from the table that :func:`write_cohort_scores` keeps in ``output_dir`` (default: a new
    folder under the shared checkpoint folder)."""
    folder = output_dir or scratch_path(spark, "cohort-suggestions")
    write_cohort_scores(spark, source_dir, folder, run_id, cohort, as_of, params)
    return written_scores(spark, folder, run_id).select(*PREDICTION_COLUMNS)


def forest_scores(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                  params: ForestParams = ForestParams()) -> DataFrame:
    """Forest fitted on all usable history, scoring every usable history row."""
    tables = load_sources(spark, source_dir)
    rows = history_model_rows(usable_history(tables.outcome_history), as_of)
    rows = stored(rows, "history")
    model = fit_outcome_model(rows, rows, params)
    return model.score(rows).select("subject_id", "case_id", "option_id", "goal_reached",
                                    "reoffended", "p_reoffend", "predicted_label")


def option_risk_ranking_from(predictions: DataFrame) -> DataFrame:
    """Per (subject, option): mean P('Ja') over candidate rows, ranked within the subject."""
    per_pair = (predictions.where(F.col("is_candidate"))
                .groupBy("subject_id", "option_id")
                .agg(F.avg("p_reoffend").alias("mean_p_reoffend"),
                     F.count(F.lit(1)).alias("n_rows")))
    # One window partition per subject: bounded by the number of options.
    order = Window.partitionBy("subject_id").orderBy(F.col("mean_p_reoffend").asc(),
                                                     F.col("option_id").asc())
    return per_pair.withColumn("rank", F.row_number().over(order).cast("int"))


def option_risk_ranking(spark: SparkSession, source_dir: str, cohort: DataFrame | None = None,
                        as_of=DEFAULT_AS_OF, params: ForestParams = ForestParams()) -> DataFrame:
    predictions = cohort_suggest_interventions(spark, source_dir, cohort, as_of, params)
    return option_risk_ranking_from(predictions).select(
        "subject_id", "option_id", "mean_p_reoffend", "n_rows", "rank")


def best_option_from(ranking: DataFrame) -> DataFrame:
    """Lowest-risk option per subject, its mean risk, the worst mean and options ranked."""
    return ranking.groupBy("subject_id").agg(
        F.min_by("option_id", F.col("rank")).alias("best_option_id"),
        F.min("mean_p_reoffend").alias("best_mean_p"),
        F.max("mean_p_reoffend").alias("worst_mean_p"),
        F.count(F.lit(1)).alias("n_options"),
    )


def best_option_per_subject(spark: SparkSession, source_dir: str, cohort: DataFrame | None = None,
                            as_of=DEFAULT_AS_OF, params: ForestParams = ForestParams()) -> DataFrame:
    return best_option_from(option_risk_ranking(spark, source_dir, cohort, as_of, params))


def what_if_contrast(spark: SparkSession, source_dir: str, cohort: DataFrame | None = None,
                     as_of=DEFAULT_AS_OF, params: ForestParams = ForestParams()) -> DataFrame:
    """Per (subject, option): mean P('Ja') with the goal reached minus with it not reached.

    The forest is the cohort forest; each candidate row is scored twice, identical but for
    goal_reached.
    """
    tables = load_sources(spark, source_dir)
    who = cohort if cohort is not None else recently_reported(tables.reports)
    run = score_cohort(tables, who, as_of, params)
    cand = run.scored.where(F.col("is_candidate")).select(
        *[c for c in run.scored.columns if c in MODEL_TABLE_COLUMNS])
    both = (cand.withColumn("goal_reached", F.lit(1))
            .unionByName(cand.withColumn("goal_reached", F.lit(0))))
    scored = run.model.score(both)
    return (scored.groupBy("subject_id", "option_id").agg(
        F.avg(F.when(F.col("goal_reached") == 1, F.col("p_reoffend"))).alias("p_goal"),
        F.avg(F.when(F.col("goal_reached") == 0, F.col("p_reoffend"))).alias("p_no_goal"),
        F.count_if(F.col("goal_reached") == 1).alias("n_rows"))
        .withColumn("effect", F.col("p_goal") - F.col("p_no_goal"))
        .select("subject_id", "option_id", "p_goal", "p_no_goal", "effect", "n_rows"))


# ---------------------------------------------------------------------------------------
# Resumable writers.


_SCORES_SCHEMA = ("option_id int, subject_id long, case_id long, score_parent_id long, score int, "
                  "goal_reached int, is_candidate boolean, p_reoffend double, "
                  "predicted_label string, run_id string")


def _is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table is at ``path``. Only a missing or empty folder means no; any other
    failure to read is raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def written_scores(spark: SparkSession, output_dir: str, run_id: str) -> DataFrame:
    """The rows of a run in a scores table; none before its first write."""
    if not _is_written(spark, output_dir):
        return spark.createDataFrame([], _SCORES_SCHEMA)
    return spark.read.schema(_SCORES_SCHEMA).parquet(output_dir).where(F.col("run_id") == run_id)


def run_folder(output_dir: str, run_id: str) -> str:
    """What belongs to a run besides its scores; readers of the scores table pass over it."""
    return f"{output_dir}/_runs/{run_id}"


def write_scores(tables: SourceTables, cohort: DataFrame, output_dir: str, run_id: str,
                 as_of=DEFAULT_AS_OF, params: ForestParams = ForestParams(),
                 batches: int = 8) -> ScoringRun:
    """Score a cohort held out together and append the rows to ``output_dir`` by run.

    Rows are written in ``batches`` groups of subjects, each its own committed append, under
    the partition ``run_id``. A subject's rows share one file, so a write that stops halfway leaves
    all of them or none. A rerun with the same run id and cohort skips subjects already
    written and scores the others with the forest of the first attempt, saved in the run's
    folder. Another cohort gets a forest of its own, which must not have learned from it. The
    run's folder also receives ``counts`` (total, training and scored rows) and ``left_out``
    (candidate rows not scored for a missing input).
    """
    spark = tables.subjects.sparkSession
    folder = run_folder(output_dir, run_id)
    ids = cohort.select("subject_id").distinct().agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("subject_id")).alias("mix")).first()
    run = score_cohort(tables, cohort, as_of, params,
                       f"{folder}/model-{ids.n}-{(ids.mix or 0) % 2**64:016x}")
    run.counts.write.mode("overwrite").parquet(f"{folder}/counts")
    run.left_out.write.mode("overwrite").parquet(f"{folder}/left_out")
    done = written_scores(spark, output_dir, run_id).select("subject_id").distinct()
    pending = stored(run.predictions.join(done, "subject_id", "left_anti")
                     .select(*PREDICTION_COLUMNS, F.lit(run_id).alias("run_id")), "scores")
    batch = F.pmod(F.xxhash64("subject_id"), F.lit(batches))
    for b in range(batches):
        (pending.where(batch == b).repartition("subject_id").write.mode("append").partitionBy("run_id").parquet(output_dir))
    return run


def write_cohort_scores(spark: SparkSession, source_dir: str, output_dir: str, run_id: str,
                        cohort: DataFrame | None = None, as_of=DEFAULT_AS_OF,
                        params: ForestParams = ForestParams(), batches: int = 8) -> ScoringRun:
    """:func:`write_scores` for the tables of a folder. Without a cohort, the subjects recently
    reported at the run's first attempt are taken, and kept for its later ones."""
    tables = load_sources(spark, source_dir)
    if cohort is None:
        kept = f"{run_folder(output_dir, run_id)}/cohort"
        if not _is_written(spark, kept):
            recently_reported(tables.reports).write.mode("overwrite").parquet(kept)
        cohort = spark.read.parquet(kept)
    return write_scores(tables, cohort, output_dir, run_id, as_of, params, batches)


def write_every_subject_scores(spark: SparkSession, source_dir: str, output_dir: str,
                               run_id: str, subjects: DataFrame | None = None,
                               as_of=DEFAULT_AS_OF, params: ForestParams = ForestParams(),
                               concurrency: int = 2) -> int:
    """Score each subject with a forest trained without only that subject; resumable.

    One forest per subject is the definition of this job, so its cost is one training run
    per subject; ``concurrency`` runs several subjects' jobs at once on the cluster. Each
    subject's rows are one committed append under ``run_id``; a rerun skips written subjects.
    Returns the number of subjects scored in this call.
    """
    from concurrent.futures import ThreadPoolExecutor

    from riskscope.operators.profiles import subjects_with_candidates
    from riskscope.plans.cohorts import single_subject

    tables = load_sources(spark, source_dir)
    todo = subjects if subjects is not None else subjects_with_candidates(
        tables.subjects, tables.reports, tables.cases, tables.area_scores,
        tables.intervention_options)
    todo = todo.join(written_scores(spark, output_dir, run_id).select("subject_id").distinct(),
                     "subject_id", "left_anti")
    # The id list (not the data) drives one training run per subject.
    ids = sorted(r.subject_id for r in todo.select("subject_id").distinct().collect())

    def one(subject_id: int) -> None:
        run = score_cohort(tables, single_subject(spark, subject_id), as_of, params)
        (run.predictions.withColumn("run_id", F.lit(run_id)).coalesce(1)
         .write.mode("append").partitionBy("run_id").parquet(output_dir))

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        list(pool.map(one, ids))
    return len(ids)
