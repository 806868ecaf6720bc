"""The outcome model: risk encoding of categories, feature assembly and a random forest (MLlib).

Each categorical input becomes one number, whatever its number of values: the share of ``Ja``
among the training rows with exactly that value, smoothed towards the overall share where
rows are few. A training row must not see its own label, so subjects are dealt into folds and
a row's shares come from the other folds. Values unseen in training get the overall share.
The shares are counted in one aggregation and joined onto the rows; a short list of values is
broadcast after its size is known, a long one (case ids) is joined by a shuffle.

The shares and the numeric inputs are the features of a ``RandomForestClassificationModel`` (200 trees,
depth 5, Gini by default), grown by :mod:`riskscope.operators.forest_growth`. :func:`fit_one_hot` gives the wide layout with a slot per value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskscope.operators.forest_growth import grow_forest, grow_forests
from riskscope.operators.forest_votes import with_votes
from riskscope.schema import CATEGORICAL_INPUTS, FEATURES_COL, LABEL_NO, LABEL_YES, NUMERIC_INPUTS
from riskscope.session import stored

LABEL_COL = "label"
ENCODING_FOLDS = 5
SMOOTHING_ROWS = 20.0
MAX_BROADCAST_VALUES = 100_000
_EVERY_FOLD = -1


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 200
    max_depth: int = 5
    impurity: str = "gini"
    seed: int = 42
    categorical: tuple[str, ...] = CATEGORICAL_INPUTS
    numeric: tuple[str, ...] = NUMERIC_INPUTS
    extra: dict = field(default_factory=dict)


def _fold() -> Column:
    return F.pmod(F.xxhash64("subject_id", F.lit("encoding")), F.lit(ENCODING_FOLDS)).cast("int")


def value_risks(train: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(column_name, value, fold, risk): smoothed share of ``Ja`` per value.

    Fold -1 counts all rows, fold k all rows but those of fold k. The row with a NULL column
    name has the overall share.
    """
    cells = F.explode(F.array(
        F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("").alias("value")),
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
          for c in columns])).alias("cell")
    yes = (F.col("reoffended") == LABEL_YES).cast("long").alias("yes")
    counts = stored(
        train.select(_fold().alias("fold"), yes, cells).where(F.col("cell.value").isNotNull())
        .groupBy("cell.column_name", "cell.value", "fold")
        .agg(F.sum("yes").alias("yes"), F.count(F.lit(1)).alias("n")), "risk-counts")
    overall = counts.where("column_name is null").agg(F.sum("yes") / F.sum("n")).first()[0] or 0.0
    folds = counts.groupBy("column_name", "value").agg(
        F.sum("yes").alias("all_yes"), F.sum("n").alias("all_n"),
        F.collect_list(F.struct("fold", "yes", "n")).alias("folds"))
    zero = F.lit(0).cast("long")
    parts = F.concat(F.array(F.struct(F.lit(_EVERY_FOLD).alias("fold"), zero.alias("yes"),
                                      zero.alias("n"))), "folds")
    return (folds.select("column_name", "value", "all_yes", "all_n", F.explode(parts).alias("own"))
            .select("column_name", "value", "own.fold",
                    ((F.col("all_yes") - F.col("own.yes") + overall * SMOOTHING_ROWS)
                     / (F.col("all_n") - F.col("own.n") + SMOOTHING_ROWS)).alias("risk")))


@dataclass
class Encoder:
    """Risk table, number of values per column, overall risk, and the MLlib stages (feature
    assembly, label index)."""

    pipeline: PipelineModel
    risks: DataFrame
    sizes: dict[str, int]
    overall: float

    @property
    def labels(self) -> list[str]:
        return list(self.pipeline.stages[-1].labels)

    def transform(self, rows: DataFrame, training: bool = False) -> DataFrame:
        """Add features and label. ``training``: the rows are those the encoder was fitted on."""
        rows = rows.withColumn("_fold", _fold() if training else F.lit(_EVERY_FOLD))
        for c, size in self.sizes.items():
            risks = self.risks.where(F.col("column_name") == c)
            if not training:
                risks = risks.where(F.col("fold") == _EVERY_FOLD)
            risks = risks.select(F.col("value").alias("_value"), F.col("fold").alias("_of"),
                                 F.col("risk").alias(f"{c}_risk"))
            rows = (rows.join(F.broadcast(risks) if size <= MAX_BROADCAST_VALUES else risks,
                              (F.col(c).cast("string") == F.col("_value"))
                              & (F.col("_fold") == F.col("_of")), "left")
                    .drop("_value", "_of")
                    .withColumn(f"{c}_risk", F.coalesce(f"{c}_risk", F.lit(self.overall))))
        return self.pipeline.transform(rows.drop("_fold"))


def fit_encoder(table: DataFrame, train: DataFrame, params: ForestParams,
                handle_invalid: str = "error") -> Encoder:
    """Fit the risks on ``train`` and the label index on ``table``. With ``handle_invalid='keep'``
    a missing number is kept as NaN instead of failing."""
    risks = stored(value_risks(train, params.categorical), "risks")
    sizes = dict.fromkeys(params.categorical, 0)
    sizes |= {r.column_name: r.n for r in risks.where("column_name is not null")
              .groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    overall = risks.where(F.col("column_name").isNull()).where(F.col("fold") == _EVERY_FOLD).first()
    assembler = VectorAssembler(inputCols=[f"{c}_risk" for c in params.categorical]
                                + list(params.numeric), outputCol=FEATURES_COL,
                                handleInvalid=handle_invalid)
    return Encoder(PipelineModel(stages=[assembler, _label_indexer().fit(table)]), risks, sizes,
                   float(overall.risk) if overall else 0.0)


def _label_indexer() -> StringIndexer:
    return StringIndexer(inputCol="reoffended", outputCol=LABEL_COL,
                         stringOrderType="frequencyDesc", handleInvalid="error")


def fit_one_hot(table: DataFrame, columns: tuple[str, ...] = CATEGORICAL_INPUTS,
                numeric: tuple[str, ...] = NUMERIC_INPUTS) -> PipelineModel:
    """Frequency index, one slot per value (the last included), assembly and label index.

    The fitted stages hold every value on the driver, so this suits inputs that are code lists;
    :func:`riskscope.plans.encoding.feature_vectors` builds the same vectors for any size.
    """
    index, slots = [f"{c}_idx" for c in columns], [f"{c}_vec" for c in columns]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(columns), outputCols=index, stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=index, outputCols=slots, dropLast=False),
        VectorAssembler(inputCols=slots + list(numeric), outputCol=FEATURES_COL),
        _label_indexer()]).fit(table)


def forest_estimator(params: ForestParams) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=FEATURES_COL, labelCol=LABEL_COL, numTrees=params.num_trees,
        maxDepth=params.max_depth, impurity=params.impurity, seed=params.seed, **params.extra)


def train_forest(encoded_train: DataFrame, params: ForestParams) -> RandomForestClassificationModel:
    """Fit the forest on encoded rows."""
    return grow_forest(encoded_train, forest_estimator(params))


def train_forests(encoded_train: DataFrame, params: ForestParams,
                  depths: Sequence[int]) -> list[RandomForestClassificationModel]:
    """:func:`train_forest` for each of ``depths``, in the time that the deepest one takes."""
    return grow_forests(encoded_train, forest_estimator(params), depths)


@dataclass
class OutcomeModel:
    """A fitted encoder and forest, saved as a folder: ``pipeline`` (the MLlib stages and the
    forest) and ``risks`` (the risk table)."""

    encoder: Encoder
    forest: RandomForestClassificationModel

    @property
    def labels(self) -> list[str]:
        return self.encoder.labels

    def save(self, path: str) -> None:
        stages = list(self.encoder.pipeline.stages) + [self.forest]
        PipelineModel(stages=stages).write().overwrite().save(f"{path}/pipeline")
        self.encoder.risks.write.mode("overwrite").parquet(f"{path}/risks")

    @classmethod
    def load(cls, path: str) -> "OutcomeModel":
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        loaded = PipelineModel.load(f"{path}/pipeline")
        risks = spark.read.parquet(f"{path}/risks")
        inputs = [c.removesuffix("_risk") for c in loaded.stages[0].getInputCols()
                  if c.endswith("_risk")]
        found = {r.column_name: r for r in risks.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.when(F.col("fold") == _EVERY_FOLD, F.col("risk"))).alias("risk")).collect()}
        sizes = {c: found[c].n if c in found else 0 for c in inputs}
        return cls(Encoder(PipelineModel(stages=loaded.stages[:-1]), risks, sizes,
                           found[None].risk if None in found else 0.0), loaded.stages[-1])

    def score(self, rows: DataFrame) -> DataFrame:
        """Append p_no, p_reoffend (= P('Ja')) and predicted_label to model rows."""
        return with_outcome_probabilities(with_votes(self.encoder.transform(rows), self.forest), self.labels)


def fit_outcome_model(table: DataFrame, train: DataFrame, params: ForestParams,
                      handle_invalid: str = "error") -> OutcomeModel:
    """Fit encoder and forest on ``train``, part of ``table``, which only gives the class order."""
    encoder = fit_encoder(table, train, params, handle_invalid)
    return OutcomeModel(encoder, train_forest(encoder.transform(train, training=True), params))


def _class_probability(probability: Column, labels: list[str], name: str) -> Column:
    if name in labels:
        return probability.getItem(labels.index(name))
    return F.lit(0.0)


def with_outcome_probabilities(scored: DataFrame, labels: list[str]) -> DataFrame:
    """Add p_reoffend, p_no and predicted_label to rows with ``probability``, a vector or an array."""
    probability = F.col("probability")
    if not isinstance(scored.schema["probability"].dataType, ArrayType):
        probability = vector_to_array(probability)
    p_yes = _class_probability(probability, labels, LABEL_YES)
    p_no = _class_probability(probability, labels, LABEL_NO)
    return (scored.withColumn("p_reoffend", p_yes.cast("double"))
            .withColumn("p_no", p_no.cast("double"))
            .withColumn("predicted_label",
                        F.when(F.col("p_reoffend") > 0.5, F.lit(LABEL_YES)).otherwise(F.lit(LABEL_NO))))


def column_importances(model: OutcomeModel, params: ForestParams) -> list[tuple[str, float]]:
    """Forest importance of each input column, normalised to sum 1."""
    importances = model.forest.featureImportances.toArray()
    total = importances.sum() or 1.0
    return [(name, float(v / total))
            for name, v in zip([*params.categorical, *params.numeric], importances)]
