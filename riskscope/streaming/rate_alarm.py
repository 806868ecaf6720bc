"""Watch each intervention's reoffence rate as outcomes arrive, and raise an alarm when it changes.

An intervention's first people set a base rate. From then on two sums weigh, person by person, whether
a rate halfway to one (or to zero) explains the outcomes better than the base rate does; neither
falls below zero. A sum over the threshold raises an alarm, and a new phase with a base rate of its
own begins (a CUSUM test).

Deliveries come in order of their cases, each complete: a trigger takes all files that have landed,
and later ones hold later cases only. Each batch writes the phases that it changed as a partition of
its own. A batch done again after a stop starts from the ones before it and replaces its partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskscope.operators.history import usable_history
from riskscope.schema import LABEL_YES
from riskscope.sources.tables import read_table
from riskscope.streaming.history_ingest import read_export_stream, write_batch_partition

BASE_PEOPLE = 200
THRESHOLD = 9.0
_PHASE = ("option_id int, phase int, n_people long, base_rate double, alarm_at timestamp_ntz, direction string, "
          "n_reoffended long, up double, down double")
_COLUMNS = [column.split()[0] for column in _PHASE.split(", ")]
_WRITTEN = f"{_PHASE}, batch_id long"


def phases(people: Iterable[tuple[object, bool]], base_people: int, threshold: float,
           start: dict | None = None) -> Iterator[dict]:
    """Phases of (time, reoffended) in order, the last one open unless an alarm ended it. ``start`` is
    the phase before them, which goes on if it is open."""
    ended = start is not None and start["direction"] is not None
    at = None if ended else start
    number = start["phase"] + ended if start else 1
    for time, reoffended in people:
        if at is None:
            at = {"phase": number, "n_people": 0, "base_rate": None, "alarm_at": None, "direction": None,
                  "n_reoffended": 0, "up": 0.0, "down": 0.0}
        at["n_people"] += 1
        if at["n_people"] <= base_people:
            at["n_reoffended"] += reoffended
            if at["n_people"] == base_people:
                at["base_rate"] = (at["n_reoffended"] + 1) / (base_people + 2)
            continue
        r = at["base_rate"]
        at["up"] = max(0.0, at["up"] + (math.log(2 / (1 + r)) if reoffended else -math.log(1 + r)))
        at["down"] = max(0.0, at["down"] + (-math.log(2 - r) if reoffended else math.log(2 / (2 - r))))
        raised = next((name for name in ("up", "down") if at[name] > threshold), None)
        if raised:
            yield at | {"alarm_at": time, "direction": raised}
            at, number = None, number + 1
    if at is not None:
        yield at


def people_with_outcomes(export: DataFrame, cases: DataFrame) -> DataFrame:
    """(option_id, opened_at, case_id, subject_id, reoffended), one row per person, case and option;
    rows of unknown cases are left out."""
    return (usable_history(export).join(cases.select("case_id", "opened_at"), "case_id")
            .groupBy("option_id", "opened_at", "case_id", "subject_id")
            .agg(F.bool_or(F.col("reoffended") == LABEL_YES).alias("reoffended")))


def _written(spark: SparkSession, output_dir: str, before_batch: int | None = None) -> DataFrame:
    rows = spark.read.schema(_WRITTEN).parquet(output_dir)
    return rows if before_batch is None else rows.where(F.col("batch_id") < before_batch)


def _latest(rows: DataFrame, key: list[str]) -> DataFrame:
    """Of each key, the highest phase as the last batch left it."""
    row = F.max_by(F.struct(*_COLUMNS), F.struct("phase", "batch_id")).alias("row")
    return rows.groupBy(*key).agg(row).select("row.*")


def read_phases(spark: SparkSession, output_dir: str) -> DataFrame:
    """(option_id, phase, n_people, base_rate, alarm_at, direction) of all phases so far."""
    return _latest(_written(spark, output_dir), ["option_id", "phase"]).select(*_COLUMNS[:6])


def start_rate_alarm(spark: SparkSession, source_dir: str, landing_dir: str, output_dir: str, checkpoint_dir: str,
                     base_people: int = BASE_PEOPLE, threshold: float = THRESHOLD,
                     available_now: bool = True) -> StreamingQuery:
    """Start the watch over export files in ``landing_dir``; ``source_dir`` holds the cases."""
    def watch(people: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
        if people.empty:
            return pd.DataFrame(columns=_COLUMNS)
        start = before.astype(object).where(before.notna(), None).to_dict("records")[0] if len(before) else None
        people = people.sort_values(["opened_at", "case_id", "subject_id"])
        found = phases(zip(people["opened_at"], people["reoffended"]), base_people, threshold, start)
        return pd.DataFrame([{**p, "option_id": people["option_id"].iloc[0]} for p in found], columns=_COLUMNS)

    def process(batch: DataFrame, batch_id: int) -> None:
        people = people_with_outcomes(batch, read_table(spark, source_dir, "cases"))
        earlier = _written(spark, output_dir, batch_id) if batch_id else spark.createDataFrame([], _WRITTEN)
        # One row per option, taken out of the table that the batch writes to.
        before = spark.createDataFrame(_latest(earlier, ["option_id"]).toArrow(), _PHASE)
        found = people.groupBy("option_id").cogroup(before.groupBy("option_id")).applyInPandas(watch, _PHASE)
        write_batch_partition(found, batch_id, output_dir)

    writer = (read_export_stream(spark, landing_dir).writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
