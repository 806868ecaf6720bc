"""Encoding reports over usable history: vocabulary, class order, slots and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskscope.operators import encoding as ops
from riskscope.operators.history import usable_history
from riskscope.plans import DEFAULT_AS_OF
from riskscope.plans.profiles import USABLE_HISTORY_SQL
from riskscope.schema import CATEGORICAL_INPUTS
from riskscope.sources.tables import load_sources

_CELLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM history"
    for c in CATEGORICAL_INPUTS)

CATEGORY_INDEX_SQL = f"""
WITH history AS ({USABLE_HISTORY_SQL}),
cells AS ({_CELLS_SQL}),
counts AS (SELECT column_name, value, count(*) AS n_rows FROM cells
           WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n_rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) - 1 AS INTEGER) AS idx
FROM counts
"""

LABEL_INDEX_SQL = f"""
WITH history AS ({USABLE_HISTORY_SQL}),
totals AS (SELECT l.label, (SELECT count(*) FROM history h WHERE h.reoffended = l.label) AS n_rows
           FROM (VALUES ('Ja'), ('Nee')) l(label))
SELECT label, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, label) - 1 AS INTEGER) AS idx
FROM totals
"""

_BLOCKS_SQL = ", ".join(f"('{c}', {i})" for i, c in enumerate(CATEGORICAL_INPUTS))

FEATURE_SLOTS_SQL = f"""
WITH ci AS ({CATEGORY_INDEX_SQL}),
widths AS (SELECT column_name, count(*) AS w FROM ci GROUP BY 1),
blocks AS (SELECT * FROM (VALUES {_BLOCKS_SQL}) b(column_name, block)),
offs AS (SELECT b.column_name,
                coalesce(sum(coalesce(w.w, 0)) OVER (ORDER BY b.block
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_slot
         FROM blocks b LEFT JOIN widths w ON w.column_name = b.column_name),
total AS (SELECT sum(w) AS t FROM widths)
SELECT ci.column_name, ci.value, CAST(offs.first_slot + ci.idx AS INTEGER) AS slot
FROM ci JOIN offs ON offs.column_name = ci.column_name
UNION ALL SELECT 'goal_reached', NULL, CAST(t AS INTEGER) FROM total
UNION ALL SELECT 'age', NULL, CAST(t + 1 AS INTEGER) FROM total
"""


def _history(spark, source_dir):
    return usable_history(load_sources(spark, source_dir).outcome_history)


def category_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency index of every value of the eight categorical inputs."""
    return ops.category_index(_history(spark, source_dir))


def label_index(spark: SparkSession, source_dir: str, placeholders: int = 0) -> DataFrame:
    """Frequency index of the outcome labels ('Nee' placeholders counted)."""
    return ops.label_index(_history(spark, source_dir), placeholders)


def feature_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slot of every category value and of the two numeric inputs in the one-hot vector."""
    return ops.feature_slots(ops.category_index(_history(spark, source_dir)))


def feature_vectors(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Non-zero slots and values of every usable history row's vector, and its label index."""
    return ops.feature_vectors(_history(spark, source_dir), as_of)
