"""Type-and-minimum checks on table columns.

A value passes when the column's type matches the expected kind and the value meets the
minimum: a number is at least ``n`` (NaN fails), text is at least ``n`` characters long
(white space counted), a list has at least ``n`` elements. NULL or a type mismatch fails;
an integer column is not a decimal column. A negative ``n`` or an unknown kind is an error,
raised before any job runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("integer", "decimal", "text", "list")

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)
_DECIMAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)


def _check_args(kind: str, n) -> None:
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, not {kind!r}")
    if n < 0:
        raise ValueError("the minimum cannot be negative")


def kind_matches(data_type: T.DataType, kind: str) -> bool:
    if kind == "integer":
        return isinstance(data_type, _INTEGER_TYPES)
    if kind == "decimal":
        return isinstance(data_type, _DECIMAL_TYPES)
    if kind == "text":
        return isinstance(data_type, T.StringType)
    return isinstance(data_type, T.ArrayType)


def meets_minimum(df: DataFrame, column: str, kind: str, n) -> Column:
    """Boolean column (never NULL): the value has the expected kind and meets ``n``."""
    _check_args(kind, n)
    data_type = df.schema[column].dataType
    if not kind_matches(data_type, kind):
        return F.lit(False)
    c = F.col(column)
    if kind == "integer":
        test = c.cast("long") >= F.lit(n)
    elif kind == "decimal":
        test = ~F.isnan(c.cast("double")) & (c.cast("double") >= F.lit(float(n)))
    elif kind == "text":
        test = F.length(c) >= F.lit(n)
    else:
        test = F.size(c) >= F.lit(n)
    return F.coalesce(test, F.lit(False))


def all_meet_minimum(df: DataFrame, columns: Sequence[str], kind: str, n) -> Column:
    """Every listed column passes; a list column's empty list fails."""
    if len(columns) == 0:
        raise ValueError("at least one column is needed to check several values")
    _check_args(kind, n)
    ok = F.lit(True)
    for c in columns:
        cell = meets_minimum(df, c, kind, n)
        if kind == "list" and kind_matches(df.schema[c].dataType, kind):
            cell = cell & F.coalesce(F.size(c) > 0, F.lit(False))
        ok = ok & cell
    return ok
