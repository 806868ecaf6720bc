"""JSON output: one object per row, as a column or as JSON-lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_rows(df: DataFrame) -> DataFrame:
    """A single ``json`` column holding each row as one JSON object (JVM-side ``to_json``).

    ML vectors serialise as ``{"type":1,"values":[...]}`` (dense) or with ``size`` and
    ``indices`` (sparse), the same text ``DataFrame.toJSON`` gives.
    """
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("json"))


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one JSON object per line (a ``json`` column is written as it is)."""
    if df.columns == ["json"]:
        df.write.mode(mode).text(path)
    else:
        df.write.mode(mode).json(path)
