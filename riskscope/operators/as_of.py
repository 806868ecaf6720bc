"""Join each query to the greatest value known at its time, in one sorted pass.

Queries and values are sorted together by time, and the greatest value so far is carried along. Keys
with very many rows are no trouble: a task carries values through one month of a key only, and the
greatest of the months before comes from a table with one row per key and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def greatest_known(queries: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """``queries`` (keys, at, ...) with ``known``: the greatest ``value`` of ``values`` (keys, at, value)
    with the same keys and a time not after the query's. Queries without one are left out."""
    others = [c for c in queries.columns if c not in (*keys, "at")]
    query = F.struct(*others)
    month = F.date_trunc("month", "at").alias("_month")
    value_type = values.schema["value"].dataType
    query_type = queries.select(query.alias("q")).schema["q"].dataType
    both = (values.select(*keys, "at", month, "value", F.lit(None).cast(query_type).alias("_query"))
            .unionByName(queries.select(*keys, "at", month, F.lit(None).cast(value_type).alias("value"),
                                        query.alias("_query"))))
    so_far = (Window.partitionBy(*keys, "_month").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    months_before = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    # A row for each month with queries, too, so that these find the months before them.
    by_month = (both.groupBy(*keys, "_month").agg(F.max("value").alias("_in_month"))
                .withColumn("_before", F.max("_in_month").over(months_before)))
    return (both.withColumn("_within", F.max("value").over(so_far)).where("_query is not null")
            .join(by_month, [*keys, "_month"])
            .withColumn("known", F.greatest("_within", "_before")).where("known is not null")
            .select(*keys, "at", "_query.*", "known"))
