"""Samples of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the id, as text, has the remainder ``fold`` by its checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def _known(labels: DataFrame, label: str, usable: Column) -> DataFrame:
    return labels.where(usable).select("doc_id", F.col(label).cast("int").alias("label"))


def class_sizes(labels: DataFrame, label: str, usable: Column) -> tuple[int, int]:
    """How many usable labels are 0 and how many are 1, in the whole table."""
    found = {r.label: r["count"] for r in
             _known(labels, label, usable).groupBy("label").count().collect()}
    return found.get(0, 0), found.get(1, 0)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    per_class: int) -> DataFrame:
    """(text, label) of up to ``per_class`` documents of each label value, chosen by a hash of
    the id. The sample of ids is small, so it is sent to the documents and not the reverse."""
    known = _known(labels, label, usable)
    of_class = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id")
                .limit(per_class) for value in (0, 1)]
    chosen = of_class[0].unionByName(of_class[1]).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
