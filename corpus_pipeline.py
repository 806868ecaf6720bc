"""Turn raw documents into token ids for training a language model.

``STAGES`` are applied in order; each takes (spark, docs, source_dir) and returns a DataFrame that
is written and read again before the next one. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm import decontamination, piece_encoding, quality_rules, simhash, suffix_dedup
from riskscope.llm.tables import read
from riskscope.session import stored

PASSAGE = 256  # bytes; over 50 words of prose are hardly ever shorter


def keep_running_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.with_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return simhash.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take passages of ``PASSAGE`` bytes or more that occur more than once out of the texts."""
    left = suffix_dedup.without_repeats(docs, PASSAGE)
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, read(spark, source_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document's piece ids, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL)
    return piece_encoding.encode_documents(docs, model)


STAGES = [
    ("quality rules", keep_running_text),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` table of a folder."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
