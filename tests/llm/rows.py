"""Small documents that the tests build, and tables with odd rows."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark, rows):
    """Documents from (doc_id, text) pairs."""
    return spark.createDataFrame(
        [(i, t, "en", None, None if t is None else len(t)) for i, t in rows], COLUMNS)


def prose(seed, n_words):
    """Made-up text with lines and common words."""
    rng = random.Random(seed)
    words = ["the", "of", "and", "to", "in"]
    return " ".join(
        rng.choice(words) if rng.random() < 0.4 else
        "".join(rng.choice(["ka", "lo", "mi", "ren", "ta", "su", "é"]) for _ in range(rng.randint(1, 4)))
        + ("." if rng.random() < 0.1 else "") + ("\n" if rng.random() < 0.03 else "")
        for _ in range(n_words))


def odd_documents(spark):
    """NULLs in every column, empty and very long texts, repeated rows, and further columns
    named like those that operators add."""
    from pyspark.sql import functions as F
    rows = [(1, ""), (2, None), (3, " \n\t"), (4, prose(4, 80)), (4, prose(4, 80)), (5, prose(5, 20_000)),
            (None, prose(6, 90)), (None, None), (7, "one"), (8, prose(4, 80))]
    extra = ["bits", "component_id", "text_key", "kept", "seed", "words", "score", "label", "n"]
    return documents(spark, rows).withColumns({c: F.lit("own") for c in extra})
