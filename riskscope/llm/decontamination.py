"""Find benchmark items that leaked into training documents, changed words included.

Both sides are cut into lower-case words. At every word position a *spaced seed* hashes the
words under the ones of a fixed mask and ignores those under its zeros, so a substituted word
under a zero does not hide a match. Equal hashes of a document and a benchmark item align the
two texts; around that hit the aligned words are compared one by one, and the pair counts as
a leak if some window of ``window`` words (the whole item if it is shorter) agrees in at least
``min_share`` of its words. The default masks leave no gap: wherever the substituted words of
such a window stand, one mask fits between them. Shorter items allow fewer substitutions and
need shorter masks, which are only used if there are such items; items of less than five
words must occur unchanged, and their mask is the whole item.

Only built-in column functions are used. The benchmark's seeds are broadcast while there are
at most ``MAX_BROADCAST_SEEDS`` of them; beyond that both sides are shuffled by hash, the
documents as ids and positions only, and the words are joined on for the hits.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm.tables import read

#: Masks by the number of words from which an item uses them.
MASKS = {5: ("111", "1011"), 10: ("1111", "10111"), 15: ("11111", "111011")}
MAX_BROADCAST_SEEDS = 1_000_000  # 32 bytes each


def word_hashes(text: Column) -> Column:
    """A hash per word: letters and digits, lower-cased; NULL text has none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def masks_of(n_words: int, masks: Mapping[int, Sequence[str]] = MASKS) -> Sequence[str]:
    """The masks for an item of so many words."""
    least = max((n for n in masks if n <= n_words), default=None)
    return ("1" * n_words,) if least is None else masks[least]


def _seed(words: str, mask: str, at: Column) -> Column:
    return F.xxhash64(F.lit(mask), *[F.get(words, at + F.lit(k))
                                     for k, bit in enumerate(mask) if bit == "1"])


def _seeds(words: str, masks: Iterable[str]) -> Column:
    """The seeds of every mask at every position; mask k starts at element k * size(words)."""
    return F.concat(*[F.transform(words, lambda _, i: _seed(words, m, i)) for m in masks])


def _item_seeds(n_words: Column, used: Mapping[str, Sequence[int]], longest: int) -> Column:
    """(seed, item_at) of the masks that an item uses, up to where each reaches the item's end."""
    return F.flatten(F.array_compact(F.array(*[
        F.when(F.least(n_words, F.lit(longest)).isin(sizes), F.transform(
            F.sequence(F.lit(0), n_words - len(mask)),
            lambda i: F.struct(_seed("item_words", mask, i).alias("seed"), i.alias("item_at"))))
        for mask, sizes in used.items()])))


def find_leaks(docs: DataFrame, benchmark: DataFrame, masks: Mapping[int, Sequence[str]] = MASKS,
               window: int = 20, min_share: float = 0.8,
               max_broadcast: int = MAX_BROADCAST_SEEDS) -> DataFrame:
    """(doc_id, item_id, n_equal, n_compared): each leaked item once per document, with the
    best window's equal and compared words.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Rows with a NULL id or text and items without words match nothing. Repeated rows add no
    result rows.
    """
    items = (benchmark.where(F.col("item_id").isNotNull())
             .select("item_id", word_hashes(F.col("text")).alias("item_words"))
             .where(F.size("item_words") > 0).distinct())
    n_words, longest = F.size("item_words"), max(masks)
    used: dict[str, list[int]] = {mask: [] for mask in masks[longest]}
    for r in items.select(F.least(n_words, F.lit(longest)).alias("n")).distinct().collect():
        for mask in masks_of(r.n, masks):
            used.setdefault(mask, []).append(r.n)
    seeds = items.select("item_id", F.inline(_item_seeds(n_words, used, longest))).distinct()
    words = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", word_hashes(F.col("text")).alias("words")))
    seeded = words.select("doc_id", "words", F.posexplode(_seeds("words", used)).alias("k", "seed"))
    start = F.col("k") % F.size("words") - F.col("item_at")
    if seeds.count() <= max_broadcast:
        hits = (seeded.join(F.broadcast(seeds), "seed").join(F.broadcast(items), "item_id")
                .withColumn("start", start))
    else:
        # If an id repeats, its hits are tried on each of its texts, and the words decide.
        hits = (seeded.select("doc_id", "k", "seed", F.size("words").alias("n_words"))
                .join(seeds, "seed")
                .select("doc_id", "item_id",
                        (F.col("k") % F.col("n_words") - F.col("item_at")).alias("start"))
                .distinct().join(words, "doc_id").join(items, "item_id"))
    equal = F.transform("item_words", lambda w, i: F.when(
        F.get("words", F.col("start") + i) == w, 1).otherwise(0))
    length = F.least(F.lit(window), F.size("item_words"))
    sums = F.transform(
        F.sequence(F.lit(1), F.size("equal") - F.col("length") + 1),
        lambda s: F.aggregate(F.slice("equal", s, F.col("length")), F.lit(0), lambda a, x: a + x))
    return (hits.select("doc_id", "item_id", equal.alias("equal"), length.alias("length"))
            .select("doc_id", "item_id", "length", F.array_max(sums).alias("n_equal"))
            .where(F.col("n_equal") >= F.col("length") * min_share)
            .groupBy("doc_id", "item_id")
            .agg(F.max("n_equal").alias("n_equal"), F.first("length").alias("n_compared")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id",
                     "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document of the folder."""
    return find_leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
