"""Score texts with a bigram model over word classes.

A word's probability is that of its class after the class before, times the word's share of its
class. Classes are found by exchange: each word moves to the class that makes the training text
likeliest, until the rounds are over. Blocks of words are exchanged in parallel against the same
counts, and their moves are put together after each round.

Words that make up at least one part in ``FREQUENT`` of all text are exchanged one by one; there
can't be more than ``FREQUENT`` of them, whatever the corpus, so their classes are sent to every
task. All rarer words with the same last two bytes are exchanged together. Their own counts, which
grow with the corpus, are joined to their occurrences; no rare word has many.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm.labelled import in_fold
from riskscope.llm.tables import read
from riskscope.session import stored

CLASSES = 64
ROUNDS = 6
FREQUENT = 200_000
BLOCK = 2048  # words and endings exchanged by one task
ENDINGS = 1 << 16
_HISTORY = 5.0  # weight of a class's overall share beside what follows the class before
_FLUSH = 500_000  # different words that a task counts before handing them on
_PAIRS = 1_500_000  # pairs, different within a batch, that a task holds before it adds them up
_BATCH_BYTES = 1_500_000  # of text turned into numbers at once


def words_of(text: str | None) -> list[bytes]:
    """The words between ASCII white space, with A-Z in lower case; none if NULL."""
    return text.encode("utf-8").lower().split() if text else []


def _small_batches(batch: pa.RecordBatch, texts: int) -> Iterator[pa.RecordBatch]:
    first = size = 0
    for row, text in enumerate(batch.column(texts)):
        size += len(text.as_py() or "")
        if size >= _BATCH_BYTES or row == batch.num_rows - 1:
            yield batch.slice(first, row + 1 - first)
            first, size = row + 1, 0


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n, n_train): how often each word occurs in all and in the training texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = Counter(), Counter()

        def found() -> Iterator[pa.RecordBatch]:
            for train, counted in enumerate(counts):
                n = pa.array(list(counted.values()), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(counted), pa.binary()).cast(pa.string()), n,
                     n if train else pa.array(np.zeros(len(n), np.int64))], ["word", "n", "n_train"])
                counted.clear()
        for batch in batches:
            for train, text in zip(batch.column(0), batch.column(1)):
                counts[train.as_py()].update(words_of(text.as_py()))
                if len(counts[0]) + len(counts[1]) > _FLUSH:
                    yield from found()
        yield from found()
    return (docs.select("train", "text").mapInArrow(count, "word string, n long, n_train long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_train").alias("n_train")))


class Numbers(dict):
    """Numbers of frequent words; other words get that of their ending. 0 is the end of a text."""

    def __init__(self, frequent: list[bytes]):
        super().__init__(zip(frequent, range(1, len(frequent) + 1)))
        self.rare = len(frequent) + 1  # the first number of an ending

    def __missing__(self, word: bytes) -> int:
        return self.rare + int.from_bytes(word[-2:])

    def of(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all texts' words in a row, each text followed by 0, and where each ends."""
        stops = np.cumsum([len(words) + 1 for words in texts])
        numbers = np.zeros(stops[-1] if len(stops) else 0, np.int64)
        inside = np.ones(len(numbers), bool)
        inside[stops - 1] = False
        numbers[inside] = np.fromiter((self[w] for words in texts for w in words), np.int64, inside.sum())
        return numbers, stops


def count_pairs(docs: DataFrame, numbers: Numbers) -> DataFrame:
    """(before, after, n) of neighbouring words by number. Each text starts after an end."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in _small_batches(batch, 0):
                after, _ = numbers.of([words_of(t) for t in part.column(0).to_pylist()])
                before = np.concatenate([[0], after[:-1]])
                held.append(np.unique(before << 32 | after, return_counts=True))
                if sum(len(pairs) for pairs, _ in held) > _PAIRS:
                    yield _pair_rows(held)
                    held = []
        if held:
            yield _pair_rows(held)
    return (docs.where("train").select("text").mapInArrow(count, "before int, after int, n long")
            .groupBy("before", "after").agg(F.sum("n").alias("n")))


def _pair_rows(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    pairs, place = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([n for _, n in held]), len(pairs)).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)),
         pa.array(counts)], ["before", "after", "n"])


def _xlogx(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def exchange(joint: np.ndarray, classes: np.ndarray, after: np.ndarray, before: np.ndarray,
             itself: np.ndarray) -> np.ndarray:
    """New classes of words, each moved in turn to where the text is likeliest; class 0 is closed.

    ``joint`` counts neighbouring classes in the whole text. For each word, ``after`` and ``before``
    count its neighbours by class without the word itself, which ``itself`` counts.
    """
    joint, classes = joint.astype(float), classes.copy()
    firsts, seconds = joint.sum(1), joint.sum(0)
    for w in np.argsort(-(after.sum(1) + itself), kind="stable"):
        r, l, s, old = after[w], before[w], itself[w], classes[w]

        def put(c: int, sign: int) -> None:
            joint[c] += sign * r
            joint[:, c] += sign * l
            joint[c, c] += sign * s
            firsts[c] += sign * (r.sum() + s)
            seconds[c] += sign * (l.sum() + s)
        put(old, -1)
        some_r, some_l = np.nonzero(r)[0], np.nonzero(l)[0]
        rows, columns, own = joint[:, some_r], joint[some_l], joint.diagonal()
        gain = ((_xlogx(rows + r[some_r]) - _xlogx(rows)).sum(1)
                + (_xlogx(columns + l[some_l, None]) - _xlogx(columns)).sum(0)
                + _xlogx(own + r + l + s) - _xlogx(own + r) - _xlogx(own + l) + _xlogx(own)
                - _xlogx(firsts + r.sum() + s) + _xlogx(firsts)
                - _xlogx(seconds + l.sum() + s) + _xlogx(seconds))
        best = 1 + int(gain[1:].argmax())
        classes[w] = best if gain[best] > gain[old] + 1e-9 * abs(gain[old]) else old
        put(classes[w], 1)
    return classes


def class_counts(pairs: DataFrame, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """How often each class (column) follows each other (row)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_classes * n_classes)
        for batch in batches:
            before, after, n = (c.to_numpy() for c in batch.columns)
            total += np.bincount(classes[before] * n_classes + classes[after], n, len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(np.int64))],
                                         ["place", "n"])
    joint = np.zeros((n_classes, n_classes), np.int64)
    for place, n in (pairs.select("before", "after", "n").mapInArrow(count, "place long, n long")
                     .groupBy("place").agg(F.sum("n").alias("n")).collect()):
        joint[divmod(place, n_classes)] = n
    return joint


def _contexts(pairs: DataFrame, classes: np.ndarray) -> DataFrame:
    """(word, side, neighbour, n): neighbours of each word by class, those after it (side 0),
    before it (1) and itself (2)."""
    known = pairs.sparkSession.createDataFrame(pa.table(
        {"other": np.arange(len(classes), dtype=np.int32), "neighbour": classes.astype(np.int32)}))
    same = F.col("before") == F.col("after")
    after = F.struct(F.col("before").alias("word"), F.when(same, 2).otherwise(0).alias("side"),
                     F.col("after").alias("other"))
    before = F.struct(F.col("after").alias("word"), F.lit(1).alias("side"), F.col("before").alias("other"))
    return (pairs.select("n", F.explode(F.when(same, F.array(after)).otherwise(F.array(after, before))).alias("c"))
            .select("n", "c.*").where("word > 0").join(F.broadcast(known), "other")
            .groupBy("word", "side", "neighbour").agg(F.sum("n").alias("n")))


def find_classes(pairs: DataFrame, n_numbers: int, n_classes: int = CLASSES,
                 rounds: int = ROUNDS) -> np.ndarray:
    """The class of each number; class 0 is for the end of a text alone. Numbers that no pair holds
    keep the class they start with."""
    classes = np.concatenate([[0], 1 + np.arange(n_numbers - 1) % (n_classes - 1)])
    blocks = -(-n_numbers // BLOCK)

    def exchanged(joint: np.ndarray, start: np.ndarray) -> pa.Table:
        def move(rows: pa.Table) -> pa.Table:
            word, side, neighbour, n = (rows[c].to_numpy() for c in ("word", "side", "neighbour", "n"))
            words, place = np.unique(word, return_inverse=True)
            around = np.zeros((3, len(words), n_classes))
            around[side, place, neighbour] = n
            moved = exchange(joint, start[words], around[0], around[1], around[2].sum(1))
            return pa.table({"word": words, "class": moved.astype(np.int32)})
        return (_contexts(pairs, start).groupBy(F.col("word") % blocks)
                .applyInArrow(move, "word int, class int").toArrow())

    for _ in range(rounds):
        moves = exchanged(class_counts(pairs, classes, n_classes), classes)
        classes = classes.copy()
        classes[moves["word"].to_numpy()] = moves["class"].to_numpy()
    return classes


@dataclass(frozen=True)
class ClassModel:
    """What scoring needs to know of the training text, except the counts of rare words."""

    numbers: Numbers
    classes: np.ndarray  # of each number
    follows: np.ndarray  # log10 probability of a class (column) after another (row)
    counts: np.ndarray  # training occurrences of the end and of each frequent word
    sizes: np.ndarray  # training tokens of each class
    unseen: np.ndarray  # tokens of each class set aside for words that training doesn't hold
    discount: float  # taken from each word's count for them
    tokens: int
    vocabulary: int


def fit(docs: DataFrame, words: DataFrame, frequent: int = FREQUENT, n_classes: int = CLASSES,
        rounds: int = ROUNDS) -> ClassModel:
    """Fit to the texts marked ``train``, given the counts of :func:`count_words`."""
    ends = docs.where("train").count()
    seen = F.col("n_train") > 0
    total = words.agg(F.sum("n").alias("n"), F.coalesce(F.sum("n_train"), F.lit(0)).alias("n_train"),
                      F.count_if(seen).alias("seen"), F.count_if(F.col("n_train") == 1).alias("once"),
                      F.count_if(F.col("n_train") == 2).alias("twice")).first()
    often = F.col("n") * frequent >= (total.n or 0)
    known = words.where(often).orderBy(F.desc("n"), "word").select("word", "n_train").toArrow()
    numbers = Numbers([w.encode("utf-8") for w in known["word"].to_pylist()])
    endings = (words.where(~often & seen)
               .groupBy(F.conv(F.right(F.hex("word"), F.lit(4)), 16, 10).cast("int").alias("ending"))
               .agg(F.sum("n_train").alias("n"), F.count(F.lit(1)).alias("words")).toArrow())
    n_numbers = numbers.rare + ENDINGS
    counts, members = np.zeros(n_numbers, np.int64), np.zeros(n_numbers, np.int64)
    counts[0], counts[1:numbers.rare] = ends, known["n_train"].to_numpy()
    members[:numbers.rare] = counts[:numbers.rare] > 0
    at = numbers.rare + endings["ending"].to_numpy()
    counts[at], members[at] = endings["n"].to_numpy(), endings["words"].to_numpy()

    pairs = stored(count_pairs(docs, numbers), "word-pairs")
    classes = find_classes(pairs, n_numbers, n_classes, rounds)
    joint = class_counts(pairs, classes, n_classes)
    held = np.bincount(classes, members, n_classes)
    widest = 1 + int(held[1:].argmax())
    classes[1:][counts[1:] == 0] = widest  # words and endings that training doesn't hold
    sizes = np.bincount(classes, counts, n_classes)
    share = sizes / max(sizes.sum(), 1)
    follows = (joint + _HISTORY * share) / (joint.sum(1, keepdims=True) + _HISTORY)
    follows = np.log10(np.where(follows > 0, follows, 1))  # a class without words is never asked for
    discount = min(max(total.once / max(total.once + 2 * total.twice, 1), 0.1), 0.9)
    return ClassModel(numbers, classes, follows, counts[:numbers.rare], sizes,
                      np.where(held > 0, discount * held, 1), discount,
                      total.n_train + ends, total.seen + (ends > 0))


def score_documents(docs: DataFrame, train: Column, frequent: int = FREQUENT, n_classes: int = CLASSES,
                    rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row, learned from the
    rows where ``train`` holds.

    Tokens are the words of :func:`words_of` and one end of text; NULL and empty texts have the end
    only. ``n_known`` counts tokens that occur in training. ``base_score`` is the log10 probability
    of the text with single words and add-one smoothing, ``score`` that of the class model. Without
    any training rows both are zero. Repeated rows count each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    words = stored(count_words(docs), "word-counts")
    model = fit(docs, words, frequent, n_classes, rounds)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rare_type = "array<struct<word:string,class:int,n:long>>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        n = np.maximum(m.counts, 1)
        base = np.log10(m.counts + 1)
        in_class = np.log10(np.where(m.counts > 0, n - m.discount, m.unseen[m.classes[:len(n)]]))
        in_class[0] = np.log10(n[0])  # nothing else is in the class of the end
        size = np.log10(np.maximum(m.sizes, 1))
        for batch in batches:
            for part in _small_batches(batch, 2):
                texts = [words_of(t) for t in part.column(2).to_pylist()]
                numbers, stops = m.numbers.of(texts)
                row = np.arange(len(stops)).repeat(np.diff(stops, prepend=0))
                classes = m.classes[numbers]
                rare = numbers >= m.numbers.rare
                known = np.where(rare, 0, numbers)
                chance = m.follows[np.concatenate([[0], classes[:-1]]), classes] - size[classes]
                chance += np.where(rare, 0, in_class[known])
                sums = [np.bincount(row, v, len(stops)) for v in
                        (~rare & (m.counts[known] > 0), np.where(rare, 0, base[known]), chance)]
                found = [Counter(w for w in words if w not in m.numbers) for words in texts]
                flat = [w for f in found for w in f]
                of_rare = pa.StructArray.from_arrays(
                    [pa.array(flat, pa.binary()).cast(pa.string()),
                     pa.array(m.classes[[m.numbers[w] for w in flat]].astype(np.int32) if flat else [], pa.int32()),
                     pa.array([n for f in found for n in f.values()], pa.int64())], ["word", "class", "n"])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.diff(stops, prepend=0)),
                     pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                     pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), of_rare)],
                    ["row", "doc_id", "n_tokens", "n_known", "base", "chance", "rare"])
    parts = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        score, f"row long, doc_id long, n_tokens long, n_known long, base double, chance double, rare {rare_type}"),
        "text-scores")
    unseen = F.array(*[F.lit(float(np.log10(u))) for u in model.unseen])
    of_rare = (parts.select("row", F.inline("rare"))
               .join(words.where("n_train > 0").select("word", "n_train"), "word", "left")
               .groupBy("row").agg(
                   F.sum(F.when(F.col("n_train") > 0, F.col("n")).otherwise(0)).alias("rare_known"),
                   F.sum(F.col("n") * F.log10(F.coalesce("n_train", F.lit(0)) + 1)).alias("rare_base"),
                   F.sum(F.col("n") * F.coalesce(F.log10(F.col("n_train") - model.discount),
                                                 F.get(unseen, F.col("class")))).alias("rare_chance")))
    per_token = float(np.log10(model.tokens + model.vocabulary + 1))

    def both(name: str) -> Column:
        return F.col(name) + F.coalesce(f"rare_{name.removeprefix('n_')}", F.lit(0))
    return parts.drop("rare").join(of_rare, "row", "left").select(
        "doc_id", "n_tokens", both("n_known").alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (both("base") - F.col("n_tokens") * per_token).alias("base_score"), both("chance").alias("score"))


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every text in the ``documents`` table; a seventh, chosen by id, is held out."""
    docs = read(spark, source_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scored = score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
