"""Score the toxicity of documents by compression distance.

Two Zstandard dictionaries are trained: one on ordinary text, one on what toxic documents say
and ordinary ones don't. A text is cut into windows of a few words, and every window is
compressed with the ordinary dictionary alone and with both. A window that toxic text helps to
compress by ``margin`` bytes or more is a hit; the number of hits is turned into a probability
by what the labelled documents with as many hits were labelled.

Words are written as codes of eight bytes before compression, made from their first letters.
Forms of one word then match in full, and a chance likeness of other words saves nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm.labelled import class_sizes, in_fold, labelled_sample
from riskscope.llm.tables import read

WINDOW_WORDS = 8
PER_CLASS = 3_000  # labelled documents of each class that the dictionaries are trained on
_ORDINARY_BYTES, _TOXIC_BYTES = 6_000, 1_500
_CODES = 500_000
_MOST_HITS = 6
_STEM = 5
_stems = re.compile(rf"(\w{{1,{_STEM}}})\w*").findall


class _Codes(dict):
    """The code of each stem; recent ones are remembered."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CODES:
            self.clear()
        code = self[word] = xxhash.xxh64_digest(word.encode("utf-8", "surrogatepass"))
        return code


def _trained(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to select from: it is a dictionary as it is
        return b"".join(samples)[-size:]


@dataclass
class CompressionClassifier:
    """Dictionaries, the margin of a hit, and the probability for each number of hits."""

    ordinary: bytes
    toxic: bytes
    margin: int = 4
    probability: list[float] = field(default_factory=lambda: [0.0])

    def __post_init__(self) -> None:
        settings = zstandard.ZstdCompressionParameters.from_level(
            5, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0)
        with_ordinary, with_both = (zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=settings).compress for d in
            (self.ordinary or b"\0" * 8, self.toxic + (self.ordinary or b"\0" * 8)))
        codes = _Codes()

        def savings(text: str) -> list[int]:
            coded = [codes[w] for w in _stems(text.lower())]
            windows = [b"".join(coded[i:i + WINDOW_WORDS])
                       for i in range(0, len(coded), WINDOW_WORDS)]
            return [len(with_ordinary(w)) - len(with_both(w)) for w in windows]

        self.savings = savings

    def __reduce__(self):
        return type(self), (self.ordinary, self.toxic, self.margin, self.probability)

    def hits(self, text: str) -> int:
        return min(_MOST_HITS, sum(s >= self.margin for s in self.savings(text)))

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic; without words, that of a text without hits."""
        return self.probability[self.hits(text or "")]


def _said_by_toxic_only(toxic: list[list[str]], ordinary: list[list[str]]) -> set[str]:
    """Stems of several toxic documents that are four times rarer, at least, in ordinary ones."""
    in_toxic = Counter(w for words in toxic for w in set(words))
    in_ordinary = Counter(w for words in ordinary for w in set(words))
    least = max(2, 0.03 * len(toxic))
    return {w for w, n in in_toxic.items()
            if n >= least and n / len(toxic) >= 4 * in_ordinary[w] / max(1, len(ordinary))}


def fit(rows: Iterable[tuple[str | None, int]],
        sizes: tuple[int, int] | None = None) -> CompressionClassifier:
    """Train on (text, 1 if toxic else 0). Without both classes, all texts score the same.

    ``sizes`` are the numbers of ordinary and toxic documents that ``rows`` were sampled from, if
    the classes were not sampled alike; probabilities then hold for all of these documents.
    """
    split: tuple[list[list[str]], list[list[str]]] = ([], [])
    texts = [(text or "", label) for text, label in rows]
    for text, label in texts:
        split[label].append(_stems(text.lower()))
    ordinary, toxic = split
    if not ordinary or not toxic:
        return CompressionClassifier(b"", b"", probability=[float(bool(toxic))] * (_MOST_HITS + 1))
    codes, only = _Codes(), _said_by_toxic_only(toxic, ordinary)
    model = CompressionClassifier(
        _trained([b"".join(codes[w] for w in words[i:i + 32])
                  for words in ordinary for i in range(0, len(words), 32)], _ORDINARY_BYTES),
        _trained([s for words in toxic if (s := b"".join(codes[w] for w in words if w in only))],
                 _TOXIC_BYTES))
    savings = [(model.savings(text), label) for text, label in texts]
    share = {0: 1 / len(ordinary), 1: 1 / len(toxic)}

    def told_apart(margin: int) -> float:
        return sum((share[label] if label else -share[label])
                   for saved, label in savings if any(s >= margin for s in saved))

    model.margin = max(range(2, 9), key=told_apart)
    n_ordinary, n_toxic = sizes or (len(ordinary), len(toxic))
    prior, at_least = n_toxic / (n_ordinary + n_toxic), 0.0
    weight = ((1 - prior) * len(texts) / len(ordinary), prior * len(texts) / len(toxic))
    counts = [[0.0, 0.0] for _ in range(_MOST_HITS + 1)]
    for saved, label in savings:
        counts[min(_MOST_HITS, sum(s >= model.margin for s in saved))][label] += weight[label]
    model.probability = []
    for clean, bad in counts:  # more hits never mean less
        at_least = max(at_least, (bad + prior) / (clean + bad + 1))
        model.probability.append(at_least)
    return model


def score_toxicity(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """(doc_id, score) for every row; NULL text counts as empty, ids and repeats pass through."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.score(t.as_py()) for t in batch.column(1)],
                                           pa.float64())], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, source_dir: str, folds: int = 4, held_out: int = 2,
                    threshold: float = 0.3) -> DataFrame:
    """Every document's toxicity; labels of the held-out fold are not learned from."""
    docs, labels = read(spark, source_dir, "documents"), read(spark, source_dir, "labels")
    usable = ~in_fold(F.col("doc_id"), folds, held_out)
    sample = labelled_sample(docs, labels, "toxic", usable, PER_CLASS)
    model = fit(((r.text, r.label) for r in sample.toLocalIterator()),
                class_sizes(labels, "toxic", usable))
    return (score_toxicity(docs, model)
            .select("doc_id", in_fold(F.col("doc_id"), folds, held_out).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
