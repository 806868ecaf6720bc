"""Keep documents that look like running text, by counts and by distribution divergence.

A document is described by two histograms: what kinds of characters it is made of, and how
often it uses the words that are common in its language. Both are compared with references
built from the whole corpus, one per language, by Jensen-Shannon distance (0: the same, 1:
nothing in common). A document far from its own language and from every large one is lists,
symbols, shouting or noise. Short texts scatter widely, so each comparison needs a minimum
length. Languages with too few words for a reference are judged by their counts alone.

The references are exact. A first pass finds the words that may be common in a language: each part of
its documents hands on only its most frequent words, less the count of the first word left out.
No word loses more than a small share of the language by that, however many parts there are, so
the sums tell which words to keep. A second pass counts these everywhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm.tables import read
from riskscope.session import stored

COMMON_SHARE = 0.004
LEAST_WORDS = 5_000  # words of a language that make a reference
MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_CHARACTER_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.33
MIN_CHARACTERS = 250  # for comparing characters
MIN_COMPARED_WORDS = 100  # for comparing common words
_PART_WORDS = 500_000  # different words that a task holds while it looks for common ones
_SYMBOLS = "[#*$%&|<>]"
_SPACES = " \t\n\x0b\x0c\r"
_CLASSES = tuple(re.compile(c).findall for c in (
    r"[a-z]", r"[A-Z]", r"[0-9]", r"[ \t\r\x0b\x0c]", r"\n", r"[.,;:'\"()?-]", r"[#*$%&|<>!\[\]]"))


def character_counts(text: str) -> np.ndarray:
    """Lower and upper case, digits, blanks, line ends, punctuation, symbols, and the rest."""
    ascii_only = text.encode("ascii", "ignore").decode("ascii")
    found = [len(of(ascii_only)) for of in _CLASSES]
    return np.array([*found, len(text) - sum(found)], np.float64)


def distances(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of a histogram to each row of ``references``."""
    p = counts / max(counts.sum(), 1)
    q = references / np.maximum(references.sum(axis=1, keepdims=True), 1)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nansum(p * np.log2(p / m), axis=1) + np.nansum(q * np.log2(q / m), axis=1)
    return np.sqrt(np.clip(gain / 2, 0, 1))


@dataclass
class LanguageReferences:
    """Rows of ``characters`` and ``words`` belong to one language each; the last column of
    ``words`` counts all words that are not common."""

    characters: np.ndarray
    vocabulary: dict[str, int]
    words: np.ndarray


NO_REFERENCES = LanguageReferences(np.zeros((0, len(_CLASSES) + 1)), {}, np.zeros((0, 1)))


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str]]]:
    texts: dict[str, list[str]] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        texts.setdefault(lang or "", []).append(text.as_py() or "")
    yield from texts.items()


def _counted(texts: list[str]) -> Counter:
    words: Counter = Counter()
    for text in texts:
        words.update(text.split())
    return words


def language_references(docs: DataFrame, common_share: float = COMMON_SHARE,
                        least_words: int = LEAST_WORDS) -> dict[str, LanguageReferences]:
    """What to compare the documents of each language with, from every document (lang, text, ...).

    These are the references of all languages with ``common_share`` of all words or more, and the
    language's own. Languages with fewer than ``least_words`` words have none and are left out.
    """
    texts = docs.select("lang", "text")

    n_handed_on = int(2 / common_share)  # what a word loses is then under half the share asked for

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part: dict[str, Counter] = {}

        def handed_on() -> pa.RecordBatch:
            rows = []
            for lang, words in part.items():
                rows.append((lang, None, words.total()))
                top = words.most_common(n_handed_on + 1)
                less = top.pop()[1] if len(top) > n_handed_on else 0
                rows += [(lang, word, n - less) for word, n in top if n > less]
            part.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))],
                ["lang", "word", "n"])

        for batch in batches:
            for lang, of_lang in _by_language(batch):
                part.setdefault(lang, Counter()).update(_counted(of_lang))
            if sum(map(len, part.values())) > _PART_WORDS:
                yield handed_on()
        yield handed_on()

    least = stored(texts.mapInArrow(frequent, "lang string, word string, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n")), "frequent-words")
    of_lang = F.broadcast(least.where("word is null").where(F.col("n") >= least_words)
                          .select("lang", F.col("n").alias("words")))
    found = (least.where("word is not null").join(of_lang, "lang")
             .where(F.col("n") >= common_share / 2 * F.col("words")).select("word").distinct().collect())
    vocabulary = {word: i for i, word in enumerate(sorted(r.word for r in found))}
    size = len(vocabulary)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, of_lang in _by_language(batch):
                row = rows.setdefault(lang, np.zeros(size + 1 + len(_CLASSES) + 1))
                words = _counted(of_lang)
                common = {vocabulary[w]: n for w, n in words.items() if w in vocabulary}
                row[list(common)] += list(common.values())
                row[size] += words.total() - sum(common.values())
                for text in of_lang:
                    row[size + 1:] += character_counts(text)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(rows), pa.string()),
             pa.array([r.tolist() for r in rows.values()], pa.list_(pa.float64()))],
            ["lang", "counts"])

    sums = stored(texts.mapInArrow(counts, "lang string, counts array<double>")
                  .select("lang", F.posexplode("counts").alias("at", "n"))
                  .groupBy("lang", "at").agg(F.sum("n").alias("n")).where("n > 0"), "word-counts")
    words_of = sums.where(F.col("at") <= size).groupBy("lang").agg(F.sum("n").alias("words"))
    total = words_of.agg(F.sum("words")).first()[0] or 0
    known = F.broadcast(words_of.where(F.col("words") >= least_words))
    cells = sums.join(known, "lang")
    needed = cells.where((F.col("at") >= size) | (F.col("n") >= common_share * F.col("words")))
    cells = cells.join(F.broadcast(needed.select("at").distinct()), "at").collect()
    totals = {r.lang: r.words for r in sorted(cells, key=lambda r: r.lang)}
    row_of = {lang: i for i, lang in enumerate(totals)}
    column_of = {at: i for i, at in enumerate(sorted({r.at for r in cells if r.at < size}))}
    words = np.zeros((len(totals), len(column_of)))
    characters = np.zeros((len(totals), len(_CLASSES) + 1))
    for r in cells:
        if r.at < size:
            words[row_of[r.lang], column_of[r.at]] = r.n
        elif r.at > size:
            characters[row_of[r.lang], r.at - size - 1] = r.n
    all_words, names = np.array(list(totals.values())), list(vocabulary)
    names = [names[at] for at in column_of]

    def references(rows: list[int]) -> LanguageReferences:
        of, n = words[rows], all_words[rows]
        common = np.flatnonzero((of >= common_share * n[:, None]).any(axis=0))
        return LanguageReferences(
            characters[rows], {names[c]: i for i, c in enumerate(common)},
            np.column_stack([of[:, common], n - of[:, common].sum(axis=1)]))

    large = [row_of[lang] for lang, n in totals.items() if n >= common_share * total]
    of_large = references(large) if large else NO_REFERENCES
    return {lang: of_large if i in large else references([*large, i]) for lang, i in row_of.items()}


def _repeated_words(words: list[str]) -> int:
    """Words in three-word windows that occur more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    starts = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:k + len(windows)] |= starts
    return int(covered.sum())


def judge(text: str, references: LanguageReferences) -> tuple:
    """The counts of a text, whether they reject it, its distances, and the final verdict."""
    words = text.encode("utf-8", "surrogatepass").split()
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line.strip(_SPACES):
            repeated_lines += line in seen
            seen.add(line)
    word_chars = len(text) - sum(map(text.count, _SPACES))
    n_symbols, repeated = sum(map(text.count, _SYMBOLS[1:-1])), _repeated_words(words)
    failed = len(words) < MIN_WORDS or repeated > MAX_REPEATED * len(words)
    by_characters = by_words = 0.0
    if len(references.words):
        if len(text) >= MIN_CHARACTERS:
            by_characters = float(distances(character_counts(text), references.characters).min())
        if len(words) >= MIN_COMPARED_WORDS:
            row = np.zeros(references.words.shape[1])
            for word, n in Counter(text.split()).items():
                row[references.vocabulary.get(word, -1)] += n
            by_words = float(distances(row, references.words).min())
    kept = not failed and by_characters <= MAX_CHARACTER_DISTANCE and by_words <= MAX_WORD_DISTANCE
    return (len(words), word_chars, n_symbols, repeated_lines, repeated, failed, by_characters,
            by_words, kept)


_COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, character_distance double, word_distance double, kept boolean")


def _judged(texts: pa.Array, langs: pa.Array,
            references: dict[str, LanguageReferences]) -> list[tuple]:
    return [judge(t.as_py() or "", references.get(lang or "", NO_REFERENCES))
            for t, lang in zip(texts, langs.to_pylist())]


def judge_documents(docs: DataFrame, references: dict[str, LanguageReferences]) -> DataFrame:
    """One row per row of ``docs``: its id, counts, distances and verdict. NULL text counts as
    empty and is rejected for its length; ids and repeated rows pass through."""
    schema = f"doc_id long, {_COLUMNS}"
    types = pa.schema([("doc_id", pa.int64()), *(
        (c.split()[0], {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}[c.split()[1]])
        for c in _COLUMNS.split(", "))])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _judged(batch.column(1), batch.column(2), references)
            columns = list(zip(*rows)) or [[]] * (len(types) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(types)[1:]))],
                schema=types)
    return docs.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(judged, schema)


def with_quality(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns. References come from ``docs``.
    Each row is judged on its own text, so repeated rows and NULL ids fare like any other."""
    references = language_references(docs)

    def keep(texts: pa.Array, langs: pa.Array) -> pa.Array:
        return pa.array([row[-1] for row in _judged(texts, langs, references)], pa.bool_())
    return _filtered(docs, keep)


def _filtered(docs: DataFrame, keep: Callable[[pa.Array, pa.Array], pa.Array]) -> DataFrame:
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(keep(batch.column(text), batch.column(lang)))
    return docs.mapInArrow(rows, docs.schema)


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's counts and verdict."""
    docs = read(spark, source_dir, "documents")
    return judge_documents(docs, language_references(docs))
