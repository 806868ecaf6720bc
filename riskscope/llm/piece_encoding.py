"""Encode text into the pieces of a SentencePiece BPE model, and decode it, exactly.

A merge-type encoder joins neighbouring pieces, best score first. The same result is found
here without a merge queue, from the left: an Aho-Corasick automaton gives the longest piece
that starts at each character. A piece may follow its neighbour only if merging the two texts
from their characters leaves exactly these two pieces; that is settled once per pair and
remembered. If no piece fits, the encoder goes back and shortens the piece before, and a
bitfield of positions from which no encoding exists keeps it from trying them again.

In these models a piece holds the word mark only at its start (runs of marks apart), so no
merge crosses from one word into the next. Texts are therefore encoded word by word, and the
encodings of recent words are kept, up to twice ``CACHE_WORDS``, until the task is over.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm.tables import read

MODEL = "piece_bpe_32k.model"
CACHE_WORDS = 150_000
MARK = "▁"
_WORD = re.compile(f"{MARK}+[^{MARK}]*|^[^{MARK}]+")
_OUTPUT_IDS = 500_000  # about as many ids are handed on at a time
_LONG = 64  # words beyond this length are encoded anew each time


class PieceCodec:
    """Encoder and decoder for one model file (BPE with byte fallback)."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.normalize = model.normalize
        n = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(n)]
        self.unknown = model.unk_id()
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(n) if model.is_byte(i)}
        self.bytes = {i: b for b, i in self.byte_ids.items()}
        self.silent = {i for i in range(n) if model.is_control(i)}
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i)
                                             or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.score = {i: model.get_score(i) for i in plain}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("a piece spans two words; this model can't be encoded by words")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if [i] == self._merged(piece):  # others are never the result of merges
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.characters = {p for p in self.ids if len(p) == 1}
        self.decimal = [str(i) for i in range(n)]
        self.shorter: dict[int, tuple[int, int] | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.words: dict[str, tuple[tuple[int, ...], str, str]] = {}
        self.older_words: dict[str, tuple[tuple[int, ...], str, str]] = {}

    def _merged(self, text: str) -> list[int]:
        """Pieces of a short known text by merging neighbours, best score first."""
        parts = list(text)
        while True:
            scores = [(self.score[i], -k) for k in range(len(parts) - 1)
                      if (i := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not scores:
                return [self.ids.get(p, self.unknown) for p in parts]
            k = -max(scores)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _compatible(self, pair: tuple[int, int]) -> bool:
        left, right = pair
        fits = self.fits[pair] = (
            self._merged(self.pieces[left] + self.pieces[right]) == [left, right])
        return fits

    def _shorter(self, piece: int) -> tuple[int, int] | None:
        """The next shorter piece that starts this one, with its length."""
        if piece not in self.shorter:
            text = self.pieces[piece]
            starts = (self.automaton.get(text[:n], None) for n in range(len(text) - 1, 0, -1))
            self.shorter[piece] = next((s for s in starts if s is not None), None)
        return self.shorter[piece]

    def _encode_known(self, text: str) -> list[int]:
        """Pieces of a text whose characters are all in the model."""
        size, fits = len(text), self.fits
        longest: list[tuple[int, int]] = [(0, 0)] * (size + 1)
        for end, found in self.automaton.iter(text):
            longest[end - found[1] + 1] = found  # ends only grow, so the longest is written last
        failed = 0
        out: list[int] = []
        at, before, option = 0, None, longest[0]
        while at < size:
            while option is not None:
                i, n = option
                if not failed >> (at + n) & 1:
                    if before is None:
                        break
                    fit = fits.get(pair := (before, i))
                    if fit or (fit is None and self._compatible(pair)):
                        break
                option = self._shorter(i)
            if option is not None:
                out.append(i)
                before = i
                at += n
                option = longest[at]
            else:
                failed |= 1 << at
                option = self._shorter(last := out.pop())
                at -= len(self.pieces[last])
                before = out[-1] if out else None
        return out

    def _encode_word(self, word: str) -> list[int]:
        if self.characters.issuperset(word):
            return self._encode_known(word)
        out, known = [], 0
        for k, c in enumerate(word):
            if c not in self.characters:  # such a character stands alone, as its bytes
                out += self._encode_known(word[known:k])
                out += [self.byte_ids[b] for b in c.encode("utf-8")] if self.byte_ids else [self.unknown]
                known = k + 1
        return out + self._encode_known(word[known:])

    def _of_word(self, word: str) -> tuple[tuple[int, ...], str, str]:
        """The ids, the ids in decimal, and what they decode to with marks kept."""
        if (found := self.words.get(word)) is None:
            if (found := self.older_words.get(word)) is None:
                ids = self._encode_word(word)
                found = (tuple(ids), ",".join([self.decimal[i] for i in ids]), self._joined(ids))
            if len(word) <= _LONG:
                if len(self.words) >= CACHE_WORDS:
                    self.older_words, self.words = self.words, {}
                self.words[word] = found
        return found

    def _split(self, text: str) -> list[str]:
        return _WORD.findall(self.normalize(text)) if text else []

    def encode(self, text: str) -> list[int]:
        return [i for word in self._split(text) for i in self._of_word(word)[0]]

    def _joined(self, ids: list[int]) -> str:
        out, raw = [], bytearray()
        for i in [*ids, None]:
            if i in self.bytes:
                raw.append(self.bytes[i])
                continue
            if raw:
                out.append(_replaced(bytes(raw)))
                raw.clear()
            if i is not None and i not in self.silent:
                out.append(" ⁇ " if i == self.unknown else self.pieces[i])
        return "".join(out)

    def decode(self, ids: list[int]) -> str:
        return _spaced(self._joined(ids))

    def round_trip(self, text: str) -> tuple[int, str, str]:
        """Number of ids, the ids joined by commas, and the decoded text."""
        found = [self._of_word(w) for w in self._split(text)]
        return (sum([len(f[0]) for f in found]), ",".join([f[1] for f in found]),
                _spaced("".join([f[2] for f in found])))


def _replaced(raw: bytes) -> str:
    """Bytes as text, with one replacement character for each byte that fits nowhere."""
    out = []
    while raw:
        try:
            return "".join(out) + raw.decode("utf-8")
        except UnicodeDecodeError as e:
            out += [raw[:e.start].decode("utf-8"), "�"]
            raw = raw[e.start + 1:]
    return "".join(out)


def _spaced(text: str) -> str:
    return text.removeprefix(MARK).replace(MARK, " ")


@cache
def codec(model_path: str) -> PieceCodec:
    """The codec of a model file, built once per process."""
    return PieceCodec(model_path)


@contextmanager
def _task_codec(model_path: str) -> Iterator[PieceCodec]:
    """The codec for one task. Its words are let go at the end, as a process serves many tasks."""
    c = codec(model_path)
    try:
        yield c
    finally:
        c.words, c.older_words = {}, {}


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row: the piece ids and the text they decode to.

    NULL text counts as empty and has no ids. Ids and repeated rows pass through.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _task_codec(model_path) as c:
            for batch in batches:
                first, ids, size = 0, [], 0
                for row, text in enumerate(batch.column(1)):
                    ids.append(c.encode(text.as_py() or ""))
                    size += len(ids[-1])
                    if size >= _OUTPUT_IDS or row == batch.num_rows - 1:
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).slice(first, len(ids)), pa.array(ids, pa.list_(pa.int32())),
                             pa.array(list(map(c.decode, ids)), pa.string())],
                            ["doc_id", "ids", "decoded"])
                        first, ids, size = row + 1, [], 0
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encoded, "doc_id long, ids array<int>, decoded string")


def digest_encodings(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row, as
    :func:`encode_documents` would encode it; hashes are of the ids in decimal, joined by
    commas, and of the decoded text in UTF-8."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _task_codec(model_path) as c:
            for batch in batches:
                found = [c.round_trip(t.as_py() or "") for t in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([f[0] for f in found], pa.int64()),
                     pa.array([_sha256(f[1]) for f in found], pa.string()),
                     pa.array([_sha256(f[2]) for f in found], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, source_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return digest_encodings(read(spark, source_dir, "documents"), os.path.join(folder, MODEL))
