"""Token alignment against both tokenizers' own libraries and a plain merge of their offsets."""

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from riskscope.llm import token_alignment
from tests.llm.rows import documents, odd_documents, prose


def model_paths():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, m) for m in (token_alignment.BYTE_MODEL, token_alignment.PIECE_MODEL)]


def plain_alignment(texts):
    """Expected rows without ids, text by text, with sets of token ends."""
    byte_path, piece_path = model_paths()
    byte_model = Tokenizer.from_file(byte_path)
    byte_model.encode_special_tokens = True
    byte_text = token_alignment.ByteTokenizer(byte_path).bytes
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)

    def piece_bytes(i):
        return (bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                else pieces.id_to_piece(i).replace("▁", " ").encode())
    found = []
    for text in texts:
        a = [(i, byte_text[i]) for i in byte_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece_bytes(i)) for i in pieces.encode(text or "")]
        whole = b" " + (text or "").encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            found.append(([], [], []))
            continue
        ends = []
        for side in (a, b):
            at, of_side = 0, {}
            for i, t in side:
                of_side[at := at + len(t)] = i
            ends.append(of_side)
        cuts, groups, before = sorted(ends[0].keys() & ends[1].keys()), [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for at, i in side.items() if before < at <= cut) for side in ends))
            before = cut
        found.append((a, b, [(ends[0][c], ends[1][c], g) for c, g in zip(cuts, groups)]))
    counts = Counter((x, y) for _, _, links in found for x, y, _ in links)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(len(a), len(b), len(links), len(links), sum(counts[x, y] == best[y] for x, y, _ in links),
             sum(counts[x, y] for x, y, _ in links),
             hashlib.sha256(";".join(g for _, _, g in links).encode()).hexdigest() if links else "")
            for a, b, links in found]


def test_alignment_equals_plain_merging(spark):
    rng = random.Random(5)
    odd = ["", None, " ", "  \n\n\t x", "▁ mark", "日本語 🎉🎉 naïve café", "<|endoftext|> <s> <0x41>", "a\0b",
           "x" * 900, " " * 500 + "end", "é" * 300, "don't we'll 12345 67,8", "   　z", "ﬁ Å ①"]
    odd += ["".join(chr(rng.choice([rng.randint(32, 126), rng.randint(160, 0x2fff), 32])) for _ in range(60))
            for _ in range(200)]
    texts = odd + [prose(i, 300) for i in range(8)] + [prose(1, 300), prose(2, 2_000)]
    docs = documents(spark, list(enumerate(texts))).repartition(5)
    got = sorted(tuple(r) for r in token_alignment.align_documents(docs, *model_paths()).collect())
    assert got == [(i, *want) for i, want in enumerate(plain_alignment(texts))]


def test_long_texts_are_merged_in_stretches():
    aligner = token_alignment.Aligner(*model_paths())
    a, b = aligner.tokens([prose(3, 2000), None, "x", "日本 " * 400])
    whole = token_alignment.merge(a, b, stretch=10**9)
    for stretch in (1, 7, 256):
        assert all((x == y).all() for x, y in zip(whole, token_alignment.merge(a, b, stretch)))


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    rows = token_alignment.align_documents(docs, *model_paths())
    assert rows.count() == docs.count()
    assert {(r.n_a, r.groups_sha256) for r in rows.where("doc_id = 2").collect()} == {(0, "")}
    assert token_alignment.align_documents(docs.limit(0), *model_paths()).count() == 0


def test_links_are_worked_on_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(token_alignment, "_LINKS", 5)
    links = [[1] * n for n in (2, 3, 1, 0, 12, 0, 4, 1, 1)]
    whole = pa.RecordBatch.from_pydict({"link_a": pa.array(links, pa.list_(pa.int32()))})
    parts = [b.column(0).to_pylist() for b in token_alignment._few_links(iter([whole.slice(1), whole.slice(0, 0)]))]
    assert sum(parts, []) == links[1:]
    assert all(len(part) == 1 or sum(map(len, part)) <= 5 for part in parts)
