"""Operators against brute force, exact round trips or held-out rows, on rows built here."""

import hashlib
import itertools
import os
import random
import re
import time

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from riskscope.llm import (decontamination, html_text, line_quality, piece_encoding, quality_rules,
                           sharding, simhash, suffix_dedup, toxicity, url_filters)
from tests.llm.rows import documents, odd_documents, prose


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL)


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0])
def test_leaks_are_found_with_changed_words(spark, max_broadcast):
    items = spark.createDataFrame([(i, prose(100 + i, 30)) for i in range(3)] + [(9, None), (8, "too short")],
                                  "item_id long, text string")
    item = prose(100, 30).split()
    changed = [("x" if k % 7 == 3 else w) for k, w in enumerate(item)]
    docs = documents(spark, [(1, prose(1, 50) + " " + " ".join(item).upper() + " end"), (2, prose(2, 500)),
                             (3, "start " + " ".join(changed)), (4, " ".join(item[:6]) + prose(3, 90))])
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(
        docs, items, max_broadcast=max_broadcast).collect()}
    assert found == {(1, 0), (3, 0)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {2, 4}


def test_masks_fit_between_any_substituted_words():
    for n in range(1, 21):
        fits = [{at + k for k, bit in enumerate(mask) if bit == "1"}
                for mask in decontamination.masks_of(n) for at in range(n - len(mask) + 1)]
        for changed in itertools.combinations(range(n), n // 5):
            assert any(fit.isdisjoint(changed) for fit in fits), (n, changed)


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0])
def test_short_items_and_ends_of_items_are_found(spark, max_broadcast):
    words = [f"w{i}" for i in range(15)]
    sizes = [1, 3, 5, 8, 12, 15]
    items = spark.createDataFrame([(n, " ".join(f"q{n}{w}" for w in words[:n])) for n in sizes] + [(99, "?!")],
                                  "item_id long, text string")
    docs = []
    for n in sizes:  # copied alone, with as many words changed as may be, in the worst places
        for k, changed in enumerate([(), (4, 7, 9), (0, 5, 6), (2, 5, 8)]):
            changed = [c for c in changed if c < n][:n // 5]
            docs.append((100 * n + k, " ".join("x" if i in changed else f"q{n}{w}" for i, w in enumerate(words[:n]))))
    found = decontamination.find_leaks(documents(spark, docs), items, max_broadcast=max_broadcast).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted((i, i // 100) for i, _ in docs)


def test_pieces_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    codec = piece_encoding.codec(model_path())
    rng = random.Random(1)
    pieces = [p.replace(piece_encoding.MARK, " ") for p in codec.ids]
    texts = ["", " ", "a\n\n b", "日本語 🎉", "▁ ▁▁x", "a\0b", "é" * 500, "<s> <0x41>"]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(3_000)]
    for text in texts:
        ids = library.encode(text)
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids)
        assert codec.round_trip(text) == (len(ids), ",".join(map(str, ids)), library.decode(ids))


def test_round_trips_show_encoding_faults():
    codec = piece_encoding.PieceCodec(model_path())
    encode = codec._encode_word
    codec._encode_word = lambda word: encode(word)[:-1]
    assert codec.round_trip("several plain words")[2] == codec.decode(codec.encode("several plain words"))


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_cell", [20_000, 3])
def test_near_duplicates_match_all_pairs(spark, max_cell):
    rng, rows = random.Random(3), []
    for base in range(12):  # groups of near copies with one word changed
        words = prose(base, 400).split()
        for _ in range(rng.randint(1, 12)):
            words[rng.randrange(len(words))] = "other"
            rows.append((len(rows), " ".join(words)))
    rows += [(500, ""), (501, None), (502, "A b"), (503, "a B")]
    prints = {i: brute_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash.near_duplicates(documents(spark, rows), max_cell=max_cell).collect()
    assert {r.doc_id: r.bits % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == group


def test_one_document_of_each_group_stays(spark):
    text, other = prose(1, 90), prose(2, 90)
    docs = documents(spark, [(1, text), (1, text), (2, text), (3, other), (5, other), (None, text)])
    assert sorted((r.doc_id or 0, r.text) for r in simhash.one_of_each_group(docs).collect()) == [
        (0, text), (1, text), (3, other)]


def test_shards_are_even_and_can_be_undone(spark):
    docs = documents(spark, [(i, "x" * (i % 7)) for i in range(203)] + [(None, None)])
    found = sharding.assign_shards(docs, 8).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [25] * 4 + [26] * 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.assign_shards(docs.repartition(5), 8).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    for n in (1, 2, 3, 10, 997):
        rows = spark.range(n).withColumn("p", sharding.permuted(F.col("id"), n, 5)).withColumn(
            "back", sharding.permuted(F.col("p"), n, 5, back=True)).collect()
        assert sorted(r.p for r in rows) == list(range(n)) and all(r.back == r.id for r in rows)


def test_url_rules_match_a_scan_of_all_rules(spark):
    rng = random.Random(2)
    hosts = ["org", "example.org", "a.example.org", "com", "x.com", "notexample.org", "example.org.com", ""]
    rules = {(rng.choice(hosts[:5]), rng.choice(["", "/", "/a", "/a/b", "/en/"])): rng.choice(["allow", "block"])
             for _ in range(12)}
    urls = [f"https://{rng.choice(['', 'www.', 'A.'])}{rng.choice(hosts)}{rng.choice(['', '/', '/a/b?x', '/en/#t', '/ab'])}"
            for _ in range(300)] + [None, "", "no scheme/a", "http://", "x://ORG/a://b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string")
    for r in url_filters.judge_urls(pages, table).collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items()
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[2:] if fits else (None, "allow")))


@pytest.mark.parametrize("max_bucket", [10_000, 2])
def test_repeats_match_a_scan_of_all_strings(spark, max_bucket):
    length, shared = 60, prose(50, 40)
    texts = [prose(i, 60) for i in range(6)]
    texts += [prose(i, 30) + shared + prose(i + 1, 5) for i in range(20, 28)] + [shared[:59], "ab" * 200, "b" + "ab" * 50]
    texts += [texts[0], texts[0], "x" * 59, "x" * 59, "é" * 40, None, ""]
    data = [(t or "").encode() for t in texts]
    times = {}
    for b in data:
        for i in range(len(b) - length + 1):
            times[b[i:i + length]] = times.get(b[i:i + length], 0) + 1
    want = {}
    for b in data:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if times[b[i:i + length]] > 1:
                gone[i:i + length] = True
        want[hashlib.sha256(b).digest()[:16]] = bytes(np.frombuffer(b, np.uint8)[~gone])
    found = suffix_dedup.find_repeats(documents(spark, enumerate(texts)), length, max_bucket)
    got = {hashlib.sha256(b).digest()[:16]: b for b in data}
    got |= {bytes(r.text_key): b"" for r in found.copied.collect()}
    got |= {bytes(r.text_key): bytes(r.kept) for r in found.cut.collect()}
    assert got == want


# The insults, shouting and symbols below are made up for the tests.
def test_toxic_text_scores_higher_on_held_out_rows():
    rows = [(prose(i, 120) + (" you blorgface vextwit snargle" if i % 3 == 0 else ""), int(i % 3 == 0))
            for i in range(240)]
    model = toxicity.fit(rows[:180])
    scores = [(model.score(t), y) for t, y in rows[180:]]
    assert min(s for s, y in scores if y) > 0.3 > max(s for s, y in scores if not y)
    assert 0 <= model.score(None) <= 1


def test_toxicity_does_not_depend_on_how_classes_were_sampled():
    # Every second toxic document gives no sign of it.
    rows = [(prose(i, 120) + (" you blorgface vextwit snargle" if i % 4 == 0 else ""), int(i % 2 == 0))
            for i in range(240)]
    even, rare = toxicity.fit(rows), toxicity.fit(rows, (11_400, 600))
    assert even.score(prose(999, 120)) > 0.3
    assert rare.score(prose(999, 120)) < 0.05 < 0.5 < rare.score(rows[0][0])


def test_ordinary_text_after_a_long_document_is_learned():
    later = "later phrases about gardens rivers mountains harbours"
    toxic = [(prose(i, 60) + " you blorgface vextwit snargle", 1) for i in range(20)]
    model = toxicity.fit([("one two three four " * 160_000, 0), *[(later, 0)] * 10_000, *toxic])
    assert xxhash.xxh64_digest(b"garde") in model.ordinary


def test_bad_lines_lower_quality_on_held_out_rows():
    rows = [(prose(i, 120) if i % 3 else "\n".join(["BUY!! NOW!! $$$ ***"] * 9), int(i % 3 > 0)) for i in range(150)]
    model = line_quality.fit(rows[:100])
    scores = model.scores([t for t, _ in rows[100:]] + [None, ""])
    assert all((s > 0.5) == bool(y) for s, (_, y) in zip(scores, rows[100:]))
    assert 0 <= scores[-1] == scores[-2] <= 1


def test_quality_does_not_depend_on_how_classes_were_sampled():
    # Every second bad document looks good.
    rows = [(prose(i, 120) if i % 4 else "\n".join(["BUY!! NOW!! $$$ ***"] * 9), i % 2) for i in range(200)]
    even, mostly_good = line_quality.fit(rows), line_quality.fit(rows, sizes=(500, 9_500))
    text = [prose(999, 120)]
    assert even.scores(text)[0] < 0.8 and mostly_good.scores(text)[0] > 0.9


def test_quality_rules_keep_prose_and_count_exactly(spark):
    good, bad = [(i, prose(i, 200)) for i in range(40)], [(99, "$$$ ### " * 100), (98, "a b c " * 60)]
    docs = documents(spark, good + bad + [(97, "x\nx\n \nx # y")])
    rows = {r.doc_id: r for r in quality_rules.judge_documents(
        docs, quality_rules.language_references(docs)).collect()}
    assert {i for i, r in rows.items() if r.kept} == {i for i, _ in good}
    assert tuple(rows[97])[1:7] == (5, 5, 1, 1, 0, True)
    assert rows[98].n_repeat_words == 180
    assert {r.doc_id for r in quality_rules.with_quality(docs).collect()} == {i for i, _ in good}


def test_small_languages_are_compared_with_their_own(spark):
    def foreign(seed, marks):  # prose in which other words and letters are common
        return prose(seed, 200).translate(str.maketrans("abcdefghijklmnopqrstuvwxyz", marks))
    small, tiny = "зыхвущфгнклмопрстэяжчшцйбд", "αβγδεζηθικλμνξοπρστυφχψωάέ"
    long_text = prose(0, 20_000)
    rows = [(i, long_text, "en") for i in range(110)]
    rows += [(1_000 + i, foreign(i, small), "ru") for i in range(40)]
    rows += [(2_000 + i, foreign(i, tiny), "el") for i in range(3)]
    # Made-up noise, to be rejected where a reference exists.
    noise = " ".join(f"#{i}$ *{i * 7}|" for i in range(150))
    docs = spark.createDataFrame([*rows, (3_000, noise, "ru"), (3_001, noise, "en")],
                                 "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_rules.with_quality(docs).collect()}
    assert kept == {i for i, *_ in rows}


def test_pages_are_laid_out():
    page = """<head><title>t</title></head><h1>Head</h1>x <b>bold<p>one<p hidden>no</p>two<br>three
    <table><tr><th>Name<th>N<tr><td>Ann<td>1<tr><td>Bartholomew<td>22</table><ol><li>a<li>b<ul><li>c</ul></ol>
    <pre>  k\n   v</pre><script>var x = "</p>";</script><div style="display:none">gone</div>&copy; end"""
    assert html_text.render(page) == (
        "Head\n\nx bold\n\none\n\ntwo\nthree\n\nName         N\nAnn          1\nBartholomew  22\n\n"
        "1. a\n2. b\n   - c\n\n  k\n   v\n\n© end")
    assert html_text.render(None) == html_text.render("") == ""
    assert html_text.render("<div>" * 5_000 + "deep") == "deep"


def test_hostile_pages_take_seconds_and_keep_their_text():
    """Made-up pages of half a megabyte with unclosed quotes and tags, long cells and wide spans."""
    started = time.monotonic()
    assert html_text.render('<a "' * 120_000) == '<a "' * 120_000
    assert html_text.render('<a ">' * 100_000 + "'end") == "'end"
    assert html_text.render("<div>" * 50_000 + "</p>" * 50_000 + "deep") == "deep"
    assert html_text.render("<p><table><tr><td>" + "<div>" * 30_000 + "</p>" * 30_000 + "in</table>") == "in"
    for row in ("<tr><td>a<td>b", "<tr><td colspan=999>a<td>b"):
        text = html_text.render("<table>" + row * 20_000 + "<tr><td>" + "x" * 50_000 + "<td>z</table>")
        assert len(text) < 1_000_000 and text.count("a") == text.count("b") == 20_000 and "x" * 50_000 in text
    text = html_text.render("<table><tr>" + "<td>abc" * 8_000 + "<td>" + "x<br>" * 8_000 + "</table>")
    assert len(text) < 1_000_000 and text.count("abc") == text.count("x") == 8_000
    assert time.monotonic() - started < 60


def test_common_words_do_not_depend_on_how_documents_are_dealt(spark):
    docs = documents(spark, [(i, prose(i, 100) + f" own{i} own{i} only{i}") for i in range(300)])
    whole = quality_rules.language_references(docs.coalesce(1))["en"]
    thin = quality_rules.language_references(docs.repartition(100))["en"]
    assert whole.vocabulary == thin.vocabulary and len(whole.vocabulary) > 5
    assert (whole.words == thin.words).all() and (whole.characters == thin.characters).all()


def test_only_hidden_elements_are_left_out():
    assert html_text.render("""<p title="A hidden gem">one<div class="menu hidden wide">two</div>
        <div data-style="display:none" title='a style="display:none"'>three</div><p HIDDEN>no<p hidden="">no
        <p class=a style='color:red; Display : none'>no""") == "one\n\ntwo\nthree"
    assert html_text.render("""<p>Sales <svg width="9"><title>no</title><defs><text>no</text></defs> <path d="M0"/>
        <g><text x="1">May</text><text>Ju<tspan>ne</tspan></text></g></svg> rose<svg> <path/> </svg>.<p>end""") == (
        "Sales May June rose.\n\nend")


def test_odd_and_empty_tables(spark):
    odd = odd_documents(spark)
    items = spark.createDataFrame([(1, prose(4, 30)), (None, None)], "item_id long, text string")
    pages = spark.createDataFrame([(1, None, None), (None, "http://a.b", "<p>x")], "page_id long, url string, html string")
    toxic, quality = toxicity.fit([]), line_quality.fit([])
    runs = [lambda d: simhash.near_duplicates(d), lambda d: sharding.assign_shards(d, 3),
            lambda d: piece_encoding.encode_documents(d, model_path()),
            lambda d: piece_encoding.digest_encodings(d, model_path()),
            lambda d: toxicity.score_toxicity(d, toxic), lambda d: line_quality.score_quality(d, quality),
            lambda d: quality_rules.judge_documents(d, quality_rules.language_references(d))]
    for run in runs:
        assert run(odd).count() == odd.count()
        assert run(odd.limit(0)).count() == 0
    stages = [simhash.one_of_each_group, suffix_dedup.without_repeats, quality_rules.with_quality,
              lambda d: decontamination.without_leaks(d, items)]
    for stage in stages:
        assert stage(odd).columns == odd.columns
        assert 0 < len(stage(odd).collect()) < odd.count()
        assert stage(odd.limit(0)).count() == 0
    for table in (pages, pages.limit(0)):
        assert html_text.extract_text(table).count() == table.count()
        assert url_filters.judge_urls(table, spark.createDataFrame(
            [("b", "/", None)], "host string, path string, verdict string")).count() == table.count()


def test_repeats_do_not_depend_on_how_many_suffixes_are_sorted_at_once():
    rng = random.Random(8)
    shared = [bytes(rng.choices(b"ab c", k=700)) for _ in range(6)]
    contexts = [bytes(rng.choices(b"ab", k=rng.randint(0, 30))) + rng.choice(shared) for _ in range(60)]
    anchor = np.array([len(c) - rng.choice([300, 320]) for c in contexts])
    bucket = np.sort(np.array([rng.randint(0, 2) for _ in contexts]))
    whole = suffix_dedup._repeats(bucket, anchor, contexts, 400, 10**9)
    assert len(whole[0]) > 10
    for at_once in (1, 500, 5000):
        parts = suffix_dedup._repeats(bucket, anchor, contexts, 400, at_once)
        assert all((x == y).all() for x, y in zip(whole, parts))


def test_corpus_pipeline_on_a_small_corpus(spark, tmp_path):
    texts = [prose(i, 400) for i in range(30)]
    passage = prose(99, 120)
    item = prose(77, 30)
    texts += [texts[3], texts[4] + " more", texts[5][:900] + " " + passage + " " + texts[6][900:],
              texts[7][:900] + " " + passage + " " + texts[8][900:], texts[9][:1000] + " " + item, "too short", None]
    documents(spark, list(enumerate(texts))).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    decoded = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(30)) - {5, 7, 9} <= decoded.keys()
    assert not decoded.keys() & {30, 31, 34, 35, 36}
    assert not any(passage in text or item in text for text in decoded.values())
    assert decoded[0] == texts[0]


def test_passages_of_over_fifty_words_are_cut_out_of_all_texts(spark):
    passage = prose(98, 65)
    assert 256 <= len(passage.encode()) < 400
    own = [prose(i, 150) for i in range(3)]
    docs = documents(spark, [(i, f"{text} {passage}") for i, text in enumerate(own[:2])] + [(2, own[2])])
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert [left[i].strip() for i in range(3)] == own
