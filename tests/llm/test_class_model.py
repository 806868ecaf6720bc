"""The class model against plain counts, exhaustive sums and held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskscope.llm import class_model
from tests.llm.rows import documents, odd_documents, prose


def plain_base(texts, train):
    """(n_tokens, n_known, train_tokens, base_score) of each text."""
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for words, t in zip(tokens, train) if t for w in words)
    total = counts.total()
    return [(len(words), sum(counts[w] > 0 for w in words), total,
             sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)) for words in tokens]


@pytest.mark.parametrize("frequent", [1, 50, 200_000])
def test_counts_and_single_word_scores_equal_plain_ones(spark, frequent):
    texts = [prose(i, 60) for i in range(40)] + [None, "", " \t", "ÄÖ äö A B a b", "new " * 500, prose(1, 60)]
    train = [i % 5 != 0 for i in range(len(texts))]
    docs = documents(spark, list(enumerate(texts))).repartition(3)
    rows = class_model.score_documents(docs, F.col("doc_id") % 5 != 0, frequent, n_classes=8, rounds=2)
    for row, want in zip(sorted(rows.collect()), plain_base(texts, train)):
        assert tuple(row)[1:4] == want[:3] and row.base_score == pytest.approx(want[3])
        assert row.score <= 0


def test_words_after_any_word_have_probabilities_that_sum_to_one(spark):
    docs = documents(spark, [(i, prose(i, 200)) for i in range(20)])
    marked = docs.withColumn("train", F.lit(True))
    counts = class_model.count_words(marked)
    model = class_model.fit(marked, counts, n_classes=6, rounds=2)
    after_end = sum(
        10 ** model.follows[0, c] * (members + unseen) / max(model.sizes[c], 1)
        for c, members, unseen in zip(range(6), [model.sizes[0]] + [
            sum(n - model.discount for n, k in zip(model.counts[1:], model.classes[1:]) if k == c)
            for c in range(1, 6)], [0, *model.unseen[1:]]))
    assert after_end == pytest.approx(1)


def test_exchange_finds_the_move_that_helps_most():
    rng = np.random.default_rng(2)
    words, n_classes = 12, 4
    pairs = rng.integers(0, 30, (words, words))
    pairs[0, 0] = 0

    def likelihood(classes):
        joint = np.zeros((n_classes, n_classes))
        np.add.at(joint, (classes[:, None], classes[None, :]), pairs)
        f = class_model._xlogx
        return f(joint).sum() - f(joint.sum(0)).sum() - f(joint.sum(1)).sum(), joint
    classes = np.array([0] + [1 + i % 3 for i in range(words - 1)])
    for w in range(1, words):
        _, joint = likelihood(classes)
        hot = np.eye(n_classes)[classes]
        others = pairs * (1 - np.eye(words))
        got = class_model.exchange(joint, classes[[w]], (others @ hot)[[w]], (others.T @ hot)[[w]],
                                   pairs.diagonal()[[w]])[0]
        tries = [likelihood(np.where(np.arange(words) == w, c, classes))[0] for c in range(1, n_classes)]
        assert tries[got - 1] == pytest.approx(max(tries))
        classes[w] = got


def test_held_out_text_is_likelier_with_classes(spark):
    """Made-up sentences in which verbs follow nouns: word order can only be learned by class."""
    rng = random.Random(4)
    nouns, verbs = [f"n{i}a" for i in range(150)], [f"v{i}b" for i in range(150)]
    texts = [" ".join(rng.choice(side) for _ in range(20) for side in (nouns, verbs)) for _ in range(120)]
    rows = class_model.score_documents(documents(spark, list(enumerate(texts))), F.col("doc_id") < 90,
                                       n_classes=5, rounds=3).where("doc_id >= 90").collect()
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert gain > 0.25  # choosing among 150 words, not 300, is worth 0.30


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    rows = class_model.score_documents(docs, F.lit(True), n_classes=4, rounds=1)
    assert rows.count() == docs.count()
    untrained = class_model.score_documents(docs, F.lit(None).cast("boolean"), n_classes=4, rounds=1).collect()
    assert {(r.n_known, r.train_tokens, r.base_score, r.score) for r in untrained} == {(0, 0, 0.0, 0.0)}
    assert class_model.score_documents(docs.limit(0), F.lit(True), n_classes=4, rounds=1).count() == 0
