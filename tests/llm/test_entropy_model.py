"""The language model against plain counts and on held-out texts. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import entropy_model

SCHEMA = "doc_id long, text string, word string, score int"


def plain_tokens(text):
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def make_texts(n, seed):
    """Texts that alternate between two kinds of words, so that a word tells the kind of the next."""
    draw = random.Random(seed)
    kinds = [["".join(draw.choice("bdg") + "ao"[i % 2] for i in range(3)) + end for _ in range(40)] for end in ("ix", "um")]
    return [" ".join(draw.choice(kinds[i % 2]) for i in range(draw.randint(5, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    texts = [*make_texts(300, 1), None, "", "  \t\n", "Über ÜBER über", "ends\vwith\fwhite ", "word " * 20000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, "null id")]
    return rows, spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)


def test_counts_and_unigram_scores_equal_plain_ones(spark, documents, monkeypatch):
    monkeypatch.setattr(entropy_model, "FREQUENT_WORDS", 20)  # the other words are looked up by the join
    rows, table = documents
    training = [r for r in rows if r[0] is None or r[0] % 3]
    trained = entropy_model.train(table.filter("doc_id IS NULL OR doc_id % 3 <> 0"))
    counts = Counter(t for _, text in training for t in plain_tokens(text))
    n, v = sum(counts.values()), len(counts)
    assert (trained.n_tokens, trained.n_words) == (n, v)
    want = []
    for doc, text in rows:
        tokens = plain_tokens(text)
        score = sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens)
        want.append((-1 if doc is None else doc, len(tokens), sum(counts[t] > 0 for t in tokens), pytest.approx(score, rel=1e-9)))
    found = entropy_model.score_texts(table, trained).fillna(-1, ["doc_id"]).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_tokens, r.n_known, r.unigram_score) for r in found] == sorted(want, key=lambda w: w[0])
    assert all(r.score < 0 for r in found)


def test_context_makes_unseen_texts_more_probable(spark, documents):
    texts = make_texts(3500, 2)
    table = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    trained = entropy_model.train(table.filter("doc_id < 3000"))
    total = entropy_model.score_texts(table.filter("doc_id >= 3000"), trained).selectExpr("sum(score) - sum(unigram_score)", "sum(n_tokens)").first()
    assert total[0] / total[1] > 0.15  # knowing the kind of the next word is worth up to log10(2) = 0.3


def test_chances_of_all_tokens_sum_to_one(documents):
    rows, table = documents
    trained = entropy_model.train(table)
    model, counts = trained.model, trained.counts.collect()
    context = model.read(["some words"]).features[1:2]
    by_class = model.class_chances(context)[0] / 10 ** model.class_totals
    known = sum(by_class[model.class_of[r.ending]] * (r.c + 1) for r in counts)
    assert known + by_class.sum() == pytest.approx(1, abs=1e-4)  # the rest is one unseen word in every class
    assert np.isfinite(model.weights).all()


def test_empty_tables(spark, documents):
    table = documents[1]
    trained = entropy_model.train(table.limit(0))
    found = entropy_model.score_texts(table.limit(3), trained).collect()
    assert trained.n_tokens == 0 and [r.n_known for r in found] == [0, 0, 0]
    assert entropy_model.score_texts(table.limit(0), trained).count() == 0
