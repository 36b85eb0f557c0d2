"""Lexical search against a plain computation of every score. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(documents, queries, k):
    counts = [(i, Counter(plain_terms(t))) for i, t in documents]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n, total = len(counts), sum(size for _, _, size in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc, c, size in counts:
            m = 75 + 25 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in plain_terms(text) if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeé日") for _ in range(draw.randint(1, 3))) for _ in range(120)]
    documents = [(i, draw.choice([" ", ", ", "_"]).join(draw.choices(words, k=draw.choice([1, 5, 5, 40, 300])))) for i in range(300)]
    documents += [(300, None), (301, ""), (302, "?!"), (303, "ABC abc ÀBC"), (None, documents[0][1]), (5, documents[5][1]),
                  *((400 + i, "same text of many documents abc") for i in range(60)), (900, "abc " * 30000)]
    queries = [(i, " ".join(draw.choices(words, k=12))) for i in range(12)] + [(12, None), (13, "same same TEXT"), (14, "unseen"), (None, "abc")]
    return documents, queries


def test_every_rank_equals_a_plain_computation(spark, tables):
    documents, queries = tables
    docs = spark.createDataFrame([(*d, 1, 2) for d in documents], "doc_id long, text string, m int, n int").repartition(4)
    items = spark.createDataFrame(queries, "item_id long, text string")
    found = sorted(tuple(r) for r in lexical_search.top_documents(docs, items, k=20).collect())
    want = plain_search(documents, [q for q in queries if q[0] is not None], 20)
    assert found == want and len(want) > 150


def test_blocks_of_queries_and_small_strata_change_nothing(spark, tables, monkeypatch):
    documents, queries = tables
    docs, items = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string")
    monkeypatch.setattr(lexical_search, "QUERIES_PER_BLOCK", 7)
    found = sorted(tuple(r) for r in lexical_search.top_documents(docs, items, k=3).collect())
    assert found == plain_search(documents, [q for q in queries if q[0] is not None], 3)


def test_empty_tables(spark, tables):
    docs, items = spark.createDataFrame(tables[0], "doc_id long, text string"), spark.createDataFrame(tables[1], "item_id long, text string")
    assert lexical_search.top_documents(docs.limit(0), items).count() == 0
    assert lexical_search.top_documents(docs, items.limit(0)).count() == 0
