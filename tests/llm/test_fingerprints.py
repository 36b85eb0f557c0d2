"""Fingerprints of texts without blanks. All texts are made up for the test."""

import random

from pyspark.sql import functions as F

from ledgerlens.llm import fingerprints


def test_one_character_in_front_leaves_texts_without_blanks_alike(spark):
    draw = random.Random(9)
    texts = ["".join(chr(draw.randint(0x4E00, 0x5200)) for _ in range(2000)),
             "".join(draw.choice("abcdefghijklmnopqrstuvwxyz(){};=.,") for _ in range(4000)),
             "".join(chr(draw.randint(0x430, 0x44F)) for _ in range(4000))]
    rows = spark.createDataFrame([(t, draw.choice("xyz") + t) for t in texts], "a string, b string")
    a, b = (fingerprints.distinct_anchors(F.col(c)) for c in "ab")
    assert all(r.near > 0.9 for r in rows.select(fingerprints.likeness(a, b).alias("near")).collect())


def test_anchors_come_with_their_positions(spark):
    passage = " ".join(f"word{i}" for i in range(50))
    rows = spark.createDataFrame([(1, passage), (2, "one two three " + passage), (3, None)], "doc_id long, text string")
    first, second, none = ({a.anchor: a.position for a in r.anchors} for r in fingerprints.fingerprint_edits(rows).orderBy("doc_id").collect())
    assert len(first) > 10 and none == {}
    assert all(second[anchor] == position + 3 for anchor, position in first.items())


def test_likeness_is_the_share_of_common_anchors(spark):
    draw = random.Random(4)
    texts = [" ".join(f"word{draw.randint(0, 60)}" for _ in range(n)) for n in (2000, 900, 300, 40, 3)] + ["", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(rows).collect()}
    edited = spark.createDataFrame([(i, r.edited_text) for i, r in found.items()], "doc_id long, text string")
    edited = {r.doc_id: {a.anchor for a in r.anchors} for r in edited.select("doc_id", fingerprints.closed_syncmers(F.col("text")).alias("anchors")).collect()}
    own = {i: {a.anchor for a in r.anchors} for i, r in found.items()}
    share = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for i, r in found.items():
        assert r.near_edited == share(own[i], edited[i])
        assert r.near_next == share(own[i], own[i - 1 if i else len(texts) - 1])
