"""All stages of the corpus pipeline on documents whose ids are missing or repeated. All texts are made up for the test."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from ledgerlens.llm.byte_tokens import load_tokenizer

BYTE_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.isfile(BYTE_FILE), reason="TOKENIZER_DIR has no vocabulary files")
def test_missing_and_repeated_ids_neither_lose_nor_mix_documents(spark, scratch):
    draw = random.Random(6)

    def prose(n):
        return " ".join("".join(draw.choice("aeinrst") for _ in range(draw.randint(3, 8))) for _ in range(n))

    shared = prose(100)
    unnamed, other_unnamed, copied, short = prose(200), prose(150), prose(180), prose(90)
    one, two = (prose(300), prose(310)), (prose(320), prose(330))
    rows = [(None, unnamed), (None, other_unnamed), (1, copied), (1, copied), (1, copied), (2, short),
            (2, f"{one[0]}X{shared}Y{one[1]}"), (3, f"{two[0]}V{shared}W{two[1]}"), (4, unnamed)]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")

    found = {}
    for r in sorted(corpus_pipeline.run(spark, scratch).collect(), key=lambda r: (r.row_id, r.start)):
        found.setdefault((r.row_id, r.doc_id), []).extend(np.frombuffer(r.ids, "<u4").tolist())
    tokenizer = load_tokenizer(BYTE_FILE)
    got = sorted((str(name), tokenizer.decode(ids[:-1])) for (_, name), ids in found.items())
    assert got == sorted([("None", other_unnamed), ("1", copied), ("2", short), ("2", f"{one[0]}XY{one[1]}"),
                          ("3", f"{two[0]}VW{two[1]}"), ("4", unnamed)])
