"""JSON arrays that several tasks share are read as if each file were read whole. The files are made up for the test."""

import json
import os

from ledgerlens.sources.json_arrays import read_elements
from ledgerlens.sources.workspace import Workspace

RECORDS = [{"n": i, "text": 'a "quoted" ], { \\' * (i % 4), "more": {"list": [i, [], {}]}} for i in range(40)]
WHOLE = json.dumps(RECORDS, indent=2)
FILES = {1: WHOLE, 2: WHOLE[:-2], 3: "[]", 4: json.dumps(RECORDS[:1]), 5: "[{} {}]", 6: "[{},]", 7: '{"a": 1}', 8: "[\n]\n",
         9: WHOLE.replace('"n": 20', '"n" 20'), 10: json.dumps(RECORDS), 11: '[1, null, "x"]', 12: "[{}, ]", 13: "[{}, {}, ]",
         14: WHOLE[:len(WHOLE) // 2]}


def _read(spark, folder):
    rows = read_elements(spark, [f"{folder}/*"], "rows.json", Workspace(spark, purpose="arrays")).collect()
    return {b: (all(r.readable for r in rows if r.batch_id == b),
                [(r.row_no, r.record) for r in sorted((r for r in rows if r.batch_id == b and r.row_no is not None), key=lambda r: r.row_no)])
            for b in {r.batch_id for r in rows}}


def test_blocks_give_the_same_elements_as_whole_files(spark, scratch):
    for b, text in FILES.items():
        os.makedirs(f"{scratch}/{b}")
        with open(f"{scratch}/{b}/rows.json", "w") as file:
            file.write(text)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for block in (size, "700"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        try:
            found = _read(spark, scratch)
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        assert {b for b, (readable, _) in found.items() if readable} == {1, 3, 4, 8, 10, 11}
        for b in FILES:
            want = json.loads(FILES[b]) if found[b][0] else []
            assert [n for n, _ in found[b][1]] == list(range(len(want)))
            if b != 11:
                assert [json.loads(record) for _, record in found[b][1]] == want
