"""JSON arrays read in pieces, so that a large file is shared by many tasks and none holds it whole.

An array's elements lie between the commas at its top level. Spark deals a file to tasks in blocks of whole lines:

1. Brackets opened and closed are summed per block (one small row each), which tells how deep each block starts.
2. Each task cuts its blocks at the commas between elements. What lies before a block's first comma or after its last may
   belong to an element that goes on in another block.
3. Commas are summed over the blocks before, which gives every element its position, and the parts of the few elements
   that cross blocks are put together by it.

A JSON string holds no line end, so no line starts within one. An element is held whole, and so is a line.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.sources.workspace import Workspace

MARKS = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{},]')
SPACE = re.compile(r"[ \t\r\n]*")
DECODER = json.JSONDecoder()


class ElementCutter:
    """Cuts text that comes line by line at the commas between an array's elements; it may start within an element."""

    def __init__(self, depth: int):
        self.depth = depth
        self.between = self.broken = False
        self.rest = ""

    def _to_first_comma(self, text: str) -> tuple[list[str], str]:
        for mark in MARKS.finditer(text):
            if mark[0] in ("[", "{"):
                self.depth += 1
            elif mark[0] in ("]", "}"):
                self.depth -= 1
            elif mark[0] == "," and self.depth == 1:
                first, self.rest, self.between = self.rest + text[:mark.start()], "", True
                return [first], text[mark.end():]
        self.rest += text
        return [], ""

    def feed(self, text: str) -> list[str]:
        """What the text completes; `rest` keeps what follows the last comma."""
        if self.broken:
            return []
        found = []
        if not self.between:
            found, text = self._to_first_comma(text)
            if not self.between:
                return found
        text, position = self.rest + text, 0
        while True:
            start = SPACE.match(text, position).end()
            try:
                _, end = DECODER.raw_decode(text, start)
            except json.JSONDecodeError as error:
                # at the end of the text the element may go on; elsewhere the file is malformed
                if text[error.pos:].strip() and text[start:start + 1] != "]":
                    self.broken = True
                break
            comma = SPACE.match(text, end).end()
            if text[comma:comma + 1] != ",":
                break
            found.append(text[start:end])
            position = comma + 1
        self.rest = "" if self.broken else text[position:]
        return found


def _runs(batch: pa.RecordBatch):
    """The lines of each block in a batch of file, block and line; the lines of a block follow one another."""
    files, blocks, lines = batch.columns
    start = 0
    while start < len(lines):
        key, end = (files[start].as_py(), blocks[start].as_py()), len(lines)
        if (files[end - 1].as_py(), blocks[end - 1].as_py()) != key:
            end = next(i for i in range(start, end) if (files[i].as_py(), blocks[i].as_py()) != key)
        yield key, lines.slice(start, end - start).to_pylist()
        start = end


def _cut_blocks(depths: dict[tuple[str, int], int]):
    """Rows of file, block, n (commas before it in the block), edge (whether it may go on elsewhere), broken and text."""
    names = ["file", "block", "n", "edge", "broken", "text"]

    def rows(key, first: int, texts: list[str], last: bool = False, broken: bool = False) -> pa.RecordBatch:
        size = len(texts)
        return pa.RecordBatch.from_arrays(
            [pa.array([key[0]] * size, pa.string()), pa.array([key[1]] * size, pa.int64()), pa.array(range(first, first + size), pa.int64()),
             pa.array([last or first + i == 0 for i in range(size)], pa.bool_()), pa.array([broken] * size, pa.bool_()),
             pa.array(texts, pa.string())], names=names)

    def run(batches):
        key = cutter = None
        n = 0
        for batch in batches:
            for block, lines in _runs(batch):
                if block != key:
                    if cutter:
                        yield rows(key, n, [cutter.rest], True, cutter.broken)
                    key, cutter, n = block, ElementCutter(depths.get(block, 0)), 0
                found = cutter.feed("\n".join(lines) + "\n")
                if found:
                    yield rows(key, n, found)
                    n += len(found)
        if cutter:
            yield rows(key, n, [cutter.rest], True, cutter.broken)

    return run


def _depths(lines: DataFrame) -> dict[tuple[str, int], int]:
    """How many brackets are open where each block starts, for files of several blocks."""
    line = F.col("value")
    bare = F.when(line.contains('"'), F.regexp_replace(line, r'"(?:[^"\\]++|\\.)*+"', "")).otherwise(line)
    change = F.length(F.translate(bare, "]}", "")) - F.length(F.translate(bare, "[{", ""))
    change = F.when(reduce(lambda a, b: a | b, [line.contains(mark) for mark in "[]{}"]), change).otherwise(0)
    sums = lines.filter("several").groupBy("file", "block").agg(F.sum(change).alias("change")).collect()  # one row a block
    found = {}
    for _, blocks in groupby(sorted(sums), lambda r: r.file):
        blocks = list(blocks)
        found |= {(r.file, r.block): depth for r, depth in zip(blocks, accumulate((r.change for r in blocks), initial=0))}
    return found


def read_elements(spark: SparkSession, folders: list[str], file_name: str, workspace: Workspace) -> DataFrame:
    """The elements of `<folder>/<file_name>` as JSON text: batch_id (the folder's name), readable, row_no and record.

    A file that is malformed (`readable` is false) or has no elements gives one row without row_no.
    """
    meta = F.col("_metadata")
    lines = spark.read.option("pathGlobFilter", file_name).text(folders).select(
        F.substring_index(meta["file_path"], "/", -2).alias("file"),
        meta["file_block_start"].alias("block"), "value", (meta["file_block_length"] < meta["file_size"]).alias("several"))
    cut = lines.select("file", "block", "value").mapInArrow(
        _cut_blocks(_depths(lines)), "file string, block long, n long, edge boolean, broken boolean, text string")
    parts = workspace.stash(cut.withColumn("batch_id", F.substring_index("file", "/", 1).try_cast("int")).drop("file"), "elements")

    before = Window.partitionBy("batch_id").orderBy("block")
    blocks = parts.groupBy("batch_id", "block").agg(F.max("n").alias("commas")).select(
        "batch_id", "block", (F.sum("commas").over(before) - F.col("commas")).alias("before"),
        F.sum("commas").over(Window.partitionBy("batch_id")).alias("last"))
    placed = parts.join(F.broadcast(blocks), ["batch_id", "block"]).withColumn("row_no", F.col("before") + F.col("n"))

    in_order = F.array_sort(F.collect_list(F.struct("block", "n", "text")))
    edges = placed.filter("edge").groupBy("batch_id", "row_no", "last").agg(
        F.array_join(F.transform(in_order, lambda part: part["text"]), "").alias("text"), F.bool_or("broken").alias("broken"))
    opened = F.when(F.col("row_no") == 0, F.col("text")).otherwise(F.concat(F.lit("["), "text"))
    array = F.when(F.col("row_no") == F.col("last"), opened).otherwise(F.concat(opened, F.lit("]")))
    edges = edges.select("batch_id", "row_no", "last", "broken", F.rtrim(F.regexp_replace(array, r"\s+$", "")).alias("array"))
    edges = edges.withColumn("found", F.when(F.col("array").endswith("]"), F.from_json("array", "array<string>", {"mode": "PERMISSIVE"})))
    whole = ~F.col("broken") & F.coalesce((F.size("found") == 1) | ((F.size("found") == 0) & (F.col("last") == 0)), F.lit(False))
    edges = workspace.stash(edges.select("batch_id", "row_no", whole.alias("whole"), F.get("found", F.lit(0)).alias("record"),
                                         (F.size("found") > 0).alias("filled")), "crossing")

    files = edges.groupBy("batch_id").agg(F.bool_and("whole").alias("readable"), F.bool_or("filled").alias("filled"))
    elements = placed.filter("NOT edge").select("batch_id", "row_no", F.col("text").alias("record")).unionByName(
        edges.filter("filled").select("batch_id", "row_no", "record"))
    elements = elements.join(F.broadcast(files.filter("readable")), "batch_id").select("batch_id", "readable", "row_no", "record")
    bare = files.filter("NOT readable OR NOT coalesce(filled, false)").select(
        "batch_id", "readable", F.lit(None).cast("long").alias("row_no"), F.lit(None).cast("string").alias("record"))
    return elements.unionByName(bare)
