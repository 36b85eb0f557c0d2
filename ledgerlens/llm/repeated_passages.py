"""Removes long byte strings that occur more than once, with a logarithmic family of sparse suffix arrays.

A string of `length` bytes repeats if it also starts anywhere else. Comparing every suffix would need an index many times
the size of the text, so only suffixes at content-chosen places are indexed:

1. In each window of `length` bytes the smallest hash of a short run marks its anchor. Equal windows have equal anchors,
   at equal distance from their start. Windows of one anchor are taken together in blocks of neighbouring starts.
2. The part all windows of a block share must repeat, or none of them can. That part is a suffix prefix: the batch's
   entries are ordered by its hash into an array and merge-scanned against the arrays of earlier batches. Arrays of equal
   size are merged, so their number stays logarithmic in the number of batches.
3. If the whole stretch that a block's windows cover repeats, so do all of them. The few blocks between these cases, at the
   ends of repeated passages, are cut into smaller blocks and looked up again, down to single windows.

All comparisons are counts per hash, summed before each shuffle; a passage that a third of all documents share costs
no task more than a few rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.near_duplicates import mix
from ledgerlens.llm.tables import id_and_text, slices, types
from ledgerlens.sources.workspace import Workspace

SEED_LENGTH = 32
BLOCKS = (256, 16, 1)
_draw = np.random.RandomState(7)
BYTE_VALUES = mix(_draw.randint(0, 2 ** 62, 256).astype(np.uint64))
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2 ** 64)
PLACE_BITS = np.uint64(31)


class Powers:
    """Powers of the hash factor and of its inverse, extended as longer texts come."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (np.cumprod(np.append(np.ones(1, np.uint64), np.full(size - 1, f)), dtype=np.uint64)
                                  for f in (np.uint64(FACTOR), np.uint64(INVERSE)))
        return self.up[:n], self.down[:n]


class WindowHashes:
    """Hashes of any stretch of a text, and the anchor of each window."""

    def __init__(self, data: bytes, length: int, powers: Powers):
        values = BYTE_VALUES[np.frombuffer(data, dtype=np.uint8)]
        up, self.down = powers.reach(len(data) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[:-1], dtype=np.uint64)))
        starts = np.arange(len(data) - SEED_LENGTH + 1)
        seeds = self.of(starts, starts + SEED_LENGTH)
        ranked = (seeds >> PLACE_BITS << PLACE_BITS) | starts.astype(np.uint64)
        self.anchors = (self.sliding_minimum(ranked, length - SEED_LENGTH + 1) & np.uint64(2 ** 31 - 1)).astype(np.int64)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    @staticmethod
    def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
        """Minimum of each run of `width` values, from running minima of blocks in both directions."""
        blocks = np.concatenate((x, np.full(-len(x) % width, 2 ** 64 - 1, dtype=np.uint64))).reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(x) - width + 1
        return np.minimum(behind[:n], ahead[width - 1: width - 1 + n])


def blocks_of(data: bytes, ranges, block: int, length: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """Blocks of the windows that start in `ranges` (first, last): first, last, core, core_at, hull, hull_at.

    `core` hashes what all windows of a block share and `hull` all they cover (0 if that exceeds the text); `_at` is where it starts.
    """
    hashes = WindowHashes(data, length, powers)
    starts = np.concatenate([np.arange(first, last + 1) for first, last in ranges])
    anchor = hashes.anchors[starts]
    number = (anchor - starts) // block
    new = np.flatnonzero((np.diff(starts, prepend=-9) != 1) | np.diff(anchor, prepend=-1).astype(bool) | np.diff(number, prepend=-1).astype(bool))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    nearest, farthest = anchor[new] - number[new] * block, anchor[new] - number[new] * block - block + 1
    core = hashes.of(nearest, farthest + length)
    inside = (farthest >= 0) & (nearest + length <= len(data))
    hull = np.where(inside, hashes.of(np.where(inside, farthest, 0), np.where(inside, nearest + length, 1)), np.uint64(0))
    return first, last, core.view(np.int64), nearest, hull.view(np.int64), farthest


def find_blocks(rows: DataFrame, block: int, length: int, id_type: str) -> DataFrame:
    """Blocks of texts (doc_id, text and, but for the first call, the ranges of window starts still open)."""
    names = ["doc_id", "first", "last", "core", "core_at", "hull", "hull_at"]

    def run(batches):
        powers = Powers()
        for part in slices(batches):
            texts = part.column(1).to_pylist()
            ranges = part.column(2).to_pylist() if part.num_columns > 2 else None
            which, found = [], []
            for i, text in enumerate(texts):
                data = (text or "").encode("utf-8", "surrogatepass")
                if len(data) >= length:
                    wanted = [(0, len(data) - length)] if ranges is None else sorted((r["first"], r["last"]) for r in ranges[i])
                    found.append(blocks_of(data, wanted, block, length, powers))
                    which.append(np.full(len(found[-1][0]), i))
            if found:
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(np.concatenate(which))),
                                                  *(pa.array(np.concatenate(x)) for x in zip(*found))], names=names)

    return rows.mapInArrow(run, f"doc_id {id_type}, " + ", ".join(f"`{n}` long" for n in names[1:]))


class SuffixArrays:
    """A family of arrays of suffix entries (key, low, high), each at least twice as large as the next.

    `key` hashes the first bytes of a suffix; `low` and `high` are the least and greatest place that has it.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.levels: list[tuple[int, DataFrame]] = []  # (batches it holds, array)

    def merged(self, entries: DataFrame) -> DataFrame:
        return self.workspace.stash(entries.groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high")), "array")

    def add(self, batch: DataFrame) -> DataFrame:
        """Adds a batch of (key, place) and returns the keys that it repeats, within itself or from earlier batches."""
        array = self.merged(batch.select("key", F.col("place").alias("low"), F.col("place").alias("high")))
        found = array.filter("low <> high").select("key")
        for _, level in self.levels:
            found = found.union(array.join(level, "key", "left_semi").select("key"))
        held = 1
        while self.levels and self.levels[-1][0] <= held:
            size, level = self.levels.pop()
            array, held = self.merged(array.union(level)), held + size
        self.levels.append((held, array))
        return found


def repeated_keys(entries: DataFrame, batches: int, workspace: Workspace) -> DataFrame:
    """Keys with more than one place among entries of doc_id, key and at, found batch after batch."""
    arrays = SuffixArrays(workspace)
    part = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(batches))
    found = None
    for b in range(batches):
        new = arrays.add(entries.filter(part == b).select("key", F.xxhash64("doc_id", "at").alias("place")))
        found = new if found is None else found.union(new)
    return found.distinct()


def repeated_ranges(documents: DataFrame, length: int = 400, batches: int = 2, id_col: str = "doc_id", text_col: str = "text",
                    workspace: Workspace | None = None) -> DataFrame:
    """Rows of doc_id, first and last: every string of `length` bytes that starts there also starts elsewhere.

    Texts count as UTF-8 bytes; a null text is empty. Rows that repeat an id with its text count as one document.
    """
    workspace = workspace or Workspace(documents.sparkSession, purpose="passages")
    rows = id_and_text(documents, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    open_, done = rows, None
    for block in BLOCKS:
        blocks = workspace.stash(find_blocks(open_, block, length, id_type), f"blocks-{block}")
        keys = repeated_keys(blocks.select("doc_id", F.col("core").alias("key"), F.col("core_at").alias("at")), batches if open_ is rows else 1, workspace)
        blocks = blocks.join(keys.withColumnRenamed("key", "core"), "core", "left_semi")
        if block > 1:
            blocks = workspace.stash(blocks, f"repeated-{block}")
            place = F.xxhash64("doc_id", "hull_at")
            hulls = blocks.filter("hull <> 0").groupBy("hull").agg(F.min(place).alias("one"), F.max(place).alias("other")).filter("one <> other")
            blocks = workspace.stash(blocks.join(hulls.select("hull", "one"), "hull", "left").withColumn("whole", F.col("one").isNotNull()), f"judged-{block}")
        found = blocks.filter("whole") if block > 1 else blocks
        found = found.select("doc_id", "first", "last")
        done = found if done is None else done.union(found)
        if block > 1:
            partly = blocks.filter("not whole")
            # windows of a block that is settled may still be what another's repeat: one copy of each stretch stays open
            partners = blocks.filter("whole").filter(place == F.col("one")).join(partly.select("core").distinct(), "core", "left_semi")
            rest = partly.select("doc_id", "first", "last").union(partners.select("doc_id", "first", "last")).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
            open_ = rows.join(rest, "doc_id")
    return done


def without_repeated_passages(documents: DataFrame, length: int = 400, batches: int = 2, id_col: str = "doc_id", text_col: str = "text",
                              carry: tuple[str, ...] = (), workspace: Workspace | None = None) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (bytes), text and the columns
    named in `carry`.

    Every copy of a repeated string goes, not only the later ones. `text` leaves out characters cut in two.
    """
    rows = id_and_text(documents, id_col, text_col, carry)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    ranges = repeated_ranges(documents, length, batches, id_col, text_col, workspace)
    spans = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def cut(batches):
        for part in slices(batches):
            kept, sizes, removed, counts = [], [], [], []
            for text, found in zip(part.column(1).to_pylist(), part.column("ranges").to_pylist()):
                data, parts, position, runs = (text or "").encode("utf-8", "surrogatepass"), [], 0, 0
                for first, last in sorted((r["first"], r["last"]) for r in found or ()):
                    if first > position or not runs:
                        parts.append(data[position:first])
                        runs += 1
                    position = max(position, last + length)
                kept.append(b"".join([*parts, data[position:]]))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                counts.append(runs)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, counts)), pa.array(kept, pa.binary()),
                 pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()),
                 *(part.column(c) for c in carry)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "text", *carry])

    return rows.join(spans, "doc_id", "left").mapInArrow(
        cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary, text string" + types(rows, carry))
