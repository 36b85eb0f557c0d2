"""Packs tokenised documents into fixed windows by non-negative least squares over piece lengths.

Every document is cut into whole windows and one shorter rest. Only the histogram of rest lengths, which has
one entry per length whatever the number of documents, decides the layout:

1. Length combinations of two or three pieces that fill the window exactly are enumerated.
2. Non-negative least squares finds how often to use each so that the histogram is covered.
3. The counts are rounded down, and what they leave over is packed greedily, longest piece first.

The layout says for each length which positions its first, second, ... piece takes. A piece's number among those
of its length comes from per-task counts, so pieces are placed where they lie; no group of pieces is ever
collected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.byte_tokens import ids_to_bytes, worker_cache
from ledgerlens.llm.tables import id_and_text, slices, types
from ledgerlens.sources.workspace import Workspace


def solve_counts(histogram: np.ndarray, combinations: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """Non-negative least squares by coordinate descent: how often to use each row of lengths."""
    uses = [0.0] * len(combinations)
    rest = histogram.astype(float).tolist()
    rows = combinations.tolist()
    norms = [float(sum(row.count(x) for x in row)) for row in rows]
    for _ in range(sweeps):
        moved = 0.0
        for p, row in enumerate(rows):
            old = uses[p]
            new = max(0.0, old + sum(rest[x] for x in row if x) / norms[p])
            if new != old:
                for x in row:
                    if x:
                        rest[x] -= new - old
                uses[p] = new
                moved = max(moved, abs(new - old))
        if moved < 0.25:
            break
    return np.array(uses)


def choose_combinations(histogram: np.ndarray, window: int, triples_per_length: int = 4) -> np.ndarray:
    """Pairs of lengths that fill the window and, for each length, triples of the most frequent others.

    A pair (a, b) is written (a, b, 0).
    """
    n = window
    pairs = [(a, n - a, 0) for a in range((n + 1) // 2, n) if histogram[a] and histogram[n - a]]
    triples = set()
    for a in np.flatnonzero(histogram[:n]):
        b = np.arange(1, n - a)
        if len(b):
            weight = np.minimum(histogram[b], histogram[n - a - b])
            for x in b[np.argsort(-weight, kind="stable")[:triples_per_length]]:
                if histogram[x] and histogram[n - a - x]:
                    triples.add(tuple(sorted((int(a), int(x), int(n - a - x)), reverse=True)))
    return np.array(pairs + sorted(triples), dtype=np.int64).reshape(-1, 3)


def plan_layout(histogram: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """Where pieces of each length go, and the number of windows used.

    `histogram[x]` counts the pieces of length x, 1 to `window`. Each row of the result is (length, first, per_window,
    offset, sequence): of the pieces of that length, those from number `first` on lie `per_window` to a window,
    starting at `offset`, in windows from `sequence` on. Rows are sorted by length and first.
    """
    left = histogram.astype(np.int64).copy()
    placed = np.zeros_like(left)
    rows: list[tuple[int, int, int, int, int]] = []
    windows = 0

    def place(lengths: list[int], times: int) -> None:
        nonlocal windows
        offset = 0
        for x in sorted(set(lengths), reverse=True):
            k = lengths.count(x)
            rows.append((x, int(placed[x]), k, offset, windows))
            placed[x] += k * times
            left[x] -= k * times
            offset += k * x
        windows += times

    if left[window]:
        place([window], int(left[window]))
    combinations = choose_combinations(left, window)
    uses = np.floor(solve_counts(left, combinations)).astype(np.int64) if len(combinations) else np.zeros(0, np.int64)
    for p in np.argsort(-uses, kind="stable"):
        lengths = [int(x) for x in combinations[p] if x]
        times = min([int(uses[p]), *(int(left[x]) // lengths.count(x) for x in lengths)])
        if times > 0:
            place(lengths, times)
    while left.any():  # each step uses up at least one length, or packs one last window of it
        lengths, room = [], window
        counts = left.copy()
        while room and (fits := np.flatnonzero(counts[: room + 1])).size:
            x = int(fits[-1])
            k = min(int(counts[x]), room // x)
            lengths += [x] * k
            counts[x] -= k
            room -= k * x
        place(lengths, min(int(left[x]) // lengths.count(x) for x in set(lengths)))
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5), windows


def tokenize_pieces(documents: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0,
                    id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Cuts each document's ids, closed by `end_id`, into pieces of at most `window` ids.

    Returns doc_id, start, length, doc_tokens, ids (binary, little-endian unsigned 32-bit) and the columns named in
    `carry`. A null or empty text is the closing id alone.
    """
    closing = ids_to_bytes([end_id])

    def cut(batches):
        cache = worker_cache(tokenizer_file, ids_to_bytes)
        for rows in slices(batches):
            which, starts, lengths, totals, ids = [], [], [], [], []
            for i, text in enumerate(rows.column(1).to_pylist()):
                data = b"".join([*cache.of_text(text or ""), closing])
                total = len(data) // 4
                for start in range(0, total, window):
                    which.append(i)
                    starts.append(start)
                    lengths.append(min(window, total - start))
                    totals.append(total)
                    ids.append(data[4 * start: 4 * (start + window)])
            which = pa.array(which, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(which), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(totals, pa.int64()), pa.array(ids, pa.binary()), *(c.take(which) for c in rows.columns[2:])],
                names=["doc_id", "start", "length", "doc_tokens", "ids", *carry])

    kept = id_and_text(documents, id_col, text_col, carry)
    id_type = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(cut, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary{types(kept, carry)}")


def pack_pieces(pieces: DataFrame, window: int = 1024, workspace: Workspace | None = None) -> DataFrame:
    """Adds `sequence_id` and `offset` to rows that have a `length` of 1 to `window`; other columns stay.

    Within a sequence, pieces follow each other without gaps from offset 0. An empty table gives no rows.
    """
    workspace = workspace or Workspace(pieces.sparkSession, purpose="packing")
    schema = pieces.schema

    def number(batches):
        """Numbers the pieces of each length within the task."""
        task = TaskContext.get().partitionId()
        seen = np.zeros(window + 1, dtype=np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            order = np.argsort(length, kind="stable")
            values, first, counts = np.unique(length[order], return_index=True, return_counts=True)
            rank = np.empty(len(length), dtype=np.int64)
            rank[order] = np.arange(len(length)) - np.repeat(first, counts) + np.repeat(seen[values], counts)
            seen[values] += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), task)), pa.array(rank)],
                                             names=[*batch.schema.names, "_task", "_number"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    numbered = workspace.stash(pieces.mapInArrow(number, f"{columns}, _task long, _number long"), "pieces")

    counts = numbered.groupBy("_task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = workspace.stash(
        counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .groupBy("_task").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("_before")), "offsets")
    histogram = np.zeros(window + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        histogram[row.length] = row.n
    layout, _ = plan_layout(histogram, window)

    def place(batches):
        span = np.int64(1) << 44  # above any number of pieces of one length
        keys = layout[:, 0] * span + layout[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_number"))
            row = layout[np.searchsorted(keys, length * span + number, side="right") - 1]
            nth = number - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in schema.names), pa.array(row[:, 4] + nth // row[:, 2]),
                 pa.array(row[:, 3] + nth % row[:, 2] * length)], names=[*schema.names, "sequence_id", "offset"])

    global_number = F.col("_number") + F.col("_before")[F.col("length")]
    placed = numbered.join(offsets, "_task").select(*schema.names, global_number.alias("_number"))
    return placed.mapInArrow(place, f"{columns}, sequence_id long, offset long")
