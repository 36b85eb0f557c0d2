"""Near-duplicate groups of documents through SetSketch registers.

Documents are compared by their sets of word shingles. A sketch keeps, per register, the smallest of exponentially
distributed hashes of the set, stored as a truncated logarithm; sketches merge by maximum. The steps:

1. Documents with equal sets form one class, represented by its smallest id.
2. Bands of registers are hashed; representatives that agree on a band are candidates.
3. Within a band's bucket, members are compared with a few central members only, not with each other, so work stays
   in proportion to the bucket.
4. The similarity of a candidate pair is first estimated by joint likelihood of both sketches, then computed exactly
   on the full sets. Only exact links count.
5. Members that this leaves outside the central members' component are compared on full sets, block by block, with all that
   they could be linked to.
6. Links are joined to connected components.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import id_and_text, slices
from ledgerlens.operators.components import connected_components
from ledgerlens.sources.workspace import Workspace

BANDS, BAND_WIDTH = 40, 4
REGISTERS = BANDS * BAND_WIDTH
BASE, RATE = 1.001, 20.0
#: Four standard errors of the estimate, which rests on 160 registers.
MARGIN = 0.15
#: Shingles in one block of full sets, about 2 MB.
BLOCK = 1 << 18
_draw = np.random.RandomState(20)
FACTORS = _draw.randint(0, 2 ** 62, REGISTERS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _draw.randint(0, 2 ** 62, REGISTERS).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; a shorter text is one run, an empty one has none.

    Words are separated by ASCII white space and A-Z count as a-z.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    runs = max(1, len(h) - size + 1)
    total = np.full(runs, min(len(h), size), dtype=np.uint64)
    for k in range(min(len(h), size)):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + h[k: k + runs])
    return np.unique(total)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set."""
    least = np.full(REGISTERS, 2 ** 32 - 1, dtype=np.uint64)
    for start in range(0, len(hashes), 2048):
        block = hashes[start: start + 2048, None] * FACTORS + OFFSETS
        least = np.minimum(least, (block >> np.uint64(32)).min(axis=0))
    smallest = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 65535).astype("<u2")


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of each pair of sketches (rows), given the exact set sizes."""
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    j = np.linspace(0, 1, 101) * (np.minimum(u, v) / np.maximum(u, v))[:, None]

    def larger(x):  # chance that the first register exceeds the second
        return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)

    more, less = larger(u[:, None] - v[:, None] * j), larger(v[:, None] - u[:, None] * j)
    equal = np.clip(1 - more - less, 1e-12, 1)
    score = above * np.log(more) + below * np.log(less) + (a.shape[1] - above - below) * np.log(equal)
    return j[np.arange(len(j)), score.argmax(axis=1)]


def sketch_documents(rows: DataFrame, id_type: str, shingle_size: int) -> DataFrame:
    def run(batches):
        for part in slices(batches):
            sets = [shingles(t, shingle_size) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "set_hash", "registers"])

    return rows.mapInArrow(run, f"doc_id {id_type}, n_shingles long, set_hash binary, registers binary")


def band_keys(sketches: DataFrame, id_type: str) -> DataFrame:
    """One row per representative and band: rep and key."""
    def run(batches):
        band = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for part in slices(batches):
            if part.num_rows:
                registers = np.frombuffer(b"".join(part.column(1).to_pylist()), dtype="<u8").reshape(-1, BANDS)
                keys = mix(mix(registers) + band).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(np.repeat(np.arange(part.num_rows), BANDS))),
                                                  pa.array(keys.ravel())], names=["rep", "key"])

    return sketches.select("rep", "registers").mapInArrow(run, f"rep {id_type}, key long")


def likely(pairs: DataFrame, sketches: DataFrame, threshold: float, id_type: str) -> DataFrame:
    """Pairs (a, b) whose estimated similarity comes near the threshold."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype="<u2").reshape(-1, REGISTERS) for c in ("ra", "rb"))
                near = estimate(a, b, *(batch.column(c).to_numpy().astype(float) for c in ("na", "nb"))) >= threshold - MARGIN
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(near))

    side = lambda x: sketches.select(F.col("rep").alias(x), F.col("registers").alias(f"r{x}"), F.col("n_shingles").alias(f"n{x}"))
    near_size = F.least("na", "nb") >= threshold * F.greatest("na", "nb")
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(near_size).mapInArrow(run, f"a {id_type}, b {id_type}")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int, id_type: str) -> DataFrame:
    """Pairs (a, b) whose full sets share at least `percent` per cent of their union."""
    def run(batches):
        for batch in batches:
            for part in slices([batch]):
                keep = []
                for x, y in zip(part.column("sa").to_pylist(), part.column("sb").to_pylist()):
                    x, y = np.frombuffer(x, dtype="<u8"), np.frombuffer(y, dtype="<u8")
                    common = len(x) + len(y) - len(np.union1d(x, y))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("hashes").alias(f"s{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, f"a {id_type}, b {id_type}")


def full_sets(rows: DataFrame, id_type: str, shingle_size: int) -> DataFrame:
    def run(batches):
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([shingles(t, shingle_size).tobytes() for t in part.column(1).to_pylist()], pa.binary())],
                names=["doc_id", "hashes"])

    return rows.mapInArrow(run, f"doc_id {id_type}, hashes binary")


class SetBlock:
    """Several non-empty sets, given as sorted arrays, laid out so that one more set is compared with all in one pass."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.elements, self.where = np.unique(np.concatenate(sets), return_inverse=True)
        self.marks = np.zeros(len(self.elements), dtype=np.int32)

    def common_with(self, one: np.ndarray) -> np.ndarray:
        """How many elements each set shares with `one`."""
        at = np.minimum(np.searchsorted(self.elements, one), len(self.elements) - 1)
        at = at[self.elements[at] == one]
        self.marks[at] = 1
        common = np.add.reduceat(self.marks[self.where], self.starts)
        self.marks[at] = 0
        return common


def links_of_the_rest(outside: DataFrame, inside: DataFrame, sets: DataFrame, percent: int, id_type: str) -> DataFrame:
    """Links (a, b) from documents outside a component to its members and to each other, by their full sets.

    Both tables hold component, rep and root. They meet in blocks of bounded size, so a large component is spread over
    many tasks. Of several links from one document to one root in a block, one is returned.
    """
    def compare(left, right):
        pairs = []
        if left.num_rows and right.num_rows:
            reps, roots = right.column("rep").to_pylist(), right.column("root").to_pylist()
            block = SetBlock([np.frombuffer(x, dtype="<u8") for x in right.column("hashes").to_pylist()])
            for rep, root, hashes in zip(*(left.column(c).to_pylist() for c in ("rep", "root", "hashes"))):
                one = np.frombuffer(hashes, dtype="<u8")
                common = block.common_with(one)
                near = np.flatnonzero(100 * common >= percent * (len(one) + block.sizes - common))
                pairs += [(rep, other) for other in {roots[i]: reps[i] for i in near if roots[i] != root}.values()]
        kind = left.schema.field("rep").type
        return pa.table({"a": pa.array([a for a, _ in pairs], kind), "b": pa.array([b for _, b in pairs], kind)})

    def dealt(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        rows = rows.join(sets.withColumnRenamed("doc_id", "rep"), "rep")
        blocks = rows.groupBy("component").agg(F.ceil(F.sum(F.octet_length("hashes")) / (8 * BLOCK)).alias(f"{name}_blocks"))
        return rows, blocks

    (outside, few), (inside, many) = dealt(outside, "left"), dealt(inside.union(outside), "right")
    blocks = few.join(many, "component")
    own = lambda count: F.pmod(F.xxhash64("rep"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    columns = ("component", "rep", "root", "hashes")
    left = outside.join(blocks, "component").select(*columns, own("left_blocks").alias("x"), every("right_blocks").alias("y"))
    right = inside.join(blocks, "component").select(*columns, every("left_blocks").alias("x"), own("right_blocks").alias("y"))
    right = right.toDF(*right.columns)  # both sides read the same tables
    keys = ("component", "x", "y")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, f"a {id_type}, b {id_type}")


def near_duplicate_groups(documents: DataFrame, percent: int = 75, shingle_size: int = 5, pivots: int = 4,
                          id_col: str = "doc_id", text_col: str = "text", workspace: Workspace | None = None) -> DataFrame:
    """One row per document: doc_id, n_shingles (set size) and component_id.

    Documents are linked if their shingle sets share at least `percent` per cent of their union; component_id is the smallest id
    that links lead to, the document's own included. A text that is null or without words is linked with nothing.
    `pivots` is the number of central members of a bucket that its other members are compared with first.
    """
    workspace = workspace or Workspace(documents.sparkSession, purpose="near-duplicates")
    rows = id_and_text(documents, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    everything = workspace.stash(sketch_documents(rows, id_type, shingle_size), "sketches")
    classes = workspace.stash(everything.filter("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("rep")), "classes")
    sketches = everything.drop("set_hash").join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    sketches = workspace.stash(sketches.withColumnRenamed("doc_id", "rep").dropDuplicates(["rep"]), "representatives")

    keys = band_keys(sketches, id_type)
    full = keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    buckets = workspace.stash(keys.join(full, "key"), "buckets")
    weight = buckets.groupBy("rep").agg(F.sum("members").alias("weight"))  # central members agree with many
    members = workspace.stash(weight, "members")
    sets = workspace.stash(full_sets(rows.join(members.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
                                     .dropDuplicates(["doc_id"]), id_type, shingle_size), "sets")

    placed = buckets.join(members, "rep")
    order = Window.partitionBy("key").orderBy(F.col("weight").desc(), "rep")
    pivot = placed.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= pivots).select("key", F.col("rep").alias("pivot"))
    pairs = placed.join(pivot, "key").filter("rep <> pivot").select(F.least("rep", "pivot").alias("a"), F.greatest("rep", "pivot").alias("b"))
    pairs = workspace.stash(pairs.distinct(), "pairs")
    near = workspace.stash(likely(pairs, sketches, percent / 100, id_type), "likely")
    links = workspace.stash(confirmed(near, sets, percent, id_type), "confirmed")
    roots = connected_components(links, workspace)

    # in buckets with more members than pivots, those outside the most central member's component may lack links
    rooted = members.join(roots.withColumnRenamed("node", "rep"), "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    rooted = workspace.stash(rooted, "rooted")
    placed = buckets.filter(F.col("members") > pivots).join(rooted, "rep")
    main = placed.groupBy("key").agg(F.max(F.struct("weight", "root"))["root"].alias("component"))
    outside = placed.join(main, "key").filter("root <> component").select("component", "rep", "root").distinct()
    outside = workspace.stash(outside, "outside")
    inside = rooted.select(F.col("root").alias("component"), "rep", "root").join(outside.select("component").distinct(), "component", "left_semi")
    more = workspace.stash(links_of_the_rest(outside, inside, sets, percent, id_type), "rest")
    stars = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))  # the links found first, already joined
    roots = connected_components(stars.union(more), workspace)

    named = everything.select("doc_id", "n_shingles", "set_hash").join(classes, "set_hash", "left")
    named = named.join(roots.withColumnRenamed("node", "rep"), "rep", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("root", "rep", "doc_id").alias("component_id"))
