"""Shared input handling for the text operators.

Operators read only the columns they are told to, under names of their own, so extra columns of any name
never clash. A null text counts as an empty one unless an operator says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator

from pyarrow import RecordBatch
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_SLICE = 512
BYTES_PER_SLICE = 4 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def id_and_text(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """The two columns most operators need, as `doc_id` and `text`, then those to carry along unchanged."""
    return documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), *(F.col(c) for c in carry))


def types(rows: DataFrame, names: Iterable[str]) -> str:
    """The named columns as a schema string that starts with a comma."""
    return "".join(f", `{name}` {rows.schema[name].dataType.simpleString()}" for name in names)


def cut(batch: RecordBatch) -> Iterator[RecordBatch]:
    """Halves of a batch until each is small enough or a single row."""
    if batch.num_rows <= 1 or batch.nbytes <= BYTES_PER_SLICE:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from cut(batch.slice(0, half))
        yield from cut(batch.slice(half))


def slices(batches: Iterable[RecordBatch]) -> Iterator[RecordBatch]:
    """Arrow batches in slices of bounded rows and bytes, so that Python objects exist for little text at a time."""
    release_other_stages()
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_SLICE):
            yield from cut(batch.slice(start, ROWS_PER_SLICE))


# What tasks of one stage keep in their Python worker for each other, and the stage. Workers outlive stages and queries.
_kept: dict = {}
_stage: int | None = None


def release_other_stages() -> None:
    """Frees what tasks of another stage left in this worker."""
    global _stage
    context = TaskContext.get()
    stage = context.stageId() if context else None
    if stage != _stage:
        _kept.clear()
        _stage = stage


def kept_by_stage(key: Hashable, make: Callable):
    """`make()`, or what an earlier task of the same stage made for the key in this worker."""
    release_other_stages()
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]
