"""Token counts of whole texts by a two-tier lookup on the map side.

A first pass over all documents counts how often each piece occurs. The token counts of the most frequent ones are broadcast
as one hash table of at most `table_size` entries. A second pass adds up the counts of each document's pieces; a piece
outside the table is encoded once per worker and cached there.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.byte_tokens import PieceCache, cut_pieces, load_tokenizer, worker_cache
from ledgerlens.llm.tables import id_and_text, slices

#: Pieces longer than this are rare and would bloat the broadcast table.
LONGEST_PIECE = 40
#: Distinct pieces that a task counts before it hands their counts on.
PIECES_HELD = 500_000


def frequent_pieces(documents: DataFrame, table_size: int, text_col: str = "text") -> list[str]:
    """The `table_size` pieces that occur most often in all documents, equally frequent ones in text order."""

    def handed_on(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          names=["piece", "n"])

    def count(batches):
        counts: Counter = Counter()
        for rows in slices(batches):
            for text in rows.column(0).to_pylist():
                counts.update(piece for piece in cut_pieces(text or "")[1:] if len(piece) <= LONGEST_PIECE)
            if len(counts) > PIECES_HELD:
                yield handed_on(counts)
                counts.clear()
        yield handed_on(counts)

    counted = documents.select(F.col(text_col).cast("string")).mapInArrow(count, "piece string, n long")
    totals = counted.groupBy("piece").agg(F.sum("n").alias("n"))
    return [r.piece for r in totals.orderBy(F.desc("n"), "piece").limit(table_size).collect()]


def count_tokens(documents: DataFrame, tokenizer_file: str, table_size: int = 30_000, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8) and n_tokens, without added special tokens.

    A null or empty text has no bytes and no tokens. Repeated rows are counted each; an empty table gives no rows.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    table = PieceCache(tokenizer, len)
    shared = documents.sparkSession.sparkContext.broadcast(
        {piece: table[piece] for piece in frequent_pieces(documents, table_size, text_col)})

    def count(batches):
        lengths = worker_cache(tokenizer_file, len)
        lengths.frequent = shared.value
        for rows in slices(batches):
            texts = [t or "" for t in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array([sum(lengths.of_text(t)) for t in texts], pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    kept = id_and_text(documents, id_col, text_col)
    id_type = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
