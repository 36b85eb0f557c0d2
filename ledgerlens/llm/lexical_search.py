"""Ranked lexical search over an index that is stratified by document length.

A document's score depends on its length only through a whole number, the normaliser. Documents with the same normaliser form
a stratum; within it, a term that occurs tf times adds the same impact to every document, so impacts are computed once per
stratum and tf. The highest tf of each term bounds what any document of the stratum can score: strata are visited in the order
of their bounds, and a query skips those that cannot reach its k-th best score.

Scoring (whole numbers, rounded down): a term found in df of N documents weighs w = 1000 ln((2N + 2) / (2df + 1)). A document
with n of all L terms has the normaliser m = 75 + 25nN / L. Its score sums w * (10^9 tf / (1000 tf + 12m)) over the query's terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import id_and_text, slices
from ledgerlens.sources.workspace import Workspace

#: Sums of whole numbers below this are exact in floating point, which multiplies much faster.
EXACT = 2 ** 53
STRATUM_ROWS = 512
#: Queries are answered in blocks of at most this many characters (or one query), which bounds what a task is sent.
BLOCK_CHARACTERS = 1 << 22
QUERIES_PER_BLOCK = 256
STRATA_PER_VISIT = 64
INDEX_COLUMNS = "m long, doc_ids binary, docs binary, terms binary, tfs binary"
# A term is a run of letters and digits, where every character beyond ASCII counts as a letter. Only A to Z are lower-cased.
TERM_BYTES = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The text's terms in order, as UTF-8; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def count_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, n (all its terms) and the numbers of its vocabulary terms with their frequencies."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lengths, terms, tfs = [], [], []
            for text in part.column(1).to_pylist():
                words = terms_of(text)
                found = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
                numbers, counts = np.unique(found[found >= 0], return_counts=True)
                lengths.append(len(words))
                terms.append(numbers.astype("<i4").tobytes())
                tfs.append(counts.astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()),
                                              pa.array(tfs, pa.binary())], names=["doc_id", "n", "terms", "tfs"])

    return id_and_text(documents).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        count, "doc_id long, n long, terms binary, tfs binary")


def document_frequencies(counted: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each vocabulary term; every task adds its own documents up first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            for terms in batch.column(0).to_pylist():
                total[np.frombuffer(terms, "<i4")] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "df"])

    df = np.zeros(n_terms, np.int64)
    for row in counted.select("terms").mapInArrow(add, "term long, df long").groupBy("term").agg(F.sum("df")).toLocalIterator():
        df[row[0]] = row[1]
    return df


def build_strata(counted: DataFrame, n_documents: int, all_terms: int) -> DataFrame:
    """The index: rows of one normaliser m with at most STRATUM_ROWS documents (`doc_ids`) and their postings (`docs`, the place
    in doc_ids; `terms`; `tfs`) by term and frequency. A large stratum has several rows, in any number of tasks."""
    normaliser = F.lit(75) + F.expr(f"(25 * n * {n_documents}L) div {all_terms}L")
    rows = counted.filter("n > 0 AND doc_id IS NOT NULL").select(normaliser.alias("m"), "doc_id", "terms", "tfs")

    def stratum(m: int, part: list[tuple]) -> tuple:
        ids, terms, tfs = zip(*part)
        terms = [np.frombuffer(t, "<i4") for t in terms]
        docs = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
        terms, tfs = np.concatenate(terms), np.frombuffer(b"".join(tfs), "<i4")
        order = np.lexsort((docs, tfs, terms))
        return m, np.array(ids, "<i8").tobytes(), *(x[order].astype("<i4").tobytes() for x in (docs, terms, tfs))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, part = None, []

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in stratum(current, part)],
                                              names=["m", "doc_ids", "docs", "terms", "tfs"])

        for rows in slices(batches):
            for m, *row in zip(*(column.to_pylist() for column in rows.columns)):
                if part and (m != current or len(part) == STRATUM_ROWS):
                    yield flush()
                    part = []
                current = m
                part.append(row)
        if part:
            yield flush()

    ranged = rows.repartitionByRange("m", "doc_id").sortWithinPartitions("m", "doc_id")
    return ranged.mapInArrow(build, INDEX_COLUMNS)


class Queries:
    """A block of queries as a matrix of term weights (terms x queries), with the best k documents found so far."""

    def __init__(self, items: list[tuple[int, dict[int, int]]], weights: np.ndarray, k: int):
        self.ids, self.k = [item for item, _ in items], k
        used = sorted({term for _, terms in items for term in terms if weights[term] > 0})
        self.column = np.full(len(weights), -1, np.int64)
        self.column[used] = np.arange(len(used))
        self.weights = np.zeros((len(used), len(items)), np.int64)
        for i, (_, terms) in enumerate(items):
            for term, times in terms.items():
                if weights[term] > 0:
                    self.weights[self.column[term], i] = times * weights[term]
        if self.weights.sum(axis=0, dtype=np.float64).max(initial=0) * 10 ** 6 < EXACT:
            self.weights = self.weights.astype(np.float64)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        self.least = np.ones(len(items), np.int64)

    def postings(self, row: dict) -> tuple[np.ndarray, ...]:
        """Places, terms (as rows of the weights) and impacts of one stratum's postings, the impacts computed once per tf."""
        docs, terms, tfs = (np.frombuffer(row[c], "<i4") for c in ("docs", "terms", "tfs"))
        terms = self.column[terms]
        used = terms >= 0
        tf, which = np.unique(tfs[used], return_inverse=True)
        impacts = 10 ** 9 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 12 * row["m"])
        return docs[used], terms[used], impacts[which]

    def visit(self, strata: list[dict]) -> None:
        bounded = []
        for row in strata:
            docs, terms, impacts = self.postings(row)
            highest = np.zeros(len(self.weights), self.weights.dtype)
            np.maximum.at(highest, terms, impacts)
            bounded.append((highest @ self.weights, row, docs, terms, impacts))
        for bounds, row, docs, terms, impacts in sorted(bounded, key=lambda b: -b[0].max(initial=0)):
            open_queries = np.flatnonzero(bounds >= self.least)
            if not len(open_queries):
                continue
            ids = np.frombuffer(row["doc_ids"], "<i8")
            held, place = np.unique(terms, return_inverse=True)
            matrix = np.zeros((len(ids), len(held)), self.weights.dtype)
            matrix[docs, place] = impacts
            scores = (matrix @ self.weights[np.ix_(held, open_queries)]).astype(np.int64)
            for i in np.flatnonzero((scores >= self.least[open_queries]).any(axis=0)):
                self.keep(open_queries[i], scores[:, i], ids)

    def keep(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        chosen = scores >= self.least[query]
        scores, ids = (np.concatenate(x) for x in zip(self.found[query], (scores[chosen], ids[chosen])))
        best = np.lexsort((ids, -scores))[: self.k]
        self.found[query] = scores[best], ids[best]
        if len(best) == self.k:
            self.least[query] = scores[best[-1]]

    def result(self) -> pa.RecordBatch:
        sizes = [len(scores) for scores, _ in self.found]
        scores, ids = (np.concatenate(x) for x in zip(*self.found))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(self.ids, np.int64), sizes)), pa.array(ids), pa.array(scores)],
                                          names=["item_id", "doc_id", "score"])


def search_strata(index: DataFrame, items: list[tuple[int, dict[int, int]]], weights: np.ndarray, k: int) -> DataFrame:
    """The k best documents of every task for each query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, strata = Queries(items, weights, k), []
        for part in slices(batches):
            for row in part.to_pylist():
                strata.append(row)
                if len(strata) == STRATA_PER_VISIT:
                    queries.visit(strata)
                    strata = []
        queries.visit(strata)
        yield queries.result()

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The queries with their terms, in blocks of bounded size."""
    block, size = [], 0
    for item, text in queries.toLocalIterator():
        if block and (size + len(text or "") > BLOCK_CHARACTERS or len(block) == QUERIES_PER_BLOCK):
            yield block
            block, size = [], 0
        block.append((item, terms_of(text)))
        size += len(text or "")
    if block:
        yield block


def top_documents(documents: DataFrame, queries: DataFrame, k: int = 20, workspace: Workspace | None = None) -> DataFrame:
    """The k best documents of each query (item_id, text) with a score above 0: item_id, rank from 1, doc_id and score.

    Equal scores are ranked by doc_id. Every document is indexed and scored as a whole. Documents or queries without any term
    (null and empty texts too) are never found and find nothing. Documents without id count for the weights but cannot be
    returned, and queries without id are left out; rows given twice count as documents of their own. Empty tables give an empty
    result. Extra columns are not read.

    The queries pass through the driver in blocks of bounded size. For each block the documents are read once: their terms are
    counted, written, dealt out by stratum and written again, so a lost executor costs single tasks only.
    """
    spark = documents.sparkSession
    ws = workspace or Workspace(spark, purpose="search")
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    named = queries.filter("item_id IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    for block in query_blocks(named):
        vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for _, terms in block for t in terms))}
        counted = ws.stash(count_terms(documents, vocabulary), "counted")
        n_documents, all_terms = counted.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not n_documents or not vocabulary:
            continue
        df = document_frequencies(counted, len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(d) + 1))) if d else 0 for d in df], np.int64)
        index = ws.stash(build_strata(counted, n_documents, all_terms), "strata")
        items = []
        for item, terms in block:
            numbers, times = np.unique([vocabulary[t] for t in terms], return_counts=True)
            items.append((item, dict(zip(numbers.astype(int).tolist(), times.tolist()))))
        found = found.union(ws.stash(search_strata(index, items, weights, k), "found"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
