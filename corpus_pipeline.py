"""Prepares a table of documents for training: cleaned, deduplicated and packed into token sequences.

Each stage takes the documents that the one before kept and returns documents again; the last returns packed pieces.
`run` writes every stage's result to the shared checkpoint folder, so a lost executor costs one stage at most.

Ids of documents may be missing or repeated. The first stage gives each row a `row_id`, and the later ones tell rows
apart by it. It is fixed once that stage's result is written, so each stage must read what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import languages, near_duplicates, packing, personal_data, repeated_passages
from ledgerlens.llm.queries import BYTE_VOCABULARY, tokenizer_path
from ledgerlens.llm.tables import read_documents
from ledgerlens.sources.workspace import Workspace

COLUMNS = ("row_id", "doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets each document's language and numbers the rows; documents without any letter, which have no language, go."""
    profiles = languages.learn_profiles(docs.withColumn("choice", F.xxhash64("doc_id", "text")), id_col="choice")
    found = languages.identify(docs, profiles, carry=("source", "n_chars"))
    found = found.filter(F.col("lang") != languages.UNDETERMINED)
    return found.withColumn("row_id", F.monotonically_increasing_id()).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group: the one with the smallest document id, if any has one."""
    groups = near_duplicates.near_duplicate_groups(docs, id_col="row_id").withColumnRenamed("doc_id", "row_id")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    first = groups.join(docs.select("row_id", "doc_id"), "row_id").groupBy("component_id").agg(F.min(rank).alias("first"))
    return docs.join(first.select("first.row_id"), "row_id", "left_semi").select(*COLUMNS)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out every string of 400 bytes that documents still share."""
    named = docs.withColumnRenamed("doc_id", "name")
    cut = repeated_passages.without_repeated_passages(named, id_col="row_id", carry=("name", "lang", "source"))
    cut = cut.withColumnRenamed("doc_id", "row_id").withColumnRenamed("name", "doc_id")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    found = personal_data.find_personal_data(docs, carry=("row_id", "lang", "source")).withColumnRenamed("redacted", "text")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' token ids into sequences of 1,024: one row per piece, with its ids and place."""
    return packing.pack_pieces(packing.tokenize_pieces(docs, tokenizer_path(BYTE_VOCABULARY), carry=("row_id",)))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    workspace = Workspace(spark, purpose="pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = workspace.stash(stage(spark, docs, sf_dir), name)
    return docs
