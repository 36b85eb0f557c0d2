"""The operators applied to a folder of tables, with production settings and compact result columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (entropy_model, fingerprints, languages, lexical_search, nearest, packing, personal_data, secrets,
                            subwords, token_counts)
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.repeated_passages import without_repeated_passages
from ledgerlens.llm.tables import read_documents

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens: where each piece lies, with a checksum of its ids."""
    pieces = packing.tokenize_pieces(read_documents(spark, folder), tokenizer_path(BYTE_VOCABULARY))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(digests).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of 512 tokens."""
    counts = token_counts.count_tokens(read_documents(spark, folder), tokenizer_path(BYTE_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def subword_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to subword ids and decoded again, with checksums of both."""
    path = tokenizer_path(WORD_VOCABULARY)
    decoded = subwords.decode_ids(subwords.encode_texts(read_documents(spark, folder), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest.top_k(vectors, F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the rest is held out."""
    documents = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = languages.learn_profiles(documents.filter(~held_out))
    found = languages.identify(documents, profiles)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "languages")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: counts of what the patterns find, and all spans."""
    found = personal_data.find_personal_data(read_documents(spark, folder))
    base = F.filter("spans", lambda s: s["by_pattern"])
    counts = [count_kind(base, kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials: counts of what the patterns find, and all spans."""
    found = secrets.find_secrets(read_documents(spark, folder))
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    counts = [count_kind(base, kind) for kind in secrets.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness and the document's anchors."""
    found = fingerprints.fingerprint_edits(read_documents(spark, folder))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next", "anchors")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and whether the document is the one kept."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 400 bytes, with a checksum of what is left."""
    kept = without_repeated_passages(read_documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is, by counts alone and by a language model; one seventh of them is held out of training."""
    documents = read_documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    trained = entropy_model.train(documents.filter(~held_out))
    return entropy_model.score_texts(documents, trained).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(trained.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"), "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.top_documents(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), k=20)
