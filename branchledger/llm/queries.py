"""Queries that run each operator on a directory of Parquet tables and summarize it per document.

Texts and token ids are reported as SHA-256 digests, which makes runs easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    to_json,
    trim,
)

from branchledger.llm.bpe import TOKEN_ID, WordBpe, encode_and_decode
from branchledger.llm.corpus import doc_id, read_table, text_or_empty
from branchledger.llm.decontamination import measure_contamination
from branchledger.llm.license_templates import BASE_PHRASES, NOTICES
from branchledger.llm.licenses import scan_licenses
from branchledger.llm.near_duplicates import find_near_duplicates
from branchledger.llm.repeated_bytes import remove_repeated_bytes
from branchledger.llm.repeated_passages import remove_repeated_passages
from branchledger.llm.sharding import assign_shards
from branchledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from branchledger.sources.workspace import materialize

SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "size")


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a shard and slot on a space-filling curve over lang, source and size."""
    text = text_or_empty().cast("binary")
    size = (length(text).cast("long") + 1).alias("size")
    metadata = read_table(spark, source).select(
        doc_id(), size, crc32(text).alias("text_crc32"), "lang", "source"
    )
    assigned = assign_shards(
        materialize(metadata), SHARD_DIMENSIONS, SHARDS, ["text_crc32", "doc_id"]
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def token_round_trips(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = encode_and_decode(read_table(spark, source), WordBpe.load())
    return with_token_digests(encoded).drop("token_ids")


def with_token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.selectExpr(
        "doc_id",
        f"length(token_ids) DIV {TOKEN_ID.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's base phrase positions, detected licenses and best match score."""

    def concat_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    scanned = scan_licenses(read_table(spark, source), BASE_PHRASES + NOTICES)
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        concat_labels("base").alias("base_labels"),
        concat_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def repeated_byte_removals(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes duplicated from earlier documents, and hash the remainder."""
    return remove_repeated_bytes(read_table(spark, source)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return find_near_duplicates(read_table(spark, source))


def repeated_word_removals(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents, and hash the remainder."""
    normalized_text = trim(regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(read_table(spark, source)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's benchmark overlap, in words and items, and its contamination flag."""
    docs = read_table(spark, source)
    benchmark = read_table(spark, source, "benchmark")
    return measure_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score, supporting examples and holdout flag."""
    return score_toxicity(
        read_table(spark, source), learn_toxicity(spark, source)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        to_json("evidence").alias("evidence"),
    )


def learn_toxicity(spark: SparkSession, source: str) -> ToxicityModel:
    """Train the toxicity model on 80% of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, source, "labels").where(~_is_held_out())
    return fit_toxicity(read_table(spark, source), train_labels)


def _is_held_out() -> Column:
    return expr("crc32(binary(string(doc_id))) % 5 <=> 0")
