"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

    spark-submit corpus_pipeline.py SOURCE TARGET

SOURCE is a folder containing the Parquet tables `documents`, `labels` and `benchmark`. TARGET is a
new output folder. Each stage processes the full output of the previous stage, and all but the last
preserve their input columns, regardless of name. Every stage accepts empty input and treats null
text as an empty string.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from branchledger.llm.bpe import WordBpe, encode_and_decode
from branchledger.llm.corpus import read_table
from branchledger.llm.decontamination import drop_contaminated
from branchledger.llm.near_duplicates import drop_near_duplicates
from branchledger.llm.queries import learn_toxicity, with_token_digests
from branchledger.llm.repeated_passages import strip_repeated_passages
from branchledger.llm.toxicity import drop_toxic
from branchledger.session import build_session
from branchledger.sources.workspace import new_scratch_path, staging


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled source documents and drop rows scoring 0.5 or more."""
    return drop_toxic(docs, learn_toxicity(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Rows with no words are always kept."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in a document with a lower id. No rows are dropped."""
    return strip_repeated_passages(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed `token_ids`, token count, and digests of the ids and decoded text."""
    return with_token_digests(encode_and_decode(docs, WordBpe.load()))


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the documents, write the result to `output_path` and return it.

    Each stage is materialized as Parquet on shared storage, so losing an executor recomputes at
    most part of one stage. `output_path` defaults to a scratch path on the same storage.
    """
    output_path = output_path or new_scratch_path(spark, "tokens")
    *cleaning_stages, (_, final_transform) = STAGES
    docs = read_table(spark, sf_dir)
    with staging(spark) as stage:
        for _, transform in cleaning_stages:
            docs = stage(transform(spark, docs, sf_dir))
        final_transform(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus pipeline"), *sys.argv[1:])
