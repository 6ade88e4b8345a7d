"""Shared helpers for corpus operators: reading documents, building row keys and filtering rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from branchledger.operators.joins import broadcast_if_small
from branchledger.sources.layers import ParquetLayer
from branchledger.sources.workspace import materialize

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, source: str, table: str = "documents") -> DataFrame:
    return ParquetLayer(spark, source).read(table)


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(text_col: str = "text") -> Column:
    return coalesce(col(text_col).cast("string"), lit(""))


def text_key(text_col: str = "text") -> Column:
    """Return the text's SHA-256 digest. With `doc_id` it identifies a row, up to duplicates."""
    return unhex(sha2(text_or_empty(text_col), 256)).alias("text_key")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), text_or_empty().alias("text"))


def compute_idf(
    docs: DataFrame, words: Column, vocabulary: Collection[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents.

    The vocabulary size bounds the data collected to the driver.
    """
    if not vocabulary:
        return {}
    vocab_words = array_distinct(F.filter(words, lambda word: word.isin(*vocabulary)))
    # Append an empty-string sentinel to every document; its count is the total document count.
    words_df = docs.select(explode(array_append(vocab_words, "")).alias("word"))
    doc_freq = defaultdict(int, words_df.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freq[""]) / (1 + doc_freq[word]))
        for word in vocabulary
    }


def join_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents, packed into the struct `row`, to materialized `results(doc_id, text_key)`.

    Including the id in the join key spreads duplicate texts across tasks and avoids skew.
    """
    packed_df = docs.select(struct("*").alias("row"))
    same_id = col("row.doc_id").cast("long").eqNullSafe(col("doc_id"))
    same_text = text_key("row.text").eqNullSafe(col("text_key"))
    return packed_df.join(broadcast_if_small(results), same_id & same_text, how)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs` with no match in `rejected(doc_id, text_key)`."""
    rejected_keys = materialize(rejected.select("doc_id", "text_key"))
    return join_documents(docs, rejected_keys, "left_anti").select("row.*")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    A task's intermediate arrays can be tens of times larger than its input batch.
    """
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def as_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Apply `batch_fn` to each non-empty Arrow batch.

    `batch_fn` must return the columns of `schema` as arrays or lists.
    """
    limit_arrow_batches(df.sparkSession)
    arrow_schema = as_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(batch_fn(batch), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)
