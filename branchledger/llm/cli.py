"""Run a single corpus operator.

SOURCE is a Parquet table with `doc_id` and `text` columns, unless a command says otherwise. TARGET
must not already exist. Cleaning commands write the retained documents with all their columns, so
they can be chained. With --report they write a per-document report instead.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from branchledger.llm import (
    bpe,
    decontamination,
    fingerprints,
    licenses,
    near_duplicates,
    repeated_bytes,
    repeated_passages,
    sharding,
    toxicity,
    warc,
)
from branchledger.llm.shingles import SimilarityConfig
from branchledger.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.run(spark or build_session(f"corpus {options.command}"), options)


def _drop_toxic(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a classifier on the labeled documents and drop documents likely to be toxic."""
    docs, labels = map(spark.read.parquet, (options.source, options.labels))
    model = toxicity.fit_toxicity(docs, labels, options.max_examples)
    if options.report:
        toxicity.score_toxicity(docs, model).write.parquet(options.target)
    else:
        toxicity.drop_toxic(docs, model, options.threshold).write.parquet(
            options.target
        )


def _drop_copies(spark: SparkSession, options: argparse.Namespace) -> None:
    """Deduplicate documents, keeping one per cluster of exact and near duplicates."""
    report_fn = near_duplicates.find_near_duplicates
    clean_fn = near_duplicates.drop_near_duplicates
    transform = report_fn if options.report else clean_fn
    similarity = SimilarityConfig(options.min_percent, options.shingle_words)
    transform(spark.read.parquet(options.source), similarity).write.parquet(
        options.target
    )


def _cut_passages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove passages that also appear in a document with a smaller id."""
    report_fn = repeated_passages.remove_repeated_passages
    transform = (
        report_fn if options.report else repeated_passages.strip_repeated_passages
    )
    transform(spark.read.parquet(options.source), options.window).write.parquet(
        options.target
    )


def _decontaminate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop documents whose overlap with a benchmark reaches the threshold."""
    report_fn = decontamination.measure_contamination
    clean_fn = decontamination.drop_contaminated
    transform = report_fn if options.report else clean_fn
    docs, benchmark = map(spark.read.parquet, (options.source, options.benchmark))
    transform(docs, benchmark, options.window, options.min_percent).write.parquet(
        options.target
    )


def _cut_bytes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove substrings seen in earlier documents; write the remaining bytes and removed spans."""
    docs = spark.read.parquet(options.source)
    repeated_bytes.remove_repeated_bytes(docs, options.min_bytes).write.parquet(
        options.target
    )


def _fingerprint(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write each document's fingerprint, computed from its content-defined chunks."""
    docs = spark.read.parquet(options.source)
    fingerprints.fingerprint_documents(docs).write.parquet(options.target)


def _scan_licenses(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the license notices found in each document, with their positions."""
    docs = spark.read.parquet(options.source)
    licenses.scan_licenses(docs, min_score=options.min_score).write.parquet(
        options.target
    )


def _shard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write equal-sized shards, clustered for data skipping on any of the given columns."""
    sharded_df = sharding.assign_shards(
        spark.read.parquet(options.source), options.by, options.count
    )
    sharding.write_shards(sharded_df, options.target)


def _encode(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write each document's packed token ids."""
    docs = spark.read.parquet(options.source)
    tokenizer = bpe.WordBpe.load(options.tokenizer)
    bpe.encode_documents(docs, tokenizer).write.parquet(options.target)


def _decode(spark: SparkSession, options: argparse.Namespace) -> None:
    """Decode token ids to text. SOURCE is the output of the encode command."""
    encoded = spark.read.parquet(options.source)
    tokenizer = bpe.WordBpe.load(options.tokenizer)
    bpe.decode_documents(encoded, tokenizer).write.parquet(options.target)


def _derive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write metadata and plain-text archives for the WARC files in SOURCE."""
    records = warc.read_archives(spark, options.source)
    warc.write_derivatives(warc.build_derivatives(records), options.target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("branchledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, argparse.Namespace], None],
        supports_report: bool = False,
        **numeric_defaults: float,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("source", metavar="SOURCE")
        subparser.add_argument("target", metavar="TARGET")
        if supports_report:
            subparser.add_argument(
                "--report", action="store_true", help="write findings instead"
            )
        for option, default in numeric_defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(default), default=default, help=f"default {default}"
            )
        return subparser

    toxicity_parser = add_command(
        "drop-toxic",
        _drop_toxic,
        supports_report=True,
        threshold=0.5,
        max_examples=toxicity.MAX_EXAMPLES,
    )
    toxicity_parser.add_argument(
        "--labels", required=True, help="a Parquet table with doc_id and toxic"
    )
    add_command(
        "drop-copies", _drop_copies, supports_report=True, **vars(SimilarityConfig())
    )
    add_command(
        "cut-passages",
        _cut_passages,
        supports_report=True,
        window=repeated_passages.WINDOW_WORDS,
    )
    decontaminate_parser = add_command(
        "decontaminate",
        _decontaminate,
        supports_report=True,
        window=decontamination.WINDOW_WORDS,
        min_percent=float(decontamination.MIN_HIT_PERCENT),
    )
    decontaminate_parser.add_argument(
        "--benchmark", required=True, help="a Parquet table with item_id and text"
    )

    add_command("cut-bytes", _cut_bytes, min_bytes=repeated_bytes.MIN_BYTES)
    add_command("fingerprint", _fingerprint)
    add_command("scan-licenses", _scan_licenses, min_score=licenses.MIN_SCORE)
    shard_parser = add_command("shard", _shard)
    shard_parser.add_argument("--by", required=True, nargs="+", metavar="COLUMN")
    shard_parser.add_argument(
        "--count", required=True, type=int, help="the number of shards"
    )
    for codec_parser in (
        add_command("encode", _encode),
        add_command("decode", _decode),
    ):
        codec_parser.add_argument(
            "--tokenizer", help=f"default $TOKENIZER_DIR/{bpe.DEFAULT_FILE}"
        )
    add_command("derive", _derive)
    return parser
