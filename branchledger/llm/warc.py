"""Derive a metadata (WAT) and a plain-text (WET) record from each response in a web archive.

Both reference their response in `WARC-Refers-To`, and the metadata record references the text
record in `WARC-Concurrent-To`. Ids and dates are derived deterministically from the response, so a
retried task writes identical bytes. Records are converted without a shuffle.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from branchledger.functions.parsing import quoted
from branchledger.llm.corpus import (
    ARROW_BATCH_BYTES,
    as_arrow_schema,
    limit_arrow_batches,
    map_batches,
)
from branchledger.llm.html_text import Page, parse_page
from branchledger.llm.warc_records import (
    RECORD_END,
    Message,
    decode_payload,
    digest,
    digest_matches,
    format_record,
    parse_record,
    split_records,
    decode_chunked_body,
)

HTML_TYPES = ("text/html", "application/xhtml+xml")

_DERIVED_SCHEMA = (
    "outcome string, problem string, refers_to string, target_uri string, http_status int,"
    " payload_digest string, digests_match boolean, n_links int, n_text_chars long,"
    " metadata_record binary, conversion_record binary"
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of `file`, `record_no` and `record`.

    Each file is read by a single task and must be under 2 GB, as WARC files conventionally are. If
    a gzipped file is corrupt, one null record is emitted in place of the unreadable remainder.
    """
    limit_arrow_batches(spark)
    schema = "file string, record_no long, record binary"
    arrow_schema = as_arrow_schema(schema)

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, content in (row for batch in batches for row in zip(*batch.columns)):
            rows, batch_bytes = [], 0
            for record_no, record in enumerate(_iter_records(content.as_buffer())):
                rows.append(
                    {"file": file.as_py(), "record_no": record_no, "record": record}
                )
                if (
                    batch_bytes := batch_bytes + len(record or b"")
                ) >= ARROW_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select("path", "content").mapInArrow(split_files, schema)


def build_derivatives(records: DataFrame) -> DataFrame:
    """Replace the `record` column, a complete WARC record, with the columns derived from it.

    Every row is preserved, including duplicates, and is assigned an `outcome`:

    * `converted`: an HTML or plain-text response, even if empty. It has a `metadata_record` and a
      `conversion_record`.
    * `metadata_only`: any other content type, or content that cannot be decoded; see `problem`.
    * `not_a_response`: another record type, such as a request or revisit. It has no derivatives.
    * `malformed`: null, empty, truncated or not a WARC record; see `problem`.

    The metadata contains all WARC and HTTP headers, the title and the links. Declared digests are
    passed through unchanged. `digests_match` indicates whether they are valid, and is null if none
    are declared. Other columns pass through unless their name collides with a derived column.
    """
    derived_schema = as_arrow_schema(_DERIVED_SCHEMA)
    passthrough_df = records.drop("record", *derived_schema.names)
    row_struct = struct(lit(0).alias("record"), *map(quoted, passthrough_df.columns))
    packed_df = records.select(
        row_struct.alias("row"), col("record").cast("binary").alias("record")
    )

    def convert_batch(batch: pa.RecordBatch) -> list:
        results = [
            _derive_from_record(record or b"") for record in batch["record"].to_pylist()
        ]
        return [
            batch["row"],
            *pa.RecordBatch.from_pylist(results, derived_schema).columns,
        ]

    schema = f"{packed_df.drop('record').schema.toDDL()}, {_DERIVED_SCHEMA}"
    return (
        map_batches(packed_df, convert_batch, schema)
        .select("row.*", *derived_schema.names)
        .drop("record")
    )


def write_derivatives(derivatives: DataFrame, path: str) -> None:
    """Write gzipped WARC files to a new directory, partitioned into `kind=wat` and `kind=wet`."""
    unpivot_expr = (
        "stack(2, 'wat', metadata_record, 'wet', conversion_record) AS (kind, record)"
    )
    strip_terminator_expr = (
        f"string(substring(record, 1, length(record) - {len(RECORD_END)}))"
    )
    lines_df = (
        derivatives.selectExpr(unpivot_expr)
        .where("record IS NOT NULL")
        .selectExpr("kind", strip_terminator_expr)
    )
    lines_df.write.partitionBy("kind").text(
        path, compression="gzip", lineSep=RECORD_END.decode()
    )


def _iter_records(content: pa.Buffer) -> Iterator[bytes | None]:
    stream = io.BufferedReader(pa.BufferReader(content))
    is_gzipped = stream.peek(2)[:2] == b"\x1f\x8b"
    try:
        yield from split_records(
            gzip.GzipFile(fileobj=stream) if is_gzipped else stream
        )
    except (OSError, EOFError, zlib.error):
        yield None


def _derive_from_record(data: bytes) -> dict:
    try:
        record = parse_record(data)
        warc_headers = record.by_name()
        base_fields = {
            "refers_to": warc_headers.get("warc-record-id"),
            "target_uri": warc_headers.get("warc-target-uri"),
        }
        if warc_headers.get("warc-type", "").lower() != "response":
            return base_fields | {"outcome": "not_a_response"}
        if not base_fields["refers_to"]:
            raise ValueError("the response has no WARC-Record-ID")
        return base_fields | _derive_from_response(record, warc_headers)
    except ValueError as exc:
        return {"outcome": "malformed", "problem": str(exc)}


def _derive_from_response(record: Message, warc_headers: dict[str, str]) -> dict:
    is_http = record.body.startswith(b"HTTP/")
    non_http_response = Message(
        "", [("Content-Type", warc_headers.get("content-type", ""))], record.body
    )
    response = Message.parse(record.body) if is_http else non_http_response
    version, status, reason = [*response.first_line.split(" ", 2), "", ""][:3]
    payload = decode_chunked_body(response)
    page, error = _parse_payload(payload, response.by_name())

    declared_digest = warc_headers.get("warc-payload-digest")
    payload_digest = declared_digest or digest(payload)
    # Crawlers differ on whether the payload digest includes the chunk framing, so accept either.
    digest_checks = {
        digest_matches(warc_headers.get("warc-block-digest"), record.body),
        digest_matches(declared_digest, payload)
        or digest_matches(declared_digest, response.body),
    } - {None}

    response_metadata = {
        "Response-Message": {"Version": version, "Status": status, "Reason": reason},
        "Headers": response.as_json(),
        "Entity-Length": len(payload),
        "Entity-Digest": payload_digest,
    }
    if page:
        head = {"Title": page.title, "Metas": page.metas}
        response_metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}
    envelope = {
        "Format": "WARC",
        "WARC-Header-Metadata": record.as_json(),
        "Payload-Metadata": {"HTTP-Response-Metadata": response_metadata},
    }
    contents = {"metadata": ("application/json", json.dumps({"Envelope": envelope}))}
    if page:
        contents["conversion"] = ("text/plain; charset=utf-8", page.text)
    return _build_derived_records(warc_headers, payload_digest, contents) | {
        "outcome": "converted" if page else "metadata_only",
        "problem": error,
        "http_status": int(status) if len(status) == 3 and status.isdecimal() else None,
        "payload_digest": payload_digest,
        "digests_match": all(digest_checks) if digest_checks else None,
        "n_links": len(page.links) if page else None,
        "n_text_chars": len(page.text) if page else None,
    }


def _parse_payload(
    payload: bytes, headers: dict[str, str]
) -> tuple[Page | None, str | None]:
    """Return `(page, None)` or `(None, error)`. A missing content type defaults to HTML."""
    content_type = headers.get("content-type") or HTML_TYPES[0]
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain"):
        return None, f"{media_type} has no plain text"
    try:
        text = decode_payload(
            payload, content_type, headers.get("content-encoding", "")
        )
    except ValueError as exc:
        return None, str(exc)
    return parse_page(text) if media_type in HTML_TYPES else Page(text), None


def _build_derived_records(
    warc_headers: dict[str, str],
    payload_digest: str,
    contents: dict[str, tuple[str, str]],
) -> dict[str, bytes]:
    id_seed = f"{warc_headers['warc-record-id']} {payload_digest}"
    record_ids = {
        kind: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{id_seed} {kind}').urn}>"
        for kind in contents
    }
    records = {}
    for kind, (content_type, text) in contents.items():
        block = text.encode(errors="replace")
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_ids[kind],
            "WARC-Date": warc_headers.get("warc-date"),
            "WARC-Target-URI": warc_headers.get("warc-target-uri"),
            "WARC-Refers-To": warc_headers["warc-record-id"],
            "WARC-Concurrent-To": (
                record_ids.get("conversion") if kind == "metadata" else None
            ),
            "WARC-Block-Digest": digest(block),
            "WARC-Source-Block-Digest": warc_headers.get("warc-block-digest"),
            "WARC-Source-Payload-Digest": payload_digest,
            "Content-Type": content_type,
        }
        records[f"{kind}_record"] = format_record(fields, block)
    return records
