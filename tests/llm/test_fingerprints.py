from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from branchledger.llm.arrays import mix_hashes
from branchledger.llm.fingerprints import (
    ChunkingConfig,
    compare_texts,
    containment,
    fingerprint_documents,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

GEAR_TABLE = mix_hashes(np.arange(1, 257, dtype=np.uint64)).tolist()


def byte_by_byte(text):
    chunks, chunk, gear_hash = [], bytearray(), 0
    for byte in (text or "").encode():
        chunk.append(byte)
        gear_hash = (2 * gear_hash + GEAR_TABLE[byte]) % 2**16
        if (
            len(chunk) == 256
            or len(chunk) >= 16
            and gear_hash < (512 if len(chunk) < 64 else 2048)
        ):
            chunks.append(bytes(chunk))
            chunk, gear_hash = bytearray(), 0
    return chunks + [bytes(chunk)] * bool(chunk)


def test_chunks_match_byte_by_byte_reference():
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, seed * 7) for seed in range(60))]
    assert list(ChunkingConfig().split(pa.array(texts))) == [*map(byte_by_byte, texts)]


def test_fingerprint_depends_only_on_text(spark):
    rows = make_edge_case_rows()
    assert to_multiset(
        r[:1] for r in fingerprint_documents(make_documents_df(spark, rows)).collect()
    ) == to_multiset(row[:1] for row in rows)
    texts = [text or "" for _, text in rows]
    results = fingerprint_documents(
        make_documents_df(spark, enumerate(text for _, text in rows))
    ).collect()
    pairs = {(texts[row.doc_id], row.fingerprint) for row in results}
    assert len(pairs) == len(set(texts)) == len({row.fingerprint for row in results})
    assert ("", "") in pairs
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []


def test_containment_is_shift_resistant_and_proportional_to_overlap(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 2000)
    cases = [
        (text, text, 1),
        (text, "shifted " + text, 1),
        (text, other_text + text + other_text, 1),
        (text + other_text, text, 0.5),
        (text, other_text + text[: len(text) // 4], 0.25),
        (text, other_text, 0),
        (None, "", 1),
        ("", text, 0),
        (text, None, 0),
    ]
    rows = [(doc_id, left, right) for doc_id, (left, right, _) in enumerate(cases)]
    pairs_df = spark.createDataFrame(
        rows, "doc_id long, text string, other string"
    ).coalesce(1)
    containment_col = containment(col("fingerprint"), col("other_fingerprint"))
    for row in (
        compare_texts(pairs_df, ["other"])
        .withColumn("stored", containment_col)
        .collect()
    ):
        assert (
            row.near_other
            == row.stored
            == pytest.approx(cases[row.doc_id][2], abs=0.04)
        )


def test_rejects_non_ascending_chunk_sizes():
    with pytest.raises(ValueError):
        ChunkingConfig(smallest=100, normal=50)
