"""Small synthetic corpora and text helpers for tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row text_key block bucket step words n_words score kept kept_text spans position fingerprint"
    " node group component_id toxic predicted item_id start is_null place"
).split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÄÖÜ İstanbul ΟΔΟΣ \u212a ß 漢字 😀 e\u0301 no\xa0break \x00 \x1c",
    "a " * 400,
    "x" * 3000,
)


def generate_text(seed: int, length: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(length))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering edge cases.

    Includes each edge-case text twice, a very long text, and null, duplicate, negative and
    very large IDs.
    """
    rows = [(9000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)]
    shared_text = generate_text(-1, 40)
    duplicate_text = generate_text(-200, 30)
    null_id_text = generate_text(-300, 30)
    return rows + [
        (9100, generate_text(-400, 60_000) + " " + shared_text),
        (-5, shared_text),
        (2**62, shared_text),
        (None, shared_text),
        (None, null_id_text),
        (None, null_id_text),
        (None, None),
        (9200, duplicate_text),
        (9200, duplicate_text),
        (9200, generate_text(-500, 30)),
    ]


def make_overlapping_rows(count: int = 150) -> list[tuple[int, str]]:
    """Return (doc_id, text) rows with overlapping content.

    Includes random substrings of a few shared passages, a boilerplate line in a third of the
    texts, and exact duplicates.
    """
    rng = random.Random(0)
    passages = [generate_text(1000 + i, 60) for i in range(6)] + [
        generate_text(7, 90, vocabulary=2)
    ]
    texts = []
    for i in range(count):
        excerpts = [
            rng.choice(passages)[rng.randrange(120) : rng.randrange(120, 300)]
            for _ in "ab"
        ]
        parts = [
            generate_text(2000 + i, rng.randrange(30)),
            *excerpts[: i % 3],
            "größer",
        ]
        parts += [generate_text(999, 16)] * (i % 3 == 0)
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    texts += texts[:5] * 4
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def make_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows.

    Adds the standard metadata columns, some null, and columns whose names collide with those
    used by the operators.
    """
    metadata_columns = {
        "lang": when(col("doc_id") % 2 == 0, "en"),
        "source": lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    return df.withColumns(
        metadata_columns | {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def to_multiset(rows: Iterable) -> Counter:
    """Return the rows as a multiset, converting nested rows and lists to tuples."""

    def to_hashable(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return Counter(map(to_hashable, rows))


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def ngrams(items, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]
