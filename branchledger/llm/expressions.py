"""Column expressions for the operators that run without Python."""

from __future__ import annotations

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    from_json,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    transform,
    translate,
    when,
)

# ASCII digits and letters, and everything beyond ASCII. The separators are listed one by one, since
# Java looks those up in a table but tries ranges in turn, at four times the cost.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
PLAIN_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once.

    A named column would not do: Catalyst may inline it into a lambda or a pushed-down filter, where
    it is computed again for every element of an array.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """A nested literal, which the optimizer folds into one constant."""
    return from_json(lit(json.dumps(value)), data_type)


def tokenize_plain_words(text: Column) -> Column:
    """The words between ASCII punctuation and white space, with A to Z alone lowered."""
    is_ascii = length(text) == octet_length(text)
    lowered = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowered, lit(PLAIN_WORD_PATTERN), 0)


def count_plain_words(text: Column) -> Column:
    return regexp_count(text, lit(PLAIN_WORD_PATTERN)).cast("long")
