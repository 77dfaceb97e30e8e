"""Column expressions for tokenizing text into words and shingles."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from ordersynth.functions.values import ColumnOrName


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``, even inside a loop over an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def text_digest(text: ColumnOrName = "text") -> Column:
    """Return the text's SHA-256 truncated to 128 bits, enough to avoid collisions in any corpus."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def text_hash() -> Column:
    """Return a 64-bit hash of ``text``, enough to distinguish texts that share an id."""
    return xxhash64(null_to_empty("text")).alias("text_hash")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: ColumnOrName) -> Column:
    """Split the text into non-empty tokens on ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(r"\S+"), 0)


def normalized_words(text: ColumnOrName) -> Column:
    """Extract lowercase alphanumeric tokens, dropping whitespace and punctuation."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def shingle_starts(words: ColumnOrName, length: int) -> Column:
    """Return shingle start offsets: one for fewer than ``length`` words, and none for no words."""
    count = size(words)
    starts = sequence(lit(0), greatest(count - length, lit(0)))
    return when(count > 0, starts).otherwise(array_repeat(lit(0), 0))


def shingle_parts(words: ColumnOrName, start: Column, length: int) -> list[Column]:
    """Return the words of the shingle at ``start``, padded with nulls past the end of the text."""
    return [get(words, start + offset) for offset in range(length)]


def shingle(words: ColumnOrName, start: Column, length: int) -> Column:
    """Return the shingle at ``start`` as a space-separated string."""
    return concat_ws(" ", *shingle_parts(words, start, length))
