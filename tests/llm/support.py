"""Helpers for building small test corpora. All words and people in them are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordersynth.functions.constants import constant_table
from ordersynth.sources.scratch import materialize

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score threshold keep fingerprint component_id copies copy key digest count size weight label "
    "rank kind value shard words offset item_id perplexity rule host _fact _key _salt _0 a.b"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], **column_types: str) -> DataFrame:
    """Materialize the rows as a table with the given column types."""
    return materialize(constant_table(spark, rows, column_types), "test")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents table from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = ((*row, *("en", "web")[len(row) - 2 :]) for row in rows)
    rows_with_length = (
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    )
    return table(spark, rows_with_length, **DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS``, each with its own name as its value."""
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def random_text(num_words: int, seed: int, consonants: str = "bdklmnprst") -> str:
    """Generate random text with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in consonants for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2])))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, and duplicate rows and ids."""
    duplicate_row = (8, random_text(40, 8), "de", "books")
    return [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\n ", None, None),
        (4, "Solo", "en", None),
        (5, "?! 123 ...", "fr", "web"),
        (6, "ÉCOLE İz Straße 日本語 🙂\x0bend\xa0here", None, "books"),
        (7, random_text(60_000, 7), "en", "web"),
        duplicate_row,
        duplicate_row,
        (9, random_text(30, 9), "en", "web"),
        (9, random_text(30, 10), "en", "web"),
        (None, random_text(25, 11), "en", "web"),
        (None, None, None, None),
        (-(2**63), random_text(20, 12), "en", ""),
    ]


def simhash(terms: Iterable[tuple[bytes, int]]) -> int:
    """Compute the signed SimHash fingerprint of weighted terms, one bit at a time."""
    hashed = [(xxhash.xxh64_intdigest(term, 42), weight) for term, weight in terms]
    bit_sums = (sum(w if h >> bit & 1 else -w for h, w in hashed) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def shingles[Word](words: list[Word], length: int) -> list[list[Word]]:
    """Return all n-grams of ``length`` words; shorter input gives one shingle and empty input none."""
    return [
        words[i : i + length] for i in range(max(len(words) - length + 1, bool(words)))
    ]


def to_signed_int64(bits: int) -> int:
    """Reinterpret an unsigned 64-bit value as a signed Spark long."""
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    """Return the Hamming distance between two signed fingerprints."""
    return ((left ^ right) % 2**64).bit_count()


def clustered_fingerprints(count: int, seed: int) -> list[int]:
    """Generate fingerprints with half in one cluster and the rest spread over many clusters."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(count // 8)]
    assigned_centres = (
        centres[0] if index % 2 else rng.choice(centres) for index in range(count)
    )
    bit_masks = [1 << bit for bit in range(64)]
    return [
        to_signed_int64(centre ^ sum(rng.sample(bit_masks, rng.randrange(7))))
        for centre in assigned_centres
    ]
