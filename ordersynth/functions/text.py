"""Whole-word keyword search and lenient number parsing."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_join,
    array_position,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    trim,
    when,
)

from ordersynth.functions.constants import constant_array
from ordersynth.functions.values import ColumnOrName, any_of, holds

_WORD = r"[\p{L}\p{N}_]"
_NON_WORD = r"[^\p{L}\p{N}_]"


def parse_number(text: ColumnOrName) -> Column:
    """Strip all but ASCII digits and dots, then cast to double. Return null if the cast fails."""
    return regexp_replace(text, "[^0-9.]", "").try_cast("double")


def is_number(text: ColumnOrName) -> Column:
    """Return true if :func:`parse_number` finds a number in the text."""
    return parse_number(text).isNotNull()


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text, collapse runs of spaces, tabs and newlines into one space, and trim."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))


def words(text: ColumnOrName) -> Column:
    """Extract lowercase words, defined as runs of letters, digits and underscores."""
    return regexp_extract_all(lower(text), lit(f"{_WORD}+"), 0)


def tokens(text: ColumnOrName) -> Column:
    """Tokenise the lowercased text losslessly into words and single non-word characters."""
    return regexp_extract_all(lower(text), lit(f"{_WORD}+|{_NON_WORD}"), 0)


def whole_word_phrases(token_col: Column, n: Column) -> Column:
    """Return the n-grams of :func:`tokens` output that are not directly adjacent to a word."""

    def is_word(index: Column) -> Column:
        return holds(get(token_col, index).rlike(_WORD))

    def build_ngram(_: Column, start: Column) -> Column:
        is_delimited = ~is_word(start - 1) & ~is_word(start + n)
        in_bounds = start + n <= size(token_col)
        return when(
            in_bounds & is_delimited, array_join(F.slice(token_col, start + 1, n), "")
        )

    return array_compact(transform(token_col, build_ngram))


def build_keyword_conditions(
    text: ColumnOrName, groups: Iterable[Sequence[str]]
) -> Iterator[Column]:
    """Yield one condition per group, true if any keyword matches as a whole word, ignoring case.

    A substring check runs before the regex, since it is far cheaper and rules out most texts.
    """
    search_text = _to_search_text(text)
    for keywords in groups:
        lowered = [keyword.lower() for keyword in keywords if keyword]
        yield any_of(map(search_text.contains, lowered)) & search_text.rlike(
            _whole_word_pattern(lowered)
        )


def first_keyword_index(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Return the index of the first keyword that matches as a whole word, or null if none does.

    Keywords must be lowercase. "First" refers to list order, not position in the text. The text is
    scanned only once, even for hundreds of keywords.
    """
    if not any(keywords):
        return lit(None).cast("int")
    terms = constant_array(keywords, "string")
    matches = regexp_extract_all(
        _to_search_text(text), lit(_whole_word_pattern(keywords)), 1
    )
    return (array_position(terms, get(array_intersect(terms, matches), 0)) - 1).cast(
        "int"
    )


def _to_search_text(text: ColumnOrName) -> Column:
    return concat(lit(" "), lower(text))


def _whole_word_pattern(keywords: Sequence[str]) -> str:
    """Build a regex that captures the first whole-word keyword after each non-word character.

    The keyword is captured in a lookahead, so overlapping keywords are found. The preceding
    character is consumed, because Java's lookbehind sees only half of a surrogate pair for letters
    beyond U+FFFF. Keywords are grouped by first character, so most are skipped at each position.
    """
    suffixes = defaultdict(list)
    for keyword in filter(None, keywords):
        suffixes[re.escape(keyword[0])].append(re.escape(keyword[1:]))
    alternation = "|".join(
        f"{first}(?:{'|'.join(rest)})" for first, rest in suffixes.items()
    )
    return f"{_NON_WORD}(?=({alternation})(?!{_WORD}))"
