"""URL filtering by explicit allow/block rules, falling back to a weighted vocabulary.

A single Aho-Corasick pass finds all vocabulary terms in a URL. The URL is blocked if the weights of
its distinct terms sum to at least 1, which takes one strict term or several soft ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    struct,
    when,
)

from ordersynth.functions.constants import constant_array
from ordersynth.llm.rows import unused_column_name
from ordersynth.llm.text import ascii_lower, null_to_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Terms that indicate adult, gambling, pharma spam and piracy sites, grouped by signal strength.
_HIGH_RISK_TERMS = (
    "camgirl casino casinos cialis hentai keygen porn porno sportsbook viagra warez xxx"
)
_MEDIUM_RISK_TERMS = (
    "bet bets betting blackjack erotic escort escorts gambling jackpot lottery nude nudes payday "
    "pills poker roulette sex sexy slots torrent torrents"
)
_LOW_RISK_TERMS = (
    "adult bonus cam cams cash cheap crack dating free girls hot loans lucky odds pharmacy prize "
    "replica spins win"
)
TERM_WEIGHTS: Mapping[str, float] = {
    term: weight
    for terms, weight in (
        (_HIGH_RISK_TERMS, 1.0),
        (_MEDIUM_RISK_TERMS, 0.625),
        (_LOW_RISK_TERMS, 0.375),
    )
    for term in terms.split()
}


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    host: str
    path: str
    verdict: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: Mapping[str, float] = TERM_WEIGHTS,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, matching ``rule``, ``verdict`` and vocabulary hits.

    Hits are reported as the distinct ``terms`` found, their total ``weight``, and the counts
    ``strict_hits`` and ``soft_hits``. The host is ASCII-lowercased and runs from the first ``://``
    to ``/``, ``?`` or ``#``; the path runs from there to ``?`` or ``#``. Both are empty for a URL
    without ``://``, which is classified by vocabulary alone, and for a null URL, which is allowed.
    The longest matching rule takes precedence. Ties go to block rules, then to the longer host.
    """
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {sorted(unknown)}")
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    temp_col = unused_column_name(pages)
    rule = col(temp_col)["rule"]
    hits = col(temp_col)["hits"]
    vocabulary_verdict = when(F.round(hits["weight"], 9) >= 1, BLOCK).otherwise(ALLOW)
    output_cols = {
        "rule": concat(rule["host"], rule["path"]),
        "verdict": coalesce(rule["verdict"], vocabulary_verdict),
        **{
            field: hits[field]
            for field in ("terms", "weight", "strict_hits", "soft_hits")
        },
    }
    matches = struct(
        _longest_matching_rule(rules).alias("rule"), _hits(vocabulary).alias("hits")
    )
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    return parsed.withColumn(temp_col, matches).withColumns(output_cols).drop(temp_col)


def find_terms(automaton: ahocorasick.Automaton, url: str) -> list[str]:
    """Return the sorted, distinct terms at word boundaries in the decoded, case-folded URL.

    A term matches only if all adjacent letters belong to other terms. For example, ``freebets``
    contains two terms, while ``sussex`` and ``alphabets`` contain none.
    """
    text = unquote(url).casefold()
    spans = [(last + 1 - length, last + 1) for last, length in automaton.iter(text)]
    valid_starts, valid_ends = set(), set()

    def is_valid_start(start: int) -> bool:
        return start in valid_starts or not text[start - 1 : start].isalpha()

    def is_valid_end(end: int) -> bool:
        return end in valid_ends or not text[end : end + 1].isalpha()

    for start, end in spans:
        if is_valid_start(start):
            valid_starts.add(end)
    for start, end in reversed(spans):
        if is_valid_end(end):
            valid_ends.add(start)
    return sorted(
        {
            text[start:end]
            for start, end in spans
            if is_valid_start(start) and is_valid_end(end)
        }
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host) + len(rule.path), rule.verdict == BLOCK, len(rule.host)

    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return host_matches & col("path").startswith(rule["path"])

    sorted_rules = (
        rule._asdict() for rule in sorted(rules, key=precedence, reverse=True)
    )
    rule_array = constant_array(
        sorted_rules, "struct<host: string, path: string, verdict: string>"
    )
    return get(F.filter(rule_array, matches_url), 0)


def _hits(vocabulary: Mapping[str, float]) -> Column:
    weights = {
        term.casefold(): float(weight) for term, weight in vocabulary.items() if term
    }
    return_type = (
        "struct<terms: array<string>, weight: double, strict_hits: int, soft_hits: int>"
    )

    def score_urls(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in weights:
            automaton.add_word(term)
        automaton.make_automaton()
        for urls in batches:
            matches = [
                find_terms(automaton, u) if u and weights else []
                for u in urls.to_pylist()
            ]
            scores = [[weights[term] for term in terms] for terms in matches]
            fields = {
                "terms": pa.array(matches, pa.list_(pa.string())),
                "weight": pa.array(map(sum, scores), pa.float64()),
                "strict_hits": pa.array(
                    (sum(w >= 1 for w in row) for row in scores), pa.int32()
                ),
                "soft_hits": pa.array(
                    (sum(w < 1 for w in row) for row in scores), pa.int32()
                ),
            }
            yield pa.record_batch(fields).to_struct_array()

    return arrow_udf(score_urls, return_type)("url")
