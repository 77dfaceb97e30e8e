"""URL rules and the weighted vocabulary. The addresses are made up for the tests."""

from __future__ import annotations

import re

import ahocorasick
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordersynth.llm import queries
from ordersynth.llm.url_filter import UrlRule, find_terms, classify_urls
from tests.llm.support import table, with_conflicting_columns
from tests.support import physical_plan


def collect_url_verdicts(spark, urls, *columns, **options):
    pages_df = with_conflicting_columns(
        table(spark, ((url,) for url in urls), url="string")
    )
    return list(
        map(tuple, classify_urls(pages_df, **options).select(*columns).collect())
    )


def test_longest_matching_rule_takes_precedence_over_vocabulary(spark):
    cases = {
        "http://A.Example.NET/en/xxx?x": (
            "a.example.net",
            "/en/xxx",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/en/": ("example.net:80", "/en/", None, "allow"),
        "http://internet/#a://net/": ("internet", "/", None, "allow"),
        "x://example.com/de/\n#/": (
            "example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "http://Ä.org/fr/porn": ("Ä.org", "/fr/porn", "org/fr/", "allow"),
        "http://a.org/de/porn": ("a.org", "/de/porn", None, "block"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    columns = ("host", "path", "rule", "verdict")
    assert (
        collect_url_verdicts(spark, [*cases] * 2, *columns, rules=queries.URL_RULES)
        == [*cases.values()] * 2
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://CASINO777.test/": (["casino"], 1, 0, "block"),
        "http://a.test/%63asino": (["casino"], 1, 0, "block"),
        "http://free-bets.test/": (["bets", "free"], 0, 2, "block"),
        "http://freebets.test/": (["bets", "free"], 0, 2, "block"),
        "http://bets.test/bets?bets": (["bets"], 0, 1, "allow"),
        "http://a.test/free/cash": (["cash", "free"], 0, 2, "allow"),
        "http://a.test/free/cash#win": (["cash", "free", "win"], 0, 3, "block"),
        "http://sussex.test/specialist/alphabets/freedom": ([], 0, 0, "allow"),
        "http://a.test/" + "a/" * 100_000 + "xxx": (["xxx"], 1, 0, "block"),
    }
    assert collect_url_verdicts(
        spark, cases, "terms", "strict_hits", "soft_hits", "verdict"
    ) == [*cases.values()]


@given(st.text("ab-", max_size=14))
def test_terms_match_only_in_tokens_composed_entirely_of_terms(url):
    terms = ["ab", "aba", "bab", "bb"]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for term in terms:
        automaton.add_word(term)
    automaton.make_automaton()
    terms_pattern = f"(?:{'|'.join(terms)})*"
    expected = [
        term
        for term in terms
        if re.search(rf"\b{terms_pattern}{term}{terms_pattern}\b", url)
    ]
    assert find_terms(automaton, url) == expected


def test_handles_ties_empty_inputs_and_invalid_rules(spark):
    tied_rules = [UrlRule("a.test", "/", "allow"), UrlRule("test", "/ab", "block")]
    assert collect_url_verdicts(
        spark, ["x://a.test/ab"], "verdict", rules=tied_rules
    ) == [("block",)]
    assert collect_url_verdicts(spark, ["x://casino/"], "verdict", vocabulary={}) == [
        ("allow",)
    ]
    assert collect_url_verdicts(spark, [], "verdict") == []
    with pytest.raises(ValueError, match="deny"):
        collect_url_verdicts(spark, [], rules=[UrlRule("a", "/", "deny")])


def test_url_verdicts_query_blocks_spam_hosts_without_html_scan_or_shuffle(
    spark, medium
):
    verdicts_df = queries.url_verdicts(spark, medium)
    unmatched_rows = verdicts_df.filter("rule IS NULL").collect()
    spam_rows = [
        row
        for row in unmatched_rows
        if re.search("casino-win|free-bets|cheap-pills", row.host)
    ]
    assert spam_rows and spam_rows == [
        row for row in unmatched_rows if row.verdict == "block"
    ]
    assert "html" not in physical_plan(verdicts_df) and "Exchange" not in physical_plan(
        verdicts_df
    )
