"""Text classification using prioritised keyword rules.

Keywords are literals, matched case-insensitively as whole words (no adjacent letter, digit or
underscore). Precedence is determined by rule order, not by position in the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from ordersynth.functions.constants import constant_array
from ordersynth.functions.text import (
    first_keyword_index,
    build_keyword_conditions,
    tokens,
    whole_word_phrases,
)
from ordersynth.functions.values import ColumnOrName, is_blank
from ordersynth.operators.joins import lookup
from ordersynth.operators.sizing import repartition_if_small
from ordersynth.sources.scratch import materialize

MAX_COMPILED_RULES = 1000


def category_of(
    text: ColumnOrName, rules: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first label in ``{label: keywords}`` with a matching keyword, or ``default``."""
    conditions = zip(rules, build_keyword_conditions(text, rules.values()), strict=True)
    return coalesce(
        *(when(matches, label) for label, matches in conditions), lit(default)
    )


def categorize(
    df: DataFrame, column: str, rules: Mapping[str, Sequence[str]], default: str
) -> DataFrame:
    """Replace the text in ``column`` with its category."""
    return df.withColumn(column, category_of(column, rules, default))


def label_by_rule_table(
    df: DataFrame, column: str, rules: DataFrame, default: str
) -> DataFrame:
    """Add the ``label`` and ``keyword`` of the top-ranked rule that matches ``column``.

    ``rules`` is ranked by ``priority``, ``label`` and ``keyword``, ascending. Small rule sets are
    compiled into a single expression, which needs no shuffle. Larger ones are joined to the phrases
    of each text.
    """
    valid_rules = rules.filter(~is_blank("keyword")).select(
        "priority", "label", "keyword", lower("keyword").alias("_phrase")
    )
    sorted_rules = valid_rules.orderBy("priority", "label", "keyword").take(
        MAX_COMPILED_RULES + 1
    )
    if len(sorted_rules) <= MAX_COMPILED_RULES:
        matched = repartition_if_small(df).withColumn(
            "_rule", _compile_rules(column, sorted_rules)
        )
    else:
        matched = _join_rules(df, column, valid_rules)
    label = coalesce("_rule.label", lit(default)).alias("label")
    return matched.select(*df.columns, label, "_rule.keyword")


def _compile_rules(column: str, rules: Sequence[Row]) -> Column:
    outcomes = constant_array(
        ({"label": rule.label, "keyword": rule.keyword} for rule in rules),
        "struct<label: string, keyword: string>",
    )
    return outcomes[first_keyword_index(column, [rule["_phrase"] for rule in rules])]


def _join_rules(df: DataFrame, column: str, rules: DataFrame) -> DataFrame:
    """Join the rules to each text's n-grams, for every distinct keyword length in tokens."""
    best_rule = F.min(struct("priority", "label", "keyword")).alias("_rule")
    rules_by_phrase = materialize(
        rules.groupBy("_phrase").agg(best_rule), "keyword-rules"
    )
    ngram_sizes = rules_by_phrase.agg(collect_set(size(tokens("_phrase")))).first()[0]
    rows = materialize(df.withColumn("_row", monotonically_increasing_id()), "texts")

    ngrams = whole_word_phrases(col("_tokens"), col("_length"))
    phrases = (
        rows.select("_row", tokens(column).alias("_tokens"))
        .withColumn("_length", explode(constant_array(ngram_sizes, "int")))
        .select("_row", explode(array_distinct(ngrams)).alias("_phrase"))
    )
    matches = lookup(phrases, rules_by_phrase, ["_phrase"], "inner")
    return rows.join(
        matches.groupBy("_row").agg(F.min("_rule").alias("_rule")), "_row", "left"
    )
