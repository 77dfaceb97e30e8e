"""Format-preserving pseudonymisation of personal data with keyed surrogates.

Each entity in the corpus, regardless of spelling, maps to one surrogate derived from a secret key.
A candidate that collides with a real entity or another surrogate is regenerated, so distinct
entities stay distinct and equal ones stay equal. Each mention is replaced in its original format:
separators, case and script are preserved, names keep their gender, and a card number has a valid
checksum if and only if the original did.

Only mentions are shuffled to assign surrogates. Everything runs on built-in Spark functions.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    char_length,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    left,
    lit,
    lower,
    pmod,
    posexplode,
    rank,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from ordersynth.llm.entities import EntityDetector
from ordersynth.llm.rows import join_by_key
from ordersynth.llm.text import let, text_digest
from ordersynth.operators.joins import lookup
from ordersynth.operators.sizing import repartition_if_small
from ordersynth.sources.scratch import materialize

MAX_ATTEMPTS = 64

# After this many collisions, assume the format is saturated and grow the surrogate by a character.
_ATTEMPTS_PER_LENGTH = 4

# Pairs of (character class regex, replacement alphabet). The first matching class applies.
_DIGITS = ((r"\d", "0123456789"),)
_HEXADECIMAL = (*_DIGITS, ("[a-f]", "abcdef"))
_ALPHANUMERIC = (
    *_DIGITS,
    ("[a-z]", "abcdefghijklmnopqrstuvwxyz"),
    ("[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
)
_PRONOUNCEABLE = (
    *_DIGITS,
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх"),
    ("[αάεέηήιίοόυύωώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδκλμνπρστφχ"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
_NUMERIC_KINDS = ("card", "national_id", "phone")


def pseudonymise(
    docs: DataFrame, key: str, detector: EntityDetector | None = None
) -> DataFrame:
    """Replace the entities in ``text`` with surrogates, leaving all other columns unchanged.

    Texts without mentions, including null and empty ones, are returned unchanged. Identical texts
    get identical results, and the output is deterministic for a given key and corpus. Anyone with
    the key can verify a guessed original, and Spark query plans expose a value derived from it, so
    keep both private. The original mentions remain in scratch storage until the application ends.
    """
    replaced_df, edit_col = _replace_mentions(docs, key, detector or EntityDetector())
    return replaced_df.drop(edit_col)


def pseudonymise_and_count(
    docs: DataFrame, key: str, detector: EntityDetector | None = None
) -> DataFrame:
    """Like :func:`pseudonymise`, but add the count of ``replaced`` mentions and their ``kinds``."""
    replaced_df, edit_col = _replace_mentions(docs, key, detector or EntityDetector())
    kinds = coalesce(col(edit_col)["kinds"], array().cast("array<string>"))
    stats = {"replaced": size(kinds), "kinds": sort_array(array_distinct(kinds))}
    return replaced_df.withColumns(stats).drop(edit_col)


def assign_surrogates(
    entities: DataFrame, key: str, detector: EntityDetector
) -> DataFrame:
    """Assign each ``kind`` and ``identity`` a unique ``surrogate`` that matches no real entity.

    Given names are the exception: they come from a short list, so may map to a name in the corpus.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    real_entities = entities.filter(col("kind") != "given_name")
    reserved = real_entities.select("kind", col("identity").alias("surrogate"))
    window = Window.partitionBy("kind", "surrogate").orderBy(
        col("identity").asc_nulls_first()
    )
    assigned, pending = [], entities
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", _draw_surrogate(key, attempt, detector)
        )
        ranked = candidates.unionByName(reserved, True).withColumn(
            "won", rank().over(window) == 1
        )
        results = materialize(ranked.filter(isnotnull("identity")), "surrogates")
        assigned.append(results.filter("won").drop("won"))
        reserved = reserved.union(assigned[-1].select("kind", "surrogate"))
        pending = results.filter("NOT won").select("kind", "identity")
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
    raise RuntimeError(f"no free surrogate is left for some {pending.first()['kind']}")


def _replace_mentions(
    docs: DataFrame, key: str, detector: EntityDetector
) -> tuple[DataFrame, str]:
    text = col("text")
    exploded = posexplode(detector.mentions(text)).alias("place", "mention")
    mentions = repartition_if_small(docs.select(text)).select(
        text_digest().alias("digest"), text
    )
    mentions = mentions.select("digest", exploded).select(
        "digest", "place", "mention.*"
    )
    mentions = materialize(
        mentions.withColumn("identity", _canonical_identity()), "mentions"
    )
    surrogates = assign_surrogates(
        mentions.select("kind", "identity").distinct(), key, detector
    )

    assigned = lookup(mentions, surrogates, ["kind", "identity"])
    formatted = assigned.select(
        "digest", struct("place", "kind", _format_surrogate()).alias("edit")
    )
    grouped = formatted.groupBy("digest").agg(
        sort_array(collect_set("edit")).alias("edits")
    )
    edits = grouped.select("digest", "edits.shown", col("edits.kind").alias("kinds"))
    affected = mentions.filter("place = 0").select("digest")
    has_mention = detector.has_mention(text)
    joined, edit_col = join_by_key(
        docs, text_digest(), edits, needed=has_mention, like=affected
    )
    replaced = when(isnull(edit_col), text).otherwise(
        detector.replace(text, col(edit_col)["shown"])
    )
    return joined.withColumn("text", replaced), edit_col


def _canonical_identity() -> Column:
    """Normalize a mention to its digits if numeric, or else to lowercase unless case-sensitive."""
    kind, value = col("kind"), col("value")
    is_case_sensitive = (kind == "secret") & ~value.rlike("^[0-9a-fA-F]+$")
    return (
        when(kind.isin(*_NUMERIC_KINDS), regexp_replace(value, r"\D", ""))
        .when(is_case_sensitive | (kind == "given_name"), value)
        .otherwise(lower(value))
    )


def _format_surrogate() -> Column:
    """Apply the separators or case of the mention's original ``value`` to its ``surrogate``."""
    kind = col("kind")
    value = col("value")
    characters = split("surrogate", "")

    def match_case(original: Column, replacement: Column) -> Column:
        return when(original != lower(original), upper(replacement)).otherwise(
            replacement
        )

    with_separators = zip_with(
        split(value, r"\d"), characters, lambda a, b: concat_ws("", a, b)
    )
    return (
        when(value == col("identity"), col("surrogate"))
        .when(kind.isin(*_NUMERIC_KINDS), array_join(with_separators, ""))
        .otherwise(array_join(zip_with(split(value, ""), characters, match_case), ""))
        .alias("shown")
    )


def _draw_surrogate(key: str, attempt: int, detector: EntityDetector) -> Column:
    """Generate a candidate surrogate for the row's ``kind`` and ``identity``."""
    kind, identity = col("kind"), col("identity")
    attempt_key = lit(_hmac_digest(key, f"attempt {attempt}"))
    first_char = left(identity, lit(1))
    template = concat(repeat(first_char, attempt // _ATTEMPTS_PER_LENGTH), identity)

    def build_candidate(seed: Column) -> Column:
        def randomize(
            text: Column, char_classes: tuple[tuple[str, str], ...]
        ) -> Column:
            return array_join(
                transform(split(text, ""), _make_char_replacer(seed, char_classes)), ""
            )

        tld = regexp_extract(template, r"\.[^.]+$", 0)
        email = concat(
            randomize(regexp_replace(template, r"\.[^.]+$", ""), _PRONOUNCEABLE), tld
        )
        number = concat(first_char, randomize(substr(template, lit(2)), _DIGITS))
        octets = (pmod(xxhash64(seed, lit(n)), 254 if n else 223) + 1 for n in range(4))
        return (
            when(
                kind == "given_name",
                try_element_at(_build_given_name_map(key, detector), identity),
            )
            .when(kind == "surname", randomize(template, _PRONOUNCEABLE))
            .when(kind == "email", email)
            .when(kind == "ipv4", concat_ws(".", *octets))
            .when(
                kind == "card",
                let(number, lambda digits: _match_luhn_checksum(identity, digits)),
            )
            .when(kind.isin(*_NUMERIC_KINDS), number)
            .when(identity.rlike("^[0-9a-f:]+$"), randomize(template, _HEXADECIMAL))
            .otherwise(randomize(template, _ALPHANUMERIC))
        )

    return let(sha2(concat_ws("\n", attempt_key, kind, identity), 256), build_candidate)


def _make_char_replacer(
    seed: Column, char_classes: tuple[tuple[str, str], ...]
) -> Callable[[Column, Column], Column]:
    """Return a function that randomizes a character within its class, keeping unmatched ones."""

    def replace(character: Column, index: Column) -> Column:
        def sample_char(alphabet: str) -> Column:
            return substring(
                lit(alphabet), pmod(F.hash(seed, index), len(alphabet)) + 1, 1
            )

        cases = (
            when(character.rlike(pattern), sample_char(alphabet))
            for pattern, alphabet in char_classes
        )
        return coalesce(*cases, character)

    return replace


def _match_luhn_checksum(original: Column, number: Column) -> Column:
    """Set the check digit of ``number`` so that its Luhn checksum matches that of ``original``."""

    def luhn_sum(digits: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            doubled = translate(digit, "0123456789", "0246813579")
            return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

        terms = transform(split(reverse(digits), ""), luhn_term)
        return aggregate(terms, lit(0), lambda total, value: total + value)

    payload = left(number, char_length(number) - 1)
    check_digit = pmod(
        luhn_sum(original) - luhn_sum(concat(payload, lit("0"))), lit(10)
    )
    return concat(payload, check_digit.cast("string"))


def _build_given_name_map(key: str, detector: EntityDetector) -> Column:
    """Map each given name to the next one of the same script and gender, ordered by HMAC."""
    successors: dict[str, str] = {}
    for group, names in detector.given_names.items():
        cycle = sorted(set(names), key=lambda name: _hmac_digest(key, name))
        if len(cycle) < 2 or not successors.keys().isdisjoint(cycle):
            raise ValueError(
                f"the group {group} needs two or more names that no other one has"
            )
        successors.update(zip(cycle, [*cycle[1:], cycle[0]], strict=True))
    pairs = ",".join(map(":".join, successors.items()))
    return str_to_map(lit(pairs))


def _hmac_digest(key: str, message: str) -> str:
    return hmac.new(key.encode(), message.encode(), "sha256").hexdigest()
