"""PII and secret detection using a single regular expression evaluated natively in Spark."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from ordersynth.functions.constants import constant_array
from ordersynth.llm.text import let

# Common given names by script and gender, excluding those that are also ordinary words or places.
GIVEN_NAMES: Mapping[tuple[str, str], Sequence[str]] = {
    ("latin", "female"): (
        "Alice Amanda Anna Barbara Brigitte Camille Carmen Catherine Claudia Elena Elizabeth Emily "
        "Emma Fatima Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret "
        "Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Daniel David François George "
        "Jacques James Javier John Jorge José Joseph Juan Jürgen Kevin Klaus Luis Matthew Michael "
        "Miguel Mohammed Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία".split(),
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

ENTITY_KINDS = (
    "email",
    "secret",
    "card",
    "national_id",
    "phone",
    "ipv4",
    "ipv6",
    "given_name",
    "surname",
)

_TITLE = (
    r"(?:Mrs?|Ms|Dr|Prof|Mme|Mlle|Sra?)\.? |(?:Herrn?|Frau|Madame|Monsieur|Señora?) "
)
_CAPITALISED = r"\p{Lu}(?:[\p{Ll}\p{M}]|['’-]?\p{Lu}(?=\p{Ll})){1,40}?"

# Russian and Greek suffixes mark gender and case, so they are kept and only the stem is replaced.
_NAME_END = (
    r"(?=(?:(?:ов|ев|ин)(?:а|у|е|ой|ым)?|ск(?:ий|ая|ого|ой)|ος|ου|ης|ας|η|α)?"
    r"(?![\p{L}\p{M}]|['’-]\p{Lu}))"
)
_NOT_IN_WORD = r"(?<![\p{LC}\p{M}\p{N}])"
_NOT_IN_NUMBER = r"(?<!\d\.)"
_NUMBER_END = r"(?!\.?\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9a-fA-F]"
_SECRET_NAME = r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)"

# One rule per entity format: (kind, prefix pattern, value pattern). The prefix is never replaced.
_IDENTIFIERS = (
    (
        "email",
        "",
        r"[\p{LC}\d][\p{LC}\p{M}\d._%+-]{0,63}+@(?:[\p{LC}\p{M}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
    ),
    (
        "secret",
        rf"""{_SECRET_NAME}["']? {{0,4}}[:=] {{0,4}}["']?|Bearer """,
        r"(?=[A-Za-z+/_-]{0,19}\d|[\w+/-]{20})[\w+/-]{8,}+",
    ),
    (
        "secret",
        "AKIA|gh[opsu]_|sk_live_|sk-|xox[abp]-",
        r"(?=[\w-]{0,40}[A-Z\d])[\w-]{16,}+",
    ),
    (
        "secret",
        "",
        rf"(?=\d{{0,31}}+[a-fA-F])(?=[a-fA-F]{{0,31}}+\d){_HEX}{{32,}}+(?!\w)",
    ),
    (
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?",
        rf"\(\d{{2,4}}\)[ .-]?\d{{3,4}}[ .-]?\d{{4}}(?!\d)",
    ),
    ("phone", r"\+\d{1,3}[ .-]|\+\d(?=\d{9})", r"\d(?:[ .-]?\d){7,11}(?!\d)"),
    ("phone", _NOT_IN_NUMBER, rf"\d{{3}}[.-]\d{{3}}[.-]\d{{4}}{_NUMBER_END}"),
    (
        "card",
        _NOT_IN_NUMBER,
        r"(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})(?!\d)",
    ),
    ("national_id", "", r"\d{3}-\d\d-\d{4}(?!-?\d)"),
    ("ipv4", _NOT_IN_NUMBER, rf"{_OCTET}(?:\.{_OCTET}){{3}}{_NUMBER_END}"),
    (
        "ipv6",
        "",
        rf"{_HEX}{{4}}(?=[\w:]{{0,30}}::|(?::\w+){{7}})(?:::?{_HEX}{{1,4}}){{1,7}}(?!\w)",
    ),
)

# Matches are delimited with Unicode noncharacters; any marker already in the text is escaped.
_MENTION_MARKER = "\uffff"
_FENCE = f"{_MENTION_MARKER}\ufdd0"
_ESCAPED_FLAG = f"{_MENTION_MARKER}\ufdd1"
_STRIDE = len(ENTITY_KINDS) + 1
_SEEN_NAMES_PLACEHOLDER = "<names of this text>"
_NEVER_MATCH = "(?!)"


@dataclass(frozen=True)
class EntityDetector:
    """Detects mentions of the entity kinds in ``ENTITY_KINDS``.

    A person name is a known given name followed by a capitalised word, or a capitalised word after
    a title. Once a name is detected, standalone mentions of its parts in that text also match.
    """

    given_names: Mapping[tuple[str, str], Sequence[str]] = field(
        default_factory=GIVEN_NAMES.copy
    )

    def has_mention(self, text: Column) -> Column:
        """Return whether the text mentions any entity."""
        return text.rlike(
            self._pattern().replace(_SEEN_NAMES_PLACEHOLDER, _NEVER_MATCH)
        )

    def mentions(self, text: Column) -> Column:
        """Return the ``kind`` and ``value`` of every mention, in order of appearance."""
        return let(self._pieces(text), _parse_mentions)

    def replace(self, text: Column, replacements: Column) -> Column:
        """Replace each of the :meth:`mentions` with the corresponding entry in ``replacements``."""

        def replace_piece(piece: Column, index: Column) -> Column:
            keep_original = (index % _STRIDE == 0) | (piece == "")
            return when(keep_original, piece).otherwise(
                replacements[(index / _STRIDE).cast("int")]
            )

        joined = array_join(transform(self._pieces(text), replace_piece), "")
        return F.replace(joined, lit(_ESCAPED_FLAG), lit(_MENTION_MARKER))

    def _pieces(self, text: Column) -> Column:
        """Split at each mention into the preceding text and one slot per kind, only one filled."""
        rules = list(enumerate(self._ways()))
        pattern = self._pattern()
        slots = (
            "".join(f"${{v{n}}}" for n, rule in rules if rule[0] == kind)
            for kind in ENTITY_KINDS
        )
        replacement = lit(
            _FENCE.join(["".join(f"${{c{n}}}" for n, _ in rules), *slots, ""])
        )
        escaped = F.replace(text, lit(_MENTION_MARKER), lit(_ESCAPED_FLAG))

        def split_on_matches(row_pattern: Column) -> Column:
            return split(regexp_replace(escaped, row_pattern, replacement), _FENCE)

        def match_standalone_names(first_pass: Column) -> Column:
            def is_name(piece: Column, index: Column) -> Column:
                return (index % _STRIDE > ENTITY_KINDS.index("given_name")) & (
                    piece != ""
                )

            names = array_join(array_distinct(F.filter(first_pass, is_name)), "|")
            row_pattern = F.replace(lit(pattern), lit(_SEEN_NAMES_PLACEHOLDER), names)
            return when(names == "", first_pass).otherwise(
                split_on_matches(row_pattern)
            )

        return let(
            split_on_matches(
                lit(pattern.replace(_SEEN_NAMES_PLACEHOLDER, _NEVER_MATCH))
            ),
            match_standalone_names,
        )

    def _pattern(self) -> str:
        branches = (
            f"(?<c{n}>{prefix})(?<v{n}>{value})"
            for n, (_, prefix, value) in enumerate(self._ways())
        )
        # Fail fast on plain lower-case words, which are the majority and cannot start a mention.
        prefilter = r"(?=[\p{LC}\d(+])(?!\p{Ll}++[.,]?\s\p{L})"
        return f"{_NOT_IN_WORD}{prefilter}(?:{'|'.join(branches)})"

    def _ways(self) -> tuple[tuple[str, str, str], ...]:
        escaped_names = (
            re.escape(name) for names in self.given_names.values() for name in names
        )
        given_name = (
            rf"(?:{'|'.join(escaped_names) or _NEVER_MATCH})(?![\p{{L}}\p{{M}}])"
        )
        initial = r"(?:\p{Lu}\. )?"
        seen_name = f"(?:{_SEEN_NAMES_PLACEHOLDER}){_NAME_END}"
        person_lookahead = rf"(?=\p{{Lu}}\p{{L}}++ {initial}{_CAPITALISED}|{seen_name})"
        after_name = rf"(?<=\G )(?<=\p{{Lu}}\p{{Ll}}{{1,20}} ){initial}"
        return (
            *_IDENTIFIERS,
            ("given_name", f"(?:{_TITLE}){{0,3}}+", person_lookahead + given_name),
            ("surname", f"(?:{_TITLE}){{1,3}}+|{after_name}", _CAPITALISED + _NAME_END),
            ("surname", "", seen_name),
        )


def _parse_mentions(pieces: Column) -> Column:
    kinds = constant_array([None, *ENTITY_KINDS], "string")

    def label_piece(piece: Column, index: Column) -> Column:
        return struct(kinds[index % _STRIDE].alias("kind"), piece.alias("value"))

    def is_mention(entry: Column) -> Column:
        return entry["kind"].isNotNull() & (entry["value"] != "")

    return F.filter(transform(pieces, label_piece), is_mention)
