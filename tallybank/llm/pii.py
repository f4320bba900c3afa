"""Detect and redact PII and secrets using only built-in Spark functions.

A regular expression finds candidate spans, a validator checks them, and nearby context words adjust
their score. Each row is processed independently, so there is no shuffle. The patterns avoid deep
backtracking and recursion, so runtime stays linear even on long runs of digits or letters.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    get,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tallybank.llm.expressions import (
    extract_spans,
    find_all,
    gaps_between,
    let,
    prefix_scan,
    text_or_empty,
)

# Scores range from 0 to 100.
MIN_SCORE = 50
CONTEXT_BONUS = 30
CONTEXT_PENALTY = 20
CHARS_BEFORE, CHARS_AFTER = 40, 20

# Context words suggesting that a nearby number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = (
    "version release build isbn issn doi sku order invoice serial tracking checksum"
)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: length(_extract_digits(match)).between(min_digits, max_digits)


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(_extract_digits(match)), ""), luhn_term)
    return when(
        _digit_count_validator(12, 19)(match),
        aggregate(terms, lit(0), operator.add) % 10 == 0,
    )


def is_iban(match: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    Move the first four characters to the end and map A-Z to 10-35. The remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def is_ipv4(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def is_ipv6(match: Column) -> Column:
    """Check for eight groups, or three to seven groups with a single ``::``."""
    n_groups = regexp_count(match, lit("[^:]+"))
    n_double_colons = regexp_count(match, lit("(?=::)"))
    return ((n_groups == 8) & (n_double_colons == 0)) | (
        n_groups.between(3, 7) & (n_double_colons == 1)
    )


def is_social_security_number(match: Column) -> Column:
    """Check that the area number is valid and no group is all zeros."""
    return ~match.rlike("^(000|666|9)|-00-|0000$")


def looks_random(match: Column) -> Column:
    has_enough_distinct_chars = size(array_distinct(split(match, ""))) >= 8
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]") & has_enough_distinct_chars


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``score`` is the base score of a validated match, and ``context`` lists the words that boost it.
    ``marks`` is a character class used as a prefilter: every match contains one of these
    characters, so texts without any are skipped.
    """

    kind: str
    pattern: str
    score: int
    context: str
    confirm: Callable[[Column], Column] = lambda match: lit(True)
    marks: str = "0-9"


# These base scores are high enough that the context penalty cannot take them below MIN_SCORE.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=90,
        context="email mail contact correo courriel",
        marks="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=70,
        context="ip address host server client login",
        confirm=is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        score=70,
        context="card visa mastercard amex credit debit karte carte tarjeta",
        confirm=is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=70,
        context="phone tel call mobile fax telefon téléphone teléfono",
        confirm=_digit_count_validator(9, 15),
    ),
)

EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        score=80,
        context="iban account bank transfer konto compte cuenta",
        confirm=is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=50,
        context="ssn social security taxpayer",
        confirm=is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(-])(?<![0-9)][ .])(?:\([0-9]{2,4}\) ?|[0-9]{3,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}"
        r"(?![ .-]?[0-9])",
        score=30,
        context="phone tel call mobile fax telefon téléphone teléfono",
        confirm=_digit_count_validator(9, 11),
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        score=60,
        context="ip ipv6 address host server client",
        confirm=is_ipv6,
        marks=":",
    ),
    Recognizer(
        "birth_date",
        r"\b(?:[12][0-9]{3}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][12][0-9]{3})\b",
        score=25,
        context="born birth birthday dob geboren naissance nacimiento",
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{16,}+",
        score=25,
        context="token secret password passwd key apikey bearer credential credentials",
        confirm=looks_random,
    ),
)

RECOGNIZERS = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def _contains_any_word(words: str, text: Column) -> Column:
    return text.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"
    ).cast("int")


def _scored_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a scored span for each match. Matches that fail validation get a null score.

    Spark returns the matched strings but not their offsets, so offsets are computed as a cumulative
    sum of the lengths of the matches and the gaps between them.
    """

    def build_span(match: Column, end: Column, before: Column, after: Column) -> Column:
        context_text = concat_ws(
            " ", right(before, lit(CHARS_BEFORE)), left(after, lit(CHARS_AFTER))
        )
        score = (
            recognizer.score
            + CONTEXT_BONUS * _contains_any_word(recognizer.context, context_text)
            - CONTEXT_PENALTY * _contains_any_word(NON_PII_CONTEXT_WORDS, context_text)
        )
        return struct(
            (end - length(match)).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
            lit(recognizer.kind).alias("kind"),
            when(recognizer.confirm(match), least(score, lit(100))).alias("score"),
        )

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: build_span(matches[i], end, gaps[i], gaps[i + 1]),
        )

    def locate_matches(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans)

    return let(find_all(text, recognizer.pattern), locate_matches)


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return PII spans as an array of structs with ``start``, ``end``, ``kind`` and ``score``.

    Spans are sorted by start, then by recognizer order. Offsets are zero-based code point indices,
    and the end is exclusive. Matches of the same kind are leftmost and non-overlapping. A match
    that fails validation is dropped, and its substrings are not retried.
    """
    spans_by_prefilter: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_prefilter.setdefault(recognizer.marks, []).append(
            _scored_spans(text, recognizer, rank)
        )

    def concat_arrays(arrays: list[Column]) -> Column:
        return flatten(array_compact(array(*arrays)))

    candidates = concat_arrays(
        [
            when(text.rlike(f"[{chars}]"), concat_arrays(spans))
            for chars, spans in spans_by_prefilter.items()
        ]
    )
    accepted = F.filter(candidates, lambda span: span["score"] >= min_score)
    return transform(sort_array(accepted), lambda span: span.dropFields("rank"))


def with_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Add a ``pii`` column containing the ``pii_spans`` of the full ``text``.

    All rows are preserved, including duplicates, regardless of other columns. Null or empty text
    has no spans. An existing ``pii`` column is replaced. Empty input returns no rows.
    """
    return documents.withColumn(
        "pii", pii_spans(text_or_empty(), recognizers, min_score)
    )


def redact_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and labelled with the first span's kind. Null text stays null, and
    everything else is unchanged.
    """
    text = col("text")

    def mask_spans(spans: Column, gaps: Column) -> Column:
        def append_label(segment: Column, i: Column) -> Column:
            label = concat(lit("["), upper(get(spans, i)["kind"]), lit("]"))
            return concat_ws(
                "", segment, when(gaps[i]["start"] <= gaps[i]["end"], label)
            )

        return array_join(transform(extract_spans(text, gaps), append_label), "")

    def redact_text(spans: Column) -> Column:
        masked_text = let(
            gaps_between(spans, length(text)), lambda gaps: mask_spans(spans, gaps)
        )
        return when(size(spans) > 0, masked_text).otherwise(text)

    spans = pii_spans(text_or_empty(), recognizers, min_score)
    return documents.withColumn("text", let(spans, redact_text))
