"""Column expressions for arrays and long strings, each roughly linear in the row size."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PAGE_CHARS = 1024


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every element, and may also inline a column
    from an earlier ``select`` into the lambda.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an associative ``combine`` in log2(n) array passes.

    Appending to an accumulator instead would copy it n times.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def build_levels(array: Column) -> Column:
        return sequence(lit(0), F.length(F.bin(size(array))) - 1)

    return let(values, lambda array: aggregate(build_levels(array), array, scan_step))


def extract_spans(text: Column, spans: Column) -> Column:
    """Return the substring of ``text`` for each ``start``/``end`` struct in ``spans``.

    ``substring`` scans from the start of the string, so the text is first split into pages.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        first, last = (
            (span[field] / _PAGE_CHARS).cast("int") for field in ("start", "end")
        )
        page_text = array_join(
            F.slice(pages, first + 1, greatest(last - first + 1, lit(0))), ""
        )
        return substring(
            page_text, span["start"] % _PAGE_CHARS + 1, span["end"] - span["start"]
        )

    return let(
        find_all(text, f"(?s).{{1,{_PAGE_CHARS}}}"),
        lambda pages: transform(spans, lambda span: extract_span(pages, span)),
    )


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the gap before each of the sorted ``spans``, plus the trailing gap up to ``length``.

    If a span overlaps an earlier one, the gap before it has ``end < start``.
    """
    max_ends = prefix_scan(concat(F.array(lit(0)), spans["end"]), greatest)
    return zip_with(
        max_ends,
        concat(spans["start"], F.array(length)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
