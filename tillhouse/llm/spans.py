"""Text span utilities: regex matching, formatting and redaction.

A span is a struct with `kind`, `start` and `end`. Offsets are zero-based code point positions, and
`end` is exclusive. Runtime is nearly linear in text length, regardless of the number of spans.
"""

from collections.abc import Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillhouse.llm.columns import let, prefix_scan

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must not match an empty string.

    Each match has `start`, `end` and `value`, plus up to `context` characters `before` and `after`
    it, truncated at the adjacent match. Null text has no matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = transform(
            values, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return transform(
            prefix_scan(lengths, add),
            lambda end, i: struct(
                (end - length(get(values, i))).alias("start"),
                end.alias("end"),
                get(values, i).alias("value"),
                substring(get(gaps, i), -context, context).alias("before"),
                substring(get(gaps, i + 1), 1, context).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: build_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_matches_or_empty)


def sort_spans(spans: Column, kinds: Sequence[str], by_kind: bool = False) -> Column:
    """Sort spans by start offset, then in `kinds` order. If `by_kind` is set, sort by kind first."""

    def add_sort_key(span: Column) -> Column:
        kind_rank = array_position(lit(list(kinds)), span["kind"])
        sort_key = (kind_rank, span["start"]) if by_kind else (span["start"], kind_rank)
        return struct(
            sort_key[0].alias("major"), sort_key[1].alias("minor"), span.alias("span")
        )

    return sort_array(transform(spans, add_sort_key))["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with a placeholder. The spans must be sorted by start offset.

    Overlapping spans share one placeholder. Null text and text without spans are unchanged.
    """

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def redact_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            fragment = concat(slice_text(prev_end, span["start"]), lit(placeholder))
            return when(span["start"] >= prev_end, fragment)

        suffix = slice_text(element_at(max_ends, -1), shiftright(length(utf32), 2))
        return concat(array_join(transform(spans, redact_span), ""), suffix)

    # UTF-32 is fixed-width, so an offset can be located without scanning the text from the start.
    redacted = let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            prefix_scan(spans["end"], greatest),
            lambda ends: build_redacted_text(utf32, ends),
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
