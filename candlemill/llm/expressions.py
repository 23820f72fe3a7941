"""Column expression helpers that use only Spark's built-in array and string functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

CONTEXT_CHARS = 40
_MATCHES_SCHEMA = (
    "array<struct<start: int, end: int, value: string, before: string, after: string>>"
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def ascending_sequence(first: Column, last: Column) -> Column:
    """Return the integers from ``first`` to ``last`` inclusive, or an empty array if ``F.sequence`` would descend."""
    return when(first <= last, sequence(first, last)).otherwise(
        array().cast("array<int>")
    )


def prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by doubling the stride. Appending to an array would be quadratic in its size."""

    def add_shifted(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda total, i: total + coalesce(get(acc, i - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        steps = ascending_sequence(lit(0), log2(size(values)).cast("int"))
        return aggregate(
            transform(steps, lambda step: F.pow(2.0, step).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers, scan)


def find_matches(text: Column, pattern: str, prefilter: Column | None = None) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has a ``start`` and exclusive ``end`` in code points, a ``value``, and ``before`` and ``after`` context
    up to the adjacent match or ``CONTEXT_CHARS``. Offsets are derived from the lengths of the matches and the gaps
    between them, so the text is scanned at most twice. ``prefilter`` is a cheap check that any matching text must pass.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_sums(
            transform(values, lambda value, i: length(gaps[i]) + length(value))
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    matches = let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(
            size(values) > 0,
            let(split(text, pattern), lambda gaps: build_matches(values, gaps)),
        ),
    )
    return coalesce(
        matches if prefilter is None else when(prefilter, matches),
        array().cast(_MATCHES_SCHEMA),
    )


def span(kind: Column, match: Column, by_rule: Column, score: Column) -> Column:
    """Build a span struct for a match. ``by_rule`` distinguishes rule-based detections from statistical ones."""
    fields = {
        "kind": kind,
        "start": match["start"],
        "end": match["end"],
        "by_rule": by_rule,
        "score": score,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, breaking ties by the order of ``kinds``."""
    kind_order = array(*map(lit, kinds))
    keyed_spans = transform(
        spans,
        lambda s: struct(
            s["start"], array_position(kind_order, s["kind"]), s.alias("span")
        ),
    )
    return sort_array(keyed_spans)["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def redact(text: Column, spans: Column, mask: str = "█") -> Column:
    """Replace every code point within a span with ``mask``, preserving offsets. Null input returns null."""

    def apply_mask(chars: Column) -> Column:
        masked = array_distinct(
            flatten(
                transform(spans, lambda s: ascending_sequence(s["start"], s["end"] - 1))
            )
        )
        unmasked = array_except(ascending_sequence(lit(0), size(chars) - 1), masked)
        indexed_chars = concat(
            transform(masked, lambda i: struct(i.alias("at"), lit(mask).alias("char"))),
            transform(
                unmasked, lambda i: struct(i.alias("at"), chars[i].alias("char"))
            ),
        )
        return array_join(sort_array(indexed_chars)["char"], "")

    return when(size(spans) > 0, let(split(text, ""), apply_mask)).otherwise(text)
