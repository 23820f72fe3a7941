"""Detect credentials in text with fixed rules and string entropy, using only built-in Spark functions."""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    coalesce,
    concat,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from candlemill.llm.expressions import (
    ascending_sequence,
    find_matches,
    sort_spans,
    let,
    span,
)
from candlemill.llm.frames import text_or_empty

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "entropy")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"

WINDOW = 20
_CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{WINDOW},}}+={{0,2}}"


class CharacterClass(NamedTuple):
    """An alphabet and its entropy threshold, in bits per character over ``WINDOW`` consecutive characters."""

    alphabet: str
    least_bits: float


# Ordered from smallest to largest alphabet. At least 95% of random windows reach each threshold.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 2.95),
    CharacterClass(string.ascii_uppercase + string.digits, 3.45),
    CharacterClass(string.ascii_lowercase + string.digits, 3.45),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 3.75),
)

# Known false positives: high-entropy strings that are not credentials.
ALLOW_LIST = (
    r"^[0-9]++$",  # numbers
    r"^[A-Z]?[a-z/_-]++[0-9]{0,4}$|^[A-Z/_-]++[0-9]{0,4}$",  # words and multi-word names
    r"^(?:[A-Za-z][a-z]{2,}+|As|By|Id|In|Is|Of|On|To|[0-9]{0,4}+[/_-])++[0-9]{0,4}$",  # identifiers, paths and slugs
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:256|384|512)-",  # Subresource Integrity hashes
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # placeholders and sequential characters
)


def with_secret_spans(
    docs: DataFrame, allow_list: tuple[str, ...] = ALLOW_LIST
) -> DataFrame:
    """Add ``secret_spans``, the credential spans detected in each full ``text``, sorted by position.

    Rules match assignments to names like ``password`` (the span covers the whole assignment), access key ids and long
    hex strings. Any other string of ``WINDOW`` or more Base64 or Base64URL characters is an ``entropy`` span if it
    reaches the entropy threshold and matches no pattern in ``allow_list``; its ``score`` is its peak entropy in bits.
    The allow list does not apply to rule-based spans. Offsets are in code points with exclusive ends.

    Null and empty texts have no spans. All rows are preserved and scanned independently. Other columns are preserved;
    an existing ``secret_spans`` column is replaced.
    """
    text = text_or_empty()
    assignments = F.filter(
        find_matches(
            text, _ASSIGNMENT_PATTERN, text.contains(":") | text.contains("=")
        ),
        lambda match: length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_VALUE_LENGTH,
    )
    matches = (
        assignments,
        find_matches(text, _ACCESS_KEY_PATTERN, text.contains("AKIA")),
        find_matches(text, _HEX_PATTERN),
    )
    rule_spans = concat(*map(_build_rule_spans, RULE_KINDS, matches))
    all_spans = let(
        rule_spans,
        lambda spans: concat(spans, _find_entropy_spans(text, spans, allow_list)),
    )
    return docs.withColumn("secret_spans", sort_spans(all_spans, KINDS))


def max_window_entropy(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding window of ``window`` characters.

    The entropy of a window is ``log2(window) - sum(c * log2(c)) / window`` over its character counts ``c``. Each step
    changes two counts and updates the sum incrementally. All characters must be in ``alphabet``. Returns 0 if ``value``
    is shorter than ``window``.
    """

    def xlog2x(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def scan_windows(codes: Column) -> Column:
        def advance_window(state: Column, index: Column) -> Column:
            entering = codes[index]
            leaving = coalesce(get(codes, index - window), lit(-1))
            entering_count = state["counts"][entering]
            leaving_count = coalesce(get(state["counts"], leaving), lit(1))
            delta = (
                xlog2x(entering_count + 1)
                - xlog2x(entering_count)
                + xlog2x(leaving_count - 1)
                - xlog2x(leaving_count)
            )
            total = state["total"] + when(entering != leaving, delta).otherwise(0.0)
            counts = transform(
                state["counts"],
                lambda count, code: count
                + (code == entering).cast("int")
                - (code == leaving).cast("int"),
            )
            return make_state(
                counts, total, least(state["lowest"], when(index >= window - 1, total))
            )

        initial_state = make_state(
            array_repeat(lit(0), len(alphabet)), lit(0.0), xlog2x(lit(window))
        )
        min_total = aggregate(
            ascending_sequence(lit(0), size(codes) - 1), initial_state, advance_window
        )["lowest"]
        return log2(lit(window)) - min_total / window

    codes = transform(split(value, ""), lambda char: instr(lit(alphabet), char) - 1)
    return when(length(value) >= window, let(codes, scan_windows)).otherwise(0.0)


def _build_rule_spans(kind: str, matches: Column) -> Column:
    return transform(
        matches,
        lambda match: span(lit(kind), match, lit(True), lit(None).cast("double")),
    )


def _find_entropy_spans(
    text: Column, rule_spans: Column, allow_list: tuple[str, ...]
) -> Column:
    def score_if_high_entropy(value: Column) -> Column:
        score = when(
            value.rlike("|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"),
            None,
        )
        for alphabet, threshold in CHARACTER_CLASSES:
            peak = let(
                max_window_entropy(value, alphabet),
                lambda entropy: when(entropy >= threshold, entropy),
            )
            score = score.when(translate(value, alphabet, "") == "", peak)
        return score

    def build_span(match: Column) -> Column:
        score = let(replace(match["value"], lit("=")), score_if_high_entropy)
        return span(lit("entropy"), match, lit(False), score)

    def is_unreported(candidate: Column, rule_ends: Column) -> Column:
        """Return true unless a rule already reported the string, on its own or as the value of an assignment."""
        rule_span = get(
            rule_spans, array_position(rule_ends, candidate["end"]).cast("int") - 1
        )
        return rule_span.isNull() | (rule_span["start"] > candidate["start"])

    entropy_spans = F.filter(
        transform(find_matches(text, _CANDIDATE_PATTERN), build_span),
        lambda s: s["score"].isNotNull(),
    )
    return let(
        rule_spans["end"],
        lambda rule_ends: F.filter(
            entropy_spans, lambda s: is_unreported(s, rule_ends)
        ),
    )
