"""Brute-force reference implementations that compute the expected results of the operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpus import tokenize_words

ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tokens_of(text: str | None) -> list[str | None]:
    return [*tokenize_words(text), None]


def compute_laplace_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, float]]:
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    denominator = counts.total() + len(counts) + 1
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[t] + 1) / denominator) for t in tokens),
        )
        for tokens in map(tokens_of, texts)
    ]


def shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = tokenize_words(text)
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
        if words
    )


def near_duplicate_groups(
    rows: list[tuple], shingle_size: int, min_jaccard_pct: int
) -> list[tuple]:
    """Return (document ID, shingle count, smallest ID in its near-duplicate group) for each row."""
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        smaller, larger = sorted((shingle_sets[left], shingle_sets[right]), key=len)
        if (
            smaller
            and 100 * len(smaller) >= min_jaccard_pct * len(larger)
            and right not in groups[left]
        ):
            intersection_size = len(smaller & larger)
            if 100 * intersection_size >= min_jaccard_pct * (
                len(smaller) + len(larger) - intersection_size
            ):
                merged = groups[left] | groups[right]
                for member in merged:
                    groups[member] = merged
    min_ids = (
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    )
    return [
        (doc_id, len(shingles), min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def compute_contamination(
    rows: list[tuple], benchmark_items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return (document ID, word count, count of words covered by benchmark n-grams, matched item IDs) for each row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize_words(text, ALPHANUMERIC)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text, ALPHANUMERIC)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return results


def _find_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, lambda match: len(match[2]) >= 12),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
    }
    return _find_spans(text, rules)


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def get_reversed_digits(match: re.Match) -> list[int]:
        return [int(char) for char in reversed(match[0]) if char.isdigit()]

    def is_valid_card(match: re.Match) -> bool:
        luhn_doubled = (
            sum(divmod(2 * digit, 10)) for digit in get_reversed_digits(match)[1::2]
        )
        return (
            14 <= len(get_reversed_digits(match)) <= 19
            and (sum(get_reversed_digits(match)[::2]) + sum(luhn_doubled)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(get_reversed_digits(match)) <= 15,
        ),
    }
    return _find_spans(text, rules)


def peak_entropy(value: str, window_size: int) -> float:
    window_counts = (
        Counter(value[i : i + window_size]).values()
        for i in range(len(value) - window_size + 1)
    )
    return max(
        (
            -sum(n / window_size * math.log2(n / window_size) for n in counts)
            for counts in window_counts
        ),
        default=0,
    )
