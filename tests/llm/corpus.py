"""Builders for small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba do fe gi ka lu mo ne pa ri so tu vé wü".split()

# Names the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score start end row doc hash text_hash node group key count result chunks cleaned suspects length offset "
    "n_lines fingerprint secret_spans personal_spans part"
).split()


def generate_text(seed: int, num_words: int, line_words: int = 12) -> str:
    """Generate lines of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 3, 4])))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, num_words, line_words)
    )


def mutate_text(text: str, seed: int, changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), changes):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, ties, a duplicate row and a duplicate ID."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, "One"),
        (9005, "ONE"),
        (9006, "Émoji 😀 and no-break space, NUL\x00 and a\x0bvertical tab"),
        (9007, generate_text(9007, 40_000)),
        (9008, "x" * 30_000),
        (9009, generate_text(9009, 60)),
        (9009, generate_text(9009, 60)),
        (9010, generate_text(9010, 60)),
        (9010, generate_text(9011, 60)),
        (None, generate_text(9012, 60)),
        (None, None),
        (-(2**62), generate_text(9013, 60)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    conflicting_cols = (
        [f"map('k', doc_id) AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
        if clashing
        else []
    )
    return docs.selectExpr("*", *conflicting_cols)


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
