"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz et al., 2004).

The lexicon contains the words that are neither very common nor very rare in the corpus. A text's first signature hashes
its sorted distinct lexicon words, so word order, common words and typos don't change it. Subsequent signatures do the
same for progressively smaller random subsets of the lexicon, and so tolerate larger edits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    log,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from candlemill.llm.frames import stored, get_unused_column_name
from candlemill.llm.words import (
    GOLDEN_GAMMA,
    Ragged,
    factorise,
    find_sorted_indexes,
    mix64,
    generate_odd_multipliers,
    iter_text_slices,
    hash_words,
)
from candlemill.operators.lookups import look_up

MAX_BROADCAST_TERMS = 4_000_000
NUM_SIGNATURES = 48
# Size of each lexicon subset relative to the previous one. The subsets are not nested.
SHRINKAGE = 2**-0.25
# A text with fewer lexicon words than this would collide with unrelated texts, so all its words are used instead.
MIN_TERMS = 5


@dataclass(frozen=True)
class Lexicon:
    """A materialised table of ``size`` word hashes."""

    terms: DataFrame
    size: int


def build_lexicon(
    docs: DataFrame, least_idf: float = math.log(10), max_idf: float = math.log(10_000)
) -> Lexicon:
    """Build a lexicon of the words in two or more texts whose IDF, ``ln(rows / rows with the word)``, is within bounds.

    Texts are split on whitespace, with A-Z lowercased. All rows count, including nulls and duplicates. Regardless of
    corpus size, the lexicon has at most ``exp(max_idf)`` times as many words as the average text.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_document_frequencies, "term long, count long"
    )
    frequencies = partial_counts.groupBy("term").agg(F.sum("count").alias("count"))
    in_idf_range = (col("count") > 1) & log(docs.count() / col("count")).between(
        least_idf, max_idf
    )
    terms = stored(frequencies.where(in_idf_range).select("term"), "lexicon")
    return Lexicon(terms, terms.count())


def with_fingerprints(
    df: DataFrame,
    lexicon: Lexicon,
    columns: dict[str, str] | None = None,
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add full-text fingerprint columns. ``columns`` maps each output column to its source text column; by default
    ``fingerprint`` is computed from ``text``.

    A fingerprint is a dot-separated list of hex signatures; a signature is empty if its subset has none of the text's
    words. Equal texts have equal fingerprints, and null is treated as empty text. All rows and columns are preserved,
    except that output columns overwrite those of the same name. A lexicon of up to ``broadcast_terms`` words is
    broadcast, and a larger one is joined to the texts' words, with the same result.
    """
    columns = columns or {"fingerprint": "text"}
    if lexicon.size > broadcast_terms:
        return _with_joined_fingerprints(df, lexicon, columns)
    lexicon_terms = lexicon.terms.toArrow()["term"].to_numpy().view(np.uint64)
    broadcast_lexicon = df.sparkSession.sparkContext.broadcast(np.sort(lexicon_terms))

    @arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = []
        for text_slice in iter_text_slices(texts):
            terms = hash_words(texts[text_slice]).distinct()
            distinct, indices = factorise(terms.values)
            fingerprints += _compute_fingerprints(
                terms,
                (find_sorted_indexes(broadcast_lexicon.value, distinct) >= 0)[indices],
            )
        return pa.array(fingerprints, pa.string())

    return df.withColumns(
        {name: fingerprint(source) for name, source in columns.items()}
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' lexicon words from their fingerprints.

    Equal fingerprints give 1. For similarity ``J``, the expected number of matching non-empty signatures is
    ``log(1 - J) / log(SHRINKAGE)`` regardless of text length; the estimate solves this for ``J``.
    """
    matches = zip_with(
        split(left, r"\."), split(right, r"\."), lambda x, y: (x == y) & (x != "")
    )
    return when(left == right, 1.0).otherwise(
        1 - F.pow(SHRINKAGE, F.size(F.filter(matches, lambda x: x)))
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [
            hash_words(batch["text"][text_slice]).distinct().values
            for text_slice in iter_text_slices(batch["text"])
        ]
        terms, counts = np.unique(
            np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True
        )
        yield pa.record_batch({"term": terms.view(np.int64), "count": counts})


def _compute_fingerprints(terms: Ragged, in_lexicon: np.ndarray) -> list[str]:
    """Compute the fingerprint of each sorted set of terms."""
    below_min_terms = terms.sums(in_lexicon, np.int64) < MIN_TERMS
    terms = terms.where(in_lexicon | np.repeat(below_min_terms, terms.sizes))
    signatures = np.zeros((len(below_min_terms), NUM_SIGNATURES), ">u8")
    for i, multiplier in enumerate(generate_odd_multipliers(NUM_SIGNATURES, seed=1)):
        subset = terms.where(
            terms.values * multiplier <= np.uint64(int(SHRINKAGE**i * 2**64) - 1)
        )
        signatures[:, i] = subset.sums(
            mix64(subset.values + subset.places().view(np.uint64) * GOLDEN_GAMMA)
        )
    return [row.tobytes().hex(".", 8).replace("0" * 16, "") for row in signatures]


def _with_joined_fingerprints(
    df: DataFrame, lexicon: Lexicon, columns: dict[str, str]
) -> DataFrame:
    @arrow_udf("array<long>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        term_sets = (
            terms
            for text_slice in iter_text_slices(texts)
            for terms in hash_words(texts[text_slice]).distinct().runs()
        )
        return pa.array(
            [terms.view(np.int64) for terms in term_sets], pa.list_(pa.int64())
        )

    @arrow_udf("string")
    def fingerprint(term_lists: pa.Array, lexicon_term_lists: pa.Array) -> pa.Array:
        offsets = term_lists.offsets.to_numpy()
        terms = Ragged(
            term_lists.flatten().to_numpy().view(np.uint64), offsets - offsets[0]
        )
        in_lexicon = np.isin(
            terms.values, lexicon_term_lists.flatten().to_numpy().view(np.uint64)
        )
        return pa.array(_compute_fingerprints(terms, in_lexicon), pa.string())

    texts = df.select(explode(array(*columns.values())).alias("text")).distinct()
    term_sets = stored(
        texts.select(
            xxhash64("text").alias("key"), extract_terms("text").alias("terms")
        ),
        "term-sets",
    )
    lexicon_terms = look_up(
        term_sets.select("key", explode("terms").alias("term")), lexicon.terms, ["term"]
    )
    term_sets = term_sets.join(
        lexicon_terms.groupBy("key").agg(collect_list("term").alias("known")),
        "key",
        "left",
    )
    fingerprints = stored(
        term_sets.select("key", fingerprint("terms", "known").alias("value")),
        "fingerprints",
    )

    temp_cols = {
        name: get_unused_column_name(df, f"found_{i}") for i, name in enumerate(columns)
    }
    for name, temp_col in temp_cols.items():
        lookup = fingerprints.select(struct("key", "value").alias(temp_col))
        df = df.join(lookup, xxhash64(columns[name]) == col(temp_col)["key"])
    return df.withColumns(
        {name: col(temp_col)["value"] for name, temp_col in temp_cols.items()}
    ).drop(*temp_cols.values())
