"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Its output is
written as Parquet under ``spark.checkpoint.dir`` and read back as the next stage's ``docs``, so executor loss never
reruns an earlier stage. Stages preserve all input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from candlemill.llm.decontamination import drop_contaminated
from candlemill.llm.frames import stored, get_unused_column_name
from candlemill.llm.line_chunks import remove_repeated_chunks
from candlemill.llm.near_duplicates import drop_near_duplicates
from candlemill.llm.packing import pack_pieces
from candlemill.llm.quality import with_quality_score
from candlemill.llm.queries import (
    MIN_QUALITY_SCORE,
    SEQUENCE_TOKENS,
    tokenise_documents,
    train_quality_model,
)
from candlemill.llm.tables import read_corpus_table, read_documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null text is scored as empty, and duplicate rows get the same score."""
    score_col = get_unused_column_name(docs, "score")
    return (
        with_quality_score(docs, train_quality_model(docs, sf_dir), score_col)
        .where(col(score_col) >= MIN_QUALITY_SCORE)
        .drop(score_col)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents left blank as a result.

    ``n_chars`` is recomputed for shortened texts. Documents whose text was already null or empty are kept.
    """
    # Nest the input columns in a struct so the operator's count columns can't overwrite them.
    nested_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    is_shortened = col("n_removed_lines") > 0
    row_struct = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row_struct = row_struct.withField(
            "n_chars", when(is_shortened, length("text")).otherwise(col("row.n_chars"))
        )
    should_keep = ~is_shortened | col("text").rlike(r"\S")
    return (
        remove_repeated_chunks(nested_df)
        .where(should_keep)
        .select(row_struct.alias("row"))
        .select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping one row with each group's smallest ID."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and sequence position. Null text is treated as empty."""
    return pack_pieces(tokenise_documents(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_passages),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
