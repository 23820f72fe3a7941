"""Predefined reports over a directory of corpus tables, configured with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size, sort_array

from candlemill.llm import personal_data, secret_scan
from candlemill.llm.decontamination import find_contamination
from candlemill.llm.expressions import format_spans
from candlemill.llm.language_model import score_documents, train_language_model
from candlemill.llm.line_chunks import remove_repeated_chunks
from candlemill.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from candlemill.llm.packing import tokenise_into_pieces, pack_pieces
from candlemill.llm.quality import QualityModel, fit_quality_model, with_quality_score
from candlemill.llm.tables import read_corpus_table, read_documents

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
MIN_QUALITY_SCORE = 0.7


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``num_folds``. A null id is never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def tokenise_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise documents into pieces of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenise_into_pieces(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on three quarters of the labels, holding out the rest for evaluation."""
    return fit_quality_model(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").where(~is_held_out(4)),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a model trained on six sevenths of the corpus, to detect outliers."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.where(~is_held_out(7)))
    train_tokens = lit(model.totals.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces = tokenise_documents(read_documents(spark, data_dir))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages and long lines that occur earlier in the corpus, returning each text with its removal counts."""
    cleaned = remove_repeated_chunks(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "text", "n_lines", "n_removed_lines", "n_removed_chunks"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 85% similarity of three-word shingles, and flag the document to keep in each group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans detected in each document."""
    scanned = secret_scan.with_secret_spans(read_documents(spark, data_dir))
    return _build_span_report(scanned, col("secret_spans"), secret_scan.RULE_KINDS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is good quality, and whether it meets ``MIN_QUALITY_SCORE``."""
    docs = read_documents(spark, data_dir)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    scored = with_quality_score(
        docs.select("doc_id", "text"), train_quality_model(docs, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out(4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans detected in each document."""
    docs = read_documents(spark, data_dir)
    scanned = personal_data.with_personal_spans(
        docs, personal_data.fit_span_models(docs)
    )
    return _build_span_report(scanned, col("personal_spans"), personal_data.RULE_KINDS)


def _build_span_report(
    scanned: DataFrame, spans: Column, rule_kinds: tuple[str, ...]
) -> DataFrame:
    """List all spans per document, with counts and a digest of the rule-based spans for comparison across runs."""
    rule_spans = F.filter(spans, lambda span: span["by_rule"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *map(count_spans, rule_kinds),
        digest,
        format_spans(spans).alias("spans"),
    )
