"""Tests for the built-in reports against brute-force results on a sample corpus."""

import os
import struct
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from candlemill.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import sort_rows


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def texts(sample_market) -> dict[int, str]:
    return dict(read_rows(sample_market, "documents", "doc_id", "text"))


def test_language_model_scores(spark, sample_market, texts):
    training_texts = [
        text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2
    ]
    expected = dict(
        zip(
            texts,
            brute_force.compute_laplace_scores(training_texts, list(texts.values())),
        )
    )
    rows = queries.language_model_scores(spark, sample_market).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    for row in rows:
        assert row.held_out == (assign_fold(row.doc_id, 7) == 2)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected[row.doc_id], rel=1e-10
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_packing_layout(spark, sample_market, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
                )
            )
    rows = queries.packing_layout(spark, sample_market).collect()
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)

    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) // 4096 + 2


def test_chunk_deduplication_preserves_all_distinct_lines(spark, sample_market, texts):
    cleaned = {
        row.doc_id: row.text
        for row in queries.texts_without_repeated_chunks(spark, sample_market).collect()
    }
    before, after = (
        [line for text in corpus.values() for line in text.split("\n") if line]
        for corpus in (texts, cleaned)
    )
    assert cleaned.keys() == texts.keys()
    assert set(after) == set(before) and len(after) < len(before)


def test_near_duplicate_report(spark, sample_market, texts):
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force.near_duplicate_groups(list(texts.items()), 3, 85)
    ]
    assert sort_rows(
        queries.near_duplicate_report(spark, sample_market).collect()
    ) == sort_rows(expected)


def test_contamination_report(spark, sample_market, texts):
    overlaps = brute_force.compute_contamination(
        list(texts.items()), read_rows(sample_market, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hits,
            len(item_ids),
            brute_force.sha256(",".join(sorted(map(str, item_ids)))),
            n_hits > 0,
        )
        for doc_id, n_words, n_hits, item_ids in overlaps
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(
        queries.contamination_report(spark, sample_market).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("report", "rules"),
    [
        (queries.secret_report, brute_force.secrets),
        (queries.personal_data_report, brute_force.personal_data),
    ],
)
def test_span_reports(spark, sample_market, texts, report, rules):
    rows = report(spark, sample_market).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = [":".join(map(str, span)) for span in rules(texts[row.doc_id])]
        counts = {
            name[2:]: count
            for name, count in row.asDict().items()
            if name.startswith("n_")
        }
        assert counts == {
            kind: sum(span.startswith(kind) for span in spans) for kind in counts
        }
        assert row.base_sha256 == brute_force.sha256(",".join(spans))
        assert set(spans) <= set(row.spans.split(","))
        assert not row.spans or any(char.isdigit() for char in texts[row.doc_id])


def test_quality_scores_are_accurate_on_held_out_labels(spark, sample_market, texts):
    labels = dict(read_rows(sample_market, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_market).collect()
    assert len(rows) == len(texts)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) / len(is_correct) > 0.95
