"""Tests for content-defined line chunking and chunk deduplication."""

import pytest
from pyspark.sql.functions import col, lit, transform

from candlemill.llm import line_chunks
from candlemill.llm.line_chunks import content_defined_chunks, remove_repeated_chunks
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

PASSAGE = generate_text(1000, 480)


def collect_chunk_ranges(spark, *texts: str) -> list[list[range]]:
    docs = documents(spark, list(enumerate(texts)))
    rows = docs.select("doc_id", content_defined_chunks(col("text"), 2)).collect()
    return [
        [range(start - 1, start - 1 + size) for start, size, _ in chunks]
        for _, chunks in sorted(rows)
    ]


def collect_cleaned_texts(spark, *texts: str) -> list[str]:
    return [
        row.text
        for row in sorted(
            remove_repeated_chunks(documents(spark, list(enumerate(texts)))).collect()
        )
    ]


def test_chunks_cover_all_lines_and_are_shift_invariant(spark):
    original, shifted = collect_chunk_ranges(
        spark, PASSAGE, f"{generate_text(1, 36)}\n{PASSAGE}\n{generate_text(2, 36)}"
    )
    assert {line for chunk in original for line in chunk} == set(range(40))
    assert min(map(len, original)) >= 2 and len(original) > 10
    interior_chunks = [
        chunk for chunk in original if 0 < chunk.start and chunk.stop < 40
    ]
    assert {range(chunk.start + 3, chunk.stop + 3) for chunk in interior_chunks} <= set(
        shifted
    )


def test_removes_duplicate_chunks_and_keeps_first_occurrence(spark):
    texts = [
        f"{generate_text(seed, 12 * seed)}\n{PASSAGE}\n{generate_text(seed + 50, 30)}"
        for seed in range(1, 8)
    ]
    texts += [texts[2], f"{generate_text(90, 120)}\n{generate_text(90, 120)}"]
    seen, expected = set(), []
    for text, chunks in zip(texts, collect_chunk_ranges(spark, *texts)):
        lines, removed = text.split("\n"), set()
        for chunk in chunks:
            content = tuple(lines[chunk.start : chunk.stop])
            removed.update(chunk if content in seen else ())
            seen.add(content)
        expected.append(
            "\n".join(line for index, line in enumerate(lines) if index not in removed)
        )

    cleaned = collect_cleaned_texts(spark, *texts)
    assert cleaned == expected
    assert (
        cleaned[0] == texts[0] and cleaned[7] == "" and len(cleaned[8]) < len(texts[8])
    )
    assert all(
        sum(line in text for line in PASSAGE.split("\n")) < 10 for text in cleaned[1:]
    )


def test_removes_most_lines_of_short_duplicate_passages(spark):
    passages = [generate_text(seed, 72) for seed in range(2000, 2030)]
    texts = [
        f"{generate_text(seed, 24)}\n{passages[seed % 30]}\n{generate_text(seed + 500, 24)}"
        for seed in range(300)
    ]
    remaining_lines = sum(
        text.count("\n") - 3 for text in collect_cleaned_texts(spark, *texts)[30:]
    )
    assert remaining_lines < 0.1 * 270 * 6


@pytest.mark.parametrize("lines", [1, 2, 3, 4])
def test_fully_removes_duplicate_passages_of_up_to_four_lines(spark, lines):
    passages = [
        generate_text(seed, 60, line_words=60 // lines) for seed in range(3000, 3010)
    ]
    contexts = [
        (generate_text(seed, 24), generate_text(seed + 500, 24)) for seed in range(60)
    ]
    texts = [
        f"{prefix}\n{passages[index % 10]}\n{suffix}"
        for index, (prefix, suffix) in enumerate(contexts)
    ]
    assert collect_cleaned_texts(spark, *texts) == [
        *texts[:10],
        *map("\n".join, contexts[10:]),
    ]


def test_removes_duplicate_passage_regardless_of_trailing_blank_lines(spark):
    line = generate_text(1, 60, line_words=60)
    pair = generate_text(2, 60, line_words=30).replace("\n", "\n\n")
    texts = [
        f"a\n\n{line}",
        f"{pair}\n\nb",
        f"c\n\n{line}\n\nd",
        f"e\n{pair}",
        f"{pair}\n \n\nf",
    ]
    assert collect_cleaned_texts(spark, *texts) == [*texts[:2], "c\n\nd", "e", "f"]


def test_removes_single_duplicate_line_only_above_fifty_words(spark):
    short, long = (
        generate_text(word_count, word_count, line_words=word_count)
        for word_count in (50, 51)
    )
    assert collect_cleaned_texts(spark, short, short, f"{long}\na\n{long}", long) == [
        short,
        short,
        f"{long}\na",
        "",
    ]


def test_keeps_isolated_short_duplicate_lines(spark):
    texts = [
        f"\nShared heading\n\n{generate_text(seed, 24)}\n\nShared footer\n"
        for seed in range(20)
    ]
    assert collect_cleaned_texts(spark, *texts) == texts


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    def make_colliding_chunks(text, spacing):
        return transform(
            content_defined_chunks(text, spacing),
            lambda chunk: chunk.withField("hash", lit(0)),
        )

    monkeypatch.setattr(line_chunks, "content_defined_chunks", make_colliding_chunks)
    assert collect_cleaned_texts(spark, "a\nb", "a\nB", "a\nb") == ["a\nb", "a\nB", ""]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [*make_edge_case_rows(), (None, PASSAGE), (5, PASSAGE)]
    cleaned_df = remove_repeated_chunks(documents(spark, rows, clashing=True))
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_removed_lines",
        "n_removed_chunks",
    ]
    actual = cleaned_df.collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        [*make_edge_case_rows(), (None, ""), (5, PASSAGE)]
    )
    assert all(row.suspects == row.cleaned == {"k": row.doc_id} for row in actual)
    assert {row.n_lines for row in actual if row.doc_id in (9001, 9002)} == {0}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert remove_repeated_chunks(documents(spark, rows)).collect() == [
        (*row, 0, 0, 0) for row in rows
    ]
