"""Deduplicate passages of whole lines across a corpus, using only built-in Spark functions.

A rolling hash is computed over each pair of adjacent lines, and a chunk ends at every pair whose hash has a given
remainder. Boundaries are therefore content-defined: a passage is split the same way wherever it appears, and an
inserted line affects only the chunks that contain it. Consecutive chunks overlap by one line, and each text is chunked
once per remainder. Since no chunking is guaranteed to align with both ends of a passage, every pair of adjacent lines
is also a chunk, as is every line of more than ``LONG_LINE_WORDS`` words. Together they fully cover a duplicate passage.

Chunks are first matched by hash, which shuffles no text. Only then are the bytes of first occurrences joined to the
documents with candidate duplicates for an exact comparison.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    lit,
    pmod,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from candlemill.llm.expressions import ascending_sequence, let
from candlemill.llm.frames import stored, get_unused_column_name, with_struct_fields
from candlemill.operators.lookups import look_up

LONG_LINE_WORDS = 50

# Blank lines are treated as part of the preceding line.
_LINE_BREAK = r"\n(?=[ \t]*+\S)"
_LONG_LINE = rf"^\s*+(?:\S++\s++){{{LONG_LINE_WORDS}}}\S"
_MODULUS = 2**31 - 1
_MULTIPLIER = 48271


def remove_repeated_chunks(docs: DataFrame, boundary_interval: int = 2) -> DataFrame:
    """Remove from ``text`` the lines of every chunk that is a byte-for-byte duplicate of an earlier chunk.

    Chunks are ordered by ``doc_id`` (nulls last), then by position in the document, so at least one copy of every
    distinct line is retained. A duplicate passage of two or more lines is removed entirely, along with its trailing
    blank lines. A single duplicate line is removed only if it has more than ``LONG_LINE_WORDS`` words; shorter lines,
    such as headings, are kept. Content-defined chunks average ``boundary_interval + 1`` lines. Overlapping chunks are
    counted separately.

    Adds or replaces the columns ``n_lines``, ``n_removed_lines`` and ``n_removed_chunks``; other columns and all rows
    are preserved. Null and empty texts are unchanged and have zero lines. Distinct rows with the same ID are ordered
    by a hash of their content. Rows that are equal in every column count as one document and get the same result.
    """
    nested_docs = docs.select(struct("*").alias("doc"))
    # Both joins use this hash of all columns as the join key, so Spark shuffles the documents only once.
    row_key = xxhash64("doc.text", col("doc").dropFields("text").cast("string"))
    candidates = stored(
        _find_duplicate_candidates(
            nested_docs.select(row_key.alias("row"), "doc.doc_id", "doc.text"),
            boundary_interval,
        ),
        "chunk-claims",
    )
    lines = _split_lines(col("doc.text"))

    requests = candidates.groupBy("first_row").agg(
        collect_set(struct("first_start", "size")).alias("wanted")
    )
    first_occurrences = nested_docs.join(requests, row_key == col("first_row")).select(
        "first_row", inline(let(lines, _extract_requested_chunks))
    )
    candidates_with_bytes = look_up(
        candidates, first_occurrences.distinct(), ["first_row", "first_start", "size"]
    )
    candidates_by_row = candidates_with_bytes.groupBy("row").agg(
        collect_set(struct("start", "size", "quote")).alias("suspects")
    )

    temp_name = get_unused_column_name(docs, "cleaned")
    cleaned = nested_docs.join(candidates_by_row, row_key == col("row"), "left").select(
        "doc", let(lines, _remove_confirmed_duplicates).alias(temp_name)
    )
    return with_struct_fields(cleaned.select("doc.*", temp_name), col(temp_name)).drop(
        temp_name
    )


def content_defined_chunks(text: Column, boundary_interval: int) -> Column:
    """Return a text's chunks as structs of ``start`` (1-based line number), ``size`` (in lines) and ``hash``."""
    # Only the first line can be blank, in which case it is excluded from all chunks.
    first_line = 1 + text.rlike(r"^[ \t\r]*+\n").cast("int")

    def split_into_chunks(
        hashes: Column,
        remainder: Column,
        build_chunk: Callable[[Column, Column], Column],
    ) -> Column:
        def is_boundary(line: Column) -> Column:
            previous_hash, current_hash = (
                pmod(hashes[index], _MODULUS) for index in (line - 2, line - 1)
            )
            return (
                (previous_hash * _MULTIPLIER + current_hash)
                % _MODULUS
                % boundary_interval
                == remainder
            ) | (line == F.size(hashes))

        def split_at_boundaries(boundaries: Column) -> Column:
            return transform(
                ascending_sequence(lit(1), F.size(boundaries) - 1),
                lambda i: build_chunk(boundaries[i - 1], boundaries[i]),
            )

        line_numbers = ascending_sequence(first_line, F.size(hashes))
        return let(
            F.filter(
                line_numbers,
                lambda line, i: when(i > 0, is_boundary(line)).otherwise(True),
            ),
            split_at_boundaries,
        )

    def build_all_chunks(
        lines: Column, hashes: Column, stripped_hashes: Column
    ) -> Column:
        def build_chunk(start: Column, end: Column) -> Column:
            content_hash = xxhash64(
                F.slice(hashes, start, end - start), stripped_hashes[end - 1]
            )
            return struct(
                start.alias("start"),
                (end - start + 1).alias("size"),
                content_hash.alias("hash"),
            )

        long_lines = F.filter(
            ascending_sequence(first_line, F.size(lines)),
            lambda line: lines[line - 1].rlike(_LONG_LINE),
        )
        content_chunks = flatten(
            transform(
                lit(list(range(boundary_interval))),
                lambda remainder: split_into_chunks(hashes, remainder, build_chunk),
            )
        )
        return concat(
            transform(long_lines, lambda line: build_chunk(line, line)),
            transform(
                ascending_sequence(first_line, F.size(lines) - 1),
                lambda line: build_chunk(line, line + 1),
            ),
            array_distinct(F.filter(content_chunks, lambda chunk: chunk["size"] > 2)),
        )

    def chunk_lines(lines: Column) -> Column:
        hashes = transform(lines, lambda line: xxhash64(line))
        stripped_hashes = transform(
            lines, lambda line: xxhash64(_strip_trailing_blank_lines(line))
        )
        return let(
            array(hashes, stripped_hashes),
            lambda hash_arrays: build_all_chunks(lines, hash_arrays[0], hash_arrays[1]),
        )

    return let(_split_lines(text), chunk_lines)


def _split_lines(text: Column) -> Column:
    return when(text != "", split(text, _LINE_BREAK)).otherwise(
        array().cast("array<string>")
    )


def _strip_trailing_blank_lines(line: Column) -> Column:
    """Strip trailing blank lines. Those after a chunk vary with its position, so matching ignores them."""
    return regexp_replace(line, r"\n\s*+\z", "")


def _extract_chunk_bytes(lines: Column, start: Column, size: Column) -> Column:
    return concat_ws(
        "\n",
        F.slice(lines, start, size - 1),
        _strip_trailing_blank_lines(get(lines, start + size - 2)),
    ).cast("binary")


def _find_duplicate_candidates(texts: DataFrame, boundary_interval: int) -> DataFrame:
    """Return every chunk whose hash occurs earlier in the corpus, with the position of the first occurrence."""
    chunks = texts.select(
        "row", "doc_id", inline(content_defined_chunks(col("text"), boundary_interval))
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "row", "start")
    duplicate_hashes = (
        chunks.groupBy("hash")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("count"))
        .where("count > 1")
    )
    first_occurrences = duplicate_hashes.select(
        "hash",
        col("first.row").alias("first_row"),
        col("first.start").alias("first_start"),
    )
    is_later_occurrence = (col("row") != col("first_row")) | (
        col("start") != col("first_start")
    )
    return (
        look_up(chunks, first_occurrences, ["hash"])
        .where(is_later_occurrence)
        .select("row", "start", "size", "first_row", "first_start")
    )


def _extract_requested_chunks(lines: Column) -> Column:
    return transform(
        "wanted",
        lambda chunk: chunk.withField(
            "quote", _extract_chunk_bytes(lines, chunk["first_start"], chunk["size"])
        ),
    )


def _remove_confirmed_duplicates(lines: Column) -> Column:
    def remove_chunks(chunks: Column) -> Column:
        removed_ranges = transform(
            chunks,
            lambda chunk: sequence(chunk["start"], chunk["start"] + chunk["size"] - 1),
        )
        return let(
            array_except(
                ascending_sequence(lit(1), F.size(lines)), flatten(removed_ranges)
            ),
            lambda retained_lines: build_result(
                array_join(
                    transform(retained_lines, lambda line: lines[line - 1]), "\n"
                ),
                F.size(lines) - F.size(retained_lines),
                F.size(chunks),
            ),
        )

    def build_result(
        text: Column, n_removed_lines: Column, n_removed_chunks: Column
    ) -> Column:
        counts = {
            "n_lines": F.size(lines),
            "n_removed_lines": n_removed_lines,
            "n_removed_chunks": n_removed_chunks,
        }
        return struct(
            text.alias("text"),
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )

    duplicates = F.filter(
        "suspects",
        lambda chunk: _extract_chunk_bytes(lines, chunk["start"], chunk["size"])
        == chunk["quote"],
    )
    unchanged = build_result(col("doc.text"), lit(0), lit(0))
    return when(col("suspects").isNull(), unchanged).otherwise(
        let(duplicates, remove_chunks)
    )
