"""Pack documents into training sequences with little padding, splitting only those longer than a sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from candlemill.llm.frames import (
    estimate_size_bytes,
    select_keyed_texts,
    stored,
    with_struct_fields,
)
from candlemill.llm.pack_patterns import Pack, plan_packs
from candlemill.llm.tokenising import make_text_encoder
from candlemill.llm.words import Ragged, bounds_of, concat_ranges, iter_text_slices
from candlemill.session import get_shuffle_parallelism

_TASK_BYTES = 128 << 20
_TOKENISING_BATCH_BYTES = 1 << 20


def tokenise_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset in the document), ``length`` and ``ids``
    (little-endian uint32). A null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows
    with a null id also yield pieces. Other columns are ignored. The tokenizer file is read on the driver and
    broadcast to the executors.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core, and each tokenizer thread would use additional memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = None
        for rows in (
            batch[part]
            for batch in batches
            for part in iter_text_slices(batch["text"], _TOKENISING_BATCH_BYTES)
        ):
            encode = encode or make_text_encoder(tokenizer_broadcast.value)
            yield _build_piece_batch(
                rows["doc_id"], encode(rows["text"]), capacity, end_id
            )

    # Word encodings are cached per task, so coalesce small partitions while keeping every core busy.
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(docs) // _TASK_BYTES,
    )
    texts = (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .coalesce(min(num_partitions, 2**31 - 1))
    )
    return texts.mapInArrow(
        tokenise_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_piece_batch(
    doc_ids: pa.Array, tokens: Ragged, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids = np.insert(tokens.values, tokens.bounds[1:], end_id)
    doc_lengths = tokens.sizes + 1
    counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    piece_indices = concat_ranges(np.zeros_like(counts), counts)
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer((4 * bounds_of(lengths)).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def pack_pieces(pieces: DataFrame, capacity: int, max_depth: int = 6) -> DataFrame:
    """Bin-pack pieces into sequences without gaps, assigning each piece a ``sequence_id`` and an ``offset``.

    Only the ``length`` column is required. Packing patterns of up to ``max_depth`` lengths are fitted to the length
    histogram. Each piece is then assigned a slot in that plan by its rank among pieces of the same length, so
    duplicate rows get separate slots. Other columns are preserved; existing ``sequence_id`` and ``offset`` columns are
    replaced. Empty input returns no rows, and a length outside 1 to ``capacity`` raises ``ValueError``.
    """
    # Lengths are skewed (one can be a third of the corpus), so rank within salted buckets and add each bucket's offset.
    # Assign row ids before materialising so that buckets and ranks stay deterministic across task retries.
    row_id = monotonically_increasing_id().alias("number")
    rows = stored(
        pieces.select(struct("*").alias("row"), col("length").cast("long"), row_id),
        "pieces",
    )
    histogram = _compute_length_histogram(rows, capacity)
    rows = rows.withColumn(
        "slice", pmod(xxhash64("number"), get_shuffle_parallelism(pieces.sparkSession))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    bucket_offsets = (
        rows.groupBy("length", "slice")
        .count()
        .select("length", "slice", preceding_count.alias("before"))
    )
    rank = (
        col("before")
        + row_number().over(Window.partitionBy("length", "slice").orderBy("number"))
        - 1
    )
    ranked = rows.join(bucket_offsets, ["length", "slice"]).withColumn("rank", rank)
    assigned = with_struct_fields(
        ranked, _assign_slot(plan_packs(histogram, max_depth), histogram)
    )
    result = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return assigned.select(result.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}.")
        histogram[length] = count
    return histogram


def _assign_slot(packs: list[Pack], histogram: np.ndarray) -> Column:
    """Map a piece's ``length`` and ``rank`` to a ``sequence_id`` and ``offset``, filling the plan's slots in order."""
    slots, first_sequence_id = [], 0
    for pattern, repeats in packs:
        offset = 0
        for length, copies in pattern:
            slots.append((length, first_sequence_id, offset, copies, copies * repeats))
            offset += length * copies
        first_sequence_id += repeats
    _, first_sequence_ids, offsets, copies, sizes = (
        np.array(sorted(slots), np.int64).reshape(-1, 5).T
    )
    slot_bounds = bounds_of(sizes)
    length_bounds = bounds_of(histogram)

    @arrow_udf("sequence_id long, offset long")
    def find_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths = length.to_numpy()
        global_rank = length_bounds[lengths] + rank.to_numpy()
        slot = np.searchsorted(slot_bounds, global_rank, side="right") - 1
        sequence_index, copy_index = np.divmod(
            global_rank - slot_bounds[slot], copies[slot]
        )
        fields = [
            first_sequence_ids[slot] + sequence_index,
            offsets[slot] + copy_index * lengths,
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return find_slot("length", "rank")
