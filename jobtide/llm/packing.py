"""Pack tokenized documents into training sequences, splitting only those longer than a sequence."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from jobtide.llm.batches import Columns, passthrough_columns, map_texts
from jobtide.llm.corpus import settle
from jobtide.llm.packing_plan import PackingPattern, plan_sequences
from jobtide.llm.tokens import ID_TYPE, default_tokenizer_path, encoder_of
from jobtide.operators.ranking import PRECEDING, with_running_total
from jobtide.sources.inline import create_inline_table

CAPACITY = 2048
END_ID = 0
# Bytes of text per slice. Each distinct word is looked up once per slice.
SLICE_BYTES = 2 * 2**20

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# A slot assigns the pieces of one length, from `first_rank` on, to the sequences starting at
# `first_sequence`. Each sequence gets `copies` pieces, stored contiguously from `first_offset`.
SLOT_SCHEMA = (
    "length long, first_rank long, end_rank long, copies long, first_sequence long,"
    " first_offset long"
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize `docs` (`doc_id`, `text`), append `end_id`, and split every `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). The tokenizer file is read on the driver and broadcast to the
    executors. It defaults to the word BPE vocabulary in `TOKENIZER_DIR`.

    A null or blank text yields only `end_id`, and there is no limit on text length. Every row
    produces its own pieces, including duplicate rows and rows with null ids. Other columns are
    ignored, and empty input returns no rows.
    """
    tokenizer_definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_definition)
    end_token = np.array([end_id], ID_TYPE).tobytes()
    bytes_per_piece = capacity * ID_TYPE.itemsize

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        row_indices, piece_indices, pieces = [], [], []
        for row_index, ids in enumerate(
            encoder_of(tokenizer_broadcast.value).encode(batch["text"])
        ):
            ids += end_token
            for piece_index, start in enumerate(range(0, len(ids), bytes_per_piece)):
                row_indices.append(row_index)
                piece_indices.append(piece_index)
                pieces.append(ids[start : start + bytes_per_piece])
        return passthrough_columns(batch, ["doc_id"], np.array(row_indices)) | {
            "piece": piece_indices,
            "start": np.array(piece_indices) * capacity,
            "length": [len(piece) // ID_TYPE.itemsize for piece in pieces],
            "ids": pieces,
        }

    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_texts(texts, tokenize_batch, PIECE_SCHEMA, SLICE_BYTES)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a zero-based `sequence_id` and an `offset`.

    Only the length histogram is collected to the driver, so the whole corpus is packed with one
    global plan. Pieces of equal length are assigned in `doc_id`, `piece` order, and each duplicate
    gets its own position. Other columns pass through, but existing `sequence_id` and `offset`
    columns are overwritten. Empty input returns no rows. Raises `ValueError` if a length is null
    or not between 1 and `capacity`.
    """
    rows = pieces.select("doc_id", "piece", "length", struct("*").alias("given"))
    rows = settle(rows.withColumn("row", monotonically_increasing_id()), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    slots = _build_slot_table(pieces.sparkSession, plan_sequences(counts, capacity))

    ranked = with_running_total(
        rows.drop("given"), ["doc_id", "piece", "row"], lit(1), by=["length"]
    )
    rank_in_slot = col(PRECEDING) - col("first_rank")
    # The slot table is safe to broadcast because the capacity bounds the size of the plan.
    candidate_slots = ranked.join(broadcast(slots), "length")
    assignments = candidate_slots.where(
        (rank_in_slot >= 0) & (col(PRECEDING) < col("end_rank"))
    ).select(
        "row",
        (
            col("first_sequence") + call_function("div", rank_in_slot, col("copies"))
        ).alias("sequence"),
        (col("first_offset") + rank_in_slot % col("copies") * col("length")).alias(
            "offset"
        ),
    )
    assigned_piece = col("given").withField("sequence_id", col("sequence"))
    joined = rows.select("row", "given").join(settle(assignments, "places"), "row")
    return joined.select(
        assigned_piece.withField("offset", col("offset")).alias("all")
    ).select("all.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_pieces` output into `ids`, `doc_ids` and `offsets` per `sequence_id`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_table(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, copies in sorted(lengths.items(), reverse=True):
            end_rank = next_rank[length] + copies * n_sequences
            slots.append(
                (length, next_rank[length], end_rank, copies, first_sequence, offset)
            )
            next_rank[length], offset = end_rank, offset + length * copies
        first_sequence += n_sequences
    return create_inline_table(spark, slots, StructType.fromDDL(SLOT_SCHEMA))
