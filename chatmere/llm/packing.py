"""Bin packing of document chunks into as few training sequences as possible.

Spark computes a histogram of chunk lengths, the driver builds a packing plan from it, and each chunk
is assigned a slot in the plan by its rank among chunks of the same length. The whole corpus is treated
as one packing problem, but at most one row per length is collected.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from chatmere.llm.corpus import read_table, get_tokenizer_path
from chatmere.llm.packing_plan import SequenceLayout, plan_layouts
from chatmere.llm.token_pieces import Encoder, tokenize_and_chunk
from chatmere.operators.ordered import with_row_number
from chatmere.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1
# Chunks of each length are ranked in this many blocks to avoid skew, since one length may be very common.
RANKING_BLOCKS = 1024
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "times",
    "first_sequence",
    "first_offset",
)


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks with `doc_id`, `piece` and a `length` of at most `capacity`.

    Sequences are numbered from 0 and filled without gaps. Every row gets its own slot, including
    duplicates. Other columns are preserved, and empty input returns no rows.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    histogram = dict(chunks.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    # Safe to broadcast: with a few layouts per length and a few lengths per layout, capacity bounds its size.
    slots = broadcast(
        chunks.sparkSession.createDataFrame(
            _build_slot_table(plan_layouts(histogram, capacity))
        )
    )
    hashed = chunks.select(
        struct("*").alias("row"), "length", xxhash64("doc_id", "piece").alias("lot")
    )
    ranked = with_row_number(
        hashed,
        "rank",
        keys=["length"],
        order=["lot"],
        block=pmod("lot", RANKING_BLOCKS),
    )
    return (
        ranked.join(slots, "length")
        .filter("rank between first_rank and last_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div times as sequence_id",
            "first_offset + (rank - first_rank) % times * length as offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ids in offset order into one row per `sequence_id`. Requires the `ids` column."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids"))).ids
    concatenated_ids = aggregate(
        ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(concatenated_ids.alias("ids"))


def _build_slot_table(layouts: list[SequenceLayout]) -> pa.Table:
    """Build a table mapping each run in each layout to the rank range of the chunks that fill it."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, repeats in layout.runs:
            rows.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    assigned_counts[length] + repeats * layout.count,
                    repeats,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += repeats * layout.count
            offset += repeats * length
        sequence_id += layout.count
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], pa.int64())
            for i, name in enumerate(SLOT_COLUMNS)
        }
    )


def build_packing_index(docs: DataFrame) -> DataFrame:
    """Return each document chunk's sequence and offset, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(
        docs, Encoder(get_tokenizer_path(TOKENIZER_FILE)), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return build_packing_index(read_table(spark, data_dir, "documents"))
