"""Pack documents into fixed-length training sequences with little padding.

The three steps are `tokenize_and_split`, `pack_pieces` and `build_sequences`. Only a length
histogram is collected to the driver. The resulting packing plan is joined back as a small table
that assigns each piece to a slot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from gridlake.llm.packing_plan import Layout, plan_layouts
from gridlake.llm.spans import let
from gridlake.llm.token_ids import ID_BYTES, count_ids, pack_ids
from gridlake.llm.word_tokens import tokenize
from gridlake.operators.joins import broadcast_if_small
from gridlake.operators.partitioning import get_shuffle_partitions
from gridlake.storage.literals import create_local_dataframe
from gridlake.storage.scratch import staged

CONTEXT_LENGTH = 2048

_SLOTS_SCHEMA = "size long, first_rank long, end_rank long, copies long, sequence long, position long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    window: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces of up to `window` tokens.

    Returns one row per piece with `doc_id`, `start` (token offset in the document), `length`, the
    binary `ids` and `doc_tokens`. A null or empty text produces one piece containing only `eos_id`.
    Every row is treated as a document, including duplicates and rows with a null id. Other columns
    are ignored.
    """
    ids = concat(tokenize("text", tokenizer_file), pack_ids(eos_id)).alias("ids")
    tokenized = docs.select("doc_id", ids).withColumn("doc_tokens", count_ids("ids"))
    starts = sequence(lit(0).cast("bigint"), col("doc_tokens") - 1, lit(window))

    def split_tokens(token_ids: Column) -> Column:
        def extract_piece(start: Column) -> Column:
            piece_tokens = substring(token_ids, start * ID_BYTES + 1, window * ID_BYTES)
            return struct(start.alias("start"), piece_tokens.alias("ids"))

        return transform(starts, extract_piece)

    pieces = tokenized.select(
        "doc_id", "doc_tokens", inline(let(col("ids"), split_tokens))
    )
    return pieces.select(
        "doc_id", "start", count_ids("ids").alias("length"), "ids", "doc_tokens"
    )


def pack_pieces(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, depth: int = 4, bins: int = 256
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, from 0 with no gaps.

    Raises `ValueError` if any `length` is null or outside [1, `window`]. Existing `sequence_id` and
    `offset` columns are overwritten and all others are preserved. Duplicate rows each get a slot,
    pieces of equal length are assigned in arbitrary order, and empty input returns no rows. See
    `plan_layouts` for `depth` and `bins`.
    """
    salt = pmod(
        xxhash64(monotonically_increasing_id()), lit(get_shuffle_partitions(pieces))
    )
    # Materialize so that each piece's salt and generated id stay stable across task retries.
    salted = staged(
        pieces.select(
            struct("*").alias("piece"),
            col("length").cast("bigint").alias("size"),
            salt.alias("salt"),
            monotonically_increasing_id().alias("number"),
        )
    )
    valid_size = when(col("size").between(1, window), col("size"))
    histogram = dict(salted.groupBy(valid_size).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces have no length from 1 to {window}")
    slots = list(_assign_slots(plan_layouts(histogram, window, depth, bins)))
    plan = broadcast_if_small(
        create_local_dataframe(pieces.sparkSession, slots, _SLOTS_SCHEMA), len(slots)
    )
    ranked = _rank_within_size(salted)
    assigned = ranked.join(plan, "size").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    piece = (
        col("piece")
        .withField("sequence_id", expr("sequence + (rank - first_rank) DIV copies"))
        .withField("offset", expr("position + (rank - first_rank) % copies * size"))
    )
    return assigned.select(piece.alias("piece")).select("piece.*")


def build_sequences(
    packed_pieces: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`.

    `ids` is padded to `window` tokens unless the token count, `n_tokens`, is a power of two.
    `starts` and `doc_ids` hold each piece's offset and source document, for building attention
    masks.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = aggregate("parts.ids", pack_ids(), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    return sequences.select(
        "sequence_id",
        rpad(ids, (padded_length * ID_BYTES).cast("int"), pack_ids(pad_id)).alias(
            "ids"
        ),
        "n_tokens",
        col("parts.offset").alias("starts"),
        col("parts.doc_id").alias("doc_ids"),
    )


def _rank_within_size(salted: DataFrame) -> DataFrame:
    """Rank the pieces of each size from 0, salting the window because sizes may be skewed."""
    counts = salted.groupBy("size", "salt").count()
    rank_offset = F.sum("count").over(Window.partitionBy("size").orderBy("salt")) - col(
        "count"
    )
    local_rank = (
        row_number().over(Window.partitionBy("size", "salt").orderBy("number")) - 1
    )
    ranked = salted.withColumn("within", local_rank)
    joined = ranked.join(counts.withColumn("before", rank_offset), ["size", "salt"])
    return joined.select("piece", "size", (col("before") + col("within")).alias("rank"))


def _assign_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Assign consecutive rank ranges of each size to the layouts that contain that size."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for size, copies in layout.copies.items():
            first_rank = next_rank[size]
            next_rank[size] += copies * layout.repeats
            yield size, first_rank, next_rank[size], copies, sequence_id, offset
            offset += size * copies
        sequence_id += layout.repeats
