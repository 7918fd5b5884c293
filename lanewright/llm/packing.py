"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Pieces are hash-partitioned into groups of bounded size,
which also mixes the sources. Each group is packed independently: longest piece first, into the first sequence with
enough space. A tournament tree over the remaining capacities finds that sequence in logarithmic time.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewright.llm.batches import (
    column,
    repartition_without_coalescing,
    map_partitions,
    clean_text_column,
)
from lanewright.llm.bpe import ID_BYTES, Vocabulary, count_token_ids, encode
from lanewright.llm.crowded_ids import collapse_skewed_ids, explode_copies
from lanewright.sources.filesystem import materialize

SEQUENCE_LENGTH = 2_048
PIECES_PER_GROUP = 8_192


class TournamentTree:
    """Remaining capacities of an unbounded list of bins. Each internal node stores the maximum of its two children."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._levels = [[capacity]]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with enough space. Return the bin index and the item's offset within it."""
        if size > self._capacity:
            raise ValueError(
                f"No bin of capacity {self._capacity} has room for an item of size {size}."
            )
        if self._levels[-1][0] < size:
            self._levels = [
                *(level + [self._capacity] * len(level) for level in self._levels),
                [self._capacity],
            ]
        node = 0
        for level in reversed(self._levels[:-1]):
            node = 2 * node + (level[2 * node] < size)
        placement = node, self._capacity - self._levels[0][node]
        self._levels[0][node] -= size
        for children, parents in pairwise(self._levels):
            node //= 2
            parents[node] = max(children[2 * node], children[2 * node + 1])
        return placement


def _pack_first_fit(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign bins and offsets to pieces sorted by group. Only the group's tree is kept in memory, not its tokens."""
    tree = TournamentTree(capacity)
    current_group = None
    for batch in batches:
        placements = np.zeros((2, batch.num_rows), np.int64)
        for row, (group, length) in enumerate(
            zip(batch["group"].to_pylist(), batch["length"].to_pylist())
        ):
            if group != current_group:
                tree = TournamentTree(capacity)
                current_group = group
            placements[:, row] = tree.place(length)
        yield pa.record_batch(
            {
                "piece": batch["piece"],
                "group": batch["group"],
                "bin": placements[0],
                "offset": placements[1],
            }
        )


def _token_id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(ID_BYTES, "little")


def split_into_pieces(
    encoded: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Append ``end_id`` to each document and split it into full-length pieces plus a remainder.

    Returns the id, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens`` and ``token_ids``.
    A document with null or empty token ids produces only the end token.
    """
    terminated_ids = F.concat(
        F.coalesce(column(ids_column), F.lit(b"")), F.lit(_token_id_to_bytes(end_id))
    )
    docs = encoded.select(column(id_column).alias("id"), terminated_ids.alias("ids"))
    docs = docs.withColumn("doc_tokens", count_token_ids(F.col("ids")))
    start = F.explode(F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity)))
    piece_token_ids = F.substring(
        "ids", (F.col("start") * ID_BYTES + 1).cast("int"), F.lit(capacity * ID_BYTES)
    )
    return docs.withColumn("start", start).select(
        F.col("id").alias(id_column),
        "start",
        F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity)).alias("length"),
        "doc_tokens",
        piece_token_ids.alias("token_ids"),
    )


def pack_pieces(
    pieces: DataFrame,
    max_pieces: int,
    capacity: int = SEQUENCE_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` within it to pieces with an id, ``start`` and ``length``.

    ``max_pieces`` is the piece count or an upper bound on it, used to form groups of about ``group_pieces``. Ties in
    length are broken by the seeded hash that assigns groups, so the result does not depend on partitioning. Duplicate
    pieces are all placed, null lengths count as 0, and existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    n_groups = max(1, ceil(max_pieces / group_pieces))
    piece_hash = F.xxhash64(column(id_column), "start", F.lit(seed))
    bucketed = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"),
        F.coalesce("length", F.lit(0)).alias("length"),
        piece_hash.alias("lot"),
        F.pmod(piece_hash, F.lit(n_groups)).alias("group"),
    )
    sorted_pieces = repartition_without_coalescing(
        bucketed, ["group"]
    ).sortWithinPartitions("group", F.desc("length"), "lot")
    schema = StructType(
        [
            bucketed.schema["piece"],
            *StructType.fromDDL("group long, bin long, offset long"),
        ]
    )
    packed = map_partitions(sorted_pieces, partial(_pack_first_fit, capacity), schema)
    return packed.select(
        "piece.*",
        (F.col("bin") * n_groups + F.col("group")).alias("sequence_id"),
        "offset",
    )


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        column(id_column).alias("id"), clean_text_column(text_column).alias("text")
    )


def _build_salted_pieces(
    texts: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Encode and split texts into pieces with a ``key``: the id, salted to spread skewed ids across all groups."""
    if (collapsed := collapse_skewed_ids(texts)) is None:
        keyed = texts.select(F.struct("id").alias("key"), "text")
    else:
        keyed = explode_copies(collapsed).select(
            F.struct("id", "version", "copy").alias("key"), "text"
        )
    return split_into_pieces(encode(keyed, vocabulary), end_id, capacity, "key")


def _restore_id_column(packed: DataFrame, id_column: str) -> DataFrame:
    return packed.withColumn("key", F.col("key.id")).withColumnRenamed("key", id_column)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode, split and pack texts in one shuffle, returning the columns of ``split_into_pieces`` and ``pack_pieces``.

    Every token of every row appears in exactly one piece, even with very long texts, duplicate rows or null ids. A null
    or empty text produces only the end token. Other columns are ignored, and empty input produces no pieces.
    """
    texts = _select_texts(docs, id_column, text_column)
    # Each token is at least one byte, so byte length bounds the piece count without encoding twice.
    max_pieces = (
        texts.agg(F.sum(F.floor(F.octet_length("text") / capacity) + 1)).first()[0] or 0
    )
    pieces = _build_salted_pieces(texts, vocabulary, end_id, capacity)
    return _restore_id_column(
        pack_pieces(pieces, max_pieces, capacity, group_pieces, seed, "key"), id_column
    )


def plan_packing(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute a packing plan without shuffling token data, for data loaders that encode the texts themselves.

    Columns and edge cases match ``pack_documents``, except that the ``ids_crc32`` checksum replaces ``token_ids``.
    """
    pieces = _build_salted_pieces(
        _select_texts(docs, id_column, text_column), vocabulary, end_id, capacity
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    metadata = materialize(
        pieces.select("key", "start", "length", checksum, "doc_tokens")
    )
    return _restore_id_column(
        pack_pieces(metadata, metadata.count(), capacity, group_pieces, seed, "key"),
        id_column,
    )


def assemble_sequences(
    packed: DataFrame,
    pad_id: int,
    capacity: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
) -> DataFrame:
    """Aggregate packed pieces into rows of ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``token_ids``.

    Token ids are padded to ``capacity`` unless their count is a power of two, as those sequences can be batched as is.
    """
    pieces = F.array_sort(
        F.collect_list(F.struct("offset", column(id_column).alias("id"), "token_ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.call_function(
            "rpad",
            token_ids,
            (padded_length * ID_BYTES).cast("int"),
            F.lit(_token_id_to_bytes(pad_id)),
        ).alias("token_ids"),
    )
