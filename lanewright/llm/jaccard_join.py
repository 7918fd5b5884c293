"""An exact Jaccard self-join of documents on word shingles, using prefix filtering under several global token orders.

Two sufficiently similar sets share a prefix token under any global token order. The join generates candidates from
one order, prunes them with the other orders, and verifies the rest:

1. Compute a signature for each document: its set size, a set fingerprint, and its prefix in each order. Identical
   sets are linked immediately and deduplicated to one representative.
2. Join documents on the prefix tokens of the first order. When many share the same tokens, as near-duplicates and
   templates do, they are grouped into *blocks* of bounded size; every other document is a singleton block. Candidates
   are block pairs, so a hot token never produces one row per document pair.
3. Drop candidates whose prefixes are disjoint in any other order. No text has been shuffled up to this point.
4. Verify candidates in *tiles*, each holding the texts of one block (``host``) and the smaller blocks paired with it
   (``guest``). A task applies all filters to each document pair and computes exact overlaps for those that pass.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewright.functions.logic import all_of
from lanewright.llm.batches import column, map_groups, make_text_udf, clean_text_column
from lanewright.llm.components import connected_components
from lanewright.llm.crowded_ids import collapse_skewed_ids, explode_copies
from lanewright.llm.jaccard_tiles import JaccardConfig, sign, verify
from lanewright.llm.shingles import EXTRA_TOKENS, TokenOrders, count_shingles
from lanewright.operators.joins import Lookup, salted_join
from lanewright.operators.reshape import alias_columns
from lanewright.sources.filesystem import ScratchDir, materialize
from lanewright.tuning import IntSetting

# Target number of short documents per block. Longer documents are weighted by size.
BLOCK_DOCUMENTS = IntSetting("spark.lanewright.blockDocuments", 512)

_SHORT_DOCUMENT_SIZE = 512
_MIN_HOT_BUCKET_SIZE = 6
_SMALL_BLOCKS_PER_BLOCK = 8
_BLOCK_REPLICAS_PER_TASK = 64


class SimilarPairs(NamedTuple):
    """The result of a similarity join, with identical sets deduplicated to one representative.

    Attributes:
        links: ``a``, ``b`` and ``jaccard`` for every similar pair of representatives, with the smaller id first.
        copies: ``id`` and ``representative`` for every other non-empty document.
    """

    links: DataFrame
    copies: DataFrame


def _order_blocks_by_weight(one: Column, other: Column) -> list[Column]:
    """Order two ``(weight, block)`` structs so that the larger is the ``host`` and the smaller is the ``guest``."""
    host = F.greatest(one, other)
    guest = F.least(one, other)
    return alias_columns(
        {
            "host": host.block,
            "host_weight": host.weight,
            "guest": guest.block,
            "weight": guest.weight,
        }
    )


class _JaccardJoin:
    """The materialized intermediate tables of a join, and the stages that compute links from them."""

    def __init__(
        self,
        texts: DataFrame,
        width: int,
        threshold: float,
        orders: int,
        scratch: ScratchDir,
    ):
        if width < 1 or orders < 2 or not 0 < threshold <= 1:
            raise ValueError(
                "A join needs shingles of at least one word, two orders and a threshold in (0, 1]."
            )
        spark = texts.sparkSession
        token_orders = TokenOrders.from_counts(count_shingles(texts, width), orders)
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.measure = JaccardConfig(
            width, exact_threshold, spark.sparkContext.broadcast(token_orders)
        )
        self.texts = texts
        self.keep = scratch.keep
        self.other_prefixes = [f"prefix_{order}" for order in range(1, orders)]

        prefix_fields = "".join(f", {name} array<int>" for name in self.other_prefixes)
        schema = f"size long, sum_1 long, sum_2 long, prefix array<long>{prefix_fields}"
        signature = make_text_udf(spark, partial(sign, self.measure), schema)(
            F.col("text")
        )
        self.signatures = self.keep(
            texts.select("id", signature.alias("signature")).select("id", "signature.*")
        )
        valid = self.signatures.where(F.col("id").isNotNull() & (F.col("size") > 0))
        self.copies = self._copies(valid)
        join_keys = ["id", "sum_1", "sum_2"]
        representatives = Lookup(self.copies.select(join_keys), join_keys).join(
            valid, "left_anti", spread_by="id"
        )
        self.postings = self._shared_postings(
            representatives, token_orders.first_common_token
        )
        self.documents = self._anchored_documents()

    def _copies(self, signatures: DataFrame) -> DataFrame:
        """Map each exact duplicate to its ``representative``, the smallest id with the same shingle set."""
        fingerprints = signatures.select("id", "sum_1", "sum_2")
        groups = fingerprints.groupBy("sum_1", "sum_2").agg(
            F.min("id").alias("representative"), F.max("id").alias("last")
        )
        duplicate_groups = self.keep(
            groups.where(F.col("representative") < F.col("last")).drop("last")
        )
        members = Lookup(duplicate_groups, ["sum_1", "sum_2"]).join(
            fingerprints, "inner", spread_by="id"
        )
        return self.keep(members.where(F.col("id") != F.col("representative")))

    def _shared_postings(
        self, signatures: DataFrame, first_common_token: int
    ) -> DataFrame:
        """Build postings for the first order's prefix tokens, keeping those shared with a document of similar size.

        ``reach`` is the largest set size that can match if this token is among the first that the two sets share,
        which combines the length and positional filters. ``needed`` is the required number of such tokens. Common
        tokens are kept without checking their other postings, to avoid sending a hot token to a single task.
        """
        numerator, denominator = self.measure.threshold.as_integer_ratio()
        postings = signatures.select(
            "id", "size", F.posexplode("prefix").alias("place", "token")
        )
        is_common = F.col("token") >= first_common_token
        size = F.col("size")
        token_window = Window.partitionBy(
            "token", F.when(is_common, F.col("id")).otherwise(0)
        ).orderBy("size")
        has_smaller = F.lag(size).over(token_window) * denominator >= size * numerator
        has_larger = size * denominator >= F.lead(size).over(token_window) * numerator
        shared = postings.withColumn(
            "shared", is_common | has_smaller | has_larger
        ).where("shared")
        max_overlap = f"least(size, size - place + {EXTRA_TOKENS})"
        max_match_size = (
            f"{max_overlap} * {numerator + denominator} div {numerator} - size AS reach"
        )
        min_shared = f"least({EXTRA_TOKENS + 1}, size - size * {denominator - numerator} div {denominator}) AS needed"
        return self.keep(
            shared.selectExpr("token", "id", "size", max_match_size, min_shared)
        )

    def _anchored_documents(self) -> DataFrame:
        """Return documents that have postings, with their top hot-token count (``crowd``) and blocking key (``anchor``).

        Documents of similar size with the same two hottest ``tokens`` have the same blocking key and may share a block.
        """
        token_counts = self.postings.groupBy("token").agg(F.count("*").alias("crowd"))
        hot_token_lookup = Lookup(
            self.keep(token_counts.where(F.col("crowd") >= _MIN_HOT_BUCKET_SIZE)),
            "token",
        )
        hot_tokens = F.collect_set(
            F.when(F.col("crowd").isNotNull(), F.struct("crowd", "token"))
        )
        documents = (
            hot_token_lookup.join(self.postings, spread_by="id")
            .groupBy("id")
            .agg(
                F.max("size").alias("size"),
                F.max("crowd").alias("crowd"),
                F.slice(F.sort_array(hot_tokens, asc=False), 1, 2).alias("tokens"),
            )
        )
        shared_key = F.xxhash64("tokens", F.floor(F.log2("size")))
        blocking_key = F.when(F.col("crowd").isNull(), F.xxhash64("id")).otherwise(
            shared_key
        )
        return self.keep(
            documents.select(
                "id", "size", "crowd", "tokens", blocking_key.alias("anchor")
            )
        )

    def blocks(
        self,
        documents: DataFrame,
        groups: DataFrame | None = None,
        chained: bool = False,
    ) -> DataFrame:
        """Assign each document a ``block``. Documents known to be connected share a ``group`` with its own blocks.

        Large blocks reduce shuffle when all blocks are paired with each other. Chained or grouped blocks have few
        pairs, so they are made smaller to increase parallelism.
        """
        if groups is None:
            documents = documents.withColumn("group", F.lit(None).cast("long"))
        else:
            documents = Lookup(groups, "id").join(documents, spread_by="id")
        documents = documents.withColumn("anchor", F.xxhash64("anchor", "group"))
        weight = F.sum(F.greatest(F.col("size") / _SHORT_DOCUMENT_SIZE, F.lit(1)))
        key_weights = (
            documents.where(F.col("crowd").isNotNull())
            .groupBy("anchor")
            .agg(weight.alias("weight"))
        )
        weighted = (
            Lookup(self.keep(key_weights), "anchor")
            .join(documents, spread_by="id")
            .fillna({"weight": 1})
        )
        split_factor = F.when(
            F.lit(chained) | F.col("group").isNotNull(), _SMALL_BLOCKS_PER_BLOCK
        ).otherwise(1)
        n_blocks = F.ceil(
            F.col("weight") * split_factor / BLOCK_DOCUMENTS.of(documents)
        )
        block = F.xxhash64("anchor", F.pmod(F.xxhash64("id"), n_blocks))
        return self.keep(
            weighted.select(
                "id",
                "group",
                (F.col("weight") / n_blocks).alias("weight"),
                block.alias("block"),
            )
        )

    def chained_pairs(self, blocks: DataFrame) -> DataFrame:
        """Pair each block with the next by weight per blocking token, connecting most of a hot bucket with few pairs."""
        doc_tokens = self.documents.select(
            "id", F.explode("tokens.token").alias("token")
        ).join(blocks, "id")
        token_blocks = doc_tokens.select(
            "token", F.struct("weight", "block").alias("own")
        ).distinct()
        chained = token_blocks.withColumn(
            "next", F.lead("own").over(Window.partitionBy("token").orderBy("own"))
        )
        return chained.select(
            _order_blocks_by_weight(F.col("own"), F.col("next"))
        ).distinct()

    def open_pairs(self, blocks: DataFrame) -> DataFrame:
        """Return block pairs that share enough tokens within each other's size bounds, excluding same-group pairs.

        Each token's largest group appears on only one side of the join, so that group is never joined with itself.
        """
        by_block = self.postings.join(blocks, "id").groupBy(
            "token", "block", "weight", "group"
        )
        agg_exprs = (
            "min(size) AS size",
            "max(reach) AS reach",
            "min(needed) AS needed",
            "count(*) AS documents",
        )
        block_postings = self.keep(by_block.agg(*map(F.expr, agg_exprs)))
        grouped = block_postings.where(F.col("group").isNotNull())
        largest_groups = grouped.groupBy("token").agg(
            F.mode("group", deterministic=True).alias("group")
        )
        other_groups = grouped.join(largest_groups, ["token", "group"], "left_anti")
        token_matches = (
            block_postings.where(F.col("group").isNull())
            .unionByName(other_groups)
            .alias("a")
            .join(block_postings.alias("b"), "token")
            .where(
                "a.size <= b.reach AND b.size <= a.reach AND (a.block <> b.block OR a.documents > 1)"
            )
            .where(
                "IF(b.group IS NULL, a.group IS NULL AND a.block <= b.block, NOT a.group <=> b.group)"
            )
        )
        pairs = token_matches.groupBy(
            _order_blocks_by_weight(
                F.struct("a.weight", "a.block"), F.struct("b.weight", "b.block")
            )
        )
        has_min_overlap = F.expr("count(*) >= min(greatest(a.needed, b.needed))")
        return pairs.agg(has_min_overlap.alias("enough")).where("enough").drop("enough")

    def links(self, pairs: DataFrame, blocks: DataFrame, spanning: bool) -> DataFrame:
        """Prune block pairs with the other orders' prefix filters, then verify their documents in tiles.

        A tile's guest blocks total about the weight of its host block, so replicating the host at most doubles the
        shuffle size.
        """
        capacity = F.greatest(
            "host_weight", F.lit(BLOCK_DOCUMENTS.of(pairs) / _SMALL_BLOCKS_PER_BLOCK)
        )
        weight_offset = F.sum("weight").over(
            Window.partitionBy("host").orderBy("weight", "guest")
        ) - F.col("weight")
        tiled = self._confirmed(pairs, blocks).withColumn(
            "tile", F.floor(weight_offset / capacity)
        )
        schema = "a long, b long" if spanning else "a long, b long, jaccard double"
        documents = self._gather(self.keep(tiled), blocks, self.texts)
        return map_groups(
            documents, ["host", "tile"], partial(verify, self.measure, spanning), schema
        )

    def _confirmed(self, pairs: DataFrame, blocks: DataFrame) -> DataFrame:
        """Keep the block pairs that also share a prefix token in every other order."""

        def collect_tokens(side: Column, prefix: str) -> Column:
            return F.flatten(F.collect_list(F.when(side, F.col(prefix))))

        pairs = self.keep(pairs.withColumn("tile", F.col("guest")))
        prefixes = self._gather(
            pairs, blocks, self.signatures.select("id", *self.other_prefixes)
        )
        is_host = F.col("block") == F.col("host")
        is_guest = F.col("is_guest")
        has_overlap = all_of(
            F.arrays_overlap(
                collect_tokens(is_host, name), collect_tokens(is_guest, name)
            )
            for name in self.other_prefixes
        )
        confirmed = (
            prefixes.groupBy("host", "tile")
            .agg(has_overlap.alias("meet"))
            .where("meet")
        )
        return pairs.join(confirmed, ["host", "tile"], "left_semi")

    def _gather(self, tiled: DataFrame, blocks: DataFrame, df: DataFrame) -> DataFrame:
        """Join each tile to the rows of ``df`` for the documents in its host and guest blocks."""
        exploded = tiled.select(
            "host",
            "tile",
            F.posexplode(F.array("host", "guest")).alias("side", "block"),
        )
        tile_blocks = exploded.groupBy("host", "tile", "block").agg(
            (F.max("side") == 1).alias("is_guest")
        )
        doc_blocks = self.keep(
            blocks.join(
                exploded.select("block").distinct(), "block", "left_semi"
            ).select("id", "block")
        )
        rows = Lookup(doc_blocks, "id").join(df, "inner", spread_by="id").distinct()
        salted = tile_blocks.withColumn("number", F.xxhash64("host", "tile"))
        return salted_join(
            salted, rows, ["block"], "inner", "number", _BLOCK_REPLICAS_PER_TASK
        ).drop("number")


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        column(id_column).cast("long").alias("id"),
        clean_text_column(text_column).alias("text"),
    )


def _build_connecting_edges(join: _JaccardJoin, scratch: ScratchDir) -> DataFrame:
    """Build edges ``a - b`` that yield the same connected components as the full set of links.

    Large hot buckets are first connected by chaining their blocks. Pairs that end up in the same group are not
    compared again.
    """
    edges = join.copies.select("id", "representative")
    groups = None
    limit = BLOCK_DOCUMENTS.of(join.texts)
    hot_docs = join.documents.where(F.col("crowd") > limit)
    if not hot_docs.isEmpty():
        blocks = join.blocks(hot_docs, chained=True)
        components = connected_components(
            join.links(join.chained_pairs(blocks), blocks, spanning=True), scratch
        )
        large_components = scratch.keep(
            components.groupBy("component")
            .count()
            .where(2 * F.col("count") > limit)
            .drop("count")
        )
        members = Lookup(large_components, "component").join(
            components, "left_semi", spread_by="node"
        )
        edges = edges.union(components)
        groups = members.select("node", "component").toDF("id", "group")

    blocks = join.blocks(join.documents, groups)
    return edges.union(join.links(join.open_pairs(blocks), blocks, spanning=True)).toDF(
        "a", "b"
    )


def _label_components(
    join: _JaccardJoin, edges: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return each row's ``id``, ``size`` and ``component``. Rows with a null id bypass the join."""
    components = connected_components(edges, scratch).withColumnRenamed("node", "id")
    rows = join.signatures.select("id", "size")
    labelled = Lookup(components, "id").join(
        rows.where("id IS NOT NULL"), spread_by="id"
    )
    all_rows = labelled.unionByName(rows.where("id IS NULL"), allowMissingColumns=True)
    return all_rows.withColumn("component", F.coalesce("component", "id"))


def _label_components_with_skewed_ids(
    collapsed: DataFrame,
    create_join: Callable[[DataFrame], _JaccardJoin],
    scratch: ScratchDir,
) -> DataFrame:
    """Like ``_label_components``, but join each text of a skewed id under a surrogate id linked to the original."""
    versions = scratch.keep(
        collapsed.where("version IS NOT NULL").selectExpr(
            "version AS id", "id AS owner", "copies"
        )
    )
    join = create_join(
        collapsed.select(F.coalesce("version", "id").alias("id"), "text")
    )
    labelled = _label_components(
        join,
        _build_connecting_edges(join, scratch).union(versions.select("id", "owner")),
        scratch,
    )
    with_original_ids = (
        Lookup(versions, "id").join(labelled, spread_by="id").fillna({"copies": 1})
    )
    rows = scratch.keep(
        with_original_ids.withColumn("owner", F.coalesce("owner", "id"))
    )
    min_ids = scratch.keep(
        rows.groupBy("component")
        .agg(F.min("owner").alias("least"))
        .where("least <> component")
    )
    relabelled = Lookup(min_ids, "component").join(rows, spread_by="id")
    return explode_copies(relabelled).selectExpr(
        "owner AS id", "size", "coalesce(least, component) AS component"
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarPairs:
    """List every similar pair of distinct shingle sets, for review.

    See ``find_similarity_groups`` for parameters and edge cases. The number of links is quadratic in the size of a
    near-duplicate cluster; deduplication needs only the groups.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        join = _JaccardJoin(
            _select_texts(docs, id_column, text_column),
            width,
            threshold,
            orders,
            scratch,
        )
        blocks = join.blocks(join.documents)
        links = join.links(join.open_pairs(blocks), blocks, spanning=False)
        return SimilarPairs(
            materialize(links),
            materialize(join.copies.select("id", "representative").distinct()),
        )


def find_similarity_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group the documents that are connected by a Jaccard similarity of at least ``threshold``.

    Returns each input row's integer id, ``n_shingles`` and ``component_id`` (the smallest id in its group).
    Shingles have ``width`` words, and ``orders`` is the number of token orders used for prefix filtering.

    Null or blank text has no shingles and matches nothing. Texts are never truncated, and the threshold is inclusive.
    Rows with the same id always share a group, even if the id is heavily skewed, and a row with a null id has no
    group. Other columns are ignored, and empty input produces an empty result.
    """
    texts = _select_texts(docs, id_column, text_column)
    with ScratchDir(docs.sparkSession) as scratch:
        create_join = partial(
            _JaccardJoin,
            width=width,
            threshold=threshold,
            orders=orders,
            scratch=scratch,
        )
        if (collapsed := collapse_skewed_ids(texts.where("id IS NOT NULL"))) is None:
            join = create_join(texts)
            result = _label_components(
                join, _build_connecting_edges(join, scratch), scratch
            )
        else:
            all_rows = collapsed.unionByName(
                texts.where("id IS NULL"), allowMissingColumns=True
            )
            result = _label_components_with_skewed_ids(all_rows, create_join, scratch)
        return materialize(result).toDF(id_column, "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_similarity_groups``, with its columns unchanged.

    If several rows have that id, one whose text sorts first is kept. Rows with a null id or no words are not treated
    as near-duplicates.
    """
    groups = find_similarity_groups(
        docs, width, threshold, orders, id_column, text_column
    ).toDF("id", "size", "component")
    id_stats = (
        groups.dropna()
        .groupBy("id")
        .agg(F.count("*").alias("rows"), F.min("component").alias("component"))
    )
    duplicates = materialize(id_stats.where("id <> component OR rows > 1"))
    rows = docs.select(
        column(id_column).cast("long").alias("id"), F.struct("*").alias("row")
    )
    repeated_ids = Lookup(duplicates.where("rows > 1").select("id"), "id")
    if not repeated_ids.table.isEmpty():
        min_text_row = F.min_by("row", F.struct(F.col("row")[text_column]))
        deduped = (
            repeated_ids.join(rows, "left_semi", spread_by="id")
            .groupBy("id")
            .agg(min_text_row)
        )
        rows = repeated_ids.join(rows, "left_anti", spread_by="id").union(deduped)
    ids_to_drop = Lookup(duplicates.where("id <> component").select("id"), "id")
    return ids_to_drop.join(rows, "left_anti", spread_by="id").select("row.*")
