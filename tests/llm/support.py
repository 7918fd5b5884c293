"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewright import crosscheck
from tests.support import assert_matches_sql, make_df

# Column names that operators use internally or add to their output.
CONFLICTING_COLUMNS = (
    "id label key row rows size score spans lot group piece block vector cell tile token_ids start length offset shard "
    "slot position copy component component_id rule verdict lang_pred predicted rank _slice a.b"
).split()


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi nu pe ra so ti vu we"
) -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame. IDs are sequential from 0 by default."""
    return make_df(
        spark,
        "doc_id bigint, text string",
        zip(ids, texts) if ids else enumerate(texts),
    )


def embeddings(
    spark: SparkSession,
    vectors: Iterable,
    ids: Iterable | None = None,
    kind: str = "double",
) -> DataFrame:
    """Create an embeddings DataFrame. IDs are sequential from 0 by default."""
    return make_df(
        spark,
        f"vec_id bigint, embedding array<{kind}>",
        zip(ids, vectors) if ids else enumerate(vectors),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using an in-memory union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def assert_matches_sql_file(
    result_df: DataFrame, data_dir: str, table: str, query_name: str
) -> None:
    """Assert that the result is non-empty and matches the named SQL file run against one table in ``data_dir``."""
    sql = f"WITH {table} AS (FROM '{data_dir}/{table}.parquet') FROM ({crosscheck.statement(query_name)})"
    assert assert_matches_sql(result_df, data_dir, sql) > 0
