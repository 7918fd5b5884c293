"""Test helpers for building small inputs and comparing results with DuckDB."""

import heapq
import inspect
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from importlib import import_module
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from lanewright import tuning
from lanewright.schema import RAW_SCHEMA, TIME, UPDATE_SCHEMA

INPUT_TABLES = ("raw_loads", "export_lines", "load_updates", "state_names")
QUERY_PACKAGES = "audits estimation plans profiling quality reports sources streaming warehouse".split()

# Low thresholds that force the small test tables through the large-input code paths.
LARGE_INPUT_CONF = {
    tuning.BROADCAST_BYTES.key: "0",
    tuning.SMALL_INPUT_BYTES.key: "0",
    tuning.ROWS_PER_TASK.key: "20",
    tuning.SMALL_GROUP_ROWS.key: "20",
    tuning.LINES_PER_CHUNK.key: "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# A delivered load with no data quality issues. Company and place names are fictional.
VALID_LOAD = {
    **{name: False for name in RAW_SCHEMA.names},
    "lane": "Aby,TX -> Bel,TX",
    "quote_date": "2024-01-01 08:00:00",
    "book_date": "2024-01-01 09:00:00",
    "source_date": "2024-01-01 10:00:00",
    "pickup_date": "2024-01-02 08:00:00",
    "delivery_date": "2024-01-03 08:00:00",
    "pickup_appointment_time": "2024-01-02 09:00:00",
    "delivery_appointment_time": "2024-01-03 09:00:00",
    "book_price": 1000,
    "source_price": 800,
    "pnl": 200,
    "equipment_type": "VAN",
    "carrier_rating": 4,
    "sourcing_channel": "portal",
    "carrier_dropped_us_count": 1,
    "carrier_name": "Carrier",
    "shipper_name": "Shipper",
}


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from Python values, accepting numbers for decimals and ISO strings for timestamps."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def coerce_value(value: Any, data_type: Any) -> Any:
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        return (
            datetime.fromisoformat(value)
            if data_type == TIME and isinstance(value, str)
            else value
        )

    row_dicts = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    records = [
        {field.name: coerce_value(row[field.name], field.dataType) for field in schema}
        for row in row_dicts
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def loads(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one raw load per dict of overrides to ``VALID_LOAD``. IDs default to L0, L1 and so on."""
    return make_df(
        spark,
        RAW_SCHEMA,
        (
            VALID_LOAD | {"load_id": f"L{n}"} | override
            for n, override in enumerate(overrides)
        ),
    )


def updates(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one update per dict of overrides, for load L0 by default. Each dict must include ``update_id``."""
    defaults = {
        "load_id": "L0",
        "changed_at": "2025-03-20 08:00:00",
        "exported_at": "2025-03-20 12:00:00",
    }
    return make_df(
        spark,
        UPDATE_SCHEMA,
        (VALID_LOAD | defaults | override for override in overrides),
    )


def make_csv_line(**fields: str) -> str:
    """Build one line of a CSV export, writing the given fields verbatim."""
    values = {
        **VALID_LOAD,
        "load_id": "L0",
        "lane": f'"{VALID_LOAD["lane"]}"',
        **fields,
    }
    return ",".join(str(values[name]) for name in RAW_SCHEMA.names)


HEADER = ",".join(name.removesuffix("_1") for name in RAW_SCHEMA.names)


def _order(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping each key to its column value, or to a tuple for several columns. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that ``df`` has the same rows as the DuckDB query, and return the row count.

    Doubles must match to nine significant digits; all other values must match exactly.
    """
    reference_rows = run_duckdb_query(data_dir, sql)
    columns = df.columns
    assert not reference_rows or sorted(reference_rows[0]) == sorted(columns)
    expected = sorted(
        (tuple(row[name] for name in columns) for row in reference_rows), key=_order
    )
    actual = sorted(map(tuple, df.collect()), key=_order)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for name, got, want in zip(columns, actual_row, expected_row):
            both_floats = isinstance(got, float) and isinstance(want, float)
            is_match = (
                math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
                if both_floats
                else got == want
            )
            assert is_match, f"{name} is {got!r} instead of {want!r} in {actual_row}"
    return len(actual)


def dijkstra(edges: Iterable[tuple], source: Any) -> dict:
    """Compute the minimum (distance, hops) from ``source`` to every other reachable node, in memory."""
    adjacency = defaultdict(list)
    for a, b, distance in edges:
        adjacency[a].append((b, distance))
        adjacency[b].append((a, distance))
    shortest, queue = {}, [(0, 0, source)]
    while queue:
        distance, hops, node = heapq.heappop(queue)
        if node not in shortest:
            shortest[node] = (distance, hops)
            for neighbour, weight in adjacency[node]:
                heapq.heappush(queue, (distance + weight, hops + 1, neighbour))
    del shortest[source]
    return shortest


def library_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public freight queries that run on a data directory, keyed by name."""
    queries = {}
    for package in QUERY_PACKAGES:
        module = import_module(f"lanewright.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


@contextmanager
def settings(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final executed plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_table_scans(dfs: Iterable[DataFrame], path: str) -> int:
    """Count scans of the table at ``path`` across the query plans of all the given DataFrames."""
    plans = (
        df.sparkSession._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        for df in dfs
    )
    return sum(plan.count(f"{path}]") for plan in plans)


def get_operator_input_columns(df: DataFrame, operator: str) -> list[set[str]]:
    """Return the input columns of each plan operator of the given type, such as ``Exchange``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#\d+", match))
        for match in re.findall(rf"\(\d+\) {operator}\nInput.*", plan)
    ]
