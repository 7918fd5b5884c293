"""Helpers for running NumPy code on Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import lanewright
from lanewright.functions.text import quoted
from lanewright.llm.arrays import TextBatch, lengths_to_offsets
from lanewright.sources.filesystem import ScratchDir, write_bytes

CHUNK_BYTES = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and set a small Arrow batch size unless one is already configured.

    Both the executor and its Python worker hold each batch off-heap, and neither releases that memory.
    Long texts fill Spark's default batch size, costing hundreds of megabytes per executor with no speedup here.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application.

    Skipped when running from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(lanewright.__file__).parent
    if spark.sparkContext in _initialized_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = ScratchDir(spark).path
    zip_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _initialized_contexts.add(spark.sparkContext)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains a dot."""
    return F.col(quoted(name))


def clean_text_column(name: str) -> Column:
    """Sanitize a text column for batch processing: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[TextBatch]:
    """Yield batches of up to ``max_bytes`` without splitting any text. An oversized text gets its own batch."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield TextBatch.of(texts[start:end])
        start = end


def make_text_udf(
    spark: SparkSession, func: Callable[[TextBatch], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a batch function that returns one value per text as an Arrow UDF over a non-null column.

    Only that column is serialized to Python. Memory usage scales with ``CHUNK_BYTES`` or the longest text.
    """
    prepare_workers(spark)

    def evaluate(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return F.arrow_udf(evaluate, return_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Prepare the workers to run this library, then apply ``func`` with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    group_cols: list[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Prepare the workers, then apply ``func`` per group with ``applyInArrow``. The caller must bound group sizes."""
    prepare_workers(df.sparkSession)
    return (
        repartition_without_coalescing(df, group_cols)
        .groupBy(*group_cols)
        .applyInArrow(lambda table: func(table), schema)
    )


def repartition_without_coalescing(
    df: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def expand_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add struct fields as top-level columns, replacing any existing columns with the same names."""
    return df.withColumns({name: struct[name] for name in field_names})
