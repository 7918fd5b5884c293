"""Find rows with null, blank or zero values and list the affected columns."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewright.functions.logic import all_matching_labels, any_of
from lanewright.functions.text import quoted
from lanewright.operators.dedup import row_locator
from lanewright.schema import get_type_family


def _build_problem_conditions(
    schema: StructType, exclude: Collection[str]
) -> dict[str, Column]:
    conditions = {}
    for field in schema:
        if field.name in exclude:
            continue
        column = F.col(quoted(field.name))
        type_family = get_type_family(field.dataType)
        conditions[f"{field.name}:null"] = column.isNull()
        if type_family == "text":
            conditions[f"{field.name}:blank"] = F.trim(column) == ""
        elif type_family == "number":
            conditions[f"{field.name}:zero"] = column == 0
    return conditions


def find_problem_rows(
    df: DataFrame, id_columns: list[Column | str], exclude: Collection[str] = ()
) -> DataFrame:
    """Return rows with null, blank or zero values, with ``problem_columns`` in schema order and ``n_problems``."""
    conditions = _build_problem_conditions(df.schema, exclude)
    problems_df = df.where(any_of(conditions.values())).select(
        *id_columns, all_matching_labels(conditions).alias("problem_columns")
    )
    return problems_df.withColumn("n_problems", F.size("problem_columns"))


def raw_problem_rows(raw_df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Find problem rows in the raw table. IDs may be duplicated or missing, so ``raw_row_ref`` identifies each row."""
    return find_problem_rows(
        raw_df, ["load_id", row_locator(raw_df).alias("raw_row_ref")], exclude
    )


def fact_problem_rows(fact_df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Find problem rows in the fact table. Exclude ``zero_entry_count`` to avoid flagging clean rows, where it is 0."""
    return find_problem_rows(fact_df, ["load_id"], exclude)
