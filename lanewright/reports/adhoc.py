"""Ad hoc SQL queries against the star schema."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from lanewright.warehouse.star import ANALYTICS_TABLES, Star

DEFAULT_ROW_LIMIT = 200

# Matches Java method calls and script transforms in a parsed plan, plus dynamic identifiers, which could hide either.
_CODE_EXECUTION_PATTERN = re.compile(
    r'"nameParts":"\[(?:[^"]*, )?(?:reflect|try_reflect|java_method)\]","arguments"'
    r'|"class":"[\w.]*(?:ScriptTransformation|WithUnresolvedIdentifier)"',
    re.IGNORECASE,
)
_QUOTED_OR_SEMICOLON = re.compile(
    r"""('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/)|;""", re.DOTALL
)


class StatementError(ValueError):
    """Raised when a statement fails or is not a single read-only query."""


@contextmanager
def reporting_errors() -> Iterator[None]:
    """Re-raise Spark parsing, analysis and execution errors as :class:`StatementError`."""
    try:
        yield
    except ParseException as error:
        raise StatementError(
            f"Not a single read-only query: {error.getMessage()}"
        ) from error
    except PySparkException as error:
        raise StatementError(error.getMessage()) from error
    except Py4JJavaError as error:
        raise StatementError(error.java_exception.getMessage()) from error


def register_star_views(
    star: Star, names: Sequence[str] = ANALYTICS_TABLES, for_many_queries: bool = False
) -> None:
    """Register analytics tables as temporary views under their unqualified names in the star schema's session."""
    for name, table_df in star.tables(names).items():
        view_df = (
            star.for_many_passes(table_df)
            if for_many_queries and name == "fact_load"
            else table_df
        )
        view_df.createOrReplaceTempView(name)


def prepare_query(spark: SparkSession, statement: str) -> DataFrame:
    """Validate a single read-only statement and return its DataFrame without executing it.

    The SQL must parse as one statement that runs no external code. It is then wrapped in parentheses, where Spark's
    grammar only allows queries. This prevents changes to data or settings but does not replace read access control.
    """
    with reporting_errors():
        parsed_plan = (
            spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
        )
        if _CODE_EXECUTION_PATTERN.search(parsed_plan.toJSON()):
            raise StatementError(
                "Not a read-only query: it calls Java, runs a script or computes a name."
            )
        return spark.sql(
            "(\n"
            + _QUOTED_OR_SEMICOLON.sub(lambda match: match[1] or " ", statement)
            + "\n)"
        )


def query_star(star: Star, statement: str, limit: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Run a single read-only query against the star schema and return its first ``limit`` rows in order.

    Table names must be unqualified. The limit is part of the query plan, and only the tables named in the statement
    are built.
    """
    spark = star.stg_loads.sparkSession
    register_star_views(
        star, [name for name in ANALYTICS_TABLES if name in statement.lower()]
    )
    with reporting_errors():
        limited_df = prepare_query(spark, statement).limit(limit)
        return spark.createDataFrame(limited_df.toArrow(), limited_df.schema)
