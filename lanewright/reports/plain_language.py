"""Natural-language queries against the star schema.

A *translator* is any function that converts a question to SQL. The default is
:func:`lanewright.reports.wording.translate`. To use a text-to-SQL service, pass a custom translator and give it the
output of :func:`lanewright.warehouse.glossary.describe_star` as context.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.operators.ranking import assign_global_positions
from lanewright.operators.reshape import create_literal_df
from lanewright.reports.adhoc import (
    register_star_views,
    prepare_query,
    reporting_errors,
)
from lanewright.reports.wording import translate
from lanewright.session import run_concurrently
from lanewright.sources.filesystem import scratch_path
from lanewright.sources.states import get_state_name_lookup
from lanewright.warehouse.star import Star

_OUTCOME_SCHEMA = "question_id BIGINT, question STRING, statement STRING, error STRING"
_ANSWER_ROW_SCHEMA = "question_id BIGINT, answer STRING, _slice INT, _counter BIGINT"


def answer_questions(
    star: Star,
    questions: Mapping[int, str],
    translator: Callable[[str], str] | None = None,
) -> DataFrame:
    """Translate questions, keyed by ID, to SQL and return every result row, with no row limit.

    The columns are ``question_id``, ``question``, ``statement``, ``row_no`` (1-based, in query order), ``answer``
    (the result row as JSON) and ``error``. A question that fails or has no results gets one row with a null ``row_no``.
    Statements are read-only, and a failed statement does not stop the others.
    """
    spark = star.state_names.sparkSession
    register_star_views(star, for_many_queries=True)
    translator = translator or partial(
        translate, states=dict(get_state_name_lookup(star.state_names).collect())
    )
    scratch_dir = scratch_path(spark)

    def write_answer(question_id: int) -> tuple[int, str, str | None, str | None]:
        statement = None
        try:
            statement = translator(questions[question_id])
            with reporting_errors():
                prepare_query(spark, statement).select(
                    F.lit(question_id).cast("long").alias("question_id"),
                    F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(
                        "answer"
                    ),
                    F.spark_partition_id().alias("_slice"),
                    F.monotonically_increasing_id().alias("_counter"),
                ).write.parquet(f"{scratch_dir}/{question_id}")
        except (ValueError, OSError) as error:
            return question_id, questions[question_id], statement, str(error)
        return question_id, questions[question_id], statement, None

    outcomes = run_concurrently(spark, write_answer, questions)
    answers_df = spark.read.schema(_ANSWER_ROW_SCHEMA).parquet(
        *(f"{scratch_dir}/{qid}" for qid, *_, error in outcomes if error is None)
    )
    outcomes_df = create_literal_df(spark, outcomes, _OUTCOME_SCHEMA)
    answered_df = assign_global_positions(answers_df, ["question_id"]).join(
        F.broadcast(outcomes_df), "question_id"
    )
    unanswered_df = outcomes_df.join(
        answers_df.select("question_id").distinct(), "question_id", "left_anti"
    )
    combined_df = answered_df.unionByName(
        unanswered_df, allowMissingColumns=True
    ).withColumnRenamed("position", "row_no")
    sorted_df = combined_df.orderBy("question_id", "row_no")
    return sorted_df.select(
        "question_id", "question", "statement", "row_no", "answer", "error"
    )
