"""Structured query requests against the star schema, and their compilation to SQL.

The SQL pre-aggregates the fact table by dimension key, so a high-volume lane or shipper does not skew the joins.
"""

from dataclasses import dataclass, field
from typing import NamedTuple

from lanewright.functions.text import to_sql_literal
from lanewright.schema import PRICE_METRICS
from lanewright.warehouse.glossary import GLOSSARY

_DIMENSION_BY_ATTRIBUTE = {
    attribute: (table, key)
    for table in ("dim_lane", "dim_shipper", "dim_carrier", "dim_equipment")
    for key, *attributes in [GLOSSARY[table]]
    for attribute in attributes
}
# SQL expressions for grouping attributes that are not stored as columns.
_DERIVED_ATTRIBUTES = {
    "year": "year(delivery_date)",
    "quarter": "concat(year(delivery_date), '-Q', quarter(delivery_date))",
    "month": "date_format(to_date(delivery_date), 'yyyy-MM')",
    "status": "CASE WHEN is_delivered THEN 'delivered' WHEN load_was_cancelled THEN 'cancelled' END",
}


class Measure(NamedTuple):
    """A two-stage aggregate: ``parts`` are computed on fact rows, and ``formula`` combines them as ``{0}``, ``{1}``."""

    name: str
    parts: tuple[str, ...]
    formula: str
    attribute: str | None = None


def count_of(flag: str | None) -> Measure:
    """Build a measure that counts all loads, or only those with ``flag`` set."""
    name = (
        f"{flag.removeprefix('is_').removeprefix('load_was_')}_loads"
        if flag
        else "loads"
    )
    return Measure(
        name, (f"count_if({flag})" if flag else "count(*)",), "coalesce(sum({0}), 0)"
    )


def share_of(flag: str) -> Measure:
    """Build a measure for the percentage of loads with ``flag`` set."""
    return Measure(
        "percent_of_loads",
        (f"count_if({flag})", "count(*)"),
        "try_divide(100 * sum({0}), sum({1}))",
    )


def distinct_count_of(attribute: str) -> Measure:
    """Build a measure that counts the distinct values of an attribute across loads."""
    return Measure(
        f"{attribute}_count", ("count(*)",), f"count(DISTINCT {attribute})", attribute
    )


def amount_of(
    agg_func: str, column: str, per_mile: bool, exclude_outliers: bool
) -> Measure:
    """Build a measure for the ``sum``, ``avg``, ``median``, ``min`` or ``max`` of a price or mileage column."""
    predicates = (
        [f"NOT {column}_outlier_flag"]
        if exclude_outliers and column in PRICE_METRICS
        else []
    )
    if agg_func in ("avg", "median"):
        predicates += [
            f"{column} <> 0",
            *(["NOT price_analysis_exclude_flag"] if column in PRICE_METRICS else []),
        ]

    def nullify_excluded(expr: str) -> str:
        return f"IF({' AND '.join(predicates)}, {expr}, NULL)" if predicates else expr

    if per_mile and agg_func == "sum":
        parts = (
            f"sum({nullify_excluded(column)})",
            f"sum({nullify_excluded('mileage')})",
        )
        return Measure(
            f"{column}_per_mile", parts, "try_divide(double(sum({0})), sum({1}))"
        )
    name = f"{'total' if agg_func == 'sum' else agg_func}_{column}{'_per_mile' if per_mile else ''}"
    expr = nullify_excluded(f"try_divide({column}, mileage)" if per_mile else column)
    if agg_func == "avg":
        return Measure(
            name,
            (f"sum({expr})", f"count({expr})"),
            "try_divide(double(sum({0})), sum({1}))",
        )
    if agg_func == "median":
        # The amount, rounded to cents, becomes a grouping key, so the median is computed from a frequency table.
        return Measure(
            name,
            (f"round({expr}, 2)", "count(*)"),
            "percentile({0}, 0.5, coalesce({1}, 0))",
        )
    return Measure(name, (f"{agg_func}({expr})",), agg_func + "({0})")


@dataclass
class Request:
    """A query for one measure over a filtered set of loads.

    Attributes:
        conditions: SQL predicates, keyed by the columns or subject they filter.
        groups: The attributes to group by.
        sides: The attribute values to compare. Each gets a row, even if it has no loads.
        period: The time grain to group by.
        trend: Whether to include the period-over-period change. If so, undated loads are excluded.
        ranking: The measure to sort groups by. The result is limited to ``size`` groups, if set.
        minimum: A count measure and the minimum value a group must reach, applied as a HAVING clause.
    """

    shown: Measure = count_of(None)
    conditions: dict[tuple[str, ...], str] = field(default_factory=dict)
    groups: list[str] = field(default_factory=list)
    sides: dict[str, list[str]] = field(default_factory=dict)
    period: str | None = None
    trend: bool = False
    ranking: Measure | None = None
    ascending: bool = False
    size: int | None = None
    minimum: tuple[Measure, int] | None = None

    def require(self, subject: str | tuple[str, ...], condition: str) -> None:
        """Add a filter. A different filter on the same subject is rejected, as applying both is rarely intended."""
        columns = (subject,) if isinstance(subject, str) else subject
        if self.conditions.setdefault(columns, condition) != condition:
            raise ValueError(f"The question restricts {columns[0]} in two ways.")

    def select(self, columns: list[str], values: list[str], as_sides: bool) -> None:
        """Filter to rows where any of the columns is in ``values``, and compare the values if ``as_sides`` is set."""
        literals = [to_sql_literal(value) for value in dict.fromkeys(values)]
        predicates = (
            f"{_DERIVED_ATTRIBUTES.get(column, column)} IN ({', '.join(literals)})"
            for column in columns
        )
        self.require(tuple(columns), f"({' OR '.join(predicates)})")
        if as_sides:
            if len(columns) > 1:
                raise ValueError(
                    "Places can be compared as pickup or as delivery places; say which."
                )
            self.groups += columns
            self.sides[columns[0]] = literals

    def statement(self) -> str:
        """Compile the request to a single SQL query over the star schema."""
        sort_measure = self.ranking or self.shown
        groups_sql = self._select(self.groups, [self.shown, sort_measure], self.minimum)
        if self.groups:
            sort_terms = [
                f"{sort_measure.name} {'ASC' if self.ascending else 'DESC'}",
                *self.groups,
            ]
            groups_sql += " ORDER BY " + ", ".join(
                f"{term} NULLS LAST" for term in sort_terms
            )
        if self.size is not None:
            groups_sql += f" LIMIT {self.size}"
        if not self.period:
            return groups_sql

        keys = [*self.groups, self.period]
        measure_name = self.shown.name
        periods_sql = f"({self._select(keys, [self.shown])}) AS periods"
        if self.ranking or self.minimum:
            join_condition = " AND ".join(
                f"periods.{key} <=> chosen.{key}" for key in self.groups
            )
            periods_sql += f" SEMI JOIN ({groups_sql}) AS chosen ON {join_condition}"
        order_by = "ORDER BY " + ", ".join(f"{key} NULLS LAST" for key in keys)
        if not self.trend:
            return f"SELECT * FROM {periods_sql} {order_by}"
        partition_by = f"PARTITION BY {', '.join(self.groups)} " if self.groups else ""
        change_expr = f"{measure_name} - lag({measure_name}) OVER ({partition_by}ORDER BY {self.period})"
        return f"SELECT *, {change_expr} AS change FROM {periods_sql} WHERE {self.period} IS NOT NULL {order_by}"

    def _select(
        self,
        keys: list[str],
        measures: list[Measure],
        minimum: tuple[Measure, int] | None = None,
    ) -> str:
        required_measures = [*measures, *([minimum[0]] if minimum else [])]
        parts = list(
            dict.fromkeys(
                part for measure in required_measures for part in measure.parts
            )
        )

        def build_final_agg(measure: Measure) -> str:
            return measure.formula.format(
                *(f"part_{parts.index(part)}" for part in measure.parts)
            )

        def build_where(on_dimension: bool) -> str:
            predicates = [
                sql
                for columns, sql in self.conditions.items()
                if (columns[0] in _DIMENSION_BY_ATTRIBUTE) == on_dimension
            ]
            return f" WHERE {' AND '.join(predicates)}" if predicates else ""

        dim_filter_columns = [
            columns[0]
            for columns in self.conditions
            if columns[0] in _DIMENSION_BY_ATTRIBUTE
        ]
        attributes = dict.fromkeys(
            [
                *keys,
                *dim_filter_columns,
                *(measure.attribute for measure in measures if measure.attribute),
            ]
        )
        join_keys = dict(
            _DIMENSION_BY_ATTRIBUTE[name]
            for name in attributes
            if name in _DIMENSION_BY_ATTRIBUTE
        )
        fact_exprs = [
            f"{_DERIVED_ATTRIBUTES.get(name, name)} AS {name}"
            for name in attributes
            if name not in _DIMENSION_BY_ATTRIBUTE
        ]
        inner_select = ", ".join(
            [
                *join_keys.values(),
                *fact_exprs,
                *(f"{part} AS part_{n}" for n, part in enumerate(parts)),
            ]
        )
        source_sql = (
            f"(SELECT {inner_select} FROM fact_load{build_where(False)} GROUP BY ALL)"
        )
        source_sql += "".join(
            f" LEFT JOIN {table} USING ({key})" for table, key in join_keys.items()
        ) + build_where(True)
        for name, literals in self.sides.items():
            source_sql = f"(SELECT * FROM {source_sql}) RIGHT JOIN (VALUES {', '.join(literals)}) AS sides({name}) USING ({name})"

        outer_select = ", ".join(
            [
                *keys,
                *(
                    f"{build_final_agg(measure)} AS {measure.name}"
                    for measure in dict.fromkeys(measures)
                ),
            ]
        )
        group_by = f" GROUP BY {', '.join(keys)}" if keys else ""
        having = (
            f" HAVING {build_final_agg(minimum[0])} >= {minimum[1]}" if minimum else ""
        )
        return f"SELECT {outer_select} FROM {source_sql}{group_by}{having}"
