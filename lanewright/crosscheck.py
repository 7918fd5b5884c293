"""Independent SQL reference implementations of the queries, used to validate results on a sample with DuckDB.

Each ``sql/<name>.sql`` file is stored next to the code it validates. It can select from the input tables and from any
other such file by name. ``<name>__on__<other>`` runs ``<name>`` with ``<other>`` substituted for ``raw_loads``.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_RELATION_PATTERN = re.compile(r"(?<=FROM |JOIN )\w+")
_ON_SEPARATOR = "__on__"


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def _text(relation: str) -> str:
    name, _, source = relation.partition(_ON_SEPARATOR)
    substitutions = (
        {
            "raw_loads": source,
            **{other: other + _ON_SEPARATOR + source for other in definitions()},
        }
        if source
        else {}
    )
    return _RELATION_PATTERN.sub(
        lambda match: substitutions.get(match[0], match[0]), definitions()[name]
    )


def _find_dependencies(sql: str) -> list[str]:
    return [
        relation
        for relation in _RELATION_PATTERN.findall(sql)
        if relation.partition(_ON_SEPARATOR)[0] in definitions()
    ]


def inline_dependencies(sql: str) -> str:
    """Inline the referenced SQL files as CTEs so the statement depends only on the input tables."""
    dependencies = {}
    pending = _find_dependencies(sql)
    while pending:
        relation = pending.pop()
        if relation not in dependencies:
            dependencies[relation] = _find_dependencies(_text(relation))
            pending += dependencies[relation]
    ctes = [
        f"{name} AS MATERIALIZED (\n{_text(name)})"
        for name in TopologicalSorter(dependencies).static_order()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def statement(name: str) -> str:
    """Return the SQL for the named query with its dependencies inlined."""
    return inline_dependencies(definitions()[name])
