"""Generate a copy of a data directory with injected edge cases. All corruption is synthetic test data."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lanewright.schema import RAW_SCHEMA, get_type_family

EDGE_CASE_LANES = [
    None,
    "",
    " -> ",
    "Aby,TX -> ",
    " -> Bel,TX",
    "Aby,TX -> -> Bel,TX",
    "Aby,TX->Bel,TX",
    "Aby,TX - Bel,TX",
    " Aby , tx  ->  Bel,tx ",
    "Aby,TX -> Bel,TX",
    "Aby,TX -> Aby,TX",
    "Aby,TX -> Cor,ME -> ",
    " -> Aby,TX -> Dal,ME",
    "aby,TX -> Bel,TX",
    "Aby,TX,dock 4 -> Bel,TX -> Cor,ME",
    "Aby,TX -> Bel,TX\n",
    "Aby,TX -> Bel,TX\t",
    "Aby 9,TX -> Bel,TX",
    "Aby,Té -> Bel,TX",
    "Ab y,ZZ -> 北,TX",
    "Aby|3:Bel,TX -> null,TX",
    "-",
    "a-b",
]
VALUES = {
    "text": [
        None,
        "",
        " ",
        "\t",
        " ",
        "null",
        "\\N",
        ' a,"b" ',
        "A",
        "a",
        "é",
        "é",
        "～",
        "😀",
        "x\ny",
    ],
    "number": [
        None,
        *map(
            Decimal,
            [
                "0",
                "0",
                "0.01",
                "-0.01",
                "100",
                "200",
                "200.01",
                "-350.5",
                "99999999.99",
            ],
        ),
    ],
    "boolean": [None, True, False],
    "timestamp": [
        None,
        datetime(2021, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 2, 29, 12, 0, 0, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(2025, 3, 31, 23, 59, 59, 999999),
    ],
}
EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        " ",
        '" "',
        '"a""b"',
        '"a"b',
        'a"b',
        '"open',
        "\\N",
        "a\\",
        '"x\\"',
        "#",
        "ü ",
    ),
    *(
        "1e3",
        "+12.5",
        "-0",
        "007",
        "1.234",
        '"1,200"',
        "12345678901234567",
        " 12 ",
        "12\t",
        "١٢",
    ),
    *(
        "2024-02-30 08:00:00",
        "2024-1-1 08:00:00",
        "2024-01-01T08:00:00",
        "2024-01-01",
        " 2024-03-10 02:30:00 ",
    ),
    *("TRUE", " y", "No ", "\tyes", "2"),
]


def _corrupt_loads(rows: list[dict], rng: random.Random) -> list[dict]:
    ids = [
        None,
        "",
        " ",
        "X",
        " X ",
        "x",
        "X\t",
        *(row["load_id"] for row in rows[:40]),
    ]
    pools = {
        field.name: VALUES[get_type_family(field.dataType)] for field in RAW_SCHEMA
    } | {"lane": EDGE_CASE_LANES, "load_id": ids}
    return [
        row
        | {
            name: rng.choice(pool)
            for name, pool in pools.items()
            if rng.random() < 0.08
        }
        for row in rows
    ]


def _corrupt_updates(rows: list[dict], rng: random.Random) -> list[dict]:
    updates = _corrupt_loads(
        list({row["update_id"]: row for row in rows}.values()), rng
    )
    for update in rng.sample(updates, len(updates) // 4):
        update["changed_at"] = rng.choice(
            [datetime(2025, 3, 20), update["exported_at"] - timedelta(hours=24)]
        )
    return updates + rng.choices(updates, k=50)


def _corrupt_lines(rows: list[dict], rng: random.Random) -> list[dict]:
    def corrupt_line(line: str) -> str:
        fields = line.split(",")
        fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        return ",".join(fields)

    header = next(row["line"] for row in rows if row["line_no"] == 1)
    records = [row["line"] for row in rows if row["line_no"] > 1]
    files = {
        -1: enumerate(records[:3], start=2),
        1001: enumerate(
            [header, *map(corrupt_line, records), "", "  ", header, *records[:20], ""],
            start=1,
        ),
        1002: enumerate([header], start=1),
        1003: enumerate(records[:3], start=1),
        1004: enumerate(["", *records[:2]], start=1),
        1005: zip([1, 5, 900_000], [header, records[0], "cut"]),
    }
    return rows + [
        {"file_id": file_id, "line_no": n, "line": line}
        for file_id, lines in files.items()
        for n, line in lines
    ]


def write_edge_case_tables(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    """Write copies of the four input tables with edge cases injected and rows shuffled."""
    rng = random.Random(seed)
    transforms = {
        "raw_loads": lambda rows: _corrupt_loads(rows + rows[:200], rng)
        + rows[:1] * 600,
        "load_updates": lambda rows: _corrupt_updates(rows, rng),
        "export_lines": lambda rows: _corrupt_lines(rows, rng),
        "state_names": lambda rows: rows,
    }
    for name, transform in transforms.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = transform(table.to_pylist())
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
