"""Small synthetic metadata tables in which nearly every row is an edge case."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.jobs.school import WAREHOUSE_ROOT
from tableferry.sources.extracts import SCHEMAS

DATABASES = ["a", "A", "a.b", "É"]
TABLES = ["t", "T", "t ", "b.t", "", "é", "É", "x/y"]
COLUMN_NAMES = ["id", "ID", "update_time", "city", "é", "É", "a b", ""]
TYPES = [
    "int",
    "INT",
    "bigint",
    "double",
    "string",
    "decimal(12,2)",
    "decimal(38,0)",
    "date",
]
DECLARED_TYPES = [
    "INTEGER",
    "int(10) unsigned",
    "int4",
    " int",
    "point",
    "enum('int')",
    "date",
    "",
]
NAME_LISTS = [
    None,
    "",
    " , ",
    "id",
    "update_time",
    " id , city,",
    "id,id",
    "\tid",
    "id，city",
    "no",
]
DAYS = [
    "2024-02-26",
    "2024-02-27",
    "2024-02-29",
    "2024-03-01",
    "2024-03-02",
    "2023-02-29",
]

PARTITION_SPECS = [
    *(
        f"update_time='{day}'"
        for day in [*DAYS, "0000-01-01", "2024-2-28", "٢٠٢٤-02-28"]
    ),
    *(
        "update_time='2024-02-20', city='x:y'",
        "update_time='2024-02-21",
        "day='2024-02-22'",
    ),
    *(" update_time='2024-02-22'", "a='x', update_time='2024-02-23'"),
    *(
        "null",
        "NULL",
        "",
        "'",
        "a='",
        "a=''",
        "a='''",
        "a=1",
        "='x'",
        "é='x'",
        "a='x' ",
        "a='x'\n",
    ),
    *(
        "a='x',b='y'",
        "a='x', b",
        "a='x', b='y",
        "a='', b='y'",
        "a=', b='y'",
        ", a='x'",
        "a='x\ny'",
    ),
    *(
        "a='o'br', b=''",
        "a='__HIVE_DEFAULT_PARTITION__'",
        "a='x:y', b='1'",
        "a='%3A'",
        "a='1+1'",
    ),
]

PARTITION_NAMES = [
    *(f"update_time={day}" for day in DAYS),
    *(
        "a=x%3Ay/b=1",
        "a=x%3ay/b=1",
        "a=%253A",
        "a=1+1",
        "a=%E4%BA%91",
        "a=100%",
        "a=%4",
        "plain",
    ),
    *(
        "a=__HIVE_DEFAULT_PARTITION__",
        "a=o%27br/b=",
        "a=x/_temporary/0",
        "a=x/.hive-staging_1",
    ),
]

FILE_NAMES = [
    "p0.parquet",
    "p1.parquet",
    "_SUCCESS",
    ".p0.parquet.crc",
    "_x.parquet",
    "p.PARQUET",
]
FILE_SIZES = [0, 0, 1, 2**27, 2**27 + 1, 2**40]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Generate the edge-case tables and write each to `output_dir` as `NAME.parquet`."""
    write_tables(output_dir, _generate_edge_case_rows(random.Random(seed)))


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write the given metadata tables to `output_dir` as Parquet files."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    table_names = list(product(DATABASES, TABLES))

    def sample(items: list, fraction: float) -> list:
        return [item for item in items if rng.random() < fraction]

    def make_control_row(control_id: int) -> tuple:
        source = choice([*DATABASES, None]), choice([*TABLES, None])
        connection = (
            choice(["app", "app", "", None]),
            "made-up",
            choice(["db.invalid", "%s", None]),
        )
        target = choice([*DATABASES, *DATABASES, None]), choice([*TABLES, None])
        flags = choice([*["do"] * 6, "not", "Do", None]), choice(
            ["add", "notadd", "add ", None]
        )
        column_lists = choice(NAME_LISTS), choice([*NAME_LISTS, *["update_time"] * 5])
        union_flag = choice(["true", "false", "false", ""])
        return (
            control_id,
            *source,
            *connection,
            *target,
            *flags,
            *column_lists,
            union_flag,
        )

    def make_column_rows() -> list[tuple]:
        return [
            (*table, name, rng.randrange(3), choice(TYPES))
            for table in sample(table_names, 0.85)
            for name in sample(COLUMN_NAMES, 0.7)
        ]

    partitions = [
        (
            database,
            table,
            partition,
            f"{WAREHOUSE_ROOT}/{database}.db/{table}/{partition}",
        )
        for (database, table), partition in product(table_names, PARTITION_NAMES)
    ]
    paths = [
        f"{row[-1]}/{name}"
        for row in sample(partitions, 0.8)
        for name in sample(FILE_NAMES, 0.6)
    ]
    paths += [f"{partitions[0][-1]}/many{index}.parquet" for index in range(17)]
    paths += [
        "p.parquet",
        "/p.parquet",
        "a=b/p.parquet",
        f"{WAREHOUSE_ROOT}/a.db/p.parquet",
    ]
    return {
        "load_control": [
            make_control_row(control_id)
            for control_id in rng.sample(range(-50, 150), 120)
        ],
        "source_columns": make_column_rows(),
        "target_columns": [
            (*row, choice([None, None, 1, 2])) for row in make_column_rows()
        ],
        "load_ledger": [
            (".".join(source), ".".join(target), spec)
            for source, target in sample(list(product(table_names, table_names)), 0.025)
            for spec in rng.choices(PARTITION_SPECS, k=20)
        ],
        "catalog_partitions": [
            (*row[:-1], choice([row[-1], row[-1], f"{row[-1]}//", "/elsewhere"]))
            for row in sample(partitions * 2, 0.3)
        ],
        "warehouse_files": [
            (
                path,
                choice(FILE_SIZES),
                choice([datetime(2024, 2, 29, 23, 59), datetime(2024, 3, 1)]),
            )
            for path in paths
        ],
        "source_declarations": [
            (*row[:-1], choice(DECLARED_TYPES), choice([None] * 5 + [1, 2]))
            for row in make_column_rows()
        ],
    }
