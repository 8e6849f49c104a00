"""Generate a copy of the sample tables with injected edge-case values. Key constraints are preserved."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.files import NOW

# Key columns by table, which are never null or replaced with edge cases. Tables without keys also get duplicate rows.
KEYS = {
    "baskets": ["basket_id"],
    "case_reports": [],
    "catalog_snapshots": [
        "table_id",
        "snapshot_date",
        "db_name",
        "schema_name",
        "table_name",
        "kind",
    ],
    "contact_history": [],
    "contact_responses": [],
    "events": [],
    "insured_people": ["row_id"],
    "mart_sources": [],
    "process_log": ["id"],
    "specimens": ["specimen_id"],
    "table_loads": ["id"],
    "task_runs": ["task_run_id", "task_id"],
}
NESTED_KEYS = ("col_no", "index_id")
MUTATION_RATE = 0.15

_MICROSECOND = timedelta(microseconds=1)
_TIME_BOUNDARIES = [
    NOW,
    NOW - timedelta(days=7),
    *(datetime(2025, *day) for day in ((10, 14), (10, 11), (9, 16), (9, 2))),
]
_EDGE_CASE_TIMES = [
    boundary + offset
    for boundary in _TIME_BOUNDARIES
    for offset in (-_MICROSECOND, timedelta(0), _MICROSECOND)
]


def _edge_case_values(value):
    if isinstance(value, bool):
        return [not value]
    if isinstance(value, int):
        return [0, -1, 1]
    if isinstance(value, float):
        return [math.nan, math.inf, -math.inf, 0.0, -0.0, -value]
    if isinstance(value, str):
        return [
            "",
            f"{value} ",
            f"{value}\n",
            value.upper(),
            "\N{FULLWIDTH TILDE}",
            "\N{GRINNING FACE}",
            "it's",
        ]
    if isinstance(value, list):
        return [[], value[:1], value[::-1]]
    return _EDGE_CASE_TIMES


def _mutate_value(value, rng):
    if isinstance(value, list) and value and isinstance(value[0], dict):
        value = [_mutate_record(entry, NESTED_KEYS, rng) for entry in value]
    if value is None or rng.random() > MUTATION_RATE:
        return value
    return None if rng.random() < 0.3 else rng.choice(_edge_case_values(value))


def _mutate_record(record, keys, rng):
    return {
        name: value if name in keys else _mutate_value(value, rng)
        for name, value in record.items()
    }


def write_edge_case_tables(source_dir, target_dir, seed=0):
    rng = random.Random(seed)
    for name, keys in KEYS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [_mutate_record(row, keys, rng) for row in table.to_pylist()]
        if keys:
            for row in rows:
                row[keys[0]] += 2**62 * (row[keys[0]] % 3 - 1)
        else:
            rows += rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            f"{target_dir}/{name}.parquet",
            write_statistics=False,
        )
