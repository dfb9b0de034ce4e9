"""Generate a small export of the mill's data lake covering the edge cases its format allows.

All data is synthetic, including the malformed names and values.
"""

import random
from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import make_lineage, stamp
from varve.queries.mill import (
    DEPOT_STOCK,
    LINES,
    LOGGED_TABLES,
    ORDERS,
    SCANS,
    STAGING_ROOT,
    STORE_STOCK,
    STYLES,
    MillTable,
)
from varve.sources.registry import REGISTRY_COLUMNS

_ORDER_NOS = [
    None,
    "",
    " ",
    "WO1",
    "wo1",
    "WO1 ",
    "WO01",
    "😀",
    "ｗ",
    *(f"W{n}" for n in range(40)),
]
_TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf\n",
    "\\",
    "均码",
    "a=b",
]
_VALUES_BY_COLUMN = {
    "order_no": _ORDER_NOS,
    "former_no": [None] * 300 + _ORDER_NOS,
    "line_no": [None, "1", "01", "2"],
    "order_qty": [
        None,
        "",
        "7",
        " -7 ",
        "+7",
        "007",
        "7\n",
        "\t7",
        "٧",
        "1.0",
        "-0",
        "2147483647",
    ]
    + ["2147483648", "-2147483648", "9999999999", "10000000000", "0" * 30 + "5"],
    "unit_price": [
        None,
        "",
        "1",
        "1.",
        ".5",
        "-1.5",
        " 1.25 ",
        "1.255",
        "99999999.99",
        "1e2",
    ]
    + ["NaN", "000000001"],
    "due_date": [
        None,
        "",
        "2024-02-29",
        "2023-02-29",
        " 2024-01-05 ",
        "2024-1-5",
        "0000-01-01",
    ]
    + ["0001-01-01", "1582-10-10", "9999-12-31", "2024-01-05T00"],
}
_TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "2023-11-27 23:59:59.999",
        "2023-11-28 00:00:00.000",
        "2023-12-01 10:00:00.000",
        "2023-12-15 11:00:00.000",
        "2023-12-15 12:00:00.000",
        "2023-12-15 12:00:00.001",
        "2023-12-15 13:00:00.000",
        "2023-12-17 23:59:59.997",
        "2023-12-18 00:00:00.000",
        "2023-12-24 23:59:59.999",
        "2023-12-25 00:00:00.000",
        "2023-12-28 08:00:00.000",
        "2023-12-30 08:00:00.000",
        "2023-12-31 00:00:00.000",
        "2023-12-31 23:30:00.000",
        "2024-01-01 00:00:00.000",
        "2024-01-01 13:59:59.999",
        "2024-01-01 14:00:00.000",
        "2024-01-03 01:00:00.000",
    )
]
_LOAD_TIMES = [datetime(2023, 11, 27), datetime(2023, 12, 18)]
_INVALID_FILE_NAMES = [
    "20231301-000000000.csv",
    "20230229-000000000.csv",
    "20231201-240000000.csv",
    "20231201-235960000.csv",
    "20231201-000000000.CSV",
    "20231201-000000000.csv\n",
    "20231201-000000000 (1).csv",
    "２0231201-000000000.csv",
    "LOAD00000001.csv",
    "FULLLOAD-20231201-000000000-LOAD1.csv",
    "20231201-000000000-LOAD00000001.csv",
    "100% [final] + {more}.csv",
    "_SUCCESS",
    "copy at 12:30.csv",
]
_NEW_TABLES = [
    MillTable(
        "MILL/staging/DYE_LOT", ("lot_cd", "cdc_year", "file_path", "cells", "_1", "2")
    ),
    MillTable("MILL/A [b] 5%+/C=D", ("k", "fields")),
]

_LINEAGE_FIELDS = [
    *(
        (name, pa.string())
        for name in ("op", "cdc_filename", "cdc_file_seq", "cdc_last_modified")
    ),
    *((name, pa.int32()) for name in ("cdc_year", "cdc_month", "cdc_day")),
]
_TIMESTAMP_TYPE = pa.timestamp("us")
_SCHEMAS = {
    "staging_files": [
        ("file_path", "string"),
        ("arrived_at", _TIMESTAMP_TYPE),
        ("file_text", "string"),
    ],
    "staging_uploads": [
        ("file_path", "string"),
        ("piece_no", "int64"),
        ("arrived_at", _TIMESTAMP_TYPE),
    ]
    + [("piece_text", "string")],
    "key_registry": [(name, "string") for name in REGISTRY_COLUMNS],
    "lake_objects": [
        ("object_path", "string"),
        ("size_bytes", "int64"),
        ("modified_at", _TIMESTAMP_TYPE),
    ],
    "events": [("event_id", "int64"), ("ts", _TIMESTAMP_TYPE), ("user_id", "int64")]
    + [("event_type", "string"), ("value", "double"), ("props", "string")],
}
for _table in LOGGED_TABLES:
    _log = [(name, "string") for name in _table.columns] + _LINEAGE_FIELDS
    _SCHEMAS[f"{_table.export}_log"] = _log
    _SCHEMAS[f"{_table.export}_snapshots"] = [*_log, ("cdc_snapshot_date", pa.date32())]


def write_edge_case_export(output_dir: Path, seed: int = 0) -> None:
    """Write all export tables with rows sampled from the edge-case values."""
    rng = random.Random(seed)
    tables = {
        "staging_files": _staged_files(rng),
        "key_registry": _registry(),
        "lake_objects": _lake_objects(rng),
        "events": _user_events(rng),
    }
    snapshot_days = {ORDERS: (15, 30, 31), LINES: (20, 27), SCANS: (30, 31)}
    for table, days in snapshot_days.items():
        log_rows = tables[f"{table.export}_log"] = _log_rows(rng, table)
        snapshot_dates = [date(2023, 12, day) for day in days]
        tables[f"{table.export}_snapshots"] = _snapshot_rows(
            rng, table, log_rows, snapshot_dates
        )
    write_export(output_dir, **tables, staging_uploads=_uploads(rng))


def write_export(output_dir: Path, **tables: list[tuple]) -> None:
    """Write each table's rows to Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, fields in _SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _random_values(
    rng: random.Random, columns: tuple[str, ...] | list[str]
) -> list[str | None]:
    return [rng.choice(_VALUES_BY_COLUMN.get(name, _TEXTS)) for name in columns]


def _random_op(rng: random.Random) -> str | None:
    return rng.choice([*"IIIUUUUUDDDS", None, "u", "U ", "X"])


def _file_names() -> list[tuple[str, datetime]]:
    change_files = [(f"{stamp(time)}.csv", time) for time in _TIMES]
    return change_files + [
        (f"FULLLOAD-{stamp(time)}-LOAD{segment:08d}.csv", time)
        for time, segments in zip(_LOAD_TIMES, [(0, 1, 2, 5), (2, 3)])
        for segment in segments
    ]


def _log_rows(rng: random.Random, table: MillTable) -> list[tuple]:
    rows = []
    for name, time in _file_names():
        for position in rng.sample(range(14), rng.randint(6, 14)):
            op = "L" if name.startswith("FULL") else _random_op(rng)
            nullable_position = None if rng.random() < 0.05 else position
            lineage = make_lineage(
                time, nullable_position, f"{STAGING_ROOT}/{table.path}/{name}"
            )
            rows += [(*_random_values(rng, table.columns), op, *lineage)] * rng.choice(
                [1, 1, 1, 2, 3]
            )
    # The last day's only row has no sequence number, so that day has no valid events.
    unsequenced_lineage = make_lineage(datetime(2024, 1, 6), None, "stray.csv")
    rows.append((*rows[0][: len(table.columns)], "I", *unsequenced_lineage))
    rng.shuffle(rows)
    return rows


def _snapshot_rows(
    rng: random.Random,
    table: MillTable,
    log_rows: list[tuple],
    snapshot_dates: list[date],
) -> list[tuple]:
    num_columns, rows = len(table.columns), []
    for snapshot_date in snapshot_dates:
        for row in rng.sample(list(dict.fromkeys(log_rows)), 90):
            values = (
                row[:num_columns]
                if rng.random() < 0.8
                else (*row[: num_columns - 1], "lost")
            )
            op = rng.choice([*"SSSSSSSSs", "U", None])
            rows += [
                (*values, op, *row[num_columns + 1 :], snapshot_date)
            ] * rng.choice([1, 1, 1, 2])
    return rows


def _staged_files(rng: random.Random) -> list[tuple]:
    # The last timestamp falls in a DST gap, so it does not exist in the test session's time zone.
    late_times = [
        datetime(2023, 12, 14, 5),
        datetime(2023, 12, 31, 9),
        datetime(2023, 3, 12, 2, 30),
    ]
    valid_names = _file_names() + [(f"{stamp(time)}.csv", time) for time in late_times]
    files = []
    for table in (*LOGGED_TABLES, STYLES, STORE_STOCK, DEPOT_STOCK, *_NEW_TABLES):
        invalid_names = [
            (name, _TIMES[0]) for name in rng.sample(_INVALID_FILE_NAMES, 4)
        ]
        for name, time in rng.sample(valid_names, 20) + invalid_names:
            lag = timedelta(
                microseconds=rng.choice([-1500, 0, 999, 3600 * 10**6, 10**12])
            )
            files.append(
                (
                    f"{STAGING_ROOT}/{table.path}/{name}",
                    time + lag,
                    _random_csv(rng, table),
                )
            )
    return [
        *files,
        (f"{STAGING_ROOT}/MILL/PLAN/ONLY_NOTES/notes.csv", _TIMES[0], 'one " quote'),
    ]


def _uploads(rng: random.Random) -> list[tuple]:
    parts = []
    table = MillTable("MILL/.trial/_audit", ("k", "v"))
    for name, time in [*rng.sample(_file_names(), 12), (".hidden", _TIMES[0])]:
        text = rng.choice(
            [_random_csv(rng, table), 'Op,K\nI,5" tape\nI,"a\nI,b"\nI,6" tape']
        )
        split_offsets = [0, *sorted(rng.choices(range(len(text) + 1), k=3)), len(text)]
        for part_number, (start, end) in enumerate(pairwise(split_offsets)):
            path = f"{STAGING_ROOT}/{table.path}/{name}"
            parts.append(
                (path, part_number, max(time, rng.choice(_TIMES)), text[start:end])
            )
    rng.shuffle(parts)
    return parts


def _random_csv(rng: random.Random, table: MillTable) -> str:
    header = [name for name in ("op", *table.columns) if rng.random() < 0.9] or ["op"]
    if table is ORDERS and rng.random() < 0.5:
        header.append("ship_mode")
    rng.shuffle(header)
    lines = [[rng.choice([name, name.upper(), name.title()]) for name in header]]
    for _ in range(rng.choice([0, 1, 5, 16])):
        record = [
            _random_op(rng) if n == "op" else v
            for n, v in zip(header, _random_values(rng, header))
        ]
        lines.append(
            rng.choice([record] * 6 + [record[:1], record[:-1], [*record, None, "x"]])
        )
    text = "".join(
        ",".join(_csv_field(rng, value) for value in line)
        + rng.choice(["\n", "\n", "\r\n", "\n\n", "\r\n\r\n"])
        for line in lines
    )
    return rng.choice([text] * 5 + [text.rstrip("\r\n"), "", "Op,V\nI,sent twice\n"])


def _csv_field(rng: random.Random, value: str | None) -> str:
    text = value or ""
    needs_quotes = any(char in text for char in ',"\r\n') or rng.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _registry() -> list[tuple]:
    return [
        ("WORK_ORDER", "ORDER_NO", None, None),
        ("WORK_ORDER", "order_no", "MILL", "PLAN"),
        ("WORK_ORDER", "REMARK", "", None),
        ("WORK_ORDER ", "BUYER_CD", None, None),
        ("work_order", "PLANT_CD", None, None),
        ("ORDER_LINE", "ORDER_NO", None, "PLAN"),
        ("ORDER_LINE", "Line_No", "MILL", None),
        ("ORDER_LINE", "NO_SUCH_COLUMN", None, None),
        ("ORDER_LINE", " SKU", None, None),
        ("BUNDLE_SCAN", "BUNDLE_NO", "PILOT", None),
        ("BUNDLE_SCAN", None, None, None),
        ("STOCK_BALANCE", "SKU", None, None),
        ("STOCK_BALANCE", "SITE_CD", "MILL", "STORE"),
        ("STOCK_BALANCE", "BIN_NO", None, "DEPOT"),
        ("STYLE_MASTER", 'a."b",c', None, None),
        ("DYE_LOT", "CDC_YEAR", None, None),
        ("C=D", "K", None, None),
        (None, None, None, None),
    ]


def _lake_objects(rng: random.Random) -> list[tuple]:
    days = [date(2023, 11, 26) + timedelta(days=n) for n in range(39)]
    log_folders = [
        f"cdc_year={d.year}/cdc_month={d.month}/cdc_day={d.day}" for d in days[:6]
    ] + [
        "cdc_year=2023/cdc_month=11/cdc_day=31",
        "cdc_year=2023/cdc_month=12/cdc_day=01",
        "cdc_year=0/cdc_month=1/cdc_day=1",
        "cdc_year=99999999999/cdc_month=1/cdc_day=1",
        "cdc_year=2023/cdc_month=12",
        "cdc_year=2023/cdc_month=12/cdc_day=9/deeper",
        "cdc_year=2022/cdc_year=2023/cdc_month=12/cdc_day=10",
        "_temporary/0/cdc_year=2023/cdc_month=12/cdc_day=11",
        "_temporary_x",
    ]
    snapshot_folders = [f"cdc_snapshot_date={day}" for day in days] + [
        "cdc_snapshot_date=2023-02-30",
        "cdc_snapshot_date=2023-12-5",
        "cdc_snapshot_date=2023-12-31/deeper",
        "_temporary/0/cdc_snapshot_date=2023-12-31",
    ]
    zones = {
        "event-log": log_folders,
        "snapshot": snapshot_folders,
        "elsewhere": log_folders[:1],
    }
    size_by_path = {
        "store://event-log/cdc_year=2023/cdc_month=1/cdc_day=1/a.parquet": 5
    }
    for table in (
        "A/B/C",
        "A/B/C2",
        "A/event-log/WORK_ORDER",
        "A/snapshot/T",
        "A/B",
        "ORDER_LINE",
    ):
        for zone, folders in zones.items():
            for n in range(rng.choice([0, 1, 3 * len(folders)])):
                name = rng.choice(
                    [f"part-{n}.parquet"] * 8 + ["_SUCCESS", "_a.parquet", "a.crc"]
                )
                size = rng.choice([0, 1, 1000, 1000 + n, 2**27, 2**27 + 1])
                size_by_path[f"store://{zone}/{table}/{rng.choice(folders)}/{name}"] = (
                    size
                )
    return [(path, size, rng.choice(_TIMES)) for path, size in size_by_path.items()]


def _user_events(rng: random.Random) -> list[tuple]:
    event_types = ["signup", "click", "purchase", "view", "error", "VIEW", None]
    return [
        (
            rng.randrange(2),
            rng.choice([None, *_TIMES[:2]]),
            rng.choice([None, *range(20)]),
            rng.choice(event_types),
            rng.choice([None, -1.5, 2.0, float("nan"), float("inf")]),
            rng.choice(_TEXTS),
        )
        for _ in range(600)
    ]
