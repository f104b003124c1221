"""Generate a small, complete set of input tables in which nearly every row is an edge case.

IDs, timestamps and trip keys are sampled from small pools so that ties, duplicates and conflicts
are common. All contact details and corrupted payloads are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ridelake.trips.events import FIELDS
from tests.support.records import (
    UTC_TIMESTAMP,
    KafkaRecord,
    change,
    make_log_table,
    to_epoch_millis,
    make_trip_event,
    utc,
)

NAN, INFINITY = float("nan"), float("inf")
ABSENT = object()
START = "2025-03-15T00:00:00"

MALFORMED_VALUES = [
    None,
    "",
    " ",
    "ping",
    "null",
    "[]",
    "{}",
    "7",
    '{"payload": 5}',
    "{'VendorID': 1}",
]
IDS = [1, 1, 1, 1, *range(2, 24), -3, "4", 2**63 - 1, 2**63, None, "x", 2.5]
CUSTOMER_VALUES = {
    "name": ["Ana", "ana", " Ana", 'Bo "B" Ek', "Zoë", "Zoë", None, ABSENT],
    "email": [
        "a@x.test",
        " A@X.TEST ",
        "É@x.test",
        "é@x.test",
        "555",
        "",
        *[None, ABSENT] * 25,
    ],
    "country": ["Norland", "norland", "Souland", None, ABSENT],
    "created_at": [
        1741000000000001,
        "1741000000000001",
        -1,
        "soon",
        10**18,
        None,
        ABSENT,
    ],
    "phone": ["+5-55", "555", "12", "n/a", "", *[None, ABSENT] * 25],
    "Phone": ["x", *[ABSENT] * 3],
    "NAME": ["loud", *[ABSENT] * 5],
    "prefs": [{"id": 9, "tags": ["a"]}, None, *[ABSENT] * 4],
    "select": ["keyword", *[ABSENT] * 4],
    "image": ["face.png", *[ABSENT] * 4],
    "promo code": ["A1", *[ABSENT] * 4],
    "line\n": [1, *[ABSENT] * 4],
}
DRIVER_VALUES = {
    "name": ["Cy", "Di", None],
    "license_number": ["HX-1", "HX-2", ABSENT],
    "rating": [
        4.15,
        "4.15",
        "AZ8=",
        "nA==",
        4.125,
        9.995,
        12,
        "",
        "?",
        "NaN",
        "A+g=",
        "AZ8",
        None,
    ],
    "city": ["North", " north ", "NORTH", "South", "Elsewhere", None, ABSENT],
    "active": [True, True, True, False, " YES ", "f", 1, 0, "maybe", None, ABSENT],
    "created_at": [1741000000000001, -62135596800000000, 253402300800000000, 1.5, None],
}
ZONES = [
    (1, "North", "Docks"),
    (2, "north ", "Docks"),
    (3, "South", "docks "),
    (4, None, ""),
    (5, "South", None),
    (2**32 + 1, "South", "Beyond"),
]
TIMES = [
    "2025-03-15T23:59:59",
    "2025-03-16T00:00:00",
    "2025-03-17T00:30:00",
    "2025-03-24T00:00:00",
]
BAD_TIMES = [
    "2025-02-30T01:00:00",
    "2025-03-16 00:00:00",
    "2025-03-16T00:00:00.5",
    "",
    5,
    None,
]
TRIP_VALUES = {
    "pickup": TIMES * 8 + ["1969-12-31T23:59:59", "2025-03-16T00:00:00Z"] + BAD_TIMES,
    "dropoff": TIMES[1:3] * 20 + BAD_TIMES,
    "VendorID": [1, 1, 1, 1.9, 2, None, 2**32],
    "passenger_count": [1, 2, 8.9] * 8 + [0.9, 9, NAN, "2", None],
    "trip_distance": [0.5, 2.25, 7.0] * 8 + [0, -1.0, INFINITY, None],
    "RatecodeID": [1, 2.0, NAN, -(2**31) - 0.5, 2**31, ABSENT],
    "store_and_fwd_flag": ["N", "Y", 0, None],
    "PULocationID": [1, 1, 1, 2, 3, 4, 5, 99, None],
    "DOLocationID": [1, 1, 3, 5, None],
    "payment_type": [1, 2, None],
    "fare_amount": [0, 5.5, 20.25] * 8 + [-0.01, "17.50", "NaN", NAN, {"amount": 3}],
    "tip_amount": [0.0, 1.5, "n/a", "-Infinity", -INFINITY, ABSENT],
    "total_amount": [7.0, 7.0, 30.5, -4.25, 0.0, NAN, None],
    "airport_fee": [1.75, ABSENT],
    "Airport_fee": [1.25, ABSENT],
    "meter": [{"fare_amount": "NaN"}, *[ABSENT] * 5],
}


def write(output_dir: Path, with_rows: bool = True, seed: int = 7) -> str:
    """Write all input tables to ``output_dir``, leaving them empty if ``with_rows`` is false."""
    rng = random.Random(seed)
    tables = {
        "customer_log": _make_log(
            rng, 350, lambda: _make_change_event(rng, CUSTOMER_VALUES)
        ),
        "driver_log": _make_log(
            rng, 250, lambda: _make_change_event(rng, DRIVER_VALUES)
        ),
        "trip_log": _make_log(
            rng, 700, lambda: make_trip_event(**_sample_fields(rng, TRIP_VALUES))
        ),
        "source_customers": _make_source_customers(rng),
        "source_drivers": _make_source_drivers(rng),
        "trip_records": _make_trip_file(rng),
        "zone_lookup": _make_zones(),
        "offset_marks": _make_watermarks(),
        "health_log": _make_health_log(rng),
    }
    for name, table in tables.items():
        pq.write_table(
            table if with_rows else table.slice(0, 0), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _sample_fields(rng: random.Random, pools: dict[str, list]) -> dict:
    sampled = {key: rng.choice(pool) for key, pool in pools.items()}
    return {key: value for key, value in sampled.items() if value is not ABSENT}


def _make_change_event(rng: random.Random, pools: dict[str, list]) -> str:
    captured_ms = (
        to_epoch_millis(START)
        + rng.randrange(16) * 6 * 3_600_000
        + rng.choice([0, 0, 1, -300_000])
    )
    value = change(
        rng.choice([*"ccuuuuurdd" * 3, "t", "U", None]),
        rng.choice(IDS),
        ts_ms=rng.choice([captured_ms] * 12 + [str(captured_ms), None, "late"]),
        lsn=rng.choice([1, 1, 2, 3, "4", 1.5, None]),
        **_sample_fields(rng, pools),
    )
    payload = json.loads(value)["payload"]
    envelope = {"schema": _infer_envelope_schema(payload), "payload": payload}
    return json.dumps(envelope, sort_keys=rng.random() < 0.2, ensure_ascii=False)


def _infer_envelope_schema(payload: dict) -> dict:
    def infer_fields(image: dict | None) -> list[dict] | None:
        return image and [
            {"field": k, "type": type(v).__name__} for k, v in image.items()
        ]

    return {
        "fields": [
            {"field": p, "fields": infer_fields(payload[p])}
            for p in ("before", "after")
        ]
    }


def _make_log(rng: random.Random, num_events: int, make_value) -> pa.Table:
    records = []
    offsets = {0: 0, 1: 2**32 - 40, 2: 60}
    for _ in range(num_events):
        value = make_value()
        corrupted = [
            value[: len(value) // 2],
            value + " x",
            value + value,
            f"[{value}]",
        ]
        duplicate = rng.choice(records).kafka_value if records else None
        value = rng.choice(
            [value] * 50
            + [f" {value}\n", duplicate, None] * 4
            + corrupted
            + MALFORMED_VALUES
        )
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 12 + [2, 3, 70])
        timestamp = utc(START) + timedelta(
            hours=rng.randrange(96), minutes=rng.choice([0, 0, 15, 40])
        )
        key = rng.choice(
            [json.dumps({"payload": {"id": rng.choice(IDS)}})] * 4 + [None, "{"]
        )
        num_copies = rng.choice([1, 1, 1, 3])
        records += [
            KafkaRecord(offsets[partition], value, partition, timestamp, key)
        ] * num_copies
    rng.shuffle(records)
    return make_log_table(records)


def _sample_column(
    rng: random.Random, size: int, pool: list, data_type: pa.DataType
) -> pa.Array:
    return pa.array(rng.choices(pool, k=size), data_type)


def _make_source_customers(rng: random.Random) -> pa.Table:
    ids = [*range(1, 30, 2), 2, 4, 6]
    pools = {
        "name": (["Ana", "Zoë"], pa.string()),
        "email": (["a@x.test", ""], pa.string()),
        "country": (["Norland"], pa.string()),
        "created_at": ([1741000000000001, -1, None], UTC_TIMESTAMP),
        "phone": (["555", "", None], pa.string()),
    }
    return pa.table(
        {
            "id": ids,
            **{c: _sample_column(rng, len(ids), *pool) for c, pool in pools.items()},
        }
    )


def _make_source_drivers(rng: random.Random) -> pa.Table:
    ids = list(range(5, 28))
    pools = {
        "name": (["Cy"], pa.string()),
        "license_number": (["HX-1"], pa.string()),
        "rating": ([Decimal("4.15"), Decimal("-1.00"), None], pa.decimal128(3, 2)),
        "city": (["North"], pa.string()),
        "active": ([True, None], pa.bool_()),
        "created_at": ([1741000000000001, None], UTC_TIMESTAMP),
    }
    return pa.table(
        {
            "id": ids,
            **{c: _sample_column(rng, len(ids), *pool) for c, pool in pools.items()},
        }
    )


def _make_trip_file(rng: random.Random) -> pa.Table:
    edge_case_times = [
        utc("2025-03-16T00:00:00.000250"),
        utc("1969-12-31T23:59:59.5"),
        None,
    ]
    pools = {
        "bigint": ([1] * 10 + [2, 3, 2**32 + 1, None], pa.int64()),
        "double": (
            [0.5, 7.0, 30.5] * 4 + [0.0, -1.0, NAN, INFINITY, None],
            pa.float64(),
        ),
        "timestamp": ([*map(utc, TIMES)] * 3 + edge_case_times, UTC_TIMESTAMP),
        "string": (["N", 'say "Y"', None], pa.string()),
    }
    return pa.table(
        {
            f.name.lower(): _sample_column(rng, 300, *pools[f.kind.in_file])
            for f in FIELDS
        }
    )


def _make_zones() -> pa.Table:
    ids, boroughs, names = zip(*ZONES)
    service_zones = [
        "Airfield" if location_id in (2, 5) else "City" for location_id in ids
    ]
    return pa.table(
        {
            "location_id": ids,
            "borough": boroughs,
            "zone_name": names,
            "service_zone": service_zones,
        }
    )


def _make_watermarks() -> pa.Table:
    watermarks = [
        ("customer_log", 0, 500),
        ("customer_log", 1, 2**32 + 100),
        ("driver_log", 0, 300),
        ("driver_log", 2, 10**12),
        ("trip_log", 0, 900),
        ("trip_log", 2, 400),
        ("trip_log", 31, 5),
        ("Trip_Log", 1, 2**40),
    ]
    names, partitions, offsets = zip(*watermarks)
    partitions = pa.array(partitions, pa.int32())
    return pa.table(
        {"log_name": names, "kafka_partition": partitions, "max_offset": offsets}
    )


def _make_health_log(rng: random.Random) -> pa.Table:
    runs = [utc(START) + timedelta(hours=5)]
    while len(runs) < 80:
        fractional_intervals = [1020.000001, 90.5] if len(runs) > 40 else []
        interval = rng.choice([900, 900, 780, 1020, 14400, *fractional_intervals])
        runs.append(runs[-1] + timedelta(seconds=interval))

    def sample_counts(pool: list, *names: str) -> dict[str, pa.Array]:
        return {
            name: _sample_column(rng, len(runs), pool, pa.int64()) for name in names
        }

    lags = [12.5, 300.0, 300.001, -0.4, 9000.0, None]
    return pa.table(
        {
            "run_timestamp": pa.array(rng.sample(runs, len(runs)), UTC_TIMESTAMP),
            **sample_counts(
                [0, 0, 0, 0, 3, None], "events_c", "events_u", "events_d", "events_r"
            ),
            **sample_counts(
                [40, None],
                "bronze_row_count",
                "silver_row_count",
                "bronze_silver_delta",
            ),
            **sample_counts([0, 0, -2, 5, None], "silver_pg_delta"),
            **sample_counts(
                [1, None], "new_customers", "updated_customers", "deleted_customers"
            ),
            "processing_lag_seconds": _sample_column(
                rng, len(runs), lags, pa.float64()
            ),
        }
    )
