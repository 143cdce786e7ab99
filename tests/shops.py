"""Builders for small shop test datasets. All names, addresses, contact details and invalid values are synthetic."""

from __future__ import annotations

import itertools
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.avro_writer import encode, frame, build_order_schema

# Four days before daylight saving time begins in North America.
START = datetime(2024, 3, 6)

SCHEMA_IDS = {1: 11, 2: 12, 3: 2**31 + 13}

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_STRING_TYPE = pa.string()
_ITEM_TYPE = pa.struct({"product_id": _STRING_TYPE, "quantity": pa.int32()})
_ENVELOPE_SCHEMA = {
    "topic": _STRING_TYPE,
    "kafka_partition": pa.int32(),
    "kafka_offset": pa.int64(),
    "kafka_ts": _TIMESTAMP_TYPE,
    "timestamp_type": pa.int32(),
}
_ORDER_SCHEMA = {
    "order_id": _STRING_TYPE,
    "order_date": _STRING_TYPE,
    "customer_id": _STRING_TYPE,
    "shipping_address": _STRING_TYPE,
    "total_amount": pa.float64(),
    "order_items": pa.list_(_ITEM_TYPE),
    "payment_method": _STRING_TYPE,
    "payment_status": _STRING_TYPE,
    "order_status": _STRING_TYPE,
    "message": _STRING_TYPE,
}
_REGISTRY_SCHEMA = {
    "schema_id": pa.int64(),
    "version_no": pa.int32(),
    "schema_json": _STRING_TYPE,
}
TABLE_SCHEMAS = {
    "bronze_orders": {
        "batch_id": _STRING_TYPE,
        **_ENVELOPE_SCHEMA,
        "record_key": _STRING_TYPE,
        "parsed_value": pa.struct(_ORDER_SCHEMA),
    },
    "order_frames": {
        "record_key": pa.binary(),
        "frame": pa.binary(),
        **_ENVELOPE_SCHEMA,
    },
    "rollout_frames": {
        "record_key": pa.binary(),
        "frame": pa.binary(),
        **_ENVELOPE_SCHEMA,
    },
    "legacy_lines": {
        "batch_id": _STRING_TYPE,
        **{
            name: dtype
            for name, dtype in _ORDER_SCHEMA.items()
            if name not in ("order_items", "message")
        },
        "product_id": _STRING_TYPE,
        "quantity": pa.int32(),
        "item_id": _STRING_TYPE,
        "item_name": _STRING_TYPE,
        "item_unit_price": pa.float64(),
        "crypto_currency": _STRING_TYPE,
        "usd_rate": pa.float64(),
        "total_amount_usd": pa.float64(),
    },
    "processed_batches": {
        "batch_id": _STRING_TYPE,
        "stage_no": pa.int32(),
        "finished_at": _TIMESTAMP_TYPE,
    },
    "customer_profiles": {
        **dict.fromkeys(
            ("customer_id", "full_name", "email", "phone", "home_address"), _STRING_TYPE
        ),
        "birth_year": pa.int32(),
    },
    "geocoder_replies": {"address": _STRING_TYPE, "display_name": _STRING_TYPE},
    "fraud_reviews": {
        "review_id": pa.int64(),
        "order_id": _STRING_TYPE,
        "reviewed_at": _TIMESTAMP_TYPE,
        "is_fraud": pa.bool_(),
    },
    "products": {
        "product_no": _STRING_TYPE,
        "product_name": _STRING_TYPE,
        "unit_price": pa.float64(),
        "category": _STRING_TYPE,
    },
    "crypto_rates": {"crypto_currency": _STRING_TYPE, "usd_rate": pa.float64()},
    "rate_replies": {
        "reply_id": pa.int64(),
        "coin": _STRING_TYPE,
        "fetched_at": _TIMESTAMP_TYPE,
        "http_status": pa.int32(),
        "reply_body": _STRING_TYPE,
    },
    "schema_versions": _REGISTRY_SCHEMA,
    "schema_registrations": {**_REGISTRY_SCHEMA, "registered_at": _TIMESTAMP_TYPE},
    "map_countries": {"country_name": _STRING_TYPE, "continent": _STRING_TYPE},
}

DEFAULT_TABLES = {
    "schema_versions": [
        (SCHEMA_IDS[version_no], version_no, json.dumps(build_order_schema(version_no)))
        for version_no in SCHEMA_IDS
    ],
    "crypto_rates": [
        ("BITCOIN", 30000.0),
        ("ETHEREUM", 2000.0),
        ("DOGECOIN", 0.25),
        ("OLD", math.nan),
        ("GONE", None),
    ],
    "products": [
        ("1", "Kettle", 10.0, "Kitchen"),
        ("2", "Rake", 2.5, "Garden"),
        ("3", None, None, "garden"),
        ("7", "Lamp", 4.0, "Home"),
        ("007", "Old lamp", 5.0, None),
        ("8", "Mirage", math.nan, "Home"),
        ("1034", "Kettle", 20.0, "Kitchen"),
    ],
}

_offsets = itertools.count(2**32)


def timestamp_at(**elapsed: float) -> datetime:
    return START + timedelta(**elapsed)


def make_order(
    order_id: str | None = "o", placed: datetime = START, lines: int = 1, **fields
) -> dict:
    """Build a valid order, then apply any overrides in ``fields``."""
    defaults = {
        "order_id": order_id,
        "order_date": f"{placed:%Y-%m-%d %H:%M:%S}",
        "customer_id": "1",
        "shipping_address": "1 Elm Way",
        "total_amount": 10.0,
        "order_items": [{"product_id": "P001", "quantity": 1}] * lines,
        "payment_method": "CASH",
        "payment_status": "PAID",
        "order_status": "PLACED",
        "message": "",
    }
    return defaults | fields


def make_envelope(
    arrived: datetime = START,
    offset: int | None = None,
    partition: int = 0,
    topic: str = "orders",
) -> dict:
    offset = next(_offsets) if offset is None else offset
    return dict(zip(_ENVELOPE_SCHEMA, (topic, partition, offset, arrived, 0)))


def record(
    value: dict | None, arrived: datetime = START, batch_id: str = "b0", **position
) -> dict:
    """Build a bronze row. The Kafka offset auto-increments unless specified."""
    return {
        "batch_id": batch_id,
        **make_envelope(arrived, **position),
        "record_key": "key",
        "parsed_value": value,
    }


def encode_order_frame(value: dict, version_no: int = 2) -> bytes:
    return frame(
        SCHEMA_IDS[version_no],
        encode(build_order_schema(version_no), {"sales_channel": "web"} | value),
    )


def make_frame_row(
    frame_bytes: bytes | None, arrived: datetime = START, **position
) -> dict:
    """Build an ``order_frames`` row. The Kafka offset auto-increments unless specified."""
    return {
        "record_key": "clé".encode(),
        "frame": frame_bytes,
        **make_envelope(arrived, **position),
    }


def append_rows(
    shop_dir: str | Path, table_name: str, rows: list[dict | tuple]
) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(shop_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(TABLE_SCHEMAS[table_name], row))
        for row in rows
    ]
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(row_dicts, pa.schema(TABLE_SCHEMAS[table_name])), path
    )


def corrupt_parquet_data(path: Path) -> None:
    """Overwrite a Parquet file's data, but not its footer, so that reading any of its rows fails."""
    content = path.read_bytes()
    footer_size = 8 + int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[:4]
        + b"\xff" * (len(content) - footer_size - 4)
        + content[-footer_size:]
    )


def write_shop(shop_dir: str | Path, **tables: list) -> str:
    """Write all shop tables. Unless provided, the catalog, rates and registry use defaults and the rest are empty."""
    for table_name in TABLE_SCHEMAS:
        append_rows(shop_dir, table_name, (DEFAULT_TABLES | tables).get(table_name, []))
    return str(shop_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate shop tables with frequent edge cases: nulls, NaNs, ties, replays and updates that change entire orders."""
    rng = random.Random(seed)
    geocoder_responses = {
        "1 Elm Way": "1, Elm Way, Northam, 11111, Alderland",
        "2 Oak Row": "2, Oak Row, Northam, 22222, Éirland",
        "3 Ash End": "Southam, Alderland",
        "4 Fir Bay": "Nowhere",
        "5 Yew Top": "Top,Hill, , Zedland, ",
        "6 Lost Lane": None,
        "": "",
        **{f"{i} High St": f"Town {i}, 9{i}, Land {i}" for i in range(10)},
    }
    addresses = [*geocoder_responses, "1 elm way", " 1 Elm Way", "  ", None]
    customer_ids = [
        *map(str, range(2, 14)),
        "",
        " ",
        " 1",
        "ü",
        "\U0001f600",
        "～",
        None,
    ]
    invalid_dates = [
        None,
        "",
        "  ",
        "2024-02-30 10:00:00",
        "2024-03-07 24:00:00",
        "2024-03-07 10:00:60",
        "2024-3-7 10:00:00",
        "2024-03-07T10:00:00",
        "2024-03-07 10:00:00 ",
        "2024-03-07 10:00:00\n",
        "2024-03-07 10:00:00.5",
        "2024-03-07",
        "0000-01-01 00:00:00",
    ]
    product_ids = [
        "P001",
        "P002",
        "P003",
        "P007",
        "P008",
        "P1034",
        "P103",
        "P1",
        "p001",
        "",
        None,
    ]
    rare_amounts = [0.0, -0.5, 4000.0, 4000.5, 1e6, None]
    rare_methods = ["ETHEREUM", "bitcoin", "OLD", "GONE", None]
    coins = ["bitcoin", "dogecoin", "old", "BITCOIN", "x"]

    def sample_value(default, *rare_values):
        return rng.choice(rare_values) if rng.random() < 0.15 else default

    def sample_timestamp() -> datetime:
        seconds = rng.choice([0, 0, 1, 899, 900, 1800, 1801, 3599])
        return timestamp_at(
            days=rng.choice([0, 0, 0, 1, 4, 8, 9, 15]),
            hours=rng.choice([0, 0, 1, 7, 23]),
            seconds=seconds,
        )

    def generate_order(placed: datetime) -> dict:
        customer_id = "1" if rng.random() < 0.35 else rng.choice(customer_ids)
        items = [
            sample_value(
                {
                    "product_id": sample_value(
                        rng.choice(product_ids[:2]), *product_ids
                    ),
                    "quantity": quantity,
                },
                None,
            )
            for quantity in (
                sample_value(rng.randint(1, 4), 0, -2, 2**31 - 1, None)
                for _ in range(rng.randint(1, 4))
            )
        ]
        # Limit NaN and infinite amounts to one customer, since they propagate through any sum that includes them.
        non_finite_amounts = (
            [math.nan, math.inf, -math.inf] if customer_id == "13" else []
        )
        return make_order(
            sample_value(f"o{rng.randrange(700)}", "hot", "hot", "", " ", None),
            order_date=sample_value(f"{placed:%Y-%m-%d %H:%M:%S}", *invalid_dates),
            customer_id=customer_id,
            shipping_address=rng.choice(addresses),
            total_amount=rng.choice(
                [
                    sample_value(rng.randrange(1, 400) / 4, *rare_amounts),
                    *non_finite_amounts,
                ]
            ),
            order_items=sample_value(items, [], None),
            payment_method=sample_value(
                rng.choice(["CASH", "BITCOIN", "DOGECOIN"]), *rare_methods
            ),
            payment_status=sample_value(
                rng.choice(["PAID", "PENDING", "FAILED", "FAILED"]), "paid", "", None
            ),
            order_status=sample_value(
                rng.choice(["PLACED", "SHIPPED"]), "CANCELLED", "LOST", None
            ),
            message=sample_value("", None, " ", "zwei\nZeilen ✓"),
        )

    bronze_rows, offsets = [], {}
    for _ in range(900):
        placed, topic, partition = (
            sample_timestamp(),
            sample_value("orders", "returns"),
            rng.randrange(2),
        )
        offset = offsets[topic, partition] = offsets.get(
            (topic, partition), 2**32 * partition
        ) + sample_value(1, 2, 70000)
        delay = timedelta(
            seconds=sample_value(0, -0.5, 0.999, 3600, 3601, 7200, 86400, 86401, 250000)
        )
        value = None if rng.random() < 0.02 else generate_order(placed)
        if bronze_rows and rng.random() < 0.1:
            value = rng.choice(bronze_rows)["parsed_value"]
        batch_id = f"{topic}-{rng.randrange(6)}"
        bronze_rows.append(
            record(
                value,
                placed + delay,
                batch_id,
                topic=topic,
                partition=partition,
                offset=offset,
            )
        )
    for retry_batch_id in ("Retry", "second-retry"):
        original_rows = [row for row in bronze_rows if row["batch_id"] == "orders-0"][
            :30
        ]
        bronze_rows += [
            row
            | {
                "batch_id": retry_batch_id,
                "kafka_ts": sample_value(row["kafka_ts"], sample_timestamp()),
            }
            for row in original_rows
        ]
    large_basket = [{"product_id": f"P{i:03d}", "quantity": 1} for i in range(140)]
    bronze_rows += [
        record(make_order(f"long{skip}", order_items=large_basket[skip:]), topic="bulk")
        for skip in range(6)
    ]
    bronze_rows.append(
        record(make_order("itemless", lines=0), batch_id="no-lines", topic="bulk")
    )
    rng.shuffle(bronze_rows)

    def generate_response_body(coin: str) -> str | None:
        valid_body = json.dumps(
            {coin: {"usd": rng.choice([rng.randrange(1, 999), rng.random(), 1e-30, 0])}}
        )
        non_numeric_bodies = [
            json.dumps({coin: {"usd": price}}) for price in ("12", None, True, [1])
        ]
        return rng.choice(
            [valid_body] * 12
            + [
                *non_numeric_bodies,
                None,
                "",
                valid_body[:-1],
                valid_body + " x",
                f"[{valid_body}]",
                '{"x":{"usd":1}}',
            ]
        )

    frame_rows = [
        make_frame_row(
            encode_order_frame(
                make_order(f"f{i}", sample_timestamp(), lines=3), rng.randint(1, 3)
            ),
            sample_timestamp(),
        )
        for i in range(40)
    ]
    malformed_frames = [
        None,
        b"",
        b"\x00\x00\x00\x00",
        frame(11, b""),
        frame(2**32 - 1, b"x"),
        b"\x01" + frame_rows[0]["frame"][1:],
    ]
    frame_rows += [
        make_frame_row(frame_bytes, sample_timestamp()) | {"record_key": None}
        for frame_bytes in malformed_frames
    ]
    legacy_rows = [
        generate_order(sample_timestamp())
        | {
            "batch_id": f"old-{i % 3}",
            "usd_rate": 1.0,
            "total_amount_usd": sample_value(5.0, None),
        }
        for i in range(80)
    ]
    return {
        "bronze_orders": bronze_rows,
        "order_frames": frame_rows + frame_rows[::5],
        "legacy_lines": legacy_rows + legacy_rows[::7],
        "processed_batches": [
            (batch_id, stage_no, sample_timestamp())
            for stage_no, batch_numbers in {
                1: "0 0 1 2 9",
                2: "0 2 2 3",
                3: "4",
            }.items()
            for batch_id in (f"orders-{batch_no}" for batch_no in batch_numbers.split())
        ],
        "customer_profiles": [
            (
                customer_id,
                f"Name {i}",
                sample_value(f"c{i}@example.org", None),
                None,
                home_address,
                sample_value(1990, None, 1900),
            )
            for i, customer_id in enumerate(
                ["1", *customer_ids[:9], "", "\U0001f600", "～", "idle"]
            )
            for home_address in [rng.choice([*addresses[:4], None])]
        ],
        "geocoder_replies": list(geocoder_responses.items()),
        "fraud_reviews": [
            (
                review_id,
                f"o{rng.randrange(0, 760, 4)}",
                timestamp_at(days=rng.choice([1, 2, 6, 20])),
                sample_value(rng.random() < 0.3, None),
            )
            for review_id in range(300)
        ],
        "rate_replies": [
            (
                reply_id,
                coin,
                sample_timestamp(),
                sample_value(200, 503, None),
                generate_response_body(coin),
            )
            for reply_id, coin in enumerate(rng.choices(coins, [8, 4, 1, 1, 1], k=120))
        ],
        "map_countries": [
            ("Alderland", "North"),
            ("Éirland", None),
            ("Land 3", "South"),
            ("Unvisited", "South"),
        ],
    }
