"""Small synthetic tables of edge cases. All names, addresses, numbers and corrupted strings are fictitious test data."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TYPED_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)

BLANKS = [None, "", " ", "\t\xa0", "\x1f　"]
PADDING = ["", "", "", " ", "\t", "\xa0", "\r\n", "\x1c", " ", "\x85"]
NUMBERS = (
    "1 2 3 5 8 12.5 99.99 100 100.01 10000 10001 0 -0 0.0 -1 -75 2.7 0.5 -0.4 2.675 0.125 0.025 5. .5 +3 1e1 1E+2 "
    "1_000 1__0 _1 1,250.00 7d 0x1F NaN inf 1e400 1e30 1e22 -1e16 -2.5e-05 -12000000.5 9223372036854775808 ١٢ None"
).split()
DATES = (
    "2019-03-04 2019-3-4 2021/12/31 3/4/2019 03-04-2019 5/5/2020 12/25/2023 13/04/2019 2019-02-30 2020-02-29 3/4/19 "
    "0000-01-01 0001-01-01 1582-10-10 9999-12-31 2026-06-20 2026-06-21 2019-03-04T10:00 2019-03/04 soon"
).split()
NAMES = [
    "Ana",
    "ana",
    "Bo",
    "Zoë",
    "Zoë",
    "李",
    "😀x",
    "￿x",
    'a, "b"',
    "x\ny",
    "x\ry",
    "​",
    "NULL",
    "\\",
]
EMAILS = [
    *(
        f"{user}@mail.example"
        for user in (
            "ann",
            "anna",
            "Anne",
            "nan",
            "an",
            "bob",
            "bób",
            "😀ob",
            "a b",
            "a\xa0b",
        )
    ),
    "ann@mail.exampl",
    "ann@@mail.example",
    "ann@mail",
]
PHONES = [
    "+999-100-2000",
    "(999) 100 2000",
    "999.100.2001",
    "9991002002",
    "0000000",
    "123456",
    "1234567",
    "none",
]
FILES = ["B.csv", "a.csv", "a 10.csv", "a 2.csv", "é.csv"]
LOAD_TIMES = [
    datetime(2026, 6, day, tzinfo=timezone.utc) + timedelta(microseconds=offset)
    for day in (2, 15, 18)
    for offset in (-1, 0, 1_800_000_000)
]


def _random_dirty_value(
    rng: random.Random, values: list[str], blank_rate: float = 0.08
) -> str | None:
    if rng.random() < blank_rate:
        return rng.choice(BLANKS)
    return rng.choice(PADDING) + rng.choice(values) + rng.choice(PADDING)


def _make_skewed_keys(prefix: str, count: int) -> list[str]:
    """Return a pool of keys in which the first is a hot key, sampled about a third of the time."""
    keys = [f"{prefix}{i}" for i in range(count)]
    return keys + keys[:1] * (count // 2) + [keys[1].lower(), "é"]


def _staging(rng: random.Random, count: int, **pools: list[str]) -> list[dict]:
    records, last_row = [], dict.fromkeys(FILES, 1)
    for _ in range(count):
        file = rng.choice(FILES)
        last_row[file] += 1
        lineage = {
            "_source_file": file,
            "_source_row": last_row[file],
            "_loaded_at": rng.choice(LOAD_TIMES),
        }
        records.append(
            {name: _random_dirty_value(rng, pool) for name, pool in pools.items()}
            | lineage
        )
    rng.shuffle(records)
    return records


def _make_tickets(rng: random.Random) -> list[dict]:
    dates = [
        None,
        date(2020, 1, 1),
        date(2026, 7, 1),
        *(date(2026, 6, day) for day in (1, 5, 14, 15, 20)),
    ]
    entity_pools = [
        (
            "customers",
            _make_skewed_keys("C", 20),
            ["C-PK-01", "C-EMAIL-01", "C-SEG-01"],
        ),
        ("orders", _make_skewed_keys("O", 40), ["O-PK-01", "O-QTY-01", "O-DATE-01"]),
    ]
    tickets = []
    for i in range(120):
        entity, keys, rule_ids = rng.choice(entity_pools)
        tickets.append(
            {
                "defect_id": f"DT-{i}",
                "date_raised": rng.choice(dates),
                "entity": _random_dirty_value(rng, [entity]),
                "natural_key": _random_dirty_value(rng, keys, 0.2),
                "rule_id": _random_dirty_value(rng, rule_ids),
                "severity": _random_dirty_value(rng, ["ERROR", "error", "WARN"]),
                "description": _random_dirty_value(
                    rng, ["bad export", "typed by hand", "?"]
                ),
                "owner": _random_dirty_value(rng, ["North", "north", "South"]),
                "status": _random_dirty_value(
                    rng, ["Open", "Closed", "CLOSED", "parked"]
                ),
                "date_resolved": rng.choice(dates),
            }
        )
    return tickets + tickets[:10]


def _make_rules() -> list[dict]:
    rules = [
        ("customers", "email", "pattern", "(unclosed", None, None, True),
        ("customers", "email", "pattern", "a)(b", None, None, True),
        ("customers", "first_name", "pattern", "Ana|Bo", None, None, None),
        ("customers", "credit_limit", "pattern", ".*", None, None, True),
        ("customers", "customer_key", "range", None, 2.0, 30.0, False),
        ("customers", "country", "code_set", "planets", None, None, True),
        ("customers", "country", "code_set", "undecided", None, None, False),
        ("customers", "Country", "required", None, None, None, True),
        ("products", "active", "range", None, 0.5, None, False),
        ("products", "category", "range", None, 0.0, None, True),
        ("products", "unit_price", "range", None, None, None, True),
        ("products", "category", "unique", None, None, None, True),
        ("orders", "product_id", "reference", "customers", None, None, False),
        ("orders", "product_id", "reference", "suppliers", None, None, True),
        ("orders", "status", "not_future", None, None, None, True),
    ]
    columns = (
        "entity",
        "field",
        "check_type",
        "argument",
        "min_value",
        "max_value",
        "null_fails",
    )
    return [
        dict(zip(columns, rule), rule_id=f"X.{i}", severity="WARN")
        for i, rule in enumerate(rules)
    ]


def _make_mappings() -> list[dict]:
    mappings = [
        ("customers", "customer_id", "../outside", "a.b `c`", "upper", None, None),
        (
            "customers",
            "country",
            "shared",
            "natural_key",
            "code_keep",
            "country",
            " gb ",
        ),
        ("customers", "country", "shared", "value", "code_keep", None, "nowhere"),
        ("customers", "segment", "shared", "VALUE", "code_strict", "planets", "smb"),
        ("orders", "quantity", "Shared", "value", "integer", None, "2.9"),
        ("orders", "status", "Shared", "flagged", "flag", None, "yes"),
        ("invoices", "total", "shared", "total", "number", None, None),
    ]
    columns = (
        "entity",
        "source_field",
        "target_table",
        "target_field",
        "conversion",
        "code_set",
        "default_value",
    )
    return [
        dict(zip(columns, mapping), mapping_id=100 + i)
        for i, mapping in enumerate(mappings)
    ]


def _make_typed_rows(rng: random.Random, table: pa.Table) -> list[dict]:
    """Return the first rows of a typed table, with edge-case values injected into its non-key columns."""
    edge_values = {str: [None, " ", " x", "x"], float: [None, math.nan, -0.0, 0.0]}
    rows = table.slice(0, 60).to_pylist()
    for row in rows:
        for name in table.column_names[1:]:
            if rng.random() < 0.25:
                row[name] = rng.choice(edge_values.get(type(row[name]), [None]))
    return rows


def make_edge_case_tables(sample_dir: Path, seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def read_sample(name: str) -> pa.Table:
        return pq.read_table(sample_dir / f"{name}.parquet")

    tables = {name: _make_typed_rows(rng, read_sample(name)) for name in TYPED_TABLES}
    tables["stg_customers"] = _staging(
        rng,
        160,
        customer_id=_make_skewed_keys("C", 70),
        first_name=NAMES,
        last_name=NAMES,
        email=EMAILS + [f"user{i * 37}@mail.example" for i in range(40)],
        phone=PHONES + [f"999 555 {i:04}" for i in range(60)],
        country=[
            "usa",
            "US",
            "united kingdom",
            "SPAIN",
            "España",
            "Spian",
            "Atlantis",
            "gb",
            "😀K",
        ],
        signup_date=DATES,
        segment=["Enterprise", "smb", "CONSUMER", "sme", "other", "consumr"],
        credit_limit=[*NUMBERS, "1e300", "-1.5e300"],
    )
    tables["stg_products"] = _staging(
        rng,
        48,
        product_id=_make_skewed_keys("P", 14),
        product_name=NAMES,
        category=["Garden", "garden", "Pet Care"],
        unit_price=NUMBERS,
        currency=["USD", "usd", "Eur", "GBP", "€", "US"],
        active=["Y", "yes", "1", "TRUE", "n", "0", "False", "maybe"],
        launch_date=DATES,
    )
    tables["stg_orders"] = _staging(
        rng,
        800,
        order_id=_make_skewed_keys("O", 400),
        customer_id=_make_skewed_keys("C", 80),
        product_id=_make_skewed_keys("P", 16),
        order_date=DATES,
        quantity=NUMBERS + ["2"] * 40,
        unit_price=NUMBERS + ["19.99"] * 40,
        discount_pct=NUMBERS + ["10"] * 40,
        status=[
            "Completed",
            "COMPLETED",
            "completed",
            "shipped",
            "Pending",
            "CANCELLED",
            "returned",
            "done",
        ],
    )
    tables["extract_manifest"] = [
        {
            "manifest_id": manifest_id,
            "file_name": rng.choice([*FILES, "never.csv", " a.csv"]),
            "entity": rng.choice(["customers", "products", "orders", "Orders"]),
            "wave": rng.choice([None, "one", "one ", "two", ""]),
            "declared_rows": rng.choice([None, 0, 9, 10, 32, 160]),
            "declared_at": LOAD_TIMES[0],
        }
        for manifest_id in rng.sample(range(100), 40)
    ]
    tables["defect_tracker"] = _make_tickets(rng)
    tables["rule_catalog"] = read_sample("rule_catalog").to_pylist() + _make_rules()
    tables["field_mappings"] = (
        read_sample("field_mappings").to_pylist() + _make_mappings()
    )
    tables["code_synonyms"] = read_sample("code_synonyms").to_pylist() + [
        {"code_set": "undecided", "synonym": "x"},
        {"code_set": "currency", "synonym": "\xa0", "canonical": "BLANK"},
    ]
    return tables


def write_tables(
    output_dir: Path, sample_dir: Path, tables: dict[str, list[dict]]
) -> None:
    """Write a Parquet file for each sample table, using its schema. Tables missing from ``tables`` are written empty."""
    for path in sample_dir.glob("*.parquet"):
        schema = pq.read_schema(path).remove_metadata()
        pq.write_table(
            pa.Table.from_pylist(tables.get(path.stem, []), schema),
            output_dir / path.name,
        )
