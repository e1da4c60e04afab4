"""Small test tables dense with edge cases. All names, contacts and log lines are synthetic."""

import random
from collections.abc import Collection
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from mergeline.schemas import SOURCES, TARGETS, TEXT, build_schema

_TARGET_FIELDS = {field.name: field for schema in TARGETS.values() for field in schema}
_EXPORT_SCHEMA = build_schema(*_TARGET_FIELDS.values(), target_table=TEXT)

# Keys below NUM_UNIQUE_KEYS are unique in every extract. The rest may repeat; the last always does.
NUM_UNIQUE_KEYS = 24
NUM_KEYS = 30
START = datetime(2023, 12, 31, 23, 0, tzinfo=UTC)

TEXTS = [
    *(
        None,
        None,
        "",
        " ",
        "a",
        "A",
        " a",
        "a ",
        "b",
        "\tb",
        "b ",
        "line\nbreak",
        "'quoted'",
    ),
    *("é", "é", "￮", "😀", "x" * 500, " " + "y" * 500 + " ", "😀" * 499 + " z!"),
]
EMAILS = [None, "", "n/a", "a@x.example", " A@X.example ", "\ta@x.example"] + [
    f"user{number}@x.example" for number in range(25)
]
PHONES = [None, "0", "123456", "১২৩৪৫৬৭৮", "+99 000-0001", "990000001"] + [
    f"99-000-01{number:02d}" for number in range(25)
]
MONEY = [
    None,
    Decimal("0.00"),
    Decimal("-5.25"),
    Decimal("12.50"),
    Decimal("9999999999999999.99"),
]
MESSAGES = [
    *("start customers", "start survey", "done customers", "done survey") * 4,
    *(
        "failed customers: no\nluck",
        "failed survey:",
        "failed survey: ",
        "failed survey: a: b",
    )
    * 2,
    *(
        "boot service",
        "stale billing_customer",
        "stale ",
        "load_error survey: full",
        "staged survey: 7",
    ),
    *(
        None,
        "",
        "start customers\n",
        "start other",
        "Done survey",
        "failed survey",
        "done survey ",
    ),
    *(
        "pulled survey: 12345678901",
        "pulled survey: ১২",
        "pulled Survey: 1",
        "pulled survey: 5\n",
    ),
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = SOURCES[name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the source and target tables to ``data_dir``. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SOURCES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    target_records = [
        dict(zip(schema.names, row, strict=True), target_table=name)
        for name, schema in TARGETS.items()
        for row in tables.get(name, [])
    ]
    table = pa.Table.from_pylist(target_records, to_arrow_schema(_EXPORT_SCHEMA))
    pq.write_table(table, data_dir / "sync_target.parquet")
    return str(data_dir)


def generate_edge_case_tables(
    seed: int = 7, conflicts: Collection[str] = ()
) -> dict[str, list[tuple]]:
    """Generate rows for every table.

    Only the targets named in ``conflicts`` contain keys that are duplicated in the source.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def random_texts(count):
        return [choice(TEXTS) for _ in range(count)]

    def add_noise(key, value, *variants):
        return value if key == NUM_KEYS - 1 else choice([*[value] * 5, *variants])

    def random_code(prefix, key):
        code = f"{prefix}{key}"
        return add_noise(key, code, code.lower(), f"{code}  ", f" {code}", None)

    def random_key():
        return choice(
            [None, NUM_KEYS + 1, NUM_KEYS - 1, NUM_KEYS - 1, *range(NUM_KEYS)]
        )

    source_keys = [*range(NUM_KEYS), *list(range(NUM_UNIQUE_KEYS, NUM_KEYS)) * 3]
    client_codes = {key: random_code("K", key) for key in range(NUM_KEYS)}
    tables = {
        "erp_customer": [
            (key, random_code("C", key), *random_texts(2)) for key in range(NUM_KEYS)
        ],
        "erp_link": [
            (
                key,
                add_noise(key, key, None, 0, -1),
                random_code("L", key),
                *random_texts(2),
            )
            + (choice([None, 1, 2, 3, 16]), choice(MONEY), choice(MONEY))
            for key in range(NUM_KEYS)
        ],
        "erp_link_site": [
            (key, end, *random_texts(3))
            for key in [*source_keys, None, None, NUM_KEYS + 1]
            for end in (1, 2, 3, None)
            if key == NUM_KEYS - 1 or rng.random() < 0.5
        ],
        "erp_equipment": [
            (
                random_key(),
                choice([None, "i1", "I1 ", "i2"]),
                choice([None, -3, 0, 2**31 - 1]),
                choice([None, 1, 2]),
            )
            for _ in range(90)
        ],
        "erp_employee": [
            (
                key,
                *random_texts(2),
                choice(EMAILS[:6]),
                choice([None, 0, 1, 9]),
                choice([None, 0, 1, 9]),
            )
            for key in [*source_keys[2:], None, 111, 2**62]
        ],
        "erp_location": [(0, None), (1, " Depot")],
        "erp_designation": [(0, "Fitter"), (1, "")],
        "erp_client": [
            (
                client_codes[key],
                *random_texts(2),
                choice(PHONES),
                choice(EMAILS),
                add_noise(key, 1, 0, 2, None),
            )
            for key in source_keys
        ],
        "erp_client_service": [
            (
                add_noise(key, client_codes[key], None, "k1 "),
                random_code("X", key),
                *random_texts(2),
            )
            for key in source_keys
        ],
        "billing_customer": [
            (
                random_code("É", key),
                choice(["n", "n", None]),
                choice(["", "", None]),
                choice(PHONES[key:][:2]),
            )
            + (EMAILS[key], choice([False, False, True, None]), snapshot)
            + (START + timedelta(minutes=5 * snapshot + choice([0, 0, 1, 5, 12])),)
            for snapshot in (2, 3, 5, 6)
            for key in (source_keys if snapshot == 6 else range(NUM_UNIQUE_KEYS))
            if add_noise(key, True, False)
        ],
        "sync_log": generate_edge_case_log(rng),
    }

    def get_target_keys(target):
        stop = NUM_KEYS if target in conflicts else NUM_UNIQUE_KEYS
        return [
            *range(0, NUM_UNIQUE_KEYS, 2),
            4,
            4,
            *range(NUM_UNIQUE_KEYS, stop),
            *range(NUM_UNIQUE_KEYS, stop),
            NUM_KEYS + 5,
        ]

    return tables | {
        "tgt_customer_link": [
            (
                choice(TEXTS),
                random_code("L", key),
                random_code("C", choice([key] * 5 + [1])),
                *random_texts(5),
            )
            for key in get_target_keys("tgt_customer_link")
        ],
        "tgt_employee": [
            (key, *random_texts(6))
            for key in [*get_target_keys("tgt_employee"), None, 111]
        ],
        "tgt_billing_customer": [
            (
                random_code("É", key),
                *random_texts(4),
                choice([None, True]),
                choice(TEXTS),
            )
            for key in get_target_keys("tgt_billing_customer")
        ],
        "tgt_survey": [
            (
                *random_texts(2),
                key,
                choice(TEXTS),
                choice(MONEY),
                choice(MONEY),
                1,
                None,
                *random_texts(2),
            )
            for key in [*get_target_keys("tgt_survey"), None]
        ],
        "tgt_company": [
            (
                random_code("K", key),
                *random_texts(4),
                choice([None, 0, 1]),
                choice(TEXTS),
            )
            for key in get_target_keys("tgt_company")
        ]
        + [(None, "twin", None, "", None, 1, None)] * 2,
        "tgt_circuit": [
            (choice(TEXTS), random_code("X", key), *random_texts(3))
            for key in get_target_keys("tgt_circuit")
        ],
        "tgt_user": [
            (key, choice(TEXTS), choice(EMAILS[:6]), choice(TEXTS))
            for key in [*range(0, NUM_KEYS, 3), 3, None, 111, NUM_KEYS + 6]
        ],
    }


def generate_edge_case_log(rng: random.Random, lines: int = 500) -> list[tuple]:
    """Generate malformed, duplicate and out-of-order log lines, skewed towards one installation."""
    log, line_id = [], 0
    for index in range(lines):
        line_id += rng.choice([1, 1, 2, 10**12])
        seconds = 100 * (index // 2) + rng.choice([0, 0, 0.25, 0.999999, -400])
        row_count = rng.choice([0, 79, 80, 100, 100, 100, 120, 121, 9_999_999_999])
        pull_messages = [
            f"pulled {name}: {row_count}" for name in ("survey", "customer_link")
        ]
        message = rng.choice(MESSAGES + pull_messages * 8)
        line = (
            line_id,
            rng.choice("aaaabc"),
            START + timedelta(seconds=seconds),
            message,
        )
        log += [line] * rng.choice([1, 1, 1, 1, 3])
    log.append((line_id + 1, "silent", START, None))
    rng.shuffle(log)
    return log
