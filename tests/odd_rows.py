"""Synthetic edge-case archive rows for tests. The corrupted text is also synthetic.

Values are drawn from small pools so that ties, duplicates, nulls and boundary values are common.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pumpledger.schemas import FUELS

NAMES = [
    *(
        "Alpha",
        "alpha",
        " Alpha ",
        "Alpha!",
        "Alphas",
        "Al",
        "B",
        "---",
        'Café "Ŷ", Unit 2',
    ),
    *("Gamma PreProd", "Gamma-NEW", "Gamma-new ", "Gamma-Newport", "x" * 300),
    *("\U0001f600", "\uffee", "", None),
]
BRANDS = ["Acme", "ACME", " acme ", "Bolt", "Pre-Prod Fuels", "PreProd", "", None]
POSTCODES = [
    *(
        "ZZ1 1AA",
        "zz11aa",
        " ZZ1  1AA",
        "ZZ1\t1AA",
        "zz11aa ",
        "ZZ2 2BB",
        "Y9A 9ZZ",
        "Y9A9ZZ",
    ),
    *("ZZ1", "z", "zz", "B", "1234", "00 000", " ", "", None),
]
KEYED_POSTCODES = [
    "ZZ1 1AA",
    "ZZ1 2AB",
    "ZZ2 2BB",
    "zz2 2bb",
    "ZZ1",
    " Y9",
    "00 000",
    "",
    None,
]
TEXTS = [
    *(
        "1 High St",
        " padded ",
        "back\\slash\\",
        'say "hi"',
        '"',
        ",",
        "#1",
        "two\nlines",
    ),
    *("cr\rlf\r\nend", "\\N", "null", "\t", "", None),
]
FLAGS = [
    "true",
    "TRUE",
    "false",
    "False",
    "false",
    "false",
    "yes",
    "1",
    " true",
    "",
    None,
]
PRICES = [
    *(
        "138.7",
        "1.387",
        "13.87",
        "1387",
        "13870",
        "138700",
        "140.9",
        "1.409e2",
        " 142.9 ",
        "+150.",
    ),
    *(
        "0",
        "-1",
        "0.4999",
        ".5",
        "2.4999",
        "5",
        "50",
        "500",
        "500.01",
        "1000",
        "1000.0001",
    ),
    *("139.89995", "0.49995", "123456.7891"),
    *("14190000", "1e7", "141,9", "NaN", "1d", " ", "", None),
]
COORDINATES = [
    "51.5",
    "-0.05",
    "0",
    "51.12345678905",
    "-1.00000000005",
    "1e5",
    "51°N",
    "",
    None,
]
FEED_TIMESTAMPS = [
    "Mar 09 2025 02:30",
    "Mar 09 2025 03:30",
    "MAR 10 2025 08:00",
    "jan 01 1970 00:00",
]
INVALID_TIMESTAMPS = [
    "Mon Mar 10 2025 08:00:00 GMT-0400",
    "Mon Mar 9 2025 08:00:00 GMT+0000",
    "Thu Apr 31 2025 08:00:00 GMT+0000",
    "Mon Mar 10 2025 24:00:00 GMT+0000",
    "Mon Mar 10 2025 08:00:60 GMT+0000",
    "Mon Mar 10 2025 08:00:00 GMT+0160",
    "Mon Mar 10 2025 08:00:00 gmt+0000",
    " Mon Mar 10 2025 08:00:00 GMT+0000",
    *("2025-03-10T08:00:00Z", "Invalid Date", "", None),
]
POSITIONS = [
    *(("51.5", "-0.05"), ("51.5", "-0.05"), ("51.51", "-0.05"), ("51.525", "-0.05")),
    *(
        ("51.54", "-0.02"),
        ("-0.05", "51.5"),
        ("10", "179.995"),
        ("10", "-179.995"),
        ("90", "0"),
    ),
    *(
        ("89.995", "120"),
        ("0", "0"),
        ("0", "0.01"),
        ("99.999999", "0"),
        (None, "1"),
        (None, None),
    ),
]
PRICES_IN_PENCE = [
    "50",
    "120",
    "120",
    "130",
    "130.0001",
    "135",
    "145",
    "500",
    "49.9999",
    "900",
    None,
]

# Month boundaries, dates used by the reports, and an hour in New York's daylight saving gap.
BASE_TIMESTAMPS = [
    *(
        datetime(2024, 12, 1),
        datetime(2025, 1, 1),
        datetime(2025, 2, 1),
        datetime(2025, 2, 21),
    ),
    *(datetime(2025, 3, 1), datetime(2025, 3, 9, 2, 30)),
]
DELIVERY_TIMES = [
    *(
        datetime(2024, 11, 5, 4),
        datetime(2025, 1, 10, 1, 2, 3, 456789),
        datetime(2025, 2, 22),
    ),
    *(datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 15)),
]
DOWNLOAD_TIMES = [
    *DELIVERY_TIMES[-2:],
    datetime(2025, 4, 1),
    datetime(2025, 4, 2),
    datetime(2025, 5, 1),
]


def _to_decimal(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def _generate_timestamp(dice: random.Random) -> datetime | None:
    if dice.random() < 0.05:
        return dice.choice([None, None, datetime(1969, 12, 31, 23, 30)])
    days = dice.choice([-31, -30, -14, -7, -1, 0, 0, 0, 1, 7, 14])
    seconds = dice.choice(
        [0, 0, 0, -1e-6, 1e-6, 60, 600, 1200, 1800, 2400, 3000, 3600, 43200]
    )
    return dice.choice(BASE_TIMESTAMPS) + timedelta(days=days, seconds=seconds)


def _generate_feed_timestamp(dice: random.Random) -> str | None:
    if dice.random() < 0.15:
        return dice.choice(INVALID_TIMESTAMPS)
    timestamp = dice.choice(FEED_TIMESTAMPS)
    return f"Xyz {timestamp}:00 GMT+{dice.choice(['0000', '0100'])}{dice.choice(['', ' (Zone)', '7'])}"


def _generate_feed_row(dice: random.Random) -> list:
    choice = dice.choice
    is_hot_key = dice.random() < 0.3
    return [
        _generate_feed_timestamp(dice),
        choice([f"id{dice.randrange(300)}", "", None]),
        choice(NAMES[:1] + [None] if is_hot_key else NAMES),
        choice(BRANDS),
        *(choice(pool) for pool in (FLAGS, FLAGS, TEXTS, FLAGS, FLAGS)),
        choice(POSTCODES[:3] + [None] if is_hot_key else POSTCODES),
        *(choice(pool) for pool in [TEXTS] * 5 + [COORDINATES] * 2),
        *(
            value
            for _ in FUELS
            for value in (choice(PRICES), _generate_feed_timestamp(dice))
        ),
        choice(DOWNLOAD_TIMES),
    ]


def _generate_followup_feed_row(dice: random.Random) -> list:
    return [*_generate_feed_row(dice)[:-1], datetime(2025, 5, 2)]


def _generate_postcode_row(dice: random.Random) -> list:
    landed_at = dice.choice(DELIVERY_TIMES)
    postcode_id = (
        None if landed_at == DELIVERY_TIMES[0] else dice.choice([None, 7, 2**40])
    )
    return [
        postcode_id,
        dice.choice(POSTCODES),
        *map(_to_decimal, dice.choice(POSITIONS)),
        landed_at,
    ]


def _generate_station_id(dice: random.Random) -> int:
    return dice.choice([-5, dice.randrange(8), dice.randrange(60)])


def _generate_update_row(dice: random.Random) -> list:
    choice = dice.choice
    flags = [True, False, False, False, None, None]
    use_defaults = dice.random() < 0.6
    return [
        _generate_station_id(dice),
        _generate_timestamp(dice),
        *(
            ("Alpha", "Acme", False, None)
            if use_defaults
            else map(choice, (NAMES, BRANDS, flags, flags))
        ),
        *(
            choice(pool)
            for pool in [TEXTS, flags, flags, KEYED_POSTCODES] + [TEXTS] * 5
        ),
        *map(_to_decimal, choice(POSITIONS)),
        choice(DELIVERY_TIMES),
    ]


def _generate_report_row(dice: random.Random) -> list:
    choice = dice.choice
    fuel = choice(["E10", "E10", "B7S", "B7S", "HVO", "e10"])
    price = _to_decimal(choice(PRICES_IN_PENCE))
    return [
        _generate_station_id(dice),
        choice(KEYED_POSTCODES),
        fuel,
        price,
        _generate_timestamp(dice),
        choice(DELIVERY_TIMES),
    ]


def _generate_fuel_row(dice: random.Random) -> list:
    return dice.choice([["e10", ' Lower, "case" '], ["", "No code"], ["LPG", ""]])


def write_archive(output_dir: Path, sample: Path, seed: int = 7) -> None:
    """Write the sample tables with edge-case rows appended, 10% of which are duplicated."""
    rng = random.Random(seed)
    row_generators = {
        "price_feed": (_generate_feed_row, 500),
        "price_feed_sequel": (_generate_followup_feed_row, 100),
        "postcode_loads": (_generate_postcode_row, 60),
        "fuel_types": (_generate_fuel_row, 10),
        "station_updates": (_generate_update_row, 700),
        "price_reports": (_generate_report_row, 3000),
    }
    for name, (generate_row, row_count) in row_generators.items():
        table = pq.read_table(sample / f"{name}.parquet")
        rows = [
            dict(zip(table.schema.names, generate_row(rng), strict=True))
            for _ in range(row_count)
        ]
        edge_cases = pa.Table.from_pylist(
            rows + rng.sample(rows, row_count // 10), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
