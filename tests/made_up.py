"""Synthetic source data for the tests. All names and numbers are fictional."""

import random
from datetime import date, datetime, timedelta

from starmart import schemas
from starmart.sources.extracts import FILE_LINES
from starmart.sources.files import FILE_STEMS

INT_MAX = 2**31 - 1

# The third name is deliberate mojibake: UTF-8 decoded with a DOS code page.
NAMES = ["Ana", " Bo ", "Mu├▒iz", "Íñigo", "\tTab", "", "  ", "ｚ", "𐐀", "NULL"]
NAMES += ['A"B', "N" * 51, None]
COUNTRIES = [
    "DE",
    " de",
    "US",
    "usa ",
    "USA",
    "Norway",
    "NORWAY",
    "Unknown",
    "n/a",
    "",
    " ",
    None,
]
INVALID_DATES = [
    0,
    -1,
    -2024010,
    240101,
    202401011,
    20230229,
    20241301,
    20240100,
    20240431,
    None,
]
CATEGORIES = [
    ("CY_RD", "Cycles", "Racers", "Yes"),
    ("cy_mt ", "Cycles", "Climbers", "Yes"),
    ("SP_BK", "Spares", "Brakes", "Yes"),
    ("SP_BK", "Spares ", " Brakes", "No "),
    ("SP_CH", "Spares", None, None),
    ("RW_CP", "Wear", "Caps", "No"),
    ("RW_CP", "Wear", "Caps", "No"),
    ("RW_GL", None, "Gloves", "Yes"),
    (None, "Lost", "Lost", "No"),
]


def customer(number: int, **changes) -> tuple:
    """Build a valid CRM customer record. Keyword arguments override column values."""
    values = number, f"K{number}", "Ana", "Bo", "S", "F", date(2020, 1, 1)
    return _with_overrides(schemas.CUSTOMERS, values, changes)


def product(number: int, **changes) -> tuple:
    """Build a valid product version. Keyword arguments override column values."""
    values = (
        number,
        f"CY-RD-P{number}",
        f"Product {number}",
        10,
        "R",
        datetime(2020, 1, 1),
        None,
    )
    return _with_overrides(schemas.PRODUCTS, values, changes)


def make_order_line(
    customer_id: int | None,
    product_id: int,
    date_key: int,
    amount: int | None,
    **changes,
) -> tuple:
    """Build a valid order line for one unit. Keyword arguments override column values."""
    values = (
        f"O{customer_id}-{date_key}",
        f"P{product_id}",
        customer_id,
        date_key,
        date_key,
        date_key,
        amount,
        1,
        amount,
    )
    return _with_overrides(schemas.SALES, values, changes)


def _with_overrides(table: str, values: tuple, changes: dict) -> tuple:
    return tuple(
        (dict(zip(schemas.RAW_SCHEMAS[table].names, values)) | changes).values()
    )


def generate_dirty_sources(seed: int, first_id: int = 11100) -> dict[str, list[tuple]]:
    """Generate small raw tables with many nulls, ties, duplicates and boundary values."""
    rng = random.Random(seed)
    pick = rng.choice
    ids = [*range(first_id, first_id + 40), -3, 2**62]

    def perturb_key(key: str) -> str | None:
        return pick([key] * 10 + [key.lower(), f"{key}  ", f" {key}", "", None])

    def make_date_key(day: date) -> int | None:
        return int(f"{day:%Y%m%d}") if rng.random() < 0.9 else pick(INVALID_DATES)

    def make_customer_record(number: int | None) -> tuple:
        key = perturb_key(f"K{number if rng.random() < 0.8 else pick(ids)}")
        codes = pick(["S", "m ", " s", "Single", "", None]), pick(
            ["F", " m", "Male", None, None]
        )
        create_date = pick([date(2021, 1, 1), date(2022, 6, 1), None])
        return number, key, pick(NAMES), pick(NAMES), *codes, create_date

    def make_product_version(number: int) -> tuple:
        category_ids = ["CY-RD", "CY-MT", "SP-BK", "SP-CH", "RW-CP", "RW-GL", "XX-XX"]
        category_id = (
            category_ids[number % 7] if rng.random() < 0.9 else pick(category_ids)
        )
        key = perturb_key(f"{category_id}-P{number}") if rng.random() < 0.95 else "CY-R"
        start = pick(
            [datetime(2020, 1, 1), datetime(2023, 3, 1), datetime(2023, 3, 1, 9), None]
        )
        name = pick([f"Item {number % 17}"] * 5 + NAMES[-4:] + [" Item"])
        cost = pick([None, -7, 0, 99, 100, 500, 501, 1000, 1001, INT_MAX])
        product_line = pick(["R ", "m", "R", "M", " S", "T", "X", None])
        return (
            pick([None, *range(60)]),
            key,
            name,
            cost,
            product_line,
            start,
            datetime(2019, 1, 1),
        )

    def make_order(number: int) -> list[tuple]:
        order_date = date(2021, 12, 20) + timedelta(rng.randrange(1200))
        order_date = pick([order_date] * 20 + [date(2024, 2, 29), date(2025, 2, 28)])
        due_date = pick(
            [order_date + timedelta(12)] * 20
            + [order_date - timedelta(1), date(2052, 1, 1)]
        )
        customer_id = pick([*ids[: rng.randint(3, 42)], first_id, 999, None])
        lines = []
        for _ in range(pick([1, 1, 2, 3, 9])):
            quantity = pick([1, 1, 1, 2, 3, 7, 0, -2, None])
            price = pick([5, 25, 201, 1250, 2500, 2500, 0, -10, None, None])
            amount = pick([(quantity or 1) * (price or 10)] * 3 + [25, -21, 0, None])
            date_keys = (
                make_date_key(order_date),
                make_date_key(order_date + timedelta(pick([7, 7, -1]))),
                make_date_key(due_date),
            )
            keys = (
                perturb_key(f"O{number}"),
                perturb_key(f"P{rng.randrange(22)}"),
                customer_id,
            )
            lines.append((*keys, *date_keys, amount, quantity, price))
        return lines

    birthdates = [
        date(1980, 2, 29),
        date(2006, 1, 1),
        date(1995, 12, 31),
        date(1923, 12, 31),
    ]
    birthdates += [
        date(1924, 1, 1),
        date(1990, 4, 1),
        date(2026, 1, 31),
        date(2026, 2, 1),
        None,
    ]
    overflow_rows = [
        ("O-big", "P1", first_id, 20240105, 0, 0, -INT_MAX - 1, -1, -INT_MAX - 1)
    ]
    tables = {
        schemas.CUSTOMERS: [
            make_customer_record(pick([*ids, None])) for _ in range(140)
        ],
        schemas.PRODUCTS: [make_product_version(number % 26) for number in range(60)],
        schemas.SALES: [line for number in range(260) for line in make_order(number)]
        + overflow_rows,
        schemas.DEMOGRAPHICS: [
            (
                perturb_key(pick(["NAS", "NAS", "", "NASNAS"]) + f"K{pick(ids)}"),
                pick(birthdates),
                pick(["F", "female ", "M", " Male", "x", " ", None]),
            )
            for _ in range(50)
        ],
        schemas.LOCATIONS: [
            (perturb_key(f"K-{pick(ids)}-"), pick(COUNTRIES)) for _ in range(55)
        ],
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 12)
        rng.shuffle(rows)
    return tables | {schemas.CATEGORIES: CATEGORIES}


def as_file_lines(tables: dict[str, list[tuple]], damaged: bool = True) -> list[tuple]:
    """Serialize each raw table as the lines of two CSV files, one with CRLF line endings.

    ``damaged`` adds truncated, concatenated and otherwise malformed lines.
    """
    lines = []
    for source, schema in schemas.RAW_SCHEMAS.items():
        header = ",".join(schema.names)
        csv_rows = [
            ",".join("" if value is None else str(value) for value in row)
            for row in tables.get(source, [])
        ]
        if damaged:
            csv_rows += [
                "",
                " ",
                header,
                csv_rows[0][:3],
                csv_rows[0] + csv_rows[1],
                f"x{csv_rows[2]}x",
            ]
        for part, ending in enumerate(["", "\r"]):
            file_name = f"{source[:3]}/{FILE_STEMS[source]}_{part}.csv"
            content = [
                f"\ufeff{header.upper()}" if part else header,
                *csv_rows[part::2],
            ]
            lines += [
                (file_name, n, source, text + ending)
                for n, text in enumerate(content, start=1)
            ]
    return lines


def generate_dirty_extracts(seed: int) -> dict[str, list[tuple]]:
    """Generate dirty raw tables and the file lines of a dirty later delivery that overlaps them."""
    delivery = generate_dirty_sources(seed + 1000, first_id=11120)
    delivery[schemas.PRODUCTS] = delivery[schemas.PRODUCTS][:30]
    delivery[schemas.SALES] = delivery[schemas.SALES][:120]
    return generate_dirty_sources(seed) | {FILE_LINES: as_file_lines(delivery)}
