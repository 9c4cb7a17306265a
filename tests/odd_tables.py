"""Generate small source tables dominated by edge-case values. All names, IDs and lines are synthetic."""

from datetime import date
from random import Random

from tallyhouse import schemas

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

EDGE_CASE_TEXTS = [
    *(None, "", " ", "Ann", " Ann", "ANN ", "\tAnn", "Ann\N{NO-BREAK SPACE}"),
    *("Zoë", "Zoe\N{COMBINING DIAERESIS}", "李", "ｚ", "😀", "\\N", "#1"),
    *(
        'say "hi"',
        '"',
        "a,b",
        "back\\",
        "two\nlines",
        "two\r\nlines",
        "\r",
        "\n\n",
        "\x01",
        "long " * 200,
    ),
]

_CUSTOMER_IDS = [None, -1, 2**40, *range(1, 25)]
_CUSTOMER_NUMBERS = [
    None,
    "",
    " K1",
    "K1 ",
    "k1",
    *(f"K{number}" for number in range(1, 16)),
]
_PRODUCT_NUMBERS = [
    "",
    "p-1",
    "P-1 ",
    "ｚ",
    "😀",
    *(f"P-{number}" for number in range(1, 9)),
]
_CATEGORY_PARTS = ["AA-BB-", "AA-BB+", "AA_BB-", "AA-CC-", "DD-EE-", "ZZ-ZZ-"]
_RECORD_DATES = [
    None,
    date(2020, 1, 31),
    date(2020, 3, 1),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2025, 6, 1),
]
_BIRTHDATES = [
    *(
        None,
        date(1900, 1, 1),
        date(1923, 12, 31),
        date(1924, 1, 1),
        date(1976, 1, 15),
        date(1976, 1, 16),
    ),
    *(
        date(1990, 5, 5),
        date(2004, 2, 29),
        date(2006, 1, 16),
        date(2026, 1, 15),
        date(2026, 1, 16),
    ),
]
_VALID_DATE_INTS = [
    20220131,
    20230131,
    20230228,
    20230301,
    20240131,
    20240229,
    20250115,
    20250116,
    20251231,
    20260331,
]
_INVALID_DATE_INTS = [
    None,
    0,
    -1,
    1234,
    2023011,
    20230230,
    20231301,
    20230100,
    202301011,
    -2023011,
    18991230,
    20991231,
]
_COSTS = [
    None,
    "",
    "0",
    "-5",
    "+99",
    " 100 ",
    "0500",
    "501",
    "1000",
    "1001",
    "12.50",
    "tbd",
    "\t7",
    "2147483648",
    "٧",
]

_VALID_CSV_LINES = {
    schemas.CUSTOMERS: [
        "1,K1,Ann,Lee,M,F,2020-01-31",
        '" +02 ","","a,""b""",, ,," 2024-02-29 "',
        ",,,,,,",
    ],
    schemas.PRODUCTS: [
        "9007199254740993,AA-BB-P-1,Tent,tbd,M ,2020-01-31,",
        f"1,k,{'😀' * 50},,,,0001-01-01",
    ],
    schemas.SALES: [
        "O1,P-1,1,20230230,0,-1,20,2,10",
        '"O""1","",-007,"1", 2 ,+3,2147483647,-2147483648,',
        ",,,,,,,,",
    ],
    schemas.DEMOGRAPHICS: ["NASK1,1990-05-05,Male"],
    schemas.LOCATIONS: ["K-1,DE", '"K\n1","\r"', ","],
    schemas.CATEGORIES: [],
}
# Deliberately malformed lines, at least one per rejection reason.
_INVALID_CSV_LINES = {
    schemas.CUSTOMERS: [
        '"",,,,,,',
        f"{2**63},,,,,,",
        ",,,,,,2023-02-29",
        ",,,,,,2023-2-1",
        ",,,,,,0000-01-01",
    ],
    schemas.SALES: [
        ",,,,,,2147483648,,",
        ",,1.0,,,,,,",
        ",,\t1,,,,,,",
        ",, ,,,,,,",
        f"{'x' * 51},,x,,,,,,",
        "a,b",
    ],
    schemas.LOCATIONS: [
        'a,"b',
        'a"b,c',
        '"a"b,c',
        ' "a",b',
        "",
        "a,b,c",
        f"a,{'x' * 51}",
        '"a","b"\r\r',
        'a,"b"\n',
    ],
    "erp_unheard_of": ["a,b"],
}


def _generate_customers(rng: Random, count: int, ids: list[int | None]) -> list[tuple]:
    statuses = [None, "M", "s ", ""]
    genders = [None, "F", " f ", "m", "M\t", "Female", ""]
    names = [*EDGE_CASE_TEXTS, *["Ann", "ANN "] * 10]
    column_choices = (
        ids,
        _CUSTOMER_NUMBERS,
        names,
        names,
        statuses,
        genders,
        _RECORD_DATES,
    )
    return [tuple(map(rng.choice, column_choices)) for _ in range(count)]


def _generate_products(rng: Random, count: int) -> list[tuple]:
    choice = rng.choice
    keys = [
        None,
        "",
        "AA-B",
        *(
            choice(_CATEGORY_PARTS) + number
            for number in [*_PRODUCT_NUMBERS, "P-1", "P-2", "idle"]
        ),
    ]
    ids = [None, 2**40, *range(40)]
    product_lines = [None, "M ", "r", " S", "T", "X", ""]
    return [
        (
            choice(ids),
            choice(keys),
            choice(EDGE_CASE_TEXTS),
            choice(_COSTS),
            choice(product_lines),
            choice(_RECORD_DATES),
            choice(_RECORD_DATES),
        )
        for _ in range(count)
    ]


def _generate_order_lines(rng: Random, order_numbers: list[str | None]) -> list[tuple]:
    choice = rng.choice
    dates = [*_VALID_DATE_INTS * 6, *_INVALID_DATE_INTS]
    lines = []
    for order_number in order_numbers:
        customer_id = choice([*_CUSTOMER_IDS, 77, 99, *[1] * 12])
        base_date = choice(dates)
        product_bundle = choice([[], ["P-1", "P-2", "ｚ", "😀"]])
        for product in product_bundle + rng.choices(
            [None, "unknown", *_PRODUCT_NUMBERS], k=rng.randint(1, 4)
        ):
            quantity = choice([None, 0, -2, *[1, 2, 3] * 5])
            price = choice([None, 0, -7, *[5, 10, 333] * 5])
            amount = choice([None, 0, -7, 25, *[(quantity or 1) * (price or 1)] * 12])
            order_date = choice([base_date] * 9 + [choice(dates)])
            lines.append(
                (
                    order_number,
                    product,
                    customer_id,
                    order_date,
                    choice(dates),
                    choice(dates),
                    amount,
                    quantity,
                    price,
                )
            )
    return lines


def _generate_extract_lines() -> list[tuple]:
    incomplete = {
        table: lines
        for table, lines in _VALID_CSV_LINES.items()
        if table != schemas.CATEGORIES
    }
    malformed = {
        table: _VALID_CSV_LINES.get(table, []) + _INVALID_CSV_LINES.get(table, [])
        for table in _VALID_CSV_LINES | _INVALID_CSV_LINES
    }
    with_crlf = {
        table: [f"{line}\r" for line in lines * 2]
        for table, lines in _VALID_CSV_LINES.items()
    }
    return [
        (f"{day}/{table}.csv", line_no, date(2025, 12, day), table, line)
        for day, delivery in enumerate(
            [incomplete, _VALID_CSV_LINES, malformed, with_crlf, incomplete], start=1
        )
        for table, lines in delivery.items()
        for line_no, line in enumerate(['\ufeffany "header', *lines], start=1)
    ]


def _add_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows + rows[::7]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return edge-case rows for every source table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice
    customer_numbers = [number for number in _CUSTOMER_NUMBERS if number is not None]
    demographics = [
        (
            choice(["NAS", "NAS", "", "nas", "NASNAS"]) + number,
            choice(_BIRTHDATES),
            choice([None, "", "Male", "F "]),
        )
        for number in customer_numbers * 2
    ]
    locations = [
        (
            number.replace("K", choice(["K-", "-K-", "K–"])),
            choice([None, " ", "DE", "de", " US", "USA", "\tUS", "Peru "]),
        )
        for number in customer_numbers
    ]
    categories = [
        ("AA_BB", "Shelter", " Tents", "Yes"),
        ("AA_CC", "Shelter", None, "no "),
        ("AA_CC", "Shelter ", "Tarps", None),
        ("DD_EE", None, None, "No"),
        (None, "Lost", "Lost", ""),
    ]
    boundary_sales = [
        ("huge", "P-3", 2, 20230131, 20230131, 20230131, INT_MAX, 70_000, 70_000),
        ("huge", "P-3", 2, 20230131, 20230131, 20230131, INT_MIN, -1, INT_MIN),
        ("no amount", "P-8", 555, 20240131, None, None, None, None, None),
    ]
    tables = {
        schemas.CUSTOMERS: [
            *_generate_customers(rng, 70, _CUSTOMER_IDS),
            (555, "K555", *[None] * 5),
        ],
        schemas.CUSTOMER_DELTA: _generate_customers(
            rng, 30, [*_CUSTOMER_IDS, *[0, 77, 88] * 3]
        ),
        schemas.PRODUCTS: _generate_products(rng, 60),
        schemas.PRODUCT_DELTA: _generate_products(rng, 15),
        schemas.SALES: _generate_order_lines(
            rng, [None, None, "", *(f"O{number}" for number in range(150))]
        )
        + boundary_sales,
        schemas.SALES_DELTA: _generate_order_lines(
            rng, [None, "", "o1", *(f"O{number}" for number in range(147, 153))]
        ),
        schemas.DEMOGRAPHICS: demographics,
        schemas.LOCATIONS: locations,
        schemas.CATEGORIES: categories,
    }
    with_duplicates_and_nulls = {
        table: [*_add_duplicates(rows), (None,) * len(rows[0])]
        for table, rows in tables.items()
    }
    return with_duplicates_and_nulls | {
        schemas.EXTRACT_LINES: _generate_extract_lines()
    }
