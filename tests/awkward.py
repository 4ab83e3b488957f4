"""Small synthetic input tables with skewed keys and edge-case rows."""

import json
import math
import random
from datetime import datetime, timedelta

from ordertide.schemas import MODEL_FEATURES
from tests.support import make_order_line

CSV_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# These two characters sort in opposite order by code point and by UTF-16 code unit.
FULLWIDTH = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
EMOJI = "\N{WRAPPED PRESENT}"

PRODUCT_CODES = [
    "hot",
    "hot ",
    "",
    "unknown",
    FULLWIDTH,
    EMOJI,
    *(f"P{n}" for n in range(90)),
]
RETAILER_IDS = ["", "007", "7", "big", *(f"r{n}" for n in range(30))]
COUNTRIES = [
    None,
    "",
    "unknown",
    "norvessa",
    "Norvessa ",
    "Harbour",
    "Østmarre",
    FULLWIDTH,
    EMOJI,
]
PRODUCT_NAMES = [
    None,
    "",
    "Unknown",
    "NA",
    "LOVELY MUG",
    f"\t lovely Mug{NO_BREAK_SPACE}\n",
    'BROKEN 7" TIN, BLUE\\',
    "lovely-broken\r\nCAFÉ",
    "cafe lovely2",
    "plain " * 511 + "lovely broken",
    EMOJI,
]
EDGE_CASE_VALUES = {
    "order_id": [None, "C9", "c9", "", " C9"],
    "product_code": [None],
    "order_quantity": [None, 0, -4, 90, 10**12],
    # DST transitions in New York: the first timestamp does not exist and the second is ambiguous.
    "order_ts": [
        None,
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 11, 5, 1, 30, 0, 1),
    ],
    "price_per_unit": [
        None,
        0.0,
        -1.5,
        math.nan,
        math.inf,
        -math.inf,
        0.1 + 0.2,
        250.0,
    ],
    "retailer_id": [None],
}


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    history = _make_order_history(rng)
    return {
        "order_lines": history,
        "order_feed": _make_order_feed(rng, history),
        "export_files": _make_export_files(rng),
        "saved_retailers": _make_saved_profiles(
            "retailer_id", ["BIG", *RETAILER_IDS], _make_retailer_documents()
        ),
        "saved_products": _make_saved_profiles(
            "product_code", ["HOT", *PRODUCT_CODES], _make_product_documents()
        ),
        "prediction_log": _make_prediction_log(rng, history),
        "region_map": [
            {"country": name, "buyer_region": "Harbour"} for name in ("Norvessa", "")
        ],
        "sentiment_terms": [
            {"term": term, "weight": weight}
            for term, weight in {
                "lovely": 150,
                "broken": -150,
                "café": 20,
                "unknown": -5,
            }.items()
        ],
        "saved_models": _make_saved_models(),
    }


def _make_order_line(
    rng: random.Random, line_id: int, start: datetime, days: int
) -> dict:
    def choose_skewed(hot_value, other_values):
        return hot_value if rng.random() < 0.4 else rng.choice(other_values)

    offset = choose_skewed(
        timedelta(days // 2), [timedelta(minutes=rng.randrange(days * 1440))]
    )
    row = make_order_line(
        line_id,
        (start + offset).isoformat(),
        product_code=choose_skewed("HOT", PRODUCT_CODES),
        product_name=rng.choice(PRODUCT_NAMES),
        order_quantity=rng.randint(1, 12),
        price_per_unit=rng.choice([0.8, 1.0, 1.25, 2.5, 3.1, 4.0]),
        retailer_id=choose_skewed("BIG", RETAILER_IDS),
        country=choose_skewed("Norvessa", COUNTRIES),
    )
    return row | {
        column: rng.choice(values)
        for column, values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.04
    }


def _make_order_history(rng: random.Random) -> list[dict]:
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-2000, 2000), 1200)]
    lines = [
        _make_order_line(rng, line_id, datetime(2022, 12, 20), 500) for line_id in ids
    ]
    duplicates = [make_order_line(0, "2023-06-01")] * 150 + rng.choices(lines, k=80)
    return lines + [row | {"line_id": 3000 + i} for i, row in enumerate(duplicates)]


def _make_order_feed(rng: random.Random, history: list[dict]) -> list[dict]:
    new_lines = [
        _make_order_line(rng, 10_000 + i, datetime(2024, 3, 1), 200) for i in range(700)
    ]
    rekeyed_duplicates = [
        row | {"line_id": 9_000 + i}
        for i, row in enumerate(rng.choices(new_lines, k=60))
    ]
    existing_lines = rng.sample(history, 60)
    updated_lines = [
        row | {"order_quantity": rng.choice([None, 5])} for row in existing_lines[30:]
    ]
    rows = [
        row
        | {"received_at": datetime(2024, 6, 1) + timedelta(hours=rng.randrange(900))}
        for row in new_lines + rekeyed_duplicates + existing_lines[:30] + updated_lines
    ]
    return rows + rng.choices(rows, k=60) + rows[:1] * 100


def _make_prediction_log(rng: random.Random, history: list[dict]) -> list[dict]:
    rows = [
        {
            "log_id": log_id,
            "model_name": rng.choice(
                ["wide", "wide", "wide", "Wide", "flat", "", 'a,"b"', None]
            ),
            "line_id": rng.choice(
                [None, 77_777, 3000, *[rng.choice(history)["line_id"]] * 9]
            ),
            "logged_at": rng.choice(
                [None, *[datetime(2024, 12, rng.randint(1, 31), 23)] * 9]
            ),
            "actual": rng.choice([None, math.nan, *map(float, range(1, 30))]),
            "predicted": rng.choice([None, math.inf, *[rng.uniform(-3, 30)] * 30]),
        }
        for log_id in range(1300)
    ]
    rows = [
        row | {"actual": 0.1} if row["model_name"] == "flat" else row for row in rows
    ]
    return rows + rng.choices(rows, k=50)


def _make_export_files(rng: random.Random) -> list[dict]:
    valid_fields = ["1", "A1", "MUG", "6", "1/2/2023 8:05", "2.5", "501.0", "Norvessa"]
    strings = [
        "",
        '""',
        "NA",
        '"N/A"',
        "NULL",
        "NaN",
        "na",
        " NA",
        "#1",
        "a\\",
        '"b\\"',
        '7" TIN',
    ]
    strings += [
        '"7"" TIN, BLUE"',
        '"two\nlines"',
        '"two\r\nlines"',
        '"\n\n"',
        " pad\t",
        "5.0.0",
        EMOJI,
    ]
    quantities = [
        "",
        "-3",
        "+4",
        "007",
        " 5",
        "5.0",
        "1e3",
        str(2**63 - 1),
        str(2**63),
        '"6\n"',
    ]
    timestamps = [
        "NA",
        "2/30/2023 8:05",
        "13/1/2023 8:05",
        "3/12/2023 2:30",
        "1/2/23 8:05",
        "soon",
    ]
    timestamps += [
        "2023-01-02 08:05:09",
        "2023-01-02 24:00:00",
        "2023-01-02 08:05:60",
        "2023-01-02",
    ]
    prices = ["NaN", "3", "-0.5", ".5", '"2,5"', "1e2", "inf", "2.5 ", "2.5f"]
    values_by_column = [
        strings,
        strings,
        strings,
        quantities,
        timestamps,
        prices,
        strings,
        strings,
    ]
    records = [
        ",".join([*valid_fields[:index], value, *valid_fields[index + 1 :]])
        for index, values in enumerate(values_by_column)
        for value in values
    ]
    records += [
        "",
        " ",
        '""',
        ",,,,,,,",
        "1,2,3",
        ",".join([*valid_fields, ""]),
        CSV_HEADER,
        ",".join(valid_fields),
    ]
    valid_record = ",".join(valid_fields)
    quoted_header = ",".join(f'"{name}"' for name in CSV_HEADER.split(","))
    files = [
        ("a.csv", "\n".join([CSV_HEADER, *records]).encode()),
        ("b.csv", (BYTE_ORDER_MARK + "\r\n".join([CSV_HEADER, *records, ""])).encode()),
        (
            "c.csv",
            "".join(
                row + rng.choice(["\n", "\r\n"]) for row in [CSV_HEADER, *records]
            ).encode(),
        ),
        (
            "_d/../é d.gz",
            f"{BYTE_ORDER_MARK}{quoted_header}\n{valid_record}\n".encode(),
        ),
        (
            "e.csv",
            f"{BYTE_ORDER_MARK}\r\n\n{CSV_HEADER}\n{valid_record}".encode()
            + b"\xc8\xff",
        ),
        ("f.csv", f"{CSV_HEADER.lower()}\n{valid_record}\n1,2\n".encode()),
        ("g.csv", f"{CSV_HEADER},Extra\n{valid_record}\n".encode()),
        ("h.csv", CSV_HEADER.encode()),
        ("i.csv", b""),
        ("j.csv", b"\n\r\n"),
        *[("same.csv", f"{CSV_HEADER}\n{valid_record}\n".encode())] * 4,
        ("same.csv", f"{CSV_HEADER}\r\n{valid_record}\r\n".encode()),
        ("other.csv", f"{CSV_HEADER}\n{valid_record}\n".encode()),
    ]
    ids = [-5, 2**62, *rng.sample(range(100), len(files) - 2)]
    return [
        {
            "file_id": file_id,
            "file_name": name,
            "received_at": datetime(2024, 1, rng.randint(1, 5)),
            "csv_bytes": content,
        }
        for file_id, (name, content) in zip(ids, files)
    ]


def _make_saved_profiles(
    key_column: str, keys: list[str], documents: list[str | None]
) -> list[dict]:
    rows = [
        {key_column: key, "profile_json": document}
        for key, document in zip(keys, documents)
    ]
    return [*rows, {key_column: "never orders", "profile_json": documents[0]}]


def _make_document_variants(document: dict, overrides: list[dict]) -> list[str | None]:
    """Return the document as JSON, plus variants with overridden fields and deliberately malformed ones."""
    text = json.dumps(document)
    malformed = [
        None,
        "",
        "null",
        "{}",
        text[:-1],
        text[:60],
        f"[{text}]",
        f"{text} x",
        text * 2,
    ]
    variants = [
        json.dumps(document | override) for override in [{}, {"extra": 1}, *overrides]
    ]
    return [*variants, *malformed, text.replace('"', "'")]


def _make_retailer_documents() -> list[str | None]:
    document = {
        "order_count": 40,
        "avg_quantity": 2.5,
        "avg_order_value": 7,
        "favourite_products": {"HOT": 30, "gone": 9, "": 1},
        "preferred_regions": {"Østmarre": 15, "Harbour": 25},
        "last_order_date": "2024-03-10 02:30:00",
        "demand_history": [1.5, *range(29)],
        "reorder_pattern": [*range(1, 11)],
    }
    overrides = [
        {"reorder_pattern": [], "demand_history": [], "preferred_regions": {}},
        {"last_order_date": "2024-12-31 23:59:59"},
        {"order_count": "40"},
        {"order_count": 40.5},
        {"order_count": True},
        {"avg_quantity": "NaN"},
        {"avg_quantity": None},
        {"favourite_products": {"HOT": None}},
        {"favourite_products": {"gone": 1, "HOT": "3"}},
        {"preferred_regions": []},
        {"last_order_date": 20240310},
        {"demand_history": [1, None]},
        {"demand_history": [1, "2"]},
        {"reorder_pattern": 3},
    ]
    return _make_document_variants(document, overrides)


def _make_product_documents() -> list[str | None]:
    document = {
        "total_orders": 3,
        "total_quantity_sold": 12.0,
        "total_revenue": 13.719999999999999,
        "unique_buyers": ["gone", "BIG", "7", "gone"],
        "avg_order_quantity": 4.1,
        "demand_history": [2.0, 4.0, 6.0],
        "buyer_regions": {"Harbour": 3},
        "days_since_last_sale": 3,
        "last_sale_date": "2024-05-01 00:00:00",
        "is_slow_mover": True,
    }
    overrides = [
        {"unique_buyers": [], "is_slow_mover": False},
        {"last_sale_date": "2024-12-31 23:59:59"},
        {"unique_buyers": ["gone", 7]},
        {"unique_buyers": [None]},
        {"unique_buyers": "BIG"},
        {"is_slow_mover": "true"},
        {"is_slow_mover": 1},
        {"days_since_last_sale": 3.0},
    ]
    return _make_document_variants(document, overrides)


def _make_saved_models() -> list[dict]:
    def make_term(feature, weight=0.5, scale_min=0.0, scale_max=5000.0):
        return {
            "feature": feature,
            "weight": weight,
            "scale_min": scale_min,
            "scale_max": scale_max,
        }

    edge_case_terms = [
        make_term("is_weekend", 2.0, 1.0, 1.0),
        make_term("is_weekend", -1.0, None, 3.0),
    ]
    models = {
        "online_v2": (
            4.0,
            [*map(make_term, reversed(MODEL_FEATURES)), *edge_case_terms],
        ),
        "constant": (3.0, []),
        "no_terms": (1.0, None),
        "null_term": (1.0, [None]),
        "endless": (math.inf, edge_case_terms),
        "retired": (1.0, [make_term("lag_7"), make_term("LAG_14")]),
        "damaged": (1.0, [make_term("lag_7", math.nan)]),
    }
    return [
        {"model_name": name, "intercept": intercept, "terms": terms}
        for name, (intercept, terms) in models.items()
    ]
