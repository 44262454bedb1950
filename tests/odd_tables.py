"""Small edge-case input tables with nulls, ties, extreme values and one skewed key each.

All data is synthetic, including the deliberately corrupted cells and lines.
"""

import csv
import io
import random
from decimal import Decimal

from ledger_audit.operators.rules import DEFAULT_WEIGHTS
from ledger_audit.schema import CSV_HEADER, LABELLED_COLUMNS, MEASURES, VALUE_COLUMNS
from tests.builders import (
    timestamp_at,
    make_change,
    make_posting,
    make_record,
    make_sales,
)

MAX_AMOUNT = Decimal("999999999999.99")
HEADER = ",".join(CSV_HEADER.values())

MONTHS = [
    f"{year}-{month:02}" for year in (2023, 2024) for month in (1, 2, 3, 7, 8, 10, 12)
]
INVALID_MONTHS = [None, "", "2023-13", "2024-9", "2024/08", "2023-01\n", "٢٠٢٣-01"]
INVALID_MONTHS += ["NA", "a=b", "9999-12"]
REGIONS = (
    ["North"] * 6
    + ["South"] * 3
    + ["NORTH", "North ", " ", "", None, "NA", "É", "E\u0301"]
)
PRODUCTS = ["Busy"] * 6 + [
    "B",
    "B",
    "b",
    "",
    None,
    'x,"y"\\',
    "two\nlines",
    "\U0001f4a1",
    "\uffee",
]
CHANNELS = ["Online", "Online", "Retail", "", None]
DEFAULT_AMOUNTS = {
    "unit_price": "10.00",
    "revenue": "100.00",
    "cost": "60.00",
    "profit": "40.00",
}
EDGE_CASE_IDS = [None, "", "null", " ", "elevenchars", "\U0001f4a1" * 10]
EDGE_CASE_NUMBERS = [
    *(
        "",
        "NA",
        "#N/A",
        None,
        " ",
        "12.0",
        "12.5",
        " 7 ",
        "\t7",
        "+3",
        "-0",
        ".5",
        "5.",
        ".",
    ),
    *("1e2", "1.005", "-1.005", "1E-3", "1e", "$5", "1,000", "ten", "Infinity", "1e12"),
    *("99999999.995", "999999999999.995", "1;1.0", "2147483648", "7\n"),
]


def build(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ledger = _generate_ledger(rng)
    export = _generate_export(rng, ledger)
    tables = {
        "ledger": ledger,
        "ledger_raw": export,
        "ledger_lines": _generate_lines(rng, export),
        "ledger_feed": _generate_feed(rng),
        "ledger_changes": _changes(rng),
        "ledger_labels": _generate_labels(rng, ledger),
        "bookings": _generate_bookings(rng),
        "audit_policies": _generate_policies(rng),
        "sales_journal": _generate_journal(random.Random(seed)),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_values(rng: random.Random) -> dict:
    revenue = Decimal(int(rng.lognormvariate(9, 1.3))) / 100
    revenue = rng.choice([revenue] * 12 + [100, 100, 0, -revenue, None])
    cost = rng.choice([10, 20, 60, 120, 0, None])
    return {
        "month": rng.choice(MONTHS * 4 + INVALID_MONTHS),
        "region": rng.choice(REGIONS),
        "product": rng.choice(PRODUCTS),
        "channel": rng.choice(CHANNELS),
        "units_sold": rng.choice([10] * 8 + [0, -3, None]),
        "unit_price": rng.choice([10, 10, "9.99", 0, None]),
        "revenue": revenue,
        "cost": cost,
        "profit": rng.choice([(revenue or 0) - (cost or 0)] * 4 + [-20, 40, None]),
    }


def _generate_ledger(rng: random.Random) -> list[dict]:
    extremes = {
        "cost": -MAX_AMOUNT,
        "profit": MAX_AMOUNT,
        "units_sold": -(2**31),
        "region": "Vast",
    }
    return [
        *(make_record(f"R{n:03}", **_generate_values(rng)) for n in range(500)),
        *make_sales("ONPOP", ["19.99"] * 9 + ["199.90"]),
        *make_sales("ONSAMP", ["0.10"] * 9 + ["0.11", "0.20"]),
        *make_sales("SPLIT", [100] * 9 + [130, 200]),
        *make_sales("FLAT", ["0.07"] * 40),
        *make_sales("NONE", [None] * 3),
        *make_sales("LOSS", [-1000] * 20 + [-1]),
        *make_sales(
            "VAST", [MAX_AMOUNT] * 20 + [MAX_AMOUNT - Decimal("0.01")], **extremes
        ),
        *(make_record(f"~NULL{n}", **dict.fromkeys(VALUE_COLUMNS)) for n in range(3)),
        make_record("!FIRST", region=""),
        make_record("TIE1", region="Tie", month="2022-01", revenue=800, profit=1),
        make_record(
            "TIE2", region="Tiny", month="2022-02", revenue="100000.50", profit="-0.40"
        ),
        make_record("TIE3", region="Half", month="2022-03", revenue=2000, profit=-5),
        make_record(
            "TIE4", region="Cent", month="2022-04", revenue="0.01", profit=MAX_AMOUNT
        ),
    ]


def _generate_export(rng: random.Random, ledger: list[dict]) -> list[dict]:
    rows = [
        dict(row)
        for row in ledger
        if row["month"] in ("2024-07", "2024-08", "2024-9", "a=b")
    ]
    rows += [make_record(f"R{n:03}", **_generate_values(rng)) for n in range(490, 510)]
    rows = rng.sample(rows, len(rows) - 5)
    for row in rng.sample(rows, 20):
        column = rng.choice(VALUE_COLUMNS)
        row[column] = _generate_values(rng)[column]
    rows += [
        make_record(
            f"N{n}{column[:6]}", month="2024-07", **{**DEFAULT_AMOUNTS, column: cell}
        )
        for n, cell in enumerate(EDGE_CASE_NUMBERS)
        for column in MEASURES[:3]
    ]
    rows += [make_record(key, **DEFAULT_AMOUNTS) for key in EDGE_CASE_IDS]
    rows += [
        make_record("LONG", product="note\n" * 900),
        make_record("NA8", month="#N/A N/A"),
    ]
    equivalent_amounts = [rng.choice(["5", "5.00"]) for _ in range(80)]
    rows += [
        make_record("SAME", month="2024-08", revenue=amount)
        for amount in equivalent_amounts
    ]
    rows += [
        make_record("CLASH", **DEFAULT_AMOUNTS, channel=rng.choice(["A", None]))
        for _ in range(20)
    ]
    return [
        {**row, "anomaly_type": rng.choice(["", None, "note"])}
        for row in rows + rows[:10]
    ]


def _generate_lines(rng: random.Random, export: list[dict]) -> list[dict]:
    def format_csv_line(row: dict) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, quoting=quoting, lineterminator="")
        writer.writerow(row[name] for name in LABELLED_COLUMNS)
        return buffer.getvalue()

    well_formed = [format_csv_line(row) for row in export]
    edge_cases = [
        None,
        "",
        " ",
        ",,,,,,,,,,",
        ",,,,,,,,,,,",
        'a"b,,,,,,,,,,',
        '"a"b,,,,,,,,,,',
        HEADER,
    ]
    edge_cases += [
        '"a,,,,,,,,,,',
        ' "a",,,,,,,,,,',
        '"' + '""x' * 5000 + '",,,,,,,,,,""',
    ]
    edge_cases += [HEADER.lower()]
    files = {
        "large.csv": [f"\ufeff{HEADER}", *well_formed, *edge_cases],
        "sent.csv": [HEADER, *well_formed[:3], None],
        "again.csv": [HEADER, *well_formed[:3], ""],
        "reordered.csv": [HEADER, *reversed(well_formed[:3]), ""],
        "large again.csv": [f"\ufeff{HEADER}", *well_formed, *edge_cases],
        "": [None],
    }
    line_positions = sorted(
        (line_index, n, name)
        for n, name in enumerate(files)
        for line_index in range(len(files[name]))
    )
    return [
        {"line_id": 7 * n - 50, "file_name": name, "line": files[name][line_index]}
        for n, (line_index, _, name) in enumerate(line_positions)
    ]


def _generate_feed(rng: random.Random) -> list[dict]:
    rows = []
    for n in range(400):
        minutes = 15 * rng.randrange(120)
        delay = rng.choice([0] * 6 + [-30, 48 * 60, 48 * 60 + 1])
        posted_at = rng.choice([timestamp_at(minutes=minutes)] * 15 + [None])
        record_id = rng.choice(["R000", "R000", None, f"R{n:03}", f"R{n % 20:03}"])
        row = make_posting(
            n,
            posted_at,
            received_at=timestamp_at(minutes=minutes + delay),
            record_id=record_id,
        )
        rows.append({**row, **_generate_values(rng)})
    return rows + rows[:30] + [rows[0]] * 150


def _changes(rng: random.Random) -> list[dict]:
    rows = []
    for n in range(200):
        record_id = rng.choice(["R000", f"R{n % 20:03}", f"R{rng.randrange(560):03}"])
        changed_at = timestamp_at(hours=rng.choice([0, 168]) + rng.randrange(30))
        change_type = rng.choice(["upsert", "upsert", "upsert", "delete", "Delete"])
        rows.append(
            make_change(
                n - 5, changed_at, record_id, change_type, **_generate_values(rng)
            )
        )
    rows.append(make_change(900, timestamp_at(days=1), "SPLIT009", "delete"))
    rows.append(make_change(901, timestamp_at(days=1), "SPLIT999", product="SPLIT"))
    return rows + rows[:40]


def _generate_labels(rng: random.Random, ledger: list[dict]) -> list[dict]:
    ids = [row["record_id"] for row in ledger[::2]] + ["UNKNOWN"]
    labels = [None, None, None, "", " ", "sign_flip", "Sign_Flip", "units_lost"]
    return [
        {"record_id": record_id, "anomaly_type": rng.choice(labels)}
        for record_id in ids
    ]


def _generate_bookings(rng: random.Random) -> list[dict]:
    prices = ["1.005", "1.015", "20.0050", "99999999.9999", "0.25", None]
    return [
        {
            **_generate_values(rng),
            "booking_id": booking_id,
            "sold_at": rng.choice(
                [timestamp_at(hours=2.5), timestamp_at(days=23, microseconds=-1), None]
            ),
            "units_sold": rng.choice([1, 1, 3, -5, 0, 9000, 2**31 - 1, None]),
            "unit_price": rng.choice(prices),
            "cost_ratio": rng.choice(["0.5", "0.5", "0.1", "9.9999", "-1", None]),
        }
        for booking_id in [*range(-3, 600), 123456, 2**62]
    ]


def _generate_policies(rng: random.Random) -> list[dict]:
    settings = [
        ("3", "-0.2", 5, 3),
        ("0", "0.4", 4, 9),
        ("-1.25", "0", 0, 0),
        ("3", "-0.05", 9, 1),
    ]
    return [
        {
            "policy_id": policy_id,
            "policy_name": "auditor's choice",
            "spike_k": spike_k,
            "loss_margin": loss_margin,
            **{f"w_{name}": rng.randrange(5) for name in DEFAULT_WEIGHTS},
            "critical_from": critical_from,
            "high_from": high_from,
        }
        for policy_id, (spike_k, loss_margin, critical_from, high_from) in enumerate(
            settings
        )
    ]


def _generate_journal(rng: random.Random) -> list[dict]:
    amounts = (
        [(2, 20)] * 8
        + [(-2, -20)] * 8
        + [(1, 20), (-1, -10), (-2, 20), (2, -20), (-2, None)]
    )
    amounts += [(2, 0), (-2, 0), (None, -20), (-(2**31), -20)]
    return [
        {
            **make_record(
                f"J{entry_id % 350}", region=rng.choice(["North"] * 4 + ["", None])
            ),
            **dict(zip(("units_sold", "revenue"), rng.choice(amounts))),
            "entry_id": entry_id,
            "posted_at": rng.choice(
                [timestamp_at(hours=rng.randrange(60))] * 15 + [None]
            ),
            "product": rng.choice(["Busy"] * 6 + ["busy", None]),
        }
        for entry_id in range(400)
    ]
