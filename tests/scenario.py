"""A six-file change feed on ten orders, with the results it must give.

Order 1003 is deleted and then updated (event 17,
amount 999.00), events 7 and 12 are redelivered in later files, and order 1009 ends
deleted after three updates.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from tidemark.schemas import LANDING_SCHEMA

START = datetime(2026, 6, 1)

ORDERS = {
    1001: (501, "100.00", [(1, "I", "pending"), (4, "U", "paid"), (11, "U", "shipped")]),
    1002: (502, "250.00", [(2, "I", "pending"), (6, "U", "paid"), (7, "U", "shipped"), (15, "U", "cancelled"),
                           (25, "D", "cancelled"), (28, "U", "cancelled")]),
    1003: (503, "75.00", [(3, "I", "pending"), (8, "D", "cancelled"), (17, "U", "paid")]),
    1004: (504, "300.00", [(5, "I", "pending"), (10, "U", "paid"), (21, "U", "shipped")]),
    1005: (505, "150.00", [(9, "I", "pending"), (13, "U", "paid"), (20, "D", "paid")]),
    1006: (501, "400.00", [(12, "I", "pending"), (14, "D", "pending")]),
    1007: (502, "220.00", [(16, "I", "pending"), (19, "U", "paid")]),
    1008: (503, "60.00", [(18, "I", "pending"), (29, "U", "paid")]),
    1009: (504, "500.00", [(22, "I", "pending"), (23, "U", "paid"), (24, "U", "shipped"), (30, "D", "shipped")]),
    1010: (505, "90.00", [(26, "I", "pending"), (27, "U", "paid")]),
}

FILES = {
    "changes_01": [1, 2, 3, 4, 5],
    "changes_02": [6, 7, 8, 9, 10, 11],
    "changes_03": [12, 13, 14, 7, 15, 16],
    "changes_04": [17, 18, 19, 20, 21],
    "changes_05": [22, 23, 24, 25, 26],
    "changes_06": [27, 28, 12, 29, 30],
}


def events() -> dict[int, tuple]:
    out = {}
    for order_id, (customer_id, amount, evs) in ORDERS.items():
        for seq, op, status in evs:
            amt = Decimal("999.00") if seq == 17 else Decimal(amount)
            out[seq] = (op, order_id, customer_id, status, amt, START + timedelta(minutes=seq), seq)
    return out


def landing_rows(files: list[str] | None = None) -> list[tuple]:
    ev = events()
    rows = []
    for f in files or list(FILES):
        for i, seq in enumerate(FILES[f], start=1):
            rows.append((f, i, *ev[seq]))
    return rows


def landing_df(spark, files: list[str] | None = None):
    return spark.createDataFrame(landing_rows(files), LANDING_SCHEMA)


def manifest_df(spark, files: list[str] | None = None):
    files = files or list(FILES)
    return spark.createDataFrame(
        [(f, i, START + timedelta(days=i)) for i, f in enumerate(files, start=1)],
        "source_file string, load_order bigint, loaded_at timestamp_ntz",
    )


# Published results after all six files.
ORDER_KEYS = {
    1001: 2082349533517235128, 1002: 15700378863967709691, 1003: 9207740599426836650,
    1004: 11640297415490393086, 1005: 2643859965427812131, 1006: 16393648638347462290,
    1007: 2224740934920057559, 1008: 12661259798584919829, 1009: 4002063016625681201,
    1010: 13579320495119288350,
}
CUSTOMER_KEYS = {
    501: 4637870354389887323, 502: 6327945619832812725, 503: 9074169459783589416,
    504: 2822479232077674419, 505: 2015664205031915752,
}
# order_id: (status, amount, latest_tx_seq, is_deleted, minutes of deleted_at or None)
FINAL = {
    1001: ("shipped", "100.00", 11, False, None),
    1002: ("cancelled", "250.00", 28, True, 25),
    1003: ("paid", "999.00", 17, True, 8),
    1004: ("shipped", "300.00", 21, False, None),
    1005: ("paid", "150.00", 20, True, 20),
    1006: ("pending", "400.00", 14, True, 14),
    1007: ("paid", "220.00", 19, False, None),
    1008: ("paid", "60.00", 29, False, None),
    1009: ("shipped", "500.00", 30, True, 30),
    1010: ("paid", "90.00", 27, False, None),
}
# Sizes after each load: dim_order, dim_customer, fact, open orders, as-of rows.
COUNTS_AFTER = [
    (4, 4, 5, 4, 4), (5, 5, 11, 4, 9), (7, 5, 16, 5, 16),
    (8, 5, 21, 5, 24), (10, 5, 26, 6, 34), (10, 5, 30, 5, 44),
]
# Per file: inserts, updates, deletes, redelivered, total, cut-off.
PER_BATCH = {
    "changes_01": (4, 1, 0, 0, 5, 5), "changes_02": (1, 4, 1, 0, 6, 11), "changes_03": (2, 2, 1, 1, 6, 16),
    "changes_04": (1, 3, 1, 0, 5, 21), "changes_05": (2, 2, 1, 0, 5, 26), "changes_06": (0, 3, 1, 1, 5, 30),
}
NULL_KEY = 338333539836370388
