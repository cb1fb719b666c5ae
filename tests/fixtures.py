"""A small hand-made warehouse with the awkward cases: namesakes, null dates,
orphans, broken hierarchy, null totals and a tie. Names and contacts are made
up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tokodata.schema import WAREHOUSE_TABLES
from tokodata.sources.warehouse import Warehouse

D = Decimal


def _d(s):
    return dt.date.fromisoformat(s) if s else None


ROWS = {
    "dim_category": [("K1", "Electronics"), ("K2", "Fashion")],
    "dim_subcategory": [("B1", "K1"), ("B2", "K2"), ("B3", "K9")],
    "dim_product": [
        ("P1", "Phone X", "Acme", "B1"),
        ("P2", "100% Cotton Tee", "Bolt", "B2"),
        ("P3", "usb_cable", "Acme", "B1"),
        ("P4", "Mystery Box", None, "B3"),
        ("P5", "USB-C Hub", "Core", "B1"),
    ],
    "dim_customer": [
        ("C1", "Sari", "sari1@example.com", "Street 1", "0001"),
        ("C2", "Sari", "sari2@example.com", "Street 2", "0002"),
        ("C3", "Budi", "not-an-email", "Street 3", "0003"),
    ],
    "dim_employee": [("E1", "Andi", "Driver", "0011"), ("E2", "Andi", "Packer", "0012"), ("E3", "Dewi", "Driver", "0013")],
    "dim_order": [
        ("O1", _d("2023-01-15")),
        ("O2", _d("2023-12-31")),
        ("O3", _d("2024-01-01")),
        ("O4", _d("2024-04-01")),
        ("O5", None),
        ("O6", _d("2022-06-01")),
        ("O7", _d("2025-03-01")),
    ],
    "fact_sales": [
        ("D1", "P1", "C1", "O1", 1, D("100.00"), D("100.00"), _d("2023-01-15"), "Completed"),
        ("D2", "P2", "C1", "O1", 2, D("25.00"), D("50.00"), _d("2023-01-15"), "Completed"),
        ("D3", "P3", "C2", "O2", 3, D("10.00"), D("25.00"), _d("2024-02-02"), "Cancelled"),
        ("D4", "P2", "C3", "O3", 3, D("25.00"), D("75.00"), _d("2024-01-01"), "Pending"),
        ("D5", "P4", "C3", "O4", 1, D("40.00"), D("40.00"), _d("2024-04-01"), "Completed"),
        ("D6", "P9", "C9", "O5", 1, D("10.00"), D("10.00"), _d("2024-05-05"), "Pending"),
        ("D7", "P1", "C1", "O9", 1, D("999.00"), D("999.00"), _d("2024-06-06"), "Completed"),
        ("D8", "P1", "C3", "O6", 1, D("100.00"), None, _d("2022-06-01"), "Pending"),
    ],
    "fact_shipment": [
        ("H1", "O1", "E1", "Alpha", "Delivered", _d("2023-01-17")),
        ("H2", "O1", "E2", "Alpha", "Delivered", _d("2023-01-18")),
        ("H3", "O2", "E3", "Alpha", "Delivered", _d("2023-12-31")),
        ("H4", "O3", "E3", "Beta", "In transit", _d("2023-12-31")),
        ("H5", "O4", "E1", "Beta", "Delayed", None),
        ("H6", "O5", "E1", None, None, _d("2024-05-06")),
        ("H7", "O9", "E1", "Alpha", "Delivered", _d("2024-06-07")),
    ],
    "fact_rating": [("O1", 5), ("O1", 5), ("O3", 3), ("O4", None), ("O9", 1)],
}


def small_warehouse(spark) -> Warehouse:
    frames = {spec.name: spark.createDataFrame(ROWS[spec.name], spec.schema) for spec in WAREHOUSE_TABLES}
    return Warehouse.from_frames(frames)
