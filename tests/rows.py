"""Small hand-built order rows for tests. Names, emails and values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from lakeshore.schema import FEED_COLUMNS, FEED_SCHEMA

BASE = {
    "order_id": 0,
    "order_date": dt.datetime(2025, 3, 1, 10, 0, 0),
    "shipping_date": dt.datetime(2025, 3, 3, 10, 0, 0),
    "status": "Entregue",
    "quantity": 1,
    "unit_price": 5.0,
    "payment_method": "Pix",
    "customer_id": 7,
    "customer_name": "Bia Souza",
    "customer_email": "bia@example.com",
    "customer_city": "Vila Aurora",
    "customer_state": "SP",
    "product_id": 3,
    "product_name": "Caneca",
    "category": "Casa",
    "supplier": "Loja Um",
    "review": "Bom",
    "source_file": "landing/orders/dt=2025-03-01/part-0.csv",
    "landed_at": dt.datetime(2025, 3, 1, 11, 0, 0),
}


def order(order_id, **changes):
    row = dict(BASE, order_id=order_id, **changes)
    return tuple(row[c] for c in FEED_COLUMNS)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)
