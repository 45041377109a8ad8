"""Declared schemas of the order lakehouse.

Every table is read and written with a declared ``StructType`` so no job pays
for a schema-inference scan and no column silently changes type between
layers.  Timestamps are zone-less (``TIMESTAMP_NTZ``) so calendar keys never
shift with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: The 17 columns of one order record (bronze and silver), in file order.
ORDER_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", T.LongType()),
    ("order_date", T.TimestampNTZType()),
    ("shipping_date", T.TimestampNTZType()),
    ("status", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", T.DoubleType()),
    ("payment_method", T.StringType()),
    ("customer_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("customer_email", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("supplier", T.StringType()),
    ("review", T.StringType()),
]

ORDER_COLUMNS: list[str] = [name for name, _ in ORDER_FIELDS]

ORDER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_FIELDS])

#: Landing metadata the shop feed carries next to the order record.
LANDING_FIELDS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("landed_at", T.TimestampNTZType()),
]

FEED_COLUMNS: list[str] = ORDER_COLUMNS + [name for name, _ in LANDING_FIELDS]

FEED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in ORDER_FIELDS + LANDING_FIELDS]
)

CUSTOMER_ATTRIBUTES: list[str] = [
    "customer_name",
    "customer_email",
    "customer_city",
    "customer_state",
]

MASTER_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in CUSTOMER_ATTRIBUTES]
    + [
        T.StructField("signed_up_at", T.TimestampNTZType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
    ]
)

