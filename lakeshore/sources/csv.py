"""CSV sources and sinks with options that keep values intact.

Two Spark CSV defaults damage dirty text: the writer trims outer white space
(erasing padded-name defects) and the reader turns a quoted empty string into
NULL.  Writers here keep white space and quote empty strings; readers keep
white space, read a quoted empty string as ``''`` and an empty field as NULL,
and use ``"`` as the escape so quotes are doubled on disk as in RFC 4180.
Schemas are declared, so no read pays for an inference pass, except with
:func:`read_csv_inferred`.  Readers accept
newlines inside quoted values, which makes each file one read task; writers
therefore cap the rows per part file so reads stay parallel at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.schema import ORDER_SCHEMA

# Timestamps are written with microseconds and read with an optional fraction.
TIMESTAMP_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TIMESTAMP_READ_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Stand-in the reader gives a quoted empty field, mapped back to '' after reading.
_EMPTY_MARK = "\ue000"

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_WRITE_FORMAT,
    "timestampFormat": TIMESTAMP_WRITE_FORMAT,
    "lineSep": "\n",
    # Bounded part files: readers parse quoted newlines (multiLine), which reads each file in one task.
    "maxRecordsPerFile": "250000",
}

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_READ_FORMAT,
    "multiLine": "true",
    "mode": "PERMISSIVE",
}


def _restore_empty_strings(df: DataFrame) -> DataFrame:
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)) for c in strings}
    )


def _inferable() -> list[tuple[str, T.DataType]]:
    """Types that a column can be found to have, narrowest first, with the pattern of their values."""
    return [
        ("^[+-]?[0-9]+\\z", T.LongType()),
        ("^(?:[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\\z", T.DoubleType()),
        ("^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\\.[0-9]{1,6})?\\z", T.TimestampNTZType()),
    ]


def infer_types(text: DataFrame) -> dict[str, T.DataType | None]:
    """The narrowest type that every value of each text column has; None for a column without values.

    Whole numbers are BIGINT, numbers of any kind DOUBLE, date-times without a zone
    TIMESTAMP_NTZ, and everything else STRING.  All values count, and none of it depends on the
    session's time zone.  One row of results reaches the driver.
    """
    kinds, checks = _inferable(), []
    for k, name in enumerate(text.columns):
        column = F.col(f"`{name}`")
        checks.append(F.count(column).alias(f"n_{k}"))
        for j, (pattern, kind) in enumerate(kinds):
            # Numbers too large for BIGINT match its pattern, but are no values of it.
            fits = column.rlike(pattern) & column.try_cast(kind).isNotNull()
            checks.append(F.bool_and(F.when(column.isNotNull(), fits)).alias(f"is_{k}_{j}"))
    found = text.agg(*checks).first()
    return {
        name: next((kind for j, (_, kind) in enumerate(kinds) if found[f"is_{k}_{j}"]), T.StringType()) if found[f"n_{k}"] else None
        for k, name in enumerate(text.columns)
    }


def read_csv_inferred(spark: SparkSession, path: str, hints: T.StructType | None = None) -> DataFrame:
    """Read headed CSV files without a declared schema: names from the header, types from all values.

    Empty fields are NULL, quoted or not.  Everything else in a text survives, outer spaces included.  All
    files must have the same header; one that differs is an error.

    ``hints`` settles what values can't tell: a column without any value gets its type
    there (else STRING), and one that is STRING there stays text even if every value
    looks like a number or a time.  Other types in ``hints`` don't matter.
    """
    options = READ_OPTIONS | {"emptyValue": "", "enforceSchema": "false", "inferSchema": "false"}
    raw = spark.read.options(**options).csv(path)
    text = raw.select(*(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns))
    hinted = {f.name: f.dataType for f in hints or []}
    open_ones = text.select(*(F.col(f"`{c}`") for c in text.columns if not isinstance(hinted.get(c), T.StringType)))
    found = infer_types(open_ones) if open_ones.columns else {}
    types = {c: found.get(c) or hinted.get(c, T.StringType()) for c in text.columns}
    return text.select(*(F.col(f"`{c}`").try_cast(kind).alias(c) for c, kind in types.items()))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV written by :func:`write_csv` with a declared schema."""
    return _restore_empty_strings(spark.read.options(**READ_OPTIONS).schema(schema).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed UTF-8 CSV part files to ``path``, replacing earlier output.

    Every part file has its own header.  The write is one Spark job whose
    output is committed when all tasks succeed, so a rerun after a failure
    replaces partial output.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def publish_csv(df: DataFrame, root_uri: str, key: str) -> str:
    """Land ``df`` as CSV part files under ``root_uri/key`` on any Hadoop file system.

    ``root_uri`` may be ``s3a://bucket``, ``hdfs://...`` or ``file:///...``;
    the connector for the scheme must be on the classpath.
    """
    target = f"{root_uri.rstrip('/')}/{key.strip('/')}"
    write_csv(df, target)
    return target


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read order CSV written by this library with the 17-column order schema."""
    return read_csv(spark, path, ORDER_SCHEMA)
