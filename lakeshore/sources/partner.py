"""Partner CSV: parse raw CSV lines, or read CSV files, into typed order rows.

Partner files are headed CSV whose header names the 17 order columns in any
order, sometimes behind a byte-order mark and with a carriage return at the
end of every line.  Two readers share one set of strict field parsers:

* :func:`parse_csv_lines` takes the raw lines as a table (file, line number,
  text), splits each line with a regular expression, maps fields to columns by
  the file's own header, and sorts every line into parsed, quarantined (with a
  reason), header or blank;
* :func:`read_order_csv_files` reads a folder of such files with Spark's CSV
  reader (all fields as text, no inference pass), finds each file's header
  and aligns columns by name per file.

Fields are typed only by built-in expressions (regular expressions plus
``try_cast``), so parsing stays inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.schema import ORDER_COLUMNS, ORDER_FIELDS

BOM = "\ufeff"

# One field preceded by its comma: a quoted field ("" is a quote) or a run of
# characters without commas or quotes.  Possessive quantifiers keep the regex
# engine from recursing once per character on long fields.
_FIELD = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_FIELD_RE = f",({_FIELD})"
_LINE_RE = f"^(?:,{_FIELD})*+$"

_INTEGER_RE = "^[+-]?[0-9]+$"
_DECIMAL_RE = "^[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
_TIMESTAMP_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_field(text: Column, dtype: T.DataType) -> Column:
    """Typed value of a CSV field, NULL when it does not parse.

    Integers are optionally signed digits in range; decimals use a dot and must
    be finite; timestamps are ``yyyy-MM-dd HH:mm:ss`` on a real calendar day.
    Strings are kept as they are, outer spaces included.
    """
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(text.rlike(_INTEGER_RE), text.try_cast(dtype))
    if isinstance(dtype, T.DoubleType):
        value = text.try_cast(T.DoubleType())
        finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
        return F.when(text.rlike(_DECIMAL_RE) & finite, value)
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(text.rlike(_TIMESTAMP_RE), text.try_cast(T.TimestampNTZType()))
    return text


def split_csv_line(line: Column) -> Column:
    """Raw fields of one CSV line (quotes still on), split on commas outside quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_RE), 1)


def unquote(field: Column) -> Column:
    """Field text: outer quotes removed and doubled quotes undone; an empty field is NULL."""
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - F.lit(2)), '""', '"')
    return F.when(quoted, inner).when(field == F.lit(""), F.lit(None)).otherwise(field)


def _header_names(fields: Column) -> Column:
    return F.transform(fields, lambda f: F.regexp_replace(f, f"^{BOM}", ""))


def _is_order_header(names: Column) -> Column:
    expected = F.array(*[F.lit(c) for c in sorted(ORDER_COLUMNS)])
    return F.array_sort(names) == expected


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse raw CSV lines (``file_path``, ``line_no``, ``line``).

    Returns every input line once with ``kind`` (parsed, quarantined, header or
    blank), ``reason`` for quarantined lines, and the 17 typed order columns
    (set on parsed lines).  Line 1 of each file is its header; the header is
    joined back to the file's lines by ``file_path``, so each file's columns
    are mapped by name.  Adaptive execution splits a file that holds a large
    share of all lines across tasks.
    """
    body = F.regexp_replace(F.col("line"), "\\r\\z", "")
    split = lines.select(
        "file_path",
        "line_no",
        "line",
        (body == F.lit("")).alias("__blank"),
        F.concat(F.lit(","), body).rlike(_LINE_RE).alias("__well_formed"),
        F.transform(split_csv_line(body), unquote).alias("__fields"),
    )
    headers = split.where(F.col("line_no") == 1).select(
        F.col("file_path").alias("__header_file"),
        _header_names(F.col("__fields")).alias("__header"),
    )
    joined = split.join(headers, F.col("file_path") == F.col("__header_file"), "left")
    header_ok = F.coalesce(_is_order_header(F.col("__header")), F.lit(False))
    fields = F.col("__fields")
    typed = {}
    failures = []
    for name, dtype in ORDER_FIELDS:
        position = F.array_position(F.col("__header"), F.lit(name)).cast("int")
        raw = F.when(position > 0, F.try_element_at(fields, position))
        value = parse_field(raw, dtype)
        typed[name] = value
        failures.append(F.when(raw.isNotNull() & value.isNull(), F.lit(name)))
    count = F.size(fields)
    bad_values = F.filter(F.array(*failures), lambda x: x.isNotNull())
    reason = (
        F.when(~header_ok, F.lit("header does not name the 17 order columns"))
        .when(~F.col("__well_formed"), F.lit("malformed quoting"))
        .when(count != F.lit(len(ORDER_FIELDS)), F.concat(F.lit("expected 17 fields, found "), count.cast("string")))
        .when(F.size(bad_values) > 0, F.concat(F.lit("unparsable "), F.array_join(bad_values, ", ")))
    )
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("__blank"), F.lit("blank"))
        .when(reason.isNotNull(), F.lit("quarantined"))
        .otherwise(F.lit("parsed"))
    )
    staged = joined.select("file_path", "line_no", "line", kind.alias("kind"), reason.alias("__reason"), *[
        v.alias(n) for n, v in typed.items()
    ])
    parsed = F.col("kind") == F.lit("parsed")
    return staged.select(
        "file_path",
        "line_no",
        "line",
        "kind",
        F.when(F.col("kind") == F.lit("quarantined"), F.col("__reason")).alias("reason"),
        *[F.when(parsed, F.col(n)).alias(n) for n in ORDER_COLUMNS],
    )


def parsed_orders(classified: DataFrame) -> DataFrame:
    """Parsed order rows of :func:`parse_csv_lines` output, with file and line."""
    return classified.where(F.col("kind") == "parsed").select(*ORDER_COLUMNS, "file_path", "line_no")


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Quarantined lines of :func:`parse_csv_lines` output with the reason."""
    return classified.where(F.col("kind") == "quarantined").select("file_path", "line_no", "line", "reason")


_TEXT_SCHEMA = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(len(ORDER_FIELDS))])

# Stand-in the reader gives a quoted empty field, mapped back to '' after reading.
_EMPTY_MARK = "\ue000"


def _text_records(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """Records of CSV files as arrays of raw fields, without each file's first record if that is a ``header``."""
    text = (
        spark.read.schema(_TEXT_SCHEMA)
        .options(
            header=header,
            quote='"',
            escape='"',
            nullValue="",
            emptyValue=_EMPTY_MARK,
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            mode="PERMISSIVE",
            encoding="UTF-8",
        )
        .csv(path)
    )
    raw = F.array(*[F.col(f"_c{i}") for i in range(len(ORDER_FIELDS))])
    values = F.transform(raw, lambda v: F.when(v == F.lit(_EMPTY_MARK), F.lit("")).otherwise(v))
    return text.select(F.col("_metadata.file_path").alias("source_path"), F.col("_metadata.file_block_start").alias("__start"), values.alias("__fields"))


def read_order_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headed order CSV files (a folder or glob) into the 17-column order schema.

    Every field is read as text under a declared schema (no inference pass).
    The first record of a file is its header, a byte-order mark aside; it maps positions to columns, so
    files may list the columns in any order.  A column that a header lacks is NULL in that file.
    Fields that do not parse as their type are NULL, missing trailing fields are NULL and extra fields
    are ignored.  Adds ``source_path``, the full path of each file.
    """
    # Rows are numbered in the order of the file within its first block.
    first = _text_records(spark, path, header=False).where(F.col("__start") == 0).withColumn("__n", F.monotonically_increasing_id())
    headers = first.groupBy(F.col("source_path").alias("__header_file")).agg(F.min_by("__fields", "__n").alias("__header"))
    headers = headers.withColumn("__header", _header_names(F.transform("__header", lambda v: F.coalesce(v, F.lit("")))))
    joined = _text_records(spark, path, header=True).join(headers, F.col("source_path") == F.col("__header_file"), "left")
    out = []
    for name, dtype in ORDER_FIELDS:
        position = F.array_position(F.col("__header"), F.lit(name)).cast("int")
        raw = F.when(position > 0, F.try_element_at(F.col("__fields"), position))
        out.append(parse_field(raw, dtype).alias(name))
    return joined.select(*out, "source_path")


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` as the file system spells it in file metadata (scheme included)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(jvm_path).toString()


def decoded_path(col: Column) -> Column:
    """A file URI from ``_metadata.file_path`` with its percent-escapes undone."""
    return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


def read_order_csv_glob(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Read every order CSV file under ``root`` matching ``pattern`` as one table.

    Rows are those of :func:`read_order_csv_files`; nothing is deduplicated.
    ``file_path`` is each matched file's path relative to ``root``.
    """
    prefix = qualified_path(spark, root).rstrip("/") + "/"
    rows = read_order_csv_files(spark, f"{root.rstrip('/')}/{pattern}")
    full = decoded_path(F.col("source_path"))
    relative = F.when(full.startswith(prefix), F.substring(full, len(prefix) + 1, 1 << 30)).otherwise(full)
    return rows.withColumn("file_path", relative).drop("source_path")
