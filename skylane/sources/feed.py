"""Decoder for the delivered flight CSV files, kept as one row per physical line.

Each line is decoded on its own with built-in string functions, so the work is
a map over lines with no shuffle and no Python per row. A delivery is the set of
lines sharing ``(file_name, received_at)``; a later delivery of the same file
name replaces the earlier one.

Rules for a line:

* remove one trailing carriage return, and on line 1 a leading byte-order mark;
* a line then equal to the header is a header and is skipped;
* otherwise split on every comma; a field wrapped in double quotes loses them,
  and an empty field or ``NA`` is NULL;
* a data line is valid when it has exactly 8 fields, fields 1, 2, 4 and 5 are
  whole numbers, fields 6 and 7 numbers with an optional decimal part (truncated
  toward zero), and field 8 a real ``yyyy-mm-dd`` date;
* a rejected line gets the first reason that applies: ``blank``,
  ``field_count``, ``bad_number``, ``bad_date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.operators.joins import broadcast_if_small
from skylane.sources.schemas import CSV_HEADER_LINE, FLIGHT_COLUMNS

N_FIELDS = 8
WHOLE = r"^-?[0-9]+\z"
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DELIVERY = ["file_name", "received_at"]
TYPED_COLUMNS = [*FLIGHT_COLUMNS, "file_name", "line_no", "received_at"]
REJECT_COLUMNS = ["file_name", "line_no", "received_at", "line", "reason"]


def clean_line(line: Column, line_no: Column) -> Column:
    """The line without one trailing CR, and without a BOM when it is line 1."""
    first = F.when((line_no == 1) & line.startswith("\ufeff"), 2).otherwise(1)
    return F.substr(line, first, F.length(line) + 1 - first - F.when(line.endswith("\r"), 1).otherwise(0))


def _whole_part(number: Column) -> Column:
    """The digits before the point, so that truncation toward zero never rounds."""
    return F.substring_index(number, ".", 1).try_cast("int")


def _unquoted(raw: Column) -> Column:
    """The field without its double quotes, if it is wrapped in a pair."""
    wrapped = raw.startswith('"') & raw.endswith('"') & (F.length(raw) > 1)
    return F.when(wrapped, F.substr(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)


def _known(field: Column) -> Column:
    return F.when((field != "") & (field != "NA"), field)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode every line; adds ``kind`` ('header', 'valid' or 'rejected'),
    ``reason`` for rejected lines and the eight typed flight columns.

    The work is staged in a few projections (clean text, fields, checks, typed
    values) so that each stays small enough for whole-stage code generation.
    """
    base = lines.columns
    text = lines.withColumn("_text", clean_line(F.col("line"), F.col("line_no")))
    split = text.withColumn("_f", F.split(F.col("_text"), ",", -1))
    names = [f"_f{i}" for i in range(N_FIELDS)]
    raw = split.select(*base, "_text", F.size("_f").alias("_n"), *[_unquoted(F.get(F.col("_f"), F.lit(i))).alias(n) for i, n in enumerate(names)])
    fields = raw.select(*base, "_text", "_n", *[_known(F.col(n)).alias(n) for n in names])
    f = [F.col(n) for n in names]

    def whole_ok(c: Column) -> Column:
        return c.isNull() | (c.rlike(WHOLE) & c.try_cast("int").isNotNull())

    def decimal_ok(c: Column) -> Column:
        return c.isNull() | (c.rlike(DECIMAL) & _whole_part(c).isNotNull())

    checked = fields.select(
        *base,
        *names,
        F.when(F.col("_text") == CSV_HEADER_LINE, "header").alias("_header"),
        F.when(F.col("_text") == "", "blank")
        .when(F.col("_n") != N_FIELDS, "field_count")
        .when(
            ~(whole_ok(f[0]) & whole_ok(f[1]) & whole_ok(f[3]) & whole_ok(f[4]) & decimal_ok(f[5]) & decimal_ok(f[6])),
            "bad_number",
        )
        .alias("_early"),
        F.when(f[7].rlike(ISO_DATE), f[7].try_cast("date")).alias("_date"),
    )
    reason = F.coalesce(F.col("_early"), F.when(f[7].isNotNull() & F.col("_date").isNull(), "bad_date"))
    kinded = checked.select(
        *base,
        *names,
        "_date",
        F.coalesce(F.col("_header"), F.when(reason.isNull(), "valid").otherwise("rejected")).alias("kind"),
        F.when(F.col("_header").isNull(), reason).alias("reason"),
    )
    valid = F.col("kind") == "valid"
    typed = {
        "day_of_month": f[0].try_cast("int"),
        "day_of_week": f[1].try_cast("int"),
        "carrier": f[2],
        "origin_airport_id": f[3].try_cast("int"),
        "dest_airport_id": f[4].try_cast("int"),
        "dep_delay": _whole_part(f[5]),
        "arr_delay": _whole_part(f[6]),
        "flight_date": F.col("_date"),
    }
    # The decoded record leaves through a one-element generator. Filters on its
    # fields (valid rows, rejected lines) then stay above it instead of being
    # pushed into the projections, where each field reference would re-run the
    # whole decoding.
    record = F.struct(
        F.col("kind").alias("kind"),
        F.col("reason").alias("reason"),
        *[F.when(valid, e).alias(n) for n, e in typed.items()],
    )
    return kinded.select(*base, F.inline(F.array(record)))


def typed_rows(decoded: DataFrame) -> DataFrame:
    """Valid lines as typed flight rows with their file, line number and arrival time."""
    return decoded.where(F.col("kind") == "valid").select(*TYPED_COLUMNS)


def rejected_lines(decoded: DataFrame) -> DataFrame:
    """Lines that are neither a header nor valid, as stored, with the reason."""
    return decoded.where(F.col("kind") == "rejected").select(*REJECT_COLUMNS)


def deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery ``(file_name, received_at)``: its number of distinct lines, and a mark that tells sets of line numbers apart."""
    lines = feed.select(*DELIVERY, "line_no").distinct()
    return lines.groupBy(*DELIVERY).agg(F.count("line_no").alias("n_lines"), F.sum(F.crc32(F.col("line_no").cast("string"))).alias("line_mark"))


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """``(file_name, received_at)`` of the latest delivery of each file name."""
    return feed.groupBy("file_name").agg(F.max("received_at").alias("received_at"))


def latest_lines(feed: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each file name only.

    The latest arrival time per file is a two-phase aggregate over two columns.
    It holds one row per file, so it is broadcast when a bounded count shows it
    small, and the lines are filtered where they are read, without a shuffle;
    above the bound the semi join shuffles and adaptive execution splits huge
    files' partitions.
    """
    return feed.join(broadcast_if_small(latest_deliveries(feed)), DELIVERY, "left_semi")


def file_carrier(file_name: Column) -> Column:
    """Carrier named by a delivered file: the part before the first underscore, upper-cased."""
    return F.upper(F.substring_index(file_name, "_", 1))


def file_date(file_name: Column) -> Column:
    """The ``yyyymmdd`` flight date in a delivered file's name."""
    return F.try_to_date(F.regexp_extract(file_name, r"_([0-9]{8})_", 1), "yyyyMMdd")
