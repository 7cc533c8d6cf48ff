"""Raw bearing files stored as lines: acceleration and temperature snapshots.

Each snapshot is one headerless CSV file. The tables hold one row per file
line ``(unit, file_name, line_no, line)``; a zero-byte file is one row with a
NULL line. Parsing happens column-wise in the JVM (``split``, ``try_cast``)
and every per-file decision is one aggregate, so raw lines are never
shuffled: the map side reduces each file before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tribo.functions.ordinal import number_rows

FILE_NUMBER = r"(\d+)"


def _fields(line: Column) -> Column:
    return F.split(line, ",")


def parse_acc_lines(lines: DataFrame) -> DataFrame:
    """One row per line with its field count, both channels and a per-line ok flag.

    Two fields are (h, v); six or more carry four time columns first, so the
    last two fields are (h, v). Any other width, or a cell that does not parse
    as a number, makes the line unusable.
    """
    fields = _fields(F.col("line"))
    n = F.size(fields)
    two = n == 2
    wide = n >= 6
    h_raw = F.when(two, F.try_element_at(fields, F.lit(1))).when(wide, F.try_element_at(fields, F.lit(-2)))
    v_raw = F.when(two, F.try_element_at(fields, F.lit(2))).when(wide, F.try_element_at(fields, F.lit(-1)))
    h = h_raw.try_cast("double")
    v = v_raw.try_cast("double")
    line_ok = F.coalesce(F.col("line").isNotNull() & (two | wide) & h.isNotNull() & v.isNotNull(), F.lit(False))
    return lines.select(
        "unit",
        "file_name",
        "line_no",
        F.coalesce(n, F.lit(0)).alias("n_fields"),
        h.alias("h_acc"),
        v.alias("v_acc"),
        line_ok.alias("line_ok"),
    )


def file_readable() -> Column:
    """Aggregate: a file is readable when every line is usable and all share one width."""
    return F.bool_and("line_ok") & (F.min("n_fields") == F.max("n_fields"))


def number_files(files: DataFrame, name: str = "step") -> DataFrame:
    """Step = 1-based rank of the file name within its unit, unreadable files included."""
    return number_rows(files, ["unit"], ["file_name"], name).withColumn(name, F.col(name).cast("int"))


def read_snapshots(lines: DataFrame) -> DataFrame:
    """Long sample rows ``(unit, step, file_name, line_no, ok, h_acc, v_acc)``.

    Readable files give one row per line. An unreadable file gives one row
    with ``ok = false`` and NULL line number and samples, so that it still
    holds its step number.
    """
    parsed = parse_acc_lines(lines)
    files = parsed.groupBy("unit", "file_name").agg(file_readable().alias("ok"))
    files = number_files(files)
    good = parsed.join(files.filter("ok"), ["unit", "file_name"]).select(
        "unit", "step", "file_name", "line_no", "ok", "h_acc", "v_acc"
    )
    bad = files.filter(~F.col("ok")).select(
        "unit",
        "step",
        "file_name",
        F.lit(None).cast("int").alias("line_no"),
        "ok",
        F.lit(None).cast("double").alias("h_acc"),
        F.lit(None).cast("double").alias("v_acc"),
    )
    return good.unionByName(bad)


def temperature_means(temp_lines: DataFrame) -> DataFrame:
    """Mean temperature per temperature file ``(unit, file_no, temp_mean)``.

    A line of two fields carries the temperature first; six or more carry it
    second-last. A file with a line of any other width, or a used cell that
    is not numeric, has no usable value (NULL).
    """
    fields = _fields(F.col("line"))
    n = F.size(fields)
    raw = F.when(n == 2, F.try_element_at(fields, F.lit(1))).when(n >= 6, F.try_element_at(fields, F.lit(-2)))
    value = raw.try_cast("double")
    per_line = temp_lines.select(
        "unit",
        F.regexp_extract("file_name", FILE_NUMBER, 1).cast("int").alias("file_no"),
        value.alias("value"),
    )
    return per_line.groupBy("unit", "file_no").agg(
        F.when(F.count(F.lit(1)) == F.count("value"), F.avg("value")).alias("temp_mean")
    )


def attach_temperature(acc_files: DataFrame, temp_lines: DataFrame) -> DataFrame:
    """Give each acceleration file the mean of the same-numbered temperature file, else NULL.

    ``acc_files`` has one row per ``(unit, file_name)``; the join key is the
    unit and the file number (``acc_N`` matches ``temp_N``). Both sides are
    one row per file, so the join is small next to the raw lines.
    """
    temps = temperature_means(temp_lines)
    keyed = acc_files.withColumn("file_no", F.regexp_extract("file_name", FILE_NUMBER, 1).cast("int"))
    return keyed.join(temps, ["unit", "file_no"], "left").drop("file_no")
