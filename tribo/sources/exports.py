"""Machine readings that other systems export as headed CSV files.

Exports differ in layout, character set and spelling of their headers. The
header of each file tells which it is, so one folder may mix them. Files with
the same header are read together, and all of them become one typed table.
"""

from __future__ import annotations

import csv
import io
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tribo.functions.columns import nan_to_null, trim_ws
from tribo.operators.clean import conform_schema

# Column of each header that the exports use; others are not read.
HEADERS = {
    "UDI": "reading_id",
    "id": "reading_id",
    "Type": "type",
    "Air temperature [K]": "air_temp_k",
    "Process temperature [K]": "process_temp_k",
    "Rotational speed [rpm]": "rotational_speed_rpm",
    "Torque [Nm]": "torque_nm",
    "Tool wear [min]": "tool_wear_min",
    "Target": "machine_failure",
    "Machine failure": "machine_failure",
}
TYPES = {
    "reading_id": "long", "type": "string", "air_temp_k": "double", "process_temp_k": "double", "rotational_speed_rpm": "int",
    "torque_nm": "double", "tool_wear_min": "int", "machine_failure": "int",
}
# The key column of a layout tells its character set.
CHARSETS = {"UDI": "cp949", "id": "utf-8"}
# Maps bytes to characters one to one, so text in any character set that keeps ASCII survives it.
CARRIER = "iso-8859-1"
HEADER_BYTES = 65_536


def parse_header(start: bytes) -> tuple[str, ...]:
    """The column names in the first line of a file, as they stand there."""
    text = start.removeprefix(b"\xef\xbb\xbf").decode(CARRIER)
    return tuple(next(csv.reader(io.StringIO(text, newline="")), ()))


def headers_of(spark: SparkSession, path: str | list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their header. Only the first bytes of each are read; empty files are left out."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()

    def first_bytes(uri: str) -> tuple[str, bytes]:
        file = hadoop.Path(spark._jvm.java.net.URI(uri))
        stream = file.getFileSystem(conf).open(file)
        try:
            return file.toString(), stream.readNBytes(HEADER_BYTES)
        finally:
            stream.close()

    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for file, start in pool.map(first_bytes, spark.read.text(path).inputFiles()):
            if start:
                found.setdefault(parse_header(start), []).append(file)
    return found


@F.pandas_udf(T.StringType())
def decoded(text: pd.Series, charset: pd.Series) -> pd.Series:
    """Text that was read as ``CARRIER``, in its real character set."""
    return pd.Series([None if t is None else t.encode(CARRIER).decode(c, "replace") for t, c in zip(text, charset)], dtype=object)


def typed(column: str, kind: str) -> Column:
    """A cell as its declared type; what can't be read as that is missing, and so is NaN."""
    if kind == "string":
        return F.nullif(trim_ws(column), F.lit(""))
    if kind == "long":
        return F.trim(column).try_cast("long")
    return nan_to_null(F.trim(column).try_cast("double")).try_cast(kind)


def read_readings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """All rows of the exports under ``path``: reading_id, type, the five sensors and machine_failure.

    Columns are found by header, whatever their order and the white space around
    their names. A file without one of them is refused, with an error that names
    the column and the file. Cells may hold commas, quotes and line breaks, so a
    file is read by one task. Rows are neither dropped nor merged. A grade loses
    white space at its ends; blank cells are null. No file gives no rows.
    """
    parts = []
    for header, files in headers_of(spark, path).items():
        names = [name.strip() for name in header]
        # Columns that are not needed may share a name, so only the others keep theirs.
        schema = T.StructType([T.StructField(n if n in HEADERS else f"_{i}", T.StringType()) for i, n in enumerate(names)])
        charset = next((CHARSETS[n] for n in names if n in CHARSETS), "utf-8")
        # Carried text keeps a white space at its ends, which may be half a character.
        options = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        rows = spark.read.schema(schema).options(**options, encoding="utf-8" if charset == "utf-8" else CARRIER).csv(files)
        try:
            rows = conform_schema(rows, HEADERS, required=list(TYPES))
        except ValueError as error:
            spelled = {column: name for name, column in HEADERS.items()}
            missing = [spelled[c] for c in TYPES if c not in {HEADERS.get(n) for n in names}]
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}") from error
        if charset != "utf-8":
            rows = rows.withColumn("type", decoded("type", F.lit(charset)))
        parts.append(rows.select(*[typed(c, kind).alias(c) for c, kind in TYPES.items()]))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} {kind}" for c, kind in TYPES.items()))
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table
