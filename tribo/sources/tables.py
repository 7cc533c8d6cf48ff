"""Declared schemas of the raw maintenance tables and a reader that applies them.

Reading with a declared schema avoids a schema-inference pass over the files
and makes a drifted file fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, TS, DT = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
    T.DateType(),
)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_FLOATS = T.ArrayType(T.FloatType())

SCHEMAS: dict[str, T.StructType] = {
    "machines": _schema(("machine_id", L), ("product_id", S), ("type", S), ("created_at", TS)),
    "machine_readings": _schema(
        ("reading_id", L),
        ("machine_id", L),
        ("product_id", S),
        ("type", S),
        ("air_temp_k", D),
        ("process_temp_k", D),
        ("rotational_speed_rpm", I),
        ("torque_nm", D),
        ("tool_wear_min", I),
        ("recorded_at", TS),
        ("ingested_at", TS),
        ("machine_failure", I),
        ("twf", I),
        ("hdf", I),
        ("pwf", I),
        ("osf", I),
        ("rnf", I),
        ("failure_type", S),
    ),
    "acc_lines": _schema(("unit", S), ("file_name", S), ("line_no", I), ("line", S)),
    "temp_lines": _schema(("unit", S), ("file_name", S), ("line_no", I), ("line", S)),
    "unit_manifest": _schema(("unit", S), ("split", S)),
    "milling_cuts": _schema(
        ("cut_id", L),
        ("case_no", I),
        ("run", I),
        ("vb", D),
        ("doc", D),
        ("feed", D),
        ("material", I),
        ("smc_ac", _FLOATS),
        ("smc_dc", _FLOATS),
        ("vib_table", _FLOATS),
        ("vib_spindle", _FLOATS),
        ("ae_table", _FLOATS),
        ("ae_spindle", _FLOATS),
    ),
    "daily_plant": _schema(("plant", S), ("day", DT), ("inflow", D), ("power", D)),
    "manual_docs": _schema(("doc_id", L), ("source_file", S), ("text", S)),
    "diagnosis_requests": _schema(
        ("request_id", L),
        ("unit", S),
        ("requested_at", TS),
        ("h_rms", D),
        ("h_kurt", D),
        ("h_skew", D),
        ("h_crest", D),
        ("v_rms", D),
        ("v_kurt", D),
        ("v_skew", D),
        ("v_crest", D),
        ("temp_mean", D),
        ("ml_prob", D),
        ("ml_threshold", D),
        ("rul", D),
        ("rul_reliable", B),
        ("alarm", D),
        (
            "cases",
            T.ArrayType(
                T.StructType(
                    [T.StructField("unit", S), T.StructField("rul", D), T.StructField("similarity", D)]
                )
            ),
        ),
        ("passages", T.ArrayType(S)),
    ),
    "report_attempts": _schema(
        ("request_id", L),
        ("attempt", I),
        ("response", S),
        ("input_tokens", I),
        ("output_tokens", I),
        ("model", S),
        ("blocked", B),
        ("created_at", TS),
    ),
    "model_trials": _schema(
        ("trial_id", L),
        ("experiment", S),
        ("model", S),
        ("started_at", TS),
        ("params", T.MapType(S, S)),
        ("status", S),
        ("metric", S),
        ("value", D),
    ),
    "audio_chunks": _schema(("stream_key", S), ("ts", TS), ("arrived_at", TS), ("samples", _FLOATS)),
    "benchmark": _schema(("item_id", L), ("text", S)),
    "embeddings": _schema(("vec_id", L), ("embedding", _FLOATS), ("label", I)),
    "conversations": _schema(("conv_id", L), ("turn", L), ("role", S), ("text", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
