"""Signal reductions: vibration snapshot statistics and derived health features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tribo.sources.snapshots import file_readable, number_files, parse_acc_lines

CHANNELS = ("h", "v")
SNAPSHOT_STATS = ("rms", "kurt", "skew", "crest")


def _channel_aggs(x: str, prefix: str) -> list[Column]:
    c = F.col(x)
    return [
        F.sqrt(F.avg(c * c)).alias(f"{prefix}_rms"),
        (F.kurtosis(c) + F.lit(3.0)).alias(f"{prefix}_kurt"),
        F.skewness(c).alias(f"{prefix}_skew"),
        F.max(F.abs(c)).alias(f"{prefix}_peak"),
    ]


def snapshot_features_wide(acc_lines: DataFrame) -> DataFrame:
    """One row per acceleration file with its step, readability and both channels' statistics.

    rms = sqrt(mean x^2); kurt = population excess kurtosis + 3; skew =
    population skewness (both NULL for constant samples); crest = max|x| /
    (rms + 1e-10). The aggregate runs partially on the map side, so only one
    small row per file and task crosses the shuffle. Unreadable files keep a
    row (``ok = false``) because they still take a step number.
    """
    parsed = parse_acc_lines(acc_lines)
    per_file = parsed.groupBy("unit", "file_name").agg(
        file_readable().alias("ok"), *_channel_aggs("h_acc", "h"), *_channel_aggs("v_acc", "v")
    )
    for ch in CHANNELS:
        per_file = per_file.withColumn(
            f"{ch}_crest", F.col(f"{ch}_peak") / (F.col(f"{ch}_rms") + F.lit(1e-10))
        ).drop(f"{ch}_peak")
    return number_files(per_file)


def snapshot_features(acc_lines: DataFrame) -> DataFrame:
    """Long statistics ``(unit, step, channel, rms, kurt, skew, crest)`` of readable snapshots."""
    wide = snapshot_features_wide(acc_lines).filter("ok")
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(ch).alias("channel"),
                    *[F.col(f"{ch}_{s}").alias(s) for s in SNAPSHOT_STATS],
                )
                for ch in CHANNELS
            ]
        )
    )
    return wide.select("unit", "step", stacked.alias("s")).select("unit", "step", "s.*")


def vibration_features(df: DataFrame, health: str = "train") -> DataFrame:
    """Add energy, RMS ratio and the health index.

    energy = h_rms^2 + v_rms^2; rms_ratio = h_rms / (v_rms + 1e-9). The health
    index used for training is h_rms * h_kurt; the serving variant is
    1 / (1 + h_kurt + v_kurt). ``health`` picks which one fills ``health_idx``;
    ``both`` adds ``health_train`` and ``health_serve``.
    """
    h_rms, v_rms, h_kurt, v_kurt = (F.col(c) for c in ("h_rms", "v_rms", "h_kurt", "v_kurt"))
    train = h_rms * h_kurt
    serve = F.try_divide(F.lit(1.0), F.lit(1.0) + h_kurt + v_kurt)
    out = df.withColumns(
        {
            "energy": h_rms * h_rms + v_rms * v_rms,
            "rms_ratio": h_rms / (v_rms + F.lit(1e-9)),
        }
    )
    if health == "both":
        return out.withColumns({"health_train": train, "health_serve": serve})
    return out.withColumn("health_idx", train if health == "train" else serve)
