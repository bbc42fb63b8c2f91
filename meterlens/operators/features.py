"""Rolling, lag, calendar and interaction features of cleaned readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.config import CALENDAR, METERS, MODEL_FEATURES
from meterlens.functions import columns as C
from meterlens.operators import series


def calendar_parts(df: DataFrame, time: str = "t") -> DataFrame:
    """Hour 0-23, weekday (Monday 0), month, weekend flag, business-hour flag (8 to 18)."""
    return df.withColumns({
        "hour": C.hour_of(time),
        "day_of_week": C.day_of_week(time),
        "month": C.month_of(time),
        "is_weekend": C.is_weekend(time),
        "is_business_hour": C.is_business_hour(time),
    })


def interaction(df: DataFrame, a: str = "temperature", b: str = "electricity",
                out: str = "temp_x_elec") -> DataFrame:
    if a not in df.columns:
        return df
    return df.withColumn(out, F.col(a) * F.col(b))


def feature_columns(meters=METERS, lags=(1, 24, 168)) -> list[str]:
    """Names of the derived per-meter columns, meter by meter."""
    cols = []
    for m in meters:
        cols += [f"{m}_rmean", f"{m}_rstd", f"{m}_dev", *[f"{m}_lag{k}" for k in lags]]
    return cols


def engineer_features(cleaned: DataFrame, keys=("building_id",), window: int = 168,
                      lags=(1, 24, 168), eps: float = 1e-5, time: str = "t") -> DataFrame:
    """Rolling mean, std, deviation and lags per meter, then calendar parts and temp x elec.

    ``cleaned`` must carry the segment columns of ``series.segment_series``
    (as ``cleaning.clean_readings`` returns them).  Frames count rows within
    each series, not hours.
    """
    keys = list(keys)
    meters = [m for m in METERS if m in cleaned.columns]
    others = [c for c in cleaned.columns
              if c not in meters and c not in keys and c not in (series.SEG, series.POS,
                                                                    series.SEG_START, series.SEG_ROWS)]
    rolled = series.rolling_features(cleaned, keys, meters, window=window, lags=lags, eps=eps,
                                     passthrough=others)
    out = interaction(calendar_parts(rolled, time))
    return out


def feature_table(features: DataFrame, keys=("building_id",)) -> DataFrame:
    """The engineered table in its published column order."""
    keys = list(keys)
    meters = [m for m in METERS if m in features.columns]
    base = ["reading_id", *keys, "t", *meters,
            *[c for c in ("temperature", "humidity") if c in features.columns], "all_zero"]
    cols = base + feature_columns(meters) + list(CALENDAR)
    if "temp_x_elec" in features.columns:
        cols.append("temp_x_elec")
    return features.select(*cols)


def select_features(features: DataFrame, names=MODEL_FEATURES, out: str = "features") -> DataFrame:
    """Each row's model inputs as one array of doubles, in the fixed order.

    Names absent from the table are skipped; the column's metadata holds the ``names`` of those present.
    """
    present = [n for n in names if n in features.columns]
    return features.withColumn(out, F.array(*[F.col(n).cast("double") for n in present]).alias(out, metadata={"names": present}))
