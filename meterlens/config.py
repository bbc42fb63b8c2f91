"""Defaults shared by every job: meter names, windows, detector settings."""

from __future__ import annotations

from dataclasses import dataclass, field

# The six meters and two weather columns of a reading, in their fixed order.
METERS = ("electricity", "chilled_water", "steam", "hot_water", "gas", "water")
WEATHER = ("temperature", "humidity")
# What readings carry besides; cleaning and features don't need it.
NOT_MEASURED = ("meter_note", "received_at")
CALENDAR = ("hour", "day_of_week", "month", "is_weekend", "is_business_hour")

# Model inputs: meters, weather, calendar parts, then each meter's rolling mean
# and deviation.  Lags, rolling std, all_zero and temp_x_elec are not inputs.
MODEL_FEATURES = (
    METERS
    + WEATHER
    + CALENDAR
    + tuple(f"{m}_{s}" for m in METERS for s in ("rmean", "dev"))
)

# Labels of anomaly types by electricity deviation.
DROP_LABEL = "Drop (Under-consumption)"
NORMAL_LABEL = "Normal Range"
SPIKE_LABEL = "Spike (Over-consumption)"
ANOMALY_TYPES = (DROP_LABEL, NORMAL_LABEL, SPIKE_LABEL)


@dataclass(frozen=True)
class Config:
    """Settings of the detection job; every field has the published default."""

    key: str = "building_id"
    time: str = "t"
    row_id: str = "reading_id"
    window: int = 168
    lags: tuple[int, ...] = (1, 24, 168)
    eps: float = 1e-5
    clip_low: float = 0.01
    clip_high: float = 0.99
    top_buildings: int | None = 5
    contamination: float = 0.05
    trees: int = 200
    max_samples: int = 256
    neighbours: int = 20
    covariance_sample: int = 50_000
    seed: int = 42
    price_per_kwh: float = 0.12
    recoverable_share: float = 0.4
    alert_threshold: float = 0.6
    inspection_rate_pct: float = 10.0
    type_threshold: float = 1.5
    features: tuple[str, ...] = field(default=MODEL_FEATURES)


DEFAULT_CONFIG = Config()
