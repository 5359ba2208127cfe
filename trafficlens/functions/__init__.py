"""Column expressions used across the library (all JVM-side built-ins)."""

from trafficlens.functions.columns import (
    epoch_bounds,
    finite,
    floor_div,
    holdout_flag,
    interval_micros,
    utc_day,
    utc_text,
)
