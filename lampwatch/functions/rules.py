"""Column expressions for repairs, labelling rules and per-reading features.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and run the same in batch and streaming plans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period classes (Indonesian names): day, dusk, night.
SIANG, SENJA, MALAM = "Siang", "Senja", "Malam"

# Numeric label codes of the labelling job: Siang 0, Senja 1, Malam 2.
LABEL_CODES = {"Siang": 0, "Senja": 1, "Malam": 2}

# Supply levels of a lamp: off and on.
VOLTAGE_LEVELS = (0.0, 220.0)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_nan(c: str | Column) -> Column:
    """NaN read as missing: ``nanvl`` turns NaN into NULL."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_missing(c: str | Column) -> Column:
    """True for NULL or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def clip_range(c: str | Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Clamp into [lo, hi]; NULL and NaN become NULL."""
    c = missing_nan(c)
    return (F.when(c < lo, F.lit(float(lo))).when(c > hi, F.lit(float(hi)))
            .otherwise(c))


def snap_voltage(c: str | Column, low: float = 0.0, high: float = 220.0) -> Column:
    """Move a voltage to the nearer level; the tie, NULL, NaN and infinities give ``high``."""
    c = col(c)
    nearer_low = F.abs(c - low) < F.abs(c - high)
    return F.when(F.coalesce(nearer_low, F.lit(False)), F.lit(float(low))).otherwise(
        F.lit(float(high)))


def classify_period(intensity: str | Column, voltage: str | Column,
                    dark: float = 30.0, bright: float = 70.0) -> Column:
    """The cleaning rule.

    Lamp on (voltage > 0): intensity < 30 Malam, < 70 Senja, else Siang.
    Lamp off: intensity > 70 Siang, > 30 Senja, else Malam.  A missing
    intensity fails every comparison: Siang when on, Malam when off.
    """
    i = missing_nan(intensity)
    on = F.coalesce(col(voltage) > 0, F.lit(False))
    on_class = (F.when(i < dark, MALAM).when(i < bright, SENJA).otherwise(SIANG))
    off_class = (F.when(i > bright, SIANG).when(i > dark, SENJA).otherwise(MALAM))
    return F.when(on, on_class).otherwise(off_class)


def label_strict(intensity: str | Column, voltage: str | Column,
                 dark: float = 30.0, bright: float = 70.0) -> Column:
    """The strict rule: Siang needs i >= 70 and lamp off (v == 0), Malam i < 30
    and lamp on (v > 0); everything else, missing intensity included, is Senja."""
    i = missing_nan(intensity)
    v = col(voltage)
    return (F.when((i >= bright) & (v == 0), SIANG)
            .when((i < dark) & (v > 0), MALAM)
            .otherwise(SENJA))


def label_code(label: str | Column, mapping: dict[str, int] | None = None) -> Column:
    """Numeric code of a label by exact match; anything else gives NULL."""
    mapping = mapping or LABEL_CODES
    expr = F.lit(None).cast("int")
    for name, code in reversed(list(mapping.items())):
        expr = F.when(col(label) == F.lit(name), F.lit(code)).otherwise(expr)
    return expr


def lamp_on(voltage: str | Column) -> Column:
    """Lamp on when voltage > 0; missing voltage counts as off."""
    return F.coalesce(col(voltage) > 0, F.lit(False))


def lamp_status(voltage: str | Column) -> Column:
    return F.when(lamp_on(voltage), F.lit("ON")).otherwise(F.lit("OFF"))


def day_of_week(ts: str | Column) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(col(ts)).cast("int")


def night_flag(hour: str | Column, start: int = 18, end: int = 6) -> Column:
    """1 when hour >= start or hour <= end (so 06:59 is night)."""
    h = col(hour)
    return ((h >= start) | (h <= end)).cast("int")


def hour_sin(hour: str | Column, period: int = 24) -> Column:
    return F.sin(F.lit(2.0 * math.pi) * col(hour) / F.lit(float(period)))


def hour_cos(hour: str | Column, period: int = 24) -> Column:
    return F.cos(F.lit(2.0 * math.pi) * col(hour) / F.lit(float(period)))


def light_category(intensity: str | Column) -> Column:
    """(0, 30] Dark, (30, 70] Medium, (70, 100] Bright; 0 and missing give NULL."""
    i = missing_nan(intensity)
    return (F.when((i > 0) & (i <= 30), F.lit("Dark"))
            .when((i > 30) & (i <= 70), F.lit("Medium"))
            .when((i > 70) & (i <= 100), F.lit("Bright")))


def hour_light_interaction(hour: str | Column, intensity: str | Column) -> Column:
    return col(hour) * missing_nan(intensity) / F.lit(100.0)


def energy_estimate(voltage: str | Column, intensity: str | Column) -> Column:
    """A unitless score: v * (100 - i) / 10000."""
    return col(voltage) * (F.lit(100.0) - missing_nan(intensity)) / F.lit(10000.0)


def unit_uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A uniform draw in [0, 1) hashed from a seed, a purpose and a row key.

    The value depends only on its inputs, so it is the same on every run and
    under any partitioning.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def gaussian(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A standard normal draw by Box-Muller from two hashed uniforms."""
    u1 = F.lit(1.0) - unit_uniform(seed, purpose + "/u1", *keys)
    u2 = unit_uniform(seed, purpose + "/u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
