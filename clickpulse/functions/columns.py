"""Column expressions shared by the feature, scoring and evaluation jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.schemas import LABEL_TEXT


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def activity_day(time: str | Column = "time") -> Column:
    """Calendar day of a zone-less timestamp."""
    return F.to_date(_col(time))


def recency_days(end: str | Column, last: str | Column) -> Column:
    """Whole days from the last active day to the course end; negative when later."""
    return F.datediff(_col(end), F.to_date(_col(last)))


def span_days(first: str | Column, last: str | Column) -> Column:
    """Calendar days from the first to the last active day (0 for one day)."""
    return F.datediff(F.to_date(_col(last)), F.to_date(_col(first)))


def intensity(events: str | Column, days: str | Column) -> Column:
    """Events per active day, unrounded; null when there is no active day."""
    return F.try_divide(_col(events).cast("double"), _col(days).cast("double"))


def scenario_intensity(events: str | Column, days: str | Column) -> Column:
    """Events per active day as the what-if form shows it: the divisor is at
    least 1 and the ratio is rounded to two decimals, halves to even."""
    return F.bround(_col(events).cast("double") / F.greatest(_col(days), F.lit(1)).cast("double"), 2)


def risk_pct(score: str | Column) -> Column:
    """A score as a percentage with one decimal, halves to even; null for NaN."""
    s = _col(score)
    return F.when(~F.isnan(s), F.bround(s * 100.0, 1))


def pct_label(pct: str | Column) -> Column:
    """A one-decimal percentage with a trailing '%', such as '30.0%'; null stays null."""
    p = _col(pct)
    return F.when(p.isNotNull(), F.format_string("%.1f%%", p))


def risk_band(pct: str | Column, medium: float = 30.0, high: float = 60.0) -> Column:
    p = _col(pct)
    return F.when(p.isNull() | F.isnan(p), None).when(p >= high, "high").when(p >= medium, "medium").otherwise("low")


def risk_action(band: str | Column) -> Column:
    b = _col(band)
    return (
        F.when(b == "high", "personal outreach")
        .when(b == "medium", "automated nudge")
        .when(b == "low", "none")
    )


def predicted_label(score: str | Column, threshold: float = 0.5) -> Column:
    """1 when the score is strictly above the threshold, else 0."""
    return F.when(_col(score) > F.lit(threshold), 1).otherwise(0).cast("int")


def map_values(c: str | Column, mapping: dict) -> Column:
    """Replace each listed value by its mapping; any other value, or null, gives null."""
    value = _col(c)
    out = None
    for k, v in mapping.items():
        out = F.when(value == F.lit(k), F.lit(v)) if out is None else out.when(value == F.lit(k), F.lit(v))
    return out if out is not None else F.lit(None)


def label_text(label: str | Column) -> Column:
    """'Dropped Out' for 1, 'Retained' for 0, null otherwise."""
    return map_values(label, LABEL_TEXT)


def zero_filled(c: str | Column) -> Column:
    """A model input as a double with null and NaN replaced by 0."""
    v = _col(c).cast("double")
    return F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))
