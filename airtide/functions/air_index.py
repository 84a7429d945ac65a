"""Air-quality index arithmetic as native column expressions.

The breakpoint tables are compiled into ``CASE WHEN`` chains, so scoring a
whole table runs inside whole-stage codegen with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Index band of each breakpoint row, in order: Good .. Hazardous.
INDEX_BANDS = [(0, 50), (51, 100), (101, 150), (151, 200), (201, 300), (301, 500)]

# Concentration breakpoints (C_lo, C_hi) per pollutant, in the order of INDEX_BANDS.
# pm2_5, pm10, o3, so2, no2 in µg/m³; co in mg/m³ (the µg/m³ reading divided by 1000).
BREAKPOINTS = {
    "pm2_5": [(0.0, 9.0), (9.1, 35.4), (35.5, 55.4), (55.5, 125.4), (125.5, 225.4), (225.5, 325.4)],
    "pm10": [(0.0, 54.0), (55.0, 154.0), (155.0, 254.0), (255.0, 354.0), (355.0, 424.0), (425.0, 604.0)],
    "o3": [(0.0, 108.0), (109.0, 140.0), (141.0, 170.0), (171.0, 210.0), (211.0, 400.0)],
    "co": [(0.0, 5.0), (5.1, 10.5), (10.6, 14.0), (14.1, 17.5), (17.6, 34.9), (35.0, 57.5)],
    "so2": [(0.0, 92.0), (93.0, 197.0), (198.0, 484.0), (485.0, 796.0), (797.0, 1583.0)],
    "no2": [(0.0, 100.0), (101.0, 188.0), (189.0, 677.0), (678.0, 1220.0), (1221.0, 2349.0)],
}
CO_UNIT_DIVISOR = 1000.0
INDEX_CEILING = 500.0

# Category id, label and inclusive index range.
CATEGORIES = [
    (1, "Good", 0, 50),
    (2, "Moderate", 51, 100),
    (3, "Unhealthy for Sensitive Groups", 101, 150),
    (4, "Unhealthy", 151, 200),
    (5, "Very Unhealthy", 201, 300),
    (6, "Hazardous", 301, 500),
]

# Display scheme: half-open bands [lo, hi) with label and colour; anything else is the last entry.
DISPLAY_BANDS = [
    (0, 50, "Good", "#2ecc71"),
    (50, 100, "Moderate", "#f4d03f"),
    (100, 150, "Unhealthy (Sensitive)", "#e67e22"),
    (150, 200, "Unhealthy", "#e74c3c"),
    (200, 300, "Very Unhealthy", "#9b59b6"),
    (300, 500, "Hazardous", "#7b241c"),
]
DISPLAY_OTHERWISE = ("Hazardous", "#7b241c")

ALERT_LEVELS = {1: "normal", 2: "normal", 3: "watch", 4: "warning", 5: "critical", 6: "critical"}
UNKNOWN_LEVEL = "unknown"
ALERTING_LEVELS = ("watch", "warning", "critical")
LEVEL_SEVERITY = {"unknown": 0, "normal": 0, "watch": 1, "warning": 2, "critical": 3}
HEADLINES = {3: "Critical AQI alert", 2: "AQI warning", 1: "AQI watch", 0: "AQI looks manageable"}

# What to do today, per category, and for a value without a category.
ADVICE = {
    1: "Enjoy the outdoors as usual.",
    2: "Most people will notice nothing. Slow down if you start to cough.",
    3: "Children, older people and anyone with asthma or a weak heart: take it easy outside.",
    4: "Keep outings short and calm. With a lung or heart condition, stay in.",
    5: "Do your sports inside today and keep the windows shut.",
    6: "Leave the house only if you must, and with a well-fitting mask.",
}
NO_CATEGORY_ADVICE = "No advice: the index is missing or out of range."


def sub_index(value: Column, pollutant: str) -> Column:
    """Breakpoint sub-index of one pollutant reading.

    Band i applies for ``C_lo[i] <= c < C_lo[i+1]``; the last band is closed
    at its ``C_hi`` and anything above gives 500.  Values between a band's
    ``C_hi`` and the next ``C_lo`` extrapolate the band's line.  NULL and
    negative readings give NULL.
    """
    bands = BREAKPOINTS[pollutant]
    c = value.cast("double")
    if pollutant == "co":
        c = c / F.lit(CO_UNIT_DIVISOR)
    expr = F.when(c.isNull() | (c < 0), F.lit(None).cast("double"))
    for i, (c_lo, c_hi) in enumerate(bands):
        i_lo, i_hi = INDEX_BANDS[i]
        slope = (i_hi - i_lo) / (c_hi - c_lo)
        line = F.lit(slope) * (c - F.lit(c_lo)) + F.lit(float(i_lo))
        if i + 1 < len(bands):
            expr = expr.when(c < F.lit(bands[i + 1][0]), line)
        else:
            expr = expr.when(c <= F.lit(c_hi), line)
    return expr.otherwise(F.lit(INDEX_CEILING))


def overall_aqi(sub_indices: list[Column]) -> Column:
    """Largest available sub-index, rounded half away from zero to 2 decimals; NULL when none."""
    return F.round(F.greatest(*sub_indices), 2)


def aqi_from_pollutants(cols: dict[str, Column] | None = None) -> Column:
    """Overall index computed from the six pollutant columns (hourly values as given)."""
    cols = cols or {p: F.col(p) for p in BREAKPOINTS}
    return overall_aqi([sub_index(cols[p], p) for p in BREAKPOINTS])


def _valid(value: Column) -> Column:
    v = value.cast("double")
    return F.when(~F.isnan(v), v)


def aqi_category(value: Column) -> Column:
    """Category id 1-6 by inclusive ranges; above 500 is 6; holes, negatives and NULL give NULL."""
    v = _valid(value)
    expr = F.when(v.isNull(), F.lit(None).cast("int"))
    for cat_id, _label, lo, hi in CATEGORIES:
        expr = expr.when((v >= lo) & (v <= hi), F.lit(cat_id))
    return expr.when(v > CATEGORIES[-1][3], F.lit(CATEGORIES[-1][0])).otherwise(F.lit(None).cast("int"))


def category_label(category: Column) -> Column:
    expr = F.when(category.isNull(), F.lit(None).cast("string"))
    for cat_id, label, _lo, _hi in CATEGORIES:
        expr = expr.when(category == cat_id, F.lit(label))
    return expr


def alert_level(category: Column) -> Column:
    """normal, watch, warning or critical by category; unknown without one."""
    expr = F.when(category.isNull(), F.lit(UNKNOWN_LEVEL))
    for cat_id, level in ALERT_LEVELS.items():
        expr = expr.when(category == cat_id, F.lit(level))
    return expr.otherwise(F.lit(UNKNOWN_LEVEL))


def health_advice(category: Column) -> Column:
    expr = F.when(category.isNull(), F.lit(NO_CATEGORY_ADVICE))
    for cat_id, text in ADVICE.items():
        expr = expr.when(category == cat_id, F.lit(text))
    return expr.otherwise(F.lit(NO_CATEGORY_ADVICE))


def level_severity(level: Column) -> Column:
    expr = F.when(level.isNull(), F.lit(0))
    for name, rank in LEVEL_SEVERITY.items():
        expr = expr.when(level == name, F.lit(rank))
    return expr.otherwise(F.lit(0))


def headline(severity: Column) -> Column:
    expr = F.when(severity.isNull(), F.lit(HEADLINES[0]))
    for rank in (3, 2, 1):
        expr = expr.when(severity == rank, F.lit(HEADLINES[rank]))
    return expr.otherwise(F.lit(HEADLINES[0]))


def display_band(value: Column) -> Column:
    """Struct of display ``band`` and ``colour``; NULL value gives NULL fields."""
    v = _valid(value)
    label = F.when(v.isNull(), F.lit(None).cast("string"))
    colour = F.when(v.isNull(), F.lit(None).cast("string"))
    for lo, hi, name, hex_colour in DISPLAY_BANDS:
        inside = (v >= lo) & (v < hi)
        label = label.when(inside, F.lit(name))
        colour = colour.when(inside, F.lit(hex_colour))
    return F.struct(label.otherwise(F.lit(DISPLAY_OTHERWISE[0])).alias("band"),
                    colour.otherwise(F.lit(DISPLAY_OTHERWISE[1])).alias("colour"))
