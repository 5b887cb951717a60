"""Column expressions shared by batch, streaming and forecasting jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swellkit.settings import DEFAULTS, Settings


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with halves away from zero, applied to the
    binary value of ``x * 10**digits`` (the SQL and Spark rounding of the project)."""
    scale = 10.0**digits
    return F.round(col(c) * F.lit(scale), 0) / F.lit(scale)


def round_half_even(c, digits: int = 2) -> Column:
    """Round ``x * 10**digits`` to the nearest integer with ties to even, then scale
    back (the rounding of the project's pandas and NumPy code)."""
    scale = 10.0**digits
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def feet(c, settings: Settings = DEFAULTS) -> Column:
    return col(c) * F.lit(settings.feet_per_metre)


def pct_of(c, record_m: float) -> Column:
    """Height as a percentage of a record height, in the written order h / record * 100."""
    return col(c) / F.lit(record_m) * F.lit(100.0)


def is_surfable(c, settings: Settings = DEFAULTS) -> Column:
    return col(c) >= F.lit(settings.surfable_height_m)


def yes_no(cond: Column) -> Column:
    return F.when(cond, F.lit("Yes")).otherwise(F.lit("No"))


def season(month, settings: Settings = DEFAULTS) -> Column:
    """Meteorological season name of a month number."""
    m = col(month)
    expr = None
    for name, months in settings.seasons:
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def quarter(month) -> Column:
    return ((col(month) + F.lit(2)) / F.lit(3)).cast("int")


def in_hurricane_season(month, settings: Settings = DEFAULTS) -> Column:
    return col(month).isin(*settings.hurricane_months)


def calendar_date(year, month, day) -> Column:
    """The calendar date of three integer parts, NULL when they form no real date."""
    ts = F.try_make_timestamp_ntz(col(year), col(month), col(day), F.lit(0), F.lit(0), F.lit(0))
    return F.to_date(ts)


def date_id(year, month, day) -> Column:
    """yyyymmdd key by arithmetic, so impossible dates keep a key."""
    return (col(year) * F.lit(10000) + col(month) * F.lit(100) + col(day)).cast("int")


def month_name(month) -> Column:
    """Full English month name of a month number."""
    ts = F.try_make_timestamp_ntz(F.lit(2000), col(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.date_format(ts, "MMMM")


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float) -> Column:
    """Great-circle distance on a sphere by the haversine formula."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Point on the unit sphere; neighbouring points stay neighbours across the
    180th meridian and near the poles."""
    la, lo = F.radians(col(lat)), F.radians(col(lon))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_plain_number(token) -> Column:
    """True for a plain decimal number such as 12, -0.5 or 3.; exponent forms,
    suffixes like 1d and words do not count."""
    return col(token).rlike(NUMBER_PATTERN)


def missing_or_number(token) -> Column:
    """A used token is acceptable when it is absent, the missing marker MM or a number."""
    t = col(token)
    return t.isNull() | (t == F.lit("MM")) | is_plain_number(t)


def token_double(token) -> Column:
    t = col(token)
    return F.when(t.isNull() | (t == F.lit("MM")), F.lit(None).cast("double")).otherwise(t.try_cast("double"))


def token_int(token) -> Column:
    return token_double(token).try_cast("int")


def below(c, limit: float) -> Column:
    """The value when it lies below the limit, else NULL (sensor codes become NULL)."""
    return F.when(col(c) < F.lit(limit), col(c))


def with_tokens(text, build) -> Column:
    """Evaluate ``build(tokens)`` with the white-space tokens of ``text`` computed once.

    Catalyst inlines a tokens column into every expression that uses it, which would
    split the line again for each field; binding the tokens as a lambda variable of
    a one-element ``transform`` keeps it to one split per row.
    """
    tokens = F.regexp_extract_all(col(text), F.lit(r"\S+"), F.lit(0))
    return F.get(F.transform(F.array(tokens), build), 0)


def parse_reading_tokens(t: Column) -> Column:
    """Struct of a reading line's fields from its tokens: ``ok`` when there are at
    least 9 tokens and every used token (0-4 time parts, 6 wind, 8 height, 9 period)
    is missing (MM or absent) or a plain number; values with MM as NULL."""
    used = {"year": 0, "month": 1, "day": 2, "hour": 3, "minute": 4, "wind": 6, "height": 8, "period": 9}
    ok = F.size(t) >= F.lit(9)
    for i in used.values():
        ok = ok & missing_or_number(F.get(t, i))
    return F.struct(
        ok.alias("ok"),
        token_int(F.get(t, used["year"])).alias("year"),
        token_int(F.get(t, used["month"])).alias("month"),
        token_int(F.get(t, used["day"])).alias("day"),
        token_int(F.get(t, used["hour"])).alias("hour"),
        token_int(F.get(t, used["minute"])).alias("minute"),
        token_double(F.get(t, used["height"])).alias("wave_height_m"),
        token_double(F.get(t, used["wind"])).alias("wind_speed_ms"),
        token_double(F.get(t, used["period"])).alias("dominant_period_sec"),
    )
