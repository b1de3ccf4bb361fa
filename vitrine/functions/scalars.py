"""Row-level helpers of the feature and inspector steps, as Spark Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.parsing import WHITE_SPACE_CLASS, parse_double


def blank_to_zero(c: Column) -> Column:
    """Numeric customer field: ``''`` or NULL gives 0.0, number text its double.

    Only the exact empty string is blank; other unreadable text gives NULL.
    """
    value, _ = parse_double(c)
    return F.when(c.isNull() | (c == ""), F.lit(0.0)).otherwise(value)


def image_url(raw_id: Column, base_url: str) -> Column:
    """``base_url`` + the raw id text + ``.jpg``; a NULL id gives NULL."""
    return F.concat(F.lit(base_url), raw_id, F.lit(".jpg"))


def date_to_utc(day: Column, zone: str = "UTC") -> Column:
    """Local midnight of ``day`` in ``zone`` as a UTC wall-clock timestamp_ntz.

    A midnight that falls in a daylight-saving gap moves to the first instant
    of that local day.
    """
    local_midnight = day.cast("timestamp_ntz")
    if zone == "UTC":
        return local_midnight
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local_midnight)


def normalize_query(text: Column) -> Column:
    """Strip surrounding Unicode white space and lower-case search text."""
    edges = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
    return F.lower(F.regexp_replace(text, edges, ""))


def is_blank(normalized: Column) -> Column:
    """True for an empty or NULL normalised query."""
    return F.coalesce(normalized == "", F.lit(True))


def image_tag(url: Column, height: int = 100) -> Column:
    """HTML image tag for a URL; NULL stays NULL."""
    return F.concat(F.lit('<img src="'), url, F.lit(f'" height="{height}">'))


def purchase_month(ts: Column) -> Column:
    return F.month(ts)


def purchase_year(ts: Column) -> Column:
    return F.year(ts)


# Age bucket boundaries: 0, 5, 10, ..., 95 (twenty of them).
AGE_BOUNDARY_STEP = 5
AGE_BOUNDARY_COUNT = 20


def age_bucket(age: Column) -> Column:
    """Number of boundaries 0, 5, ..., 95 that are <= age; NULL or NaN age counts as 0."""
    a = F.coalesce(F.nanvl(age, F.lit(0.0)), F.lit(0.0))
    capped = F.least(a, F.lit(float(AGE_BOUNDARY_STEP * AGE_BOUNDARY_COUNT)))
    bucket = F.least(F.floor(capped / AGE_BOUNDARY_STEP) + 1, F.lit(AGE_BOUNDARY_COUNT))
    return F.when(a < 0, F.lit(0)).otherwise(bucket).cast("int")
