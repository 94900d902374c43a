"""Scalar column functions: casts, file-name parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"

# First "YYYY-MM" in the base name of a landed file, e.g. cab_trips_2024-03.parquet.
_YEAR_MONTH = r"(\d{4})-(\d{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c) -> Column:
    """Two-decimal amount, rounded half away from zero.

    A double is cast through its shortest decimal text, so 0.005 gives 0.01
    and 2.675 gives 2.68; text such as "12.50" is read exactly. Values that do
    not fit ``decimal(20,2)`` become NULL instead of failing the job.
    """
    return _col(c).try_cast(MONEY)


def as_code(c) -> Column:
    """Integer code as bigint; fractional text or numbers round half up."""
    return _col(c).try_cast("decimal(38,0)").try_cast("bigint")


def flag_from_text(c) -> Column:
    """'Y'/'N' in any case and with surrounding blanks to true/false, else NULL."""
    v = F.upper(F.trim(_col(c)))
    return F.when(v == "Y", F.lit(True)).when(v == "N", F.lit(False))


def _base_name(c) -> Column:
    return F.substring_index(_col(c), "/", -1)


def file_year(c) -> Column:
    """Year of the first YYYY-MM in the part after the last '/', else NULL."""
    # A name without one gives an empty text, which is no number.
    return F.regexp_extract(_base_name(c), _YEAR_MONTH, 1).try_cast("int")


def file_month(c) -> Column:
    """First day of the first YYYY-MM in the part after the last '/', else NULL."""
    base = _base_name(c)
    y = F.regexp_extract(base, _YEAR_MONTH, 1)
    m = F.regexp_extract(base, _YEAR_MONTH, 2)
    return F.when(y != "", F.try_to_date(F.concat_ws("-", y, m, F.lit("01")), "yyyy-MM-dd"))


def hour_bucket(c) -> Column:
    """Wall-clock hour of a timestamp_ntz; no time-zone shift, 02:30 gives 02:00."""
    ts = _col(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def day_of_week_sunday0(c) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def calendar_parts(c) -> list[Column]:
    """hour, dayofweek (Sunday 0), dayofmonth, month, quarter, year, dayofyear."""
    ts = _col(c)
    return [
        F.hour(ts).cast("int").alias("hour"),
        day_of_week_sunday0(ts).alias("dayofweek"),
        F.dayofmonth(ts).cast("int").alias("dayofmonth"),
        F.month(ts).cast("int").alias("month"),
        F.quarter(ts).cast("int").alias("quarter"),
        F.year(ts).cast("int").alias("year"),
        F.dayofyear(ts).cast("int").alias("dayofyear"),
    ]


def parse_slash_date(c) -> Column:
    """Date from 'yyyy/MM/dd' text (month, not minutes); bad text gives NULL."""
    return F.try_to_date(_col(c), "yyyy/MM/dd")
