"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
it runs inside whole-stage code generation on the JVM.
"""

from hourcast.functions.columns import (
    as_code,
    as_money,
    calendar_parts,
    day_of_week_sunday0,
    file_month,
    file_year,
    flag_from_text,
    hour_bucket,
    parse_slash_date,
)

__all__ = [
    "as_code",
    "as_money",
    "calendar_parts",
    "day_of_week_sunday0",
    "file_month",
    "file_year",
    "flag_from_text",
    "hour_bucket",
    "parse_slash_date",
]
