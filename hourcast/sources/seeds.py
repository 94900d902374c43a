"""Small dimensions: the zone lookup and the holiday calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions import parse_slash_date

ZONE_SEED_SCHEMA = T.StructType([
    T.StructField("LocationID", T.LongType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

HOLIDAY_SEED_SCHEMA = T.StructType([
    T.StructField("holiday_name", T.StringType()),
    T.StructField("holiday_year", T.IntegerType()),
    T.StructField("holiday_day", T.StringType()),
    T.StructField("holiday_date", T.StringType()),
    T.StructField("holiday_weekday", T.StringType()),
    T.StructField("observed_date", T.StringType()),
    T.StructField("observed_weekday", T.StringType()),
    T.StructField("data_as_of", T.StringType()),
    T.StructField("data_loaded_at", T.StringType()),
])


def load_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a quoted CSV seed with a header; text such as N/A stays text."""
    return (spark.read.schema(schema)
            .option("header", True).option("quote", '"').option("escape", '"')
            .option("nullValue", None).option("emptyValue", "")
            .option("mode", "FAILFAST")
            .csv(path))


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Zone lookup with lower-case names; text values are kept exactly."""
    return zones.select(
        F.col("LocationID").cast("bigint").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def parse_holidays(seed: DataFrame) -> DataFrame:
    """One row per holiday date parsed from 'yyyy/MM/dd'; observed dates are ignored.

    A date listed under two names keeps the smallest name so reruns agree.
    """
    parsed = seed.select(parse_slash_date("holiday_date").alias("holiday_date"), "holiday_name")
    return (parsed.where(F.col("holiday_date").isNotNull())
            .groupBy("holiday_date")
            .agg(F.min("holiday_name").alias("holiday_name")))
