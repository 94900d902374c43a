"""Curated trip layer: de-duplication by lineage, typing, validity rules.

Source rows arrive with lineage (file_name, file_row_number, load_timestamp).
A restarted load may append the same source row twice with the same lineage,
so every job keeps one row per lineage key. Copies under one key are equal
in every column, so rules and projections run before that de-duplication:
only the rows and columns a job needs cross the shuffle, and Catalyst prunes
the scan to them. The key is close to unique, so the shuffle is evenly spread
however skewed the pickup zones are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions import as_code, as_money, file_month, file_year, flag_from_text, hour_bucket
from hourcast.sources.tables import LINEAGE_KEY, TRIP_SOURCE_FIELDS

MONEY_FIELDS = [
    ("fare_amount", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("total_amount", "total_amount"),
    ("congestion_surcharge", "congestion_surcharge"),
    ("Airport_fee", "airport_fee"),
]

CURATED_COLUMNS = [
    "file_name", "file_row_number", "vendor_id", "pickup_datetime", "dropoff_datetime",
    "passenger_count", "trip_distance", "rate_code_id", "store_and_fwd_flag",
    "pickup_location_id", "dropoff_location_id", "payment_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee", "load_timestamp", "update_timestamp",
]

# Rejection reasons in the order they are tested.
REJECT_RULES = ["file_month", "pickup_year", "distance", "passengers", "total"]


def dedupe_lineage(df: DataFrame) -> DataFrame:
    """One row per (file_name, file_row_number); copies under one lineage are equal.

    Rows are dealt by lineage first: few repeat, so looking for repeats before the shuffle would only fill the memory
    of the tasks that read them.
    """
    return df.repartition(*LINEAGE_KEY).dropDuplicates(LINEAGE_KEY)


def typed_trips(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed and renamed source fields with lineage, before any filter.

    ``raw`` carries the source fields under their delivered names; numbers
    may be doubles, decimals or numeric text. Amounts and distance become
    decimal(20,2) rounded half away from zero, codes become bigint, the
    store-and-forward flag becomes boolean. Columns named in ``keep`` are
    passed through unchanged. ``_file_year`` and ``_file_month`` carry what the
    file name says. Texts that are no timestamp give NULL.
    """
    whole = {f.name for f in raw.schema.fields if isinstance(f.dataType, T.IntegralType)}

    def code(name: str) -> Column:
        # Whole numbers need no rounding.
        return F.col(name).cast("bigint") if name in whole else as_code(name)

    cols = [
        F.col("file_name"),
        F.col("file_row_number").cast("bigint").alias("file_row_number"),
        code("VendorID").alias("vendor_id"),
        F.col("tpep_pickup_datetime").try_cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").try_cast("timestamp_ntz").alias("dropoff_datetime"),
        code("passenger_count").alias("passenger_count"),
        as_money("trip_distance").alias("trip_distance"),
        code("RatecodeID").alias("rate_code_id"),
        flag_from_text("store_and_fwd_flag").alias("store_and_fwd_flag"),
        code("PULocationID").alias("pickup_location_id"),
        code("DOLocationID").alias("dropoff_location_id"),
        code("payment_type").alias("payment_type"),
    ]
    cols += [as_money(src).alias(dst) for src, dst in MONEY_FIELDS]
    cols += [F.col("load_timestamp").cast("timestamp_ntz").alias("load_timestamp")]
    cols += [F.col(c) for c in keep] + [file_year("file_name").alias("_file_year"), file_month("file_name").alias("_file_month")]
    return raw.select(*cols)


def rule_columns(typed: DataFrame) -> dict[str, Column]:
    """Each validity rule as a non-null boolean column over typed trips."""
    years_before_file = F.col("_file_year") - F.year("pickup_datetime")
    return {
        "file_month": F.col("_file_year").isNotNull(),
        "pickup_year": F.coalesce(years_before_file.isin(0, 1), F.lit(False)),
        "distance": F.coalesce(F.col("trip_distance") > 0, F.lit(False)),
        "passengers": F.coalesce(F.col("passenger_count") != 0, F.lit(False)),
        "total": F.coalesce(F.col("total_amount") > 0, F.lit(False)),
    }


def valid_condition(typed: DataFrame) -> Column:
    """Whether a row passes every rule. A pickup year can only fit a file that has one, so that rule covers ``file_month``.

    Spark works a column out again wherever a filter names it, so each one is named once, the file name's last.
    """
    rules = rule_columns(typed)
    return rules["passengers"] & rules["distance"] & rules["total"] & rules["pickup_year"]


def flatten_typed(typed: DataFrame, run_ts: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply the validity and file-year rules to typed trips and stamp the run time; ``keep`` passes through."""
    run_ts = F.localtimestamp() if run_ts is None else run_ts
    return (typed.where(valid_condition(typed))
            .withColumn("update_timestamp", run_ts.cast("timestamp_ntz"))
            .select(*CURATED_COLUMNS, *keep))


def flatten_trips(records: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Curated trips from raw trip rows: one row per kept distinct lineage.

    Valid rows are shuffled as delivered, since typed amounts take three times the room.
    """
    judged = typed_trips(records.select("*", F.struct("*").alias("source")), keep=("source",))
    valid = judged.where(valid_condition(judged)).select("source.*")
    return flatten_typed(typed_trips(dedupe_lineage(valid)), run_ts)


def quarantine_trips(records: DataFrame) -> DataFrame:
    """Rejected source rows with the first rule each breaks."""
    typed = typed_trips(records)
    rules = rule_columns(typed)
    reason = None
    for name in reversed(REJECT_RULES):
        reason = F.when(~rules[name], F.lit(name)) if reason is None else F.when(~rules[name], F.lit(name)).otherwise(reason)
    rejected = (typed.select("file_name", "file_row_number", reason.alias("reason"))
                .where(F.col("reason").isNotNull()))
    return dedupe_lineage(rejected)


def clean_trips(curated: DataFrame, run_ts: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Narrow curated trips to zone, wall-clock pickup hour, amounts and ``keep``; filters nothing."""
    run_ts = F.localtimestamp() if run_ts is None else run_ts
    return curated.select(
        "file_name", "file_row_number",
        F.col("pickup_location_id").alias("zone_id"),
        hour_bucket("pickup_datetime").alias("pickup_hour"),
        "trip_distance", "fare_amount", "total_amount", "load_timestamp",
        run_ts.cast("timestamp_ntz").alias("update_timestamp"), *keep,
    )


def validity_counts(records: DataFrame) -> DataFrame:
    """One row: distinct source rows and rows passing each rule on its own."""
    typed = typed_trips(records)
    rules = rule_columns(typed)
    flags = dedupe_lineage(typed.select(
        *LINEAGE_KEY,
        rules["distance"].alias("d"), rules["passengers"].alias("p"), rules["total"].alias("t"),
        (rules["file_month"] & rules["pickup_year"]).alias("y")))
    return flags.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("d").alias("distance_ok"),
        F.count_if("p").alias("passengers_ok"),
        F.count_if("t").alias("total_ok"),
        F.count_if("y").alias("year_ok"),
        F.count_if(F.col("d") & F.col("p") & F.col("t") & F.col("y")).alias("valid_rows"),
    )


def null_field_probe(records: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Per source field: distinct rows and rows where the field is NULL, in one scan."""
    fields = fields or [f.name for f in TRIP_SOURCE_FIELDS.fields]
    # One bit for each field.
    bits = [F.shiftleft(F.col(f).isNull().cast("long"), i) for i, f in enumerate(fields)]
    distinct_rows = dedupe_lineage(records.select(*LINEAGE_KEY, reduce(Column.bitwiseOR, bits).alias("nulls")))
    wide = distinct_rows.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.getbit("nulls", F.lit(i)) == 1).alias(f"n{i}") for i in range(len(fields))],
    )
    stacked = wide.select(
        "rows",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"n{i}").alias("null_rows"))
                             for i, f in enumerate(fields)])).alias("p"),
    )
    return stacked.select(F.col("p.field").alias("field"), "rows", F.col("p.null_rows").alias("null_rows"))


def repeated_rows(records: DataFrame) -> DataFrame:
    """(file_name, file_row_number) pairs stored more than once, with copy counts."""
    return (records.groupBy(*LINEAGE_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def file_quality_report(records: DataFrame) -> DataFrame:
    """Per landed file: rows, repeats, valid rows, late rows and pickup range.

    Rows are judged where they are read, so only times and flags are shuffled. One shuffle on the lineage key collapses copies (counting them), a second,
    map-side combined, rolls the distinct rows up per file; a file holding a
    third of all rows is still combined before it is shuffled.
    """
    typed = typed_trips(records)
    month = F.col("_file_month")
    late = F.when(month.isNotNull(), F.coalesce(F.col("pickup_datetime") < month.cast("timestamp_ntz"), F.lit(False)))
    judged = typed.select(*LINEAGE_KEY, "pickup_datetime", "load_timestamp", valid_condition(typed).alias("valid"), late.alias("late"))
    per_row = judged.groupBy(*LINEAGE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), *[F.any_value(c).alias(c) for c in judged.columns if c not in LINEAGE_KEY])
    return (per_row.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if("valid").alias("valid_rows"),
        F.when(F.count("late") > 0, F.count_if("late")).alias("late_rows"),
        F.min("pickup_datetime").alias("min_pickup"),
        F.max("pickup_datetime").alias("max_pickup"),
        F.max("load_timestamp").alias("load_timestamp"),
    ))


def holiday_trips(curated: DataFrame, holidays: DataFrame) -> DataFrame:
    """Valid trips picked up on a holiday date, with the holiday name."""
    dim = holidays.select("holiday_date", "holiday_name")
    return (curated.select("file_name", "file_row_number", "pickup_datetime",
                           F.col("pickup_location_id").alias("zone_id"),
                           F.to_date("pickup_datetime").alias("holiday_date"))
            .join(dim, "holiday_date")
            .select("file_name", "file_row_number", "pickup_datetime", "zone_id", "holiday_date", "holiday_name"))
