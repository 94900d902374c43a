"""CSV unloads and reads of the hourly panel and of cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"

# Receives the text of lines with too few or too many fields.
_MALFORMED = "_malformed"

HOURLY_CSV_SCHEMA = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("pickup_datetime", T.TimestampNTZType(), nullable=False),
    T.StructField("trip_count", T.LongType(), nullable=False),
])


def export_single_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> str:
    """Unload ``df`` as exactly one uncompressed CSV file without a header.

    Meant for aggregated tables (the hourly panel is zones x hours, not trips):
    one task sorts and writes the rows.
    Returns the path of the written file.
    """
    out = df.orderBy(*order_by) if order_by else df
    (out.coalesce(1).write.mode("overwrite")
        .option("header", False)
        .option("compression", "none")
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .option("timestampFormat", TIMESTAMP_TEXT)
        .csv(path))
    parts = df.sparkSession.read.text(path).inputFiles()
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file under {path}, found {len(parts)}")
    return parts[0]


def _parse_as_text(spark: SparkSession, path: str, schema: T.StructType, header: bool = False):
    """Read every column as text, then cast.

    A line is bad if its number of fields differs from the schema's, if a field does not cast, or if one
    that must not be null is empty.
    """
    as_text = T.StructType([T.StructField(name, T.StringType()) for name in [*schema.names, _MALFORMED]])
    raw = (spark.read.schema(as_text).option("header", header).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", _MALFORMED).csv(path))
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    bad = F.col(_MALFORMED).isNotNull()
    for f in schema.fields:
        text = F.col(f.name)
        empty = F.coalesce(F.trim(text) == "", F.lit(True))
        bad = bad | (text.try_cast(f.dataType).isNull() & (~empty if f.nullable else F.lit(True)))
    fields = F.concat_ws(",", *[F.coalesce(F.col(f.name), F.lit("")) for f in schema.fields])
    line = F.coalesce(_MALFORMED, fields).alias("line")
    return raw.select(*typed, line, bad.alias("_bad"))


def read_series_csv(spark: SparkSession, path: str, schema: T.StructType = HOURLY_CSV_SCHEMA,
                    on_bad_line: str = "fail") -> DataFrame:
    """Read headerless CSV by position with the given names and types.

    A line that does not parse never becomes a row with NULL keys: with
    ``on_bad_line="fail"`` evaluating the rows raises an error quoting the
    line, with ``"drop"`` such lines are left out (see ``bad_csv_lines`` to
    report them). An empty field is a written NULL and stays NULL.
    """
    parsed = _parse_as_text(spark, path, schema)
    if on_bad_line == "fail":
        message = F.concat(F.lit("unparsable CSV line: "), F.col("line"))
        kept = parsed.where(F.when(F.col("_bad"), F.raise_error(message)).otherwise(F.lit(True)))
    elif on_bad_line == "drop":
        kept = parsed.where(~F.col("_bad"))
    else:
        raise ValueError("on_bad_line is 'fail' or 'drop'")
    return kept.select(*[f.name for f in schema.fields])


def bad_csv_lines(spark: SparkSession, path: str, schema: T.StructType = HOURLY_CSV_SCHEMA) -> DataFrame:
    """Lines of a headerless CSV that do not parse under ``schema``: the text and what did parse."""
    parsed = _parse_as_text(spark, path, schema)
    return parsed.where(F.col("_bad")).select("line", *[f.name for f in schema.fields])


def export_partitioned_csv(df: DataFrame, path: str, partition_col: str) -> None:
    """Unload ``df`` as CSV part files with a header, one folder per partition value."""
    (df.write.mode("overwrite")
       .partitionBy(partition_col)
       .option("header", True)
       .option("timestampNTZFormat", TIMESTAMP_TEXT)
       .option("timestampFormat", TIMESTAMP_TEXT)
       .csv(path))


def read_csv_with_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV part files with a header under a declared schema; bad lines fail the read."""
    parsed = _parse_as_text(spark, path, schema, header=True)
    message = F.concat(F.lit("unparsable CSV line: "), F.col("line"))
    return (parsed.where(F.when(F.col("_bad"), F.raise_error(message)).otherwise(F.lit(True)))
            .select(*[f.name for f in schema.fields]))
