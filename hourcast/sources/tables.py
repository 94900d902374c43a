"""Reading source tables and writing stored layers as Parquet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Source fields of a landed trip file, under their delivered names.
TRIP_SOURCE_FIELDS = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.LongType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("Airport_fee", T.DoubleType()),
])

LINEAGE_FIELDS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_row_number", T.LongType()),
    T.StructField("load_timestamp", T.TimestampNTZType()),
])

# Raw trip layer: lineage first, then the source fields.
RAW_TRIPS = T.StructType(LINEAGE_FIELDS.fields + TRIP_SOURCE_FIELDS.fields)

# Raw semi-structured layer: one JSON text per source row plus lineage.
RAW_PAYLOADS = T.StructType([T.StructField("data", T.StringType())] + LINEAGE_FIELDS.fields)

LINEAGE_KEY = ["file_name", "file_row_number"]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet dataset per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` (a file or a folder of part files)."""
    return spark.read.parquet(table_path(base_dir, name))


def if_stored(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` opens, or None where nothing has been written yet; any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Store ``df`` as Parquet; ``mode`` is overwrite or append."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, mode: str = "overwrite",
                     partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` and return the stored table, which also cuts the lineage."""
    write_table(df, path, mode, partition_by)
    stored = spark.read.parquet(path)
    return stored.select(*df.columns)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
