"""A raw table for files whose columns differ: every source row is kept whole as one ``VARIANT``."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.operators.payload import AIRPORT_FEE_SPELLINGS
from hourcast.sources.landing import file_lineage
from hourcast.sources.release import replace_table
from hourcast.sources.tables import TRIP_SOURCE_FIELDS

# Codes and counts that some files store with fractions.
FRACTIONAL = {"passenger_count", "RatecodeID"}


def files_by_schema(spark: SparkSession, landing_dir: str) -> dict[str, list[str]]:
    """Parquet files below ``landing_dir``, grouped by their schema (as JSON). Only file footers are read."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
               .load(landing_dir).select("path").orderBy("path"))
    paths = [row["path"] for row in listing.collect()]
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(8) as pool:
        for path, schema in zip(paths, pool.map(lambda path: spark.read.parquet(path).schema.json(), paths)):
            groups.setdefault(schema, []).append(path)
    return groups


def load_raw(spark: SparkSession, landing_dir: str, root: str) -> DataFrame:
    """Load all files below ``landing_dir`` into the raw table ``root``, replacing what it held.

    Files of equal schema are read in one scan. The table has the lineage columns, ``field_names`` with the file's own
    field names in code-point order, one per line, and ``source_row``, which holds the row under these names and with the file's
    own types, fields that are null included.
    """
    parts = [spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*files)
             for schema, files in files_by_schema(spark, landing_dir).items()]
    rows = [part.select(*file_lineage(landing_dir), F.lit("\n".join(sorted(part.columns))).alias("field_names"),
                        F.to_variant_object(F.struct(*[F.col(f"`{c}`") for c in part.columns])).alias("source_row"))
            for part in parts]
    if not rows:
        raise FileNotFoundError(f"no Parquet file below {landing_dir}")
    whole = rows[0]
    for more in rows[1:]:
        whole = whole.unionByName(more)
    return replace_table(whole, root)


def _value(name: str, kind: str) -> Column:
    return F.variant_get("source_row", f"$.{name}", kind)


def raw_fields(raw: DataFrame) -> DataFrame:
    """Lineage, the names of each row's own ``fields`` in code-point order, and all source fields by name."""
    columns = []
    for field in TRIP_SOURCE_FIELDS.fields:
        kind = "double" if field.name in FRACTIONAL else field.dataType.simpleString()
        names = AIRPORT_FEE_SPELLINGS if field.name == "Airport_fee" else [field.name]
        columns.append(F.coalesce(*[_value(name, kind) for name in names]).alias(field.name))
    return raw.select("file_name", "file_row_number", "load_timestamp", F.split("field_names", "\n").alias("fields"), *columns)
