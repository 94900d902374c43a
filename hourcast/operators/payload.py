"""Semi-structured trip feed: JSON text per source row, with schema drift by file.

Each text is parsed once into a ``VARIANT`` and fields are read from it by
exact, case-sensitive path, so files that spell or omit fields differently
load side by side without a per-file schema. Extracted values go through the
same typing and validity rules as the columnar trip files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.operators.curate import dedupe_lineage, flatten_typed, typed_trips
from hourcast.sources.tables import TRIP_SOURCE_FIELDS

# The airport fee arrives under either spelling; the first present wins.
AIRPORT_FEE_SPELLINGS = ["Airport_fee", "airport_fee"]


def _whole(text: Column) -> Column:
    """``[value, "end"]`` for a text that is one JSON value, NULL for one with more text after it.

    The parser stops at the end of the first value; the element behind it shows that nothing was left.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    return F.when(F.try_variant_get(wrapped, "$[1]", "string") == "end", wrapped)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$[0].{name}", "string")


def payload_fields(payloads: DataFrame) -> DataFrame:
    """Source fields as text under their delivered names, plus lineage.

    Missing keys, JSON nulls and texts that are not JSON objects give NULL.
    """
    v = _whole(F.col("data"))
    parsed = payloads.select("file_name", "file_row_number", "load_timestamp", v.alias("_v"))
    cols = []
    for field in TRIP_SOURCE_FIELDS.fields:
        if field.name == "Airport_fee":
            cols.append(F.coalesce(*[_field(F.col("_v"), s) for s in AIRPORT_FEE_SPELLINGS]).alias(field.name))
        else:
            cols.append(_field(F.col("_v"), field.name).alias(field.name))
    return parsed.select("file_name", "file_row_number", "load_timestamp", *cols)


def flatten_payload_trips(payloads: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Curated trips from the JSON feed, with the rules of the columnar feed.

    Copies under one lineage carry the same text, so texts are parsed and
    filtered first and only the typed, kept rows cross the de-duplication
    shuffle, never the raw JSON.
    """
    return dedupe_lineage(flatten_typed(typed_trips(payload_fields(payloads)), run_ts))


def payload_field_inventory(payloads: DataFrame) -> DataFrame:
    """Per file and top-level key: records carrying the key and records where it is null.

    Texts that are not JSON objects are counted per file under field NULL.
    Map-side combining keeps the per-file roll-up cheap however large a file is.
    """
    records = dedupe_lineage(payloads.select("file_name", "file_row_number", "data"))
    as_map = records.select("file_name", F.when(_whole(F.col("data")).isNotNull(), F.from_json("data", "map<string,string>")).alias("m"))
    fields = (as_map.where(F.col("m").isNotNull())
              .select("file_name", F.explode("m").alias("field", "value"))
              .groupBy("file_name", "field")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("null_rows")))
    invalid = (as_map.where(F.col("m").isNull())
               .groupBy("file_name")
               .agg(F.count(F.lit(1)).alias("rows"))
               .select("file_name", F.lit(None).cast("string").alias("field"), "rows",
                       F.lit(0).cast("bigint").alias("null_rows")))
    return fields.unionByName(invalid)
