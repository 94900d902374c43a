"""Stored layers keyed by the files they were built from.

A layer such as the hourly panel depends only on its input files, so it is
built once per version of those files and read by every job that needs it.
The key is a hash of the input files' paths, sizes and modification times
(listed without reading contents) and of the library's own source. Each
build writes into its own run folder and then a one-row ``commit`` marker;
readers take a committed run only, so a build lost half-way is never read,
and nothing is overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.session import new_run_folder, shared_folder
from hourcast.sources.tables import if_stored


def file_signature(spark: SparkSession, paths: list[str]) -> list:
    """Path, size and modification time of every file under ``paths``."""
    rows = []
    for p in paths:
        listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
                   .select("path", "length", "modificationTime").collect())
        rows += sorted((r["path"], r["length"], str(r["modificationTime"])) for r in listing)
    return rows


_CODE_DIGEST: list[str] = []


def code_digest() -> str:
    """Hash of the library's source, so a stored layer is never reused by changed code."""
    if not _CODE_DIGEST:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        h = hashlib.sha256()
        for base, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py"):
                    path = os.path.join(base, name)
                    h.update(os.path.relpath(path, root).encode())
                    with open(path, "rb") as fh:
                        h.update(fh.read())
        _CODE_DIGEST.append(h.hexdigest()[:16])
    return _CODE_DIGEST[0]


def _key(name: str, signature: list, extra: dict | None) -> str:
    blob = json.dumps({"layer": name, "inputs": signature, "code": code_digest(), **(extra or {})},
                      sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:24]


def committed_run(spark: SparkSession, base: str) -> str | None:
    """Folder of a finished run under ``base``, or None before the first."""
    marks = if_stored(lambda: spark.read.format("binaryFile").load(f"{base}/*/commit"))
    first = marks and marks.select("path").orderBy("path").first()
    return first["path"][: first["path"].index("/commit/")] if first else None


def commit_run(spark: SparkSession, run: str) -> None:
    """Mark the folder ``run`` as finished."""
    spark.range(1).select(F.localtimestamp().alias("committed_at")).write.parquet(f"{run}/commit")


def reuse_or_build(spark: SparkSession, name: str, inputs: list[str],
                   build: Callable[[str], DataFrame], extra: dict | None = None) -> DataFrame:
    """The committed layer ``name`` for the current ``inputs``, building it when absent.

    ``build`` receives a scratch folder of this build for intermediate
    tables and returns the layer's rows.
    """
    base = f"{shared_folder(spark)}/hourcast/layers/{name}/{_key(name, file_signature(spark, inputs), extra)}"
    run = committed_run(spark, base)
    if run is None:
        run = f"{base}/{new_run_folder(spark, name).rsplit('/', 1)[-1]}"
        build(f"{run}/work").write.parquet(f"{run}/data")
        commit_run(spark, run)
    return spark.read.parquet(f"{run}/data")
