"""Session helpers: a tuned builder and the shared work folder.

Jobs write their stored layers under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by every executor, so a
written table or a ``DataFrame.checkpoint()`` survives the loss of any
executor. Each job run takes a fresh sub-folder and never deletes anything.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job relies on. Times are wall-clock (timestamp_ntz); the
# session zone only matters where a file's modification time is turned into
# wall-clock time, and UTC keeps that stable across machines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hourcast", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for their stored layers"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", name)
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/hourcast/{safe}/{stamp}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain file APIs can use the path."""
    return re.sub(r"^file:(//)?", "", path) if path.startswith("file:") else path


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``hourcast`` importable in Python workers (once per SparkContext).

    Grouped and batched pandas functions are pickled by reference to this
    package, so executors need it. When it is not installed there, a zip of
    the package is registered with ``addPyFile`` and served to every
    executor by Spark.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = local_path(new_run_folder(spark, "python_package"))
    if "://" in folder:
        folder = tempfile.mkdtemp(prefix="hourcast-")
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "hourcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
