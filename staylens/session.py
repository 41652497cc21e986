"""A Spark session configured for the jobs of this package.

On a cluster the session normally comes from the platform; ``build_session``
is for local runs and tests. It only fills settings the caller has not set.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  scratch: str | None = None, **conf: str) -> SparkSession:
    """Create or get a session; a checkpoint folder is set only when none is configured."""
    builder = SparkSession.builder.master(master).appName("staylens")
    settings = {**DEFAULTS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}
    scratch = scratch or tempfile.mkdtemp(prefix="staylens-")
    settings.setdefault("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, f"{scratch}/checkpoints")
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's checkpoint folder; ``fallback`` is used only when none is set."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers for Arrow UDFs.

    On a cluster, pass the package with ``--py-files``. As a fallback for
    runs whose stage folder is on a local file system, the package is zipped
    once per application under the stage folder and added with ``addPyFile``.
    """
    import hashlib
    import io
    import os
    import zipfile

    import staylens
    from staylens.sources.tables import local_path, stage_root

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    folder = local_path(stage_root(spark))
    if folder is None:
        return
    pkg = os.path.dirname(os.path.abspath(staylens.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    data = buf.getvalue()
    target = os.path.join(folder, "pyfiles", f"staylens-{hashlib.sha1(data).hexdigest()[:12]}.zip")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    if not os.path.exists(target):
        with open(target, "wb") as fh:
            fh.write(data)
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
