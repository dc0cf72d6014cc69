"""Session settings and the shared work folder.

Writers that need scratch or output space take it from ``spark.checkpoint.dir``,
the folder every executor of the cluster can reach.  On a cluster a missing
setting is an error, never a silent fall-back to one machine's disk; only a
local-mode session (one machine by definition) gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    # Event times carry no zone; keep every zoned conversion in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "culturelake",
    conf: dict[str, str] | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``checkpoint_dir`` is only applied when the cluster does not already name
    a ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        # Tables without an explicit location live beside the work folder, not in the working directory.
        builder = builder.config("spark.sql.warehouse.dir", checkpoint_dir.rstrip("/") + "/warehouse")
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_folder(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Hold session settings while the block runs, then restore what was there."""
    before = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared work folder."""
    base = checkpoint_folder(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
        base = tempfile.mkdtemp(prefix="culturelake-")
        spark.sparkContext.setCheckpointDir(base)
        base = checkpoint_folder(spark)
    return "/".join([base.rstrip("/"), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder inside the shared work folder."""
    return work_dir(spark, *parts, uuid.uuid4().hex)
