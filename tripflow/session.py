"""Session settings and storage locations the jobs rely on.

Trip times are wall-clock values without a zone. The jobs pin the session time zone to UTC so
that casting them to timestamps, cutting them to seconds and taking dates and hours leaves the
wall clock unchanged.

Layer tables live under one lake root: the value of ``spark.tripflow.lake`` when set, otherwise a
``tripflow`` folder in the session's table warehouse (``spark.sql.warehouse.dir``). On a cluster
both name shared storage, never a machine-local folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

LAKE_CONF = "spark.tripflow.lake"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def use_utc(spark: SparkSession) -> None:
    """Read wall-clock trip times as UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def keep_files_open(spark: SparkSession) -> None:
    """Let a task that writes into a few partitions keep a file open for each, unless set otherwise.

    By default it first sorts all its rows by partition, in memory that grows with them. Where there are
    more partitions than open files, Spark sorts the remaining rows.
    """
    if spark.conf.get(OPEN_FILES_CONF, "0") == "0":
        spark.conf.set(OPEN_FILES_CONF, "8")


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tripflow"
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; one under the lake root only when none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = lake_root(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


@dataclass(frozen=True)
class Lake:
    """Locations of the Bronze, Silver, Gold and quarantine tables under one root, and the format
    they are stored in."""

    root: str
    fmt: str = "parquet"

    @classmethod
    def of(cls, spark: SparkSession, scope: str | None = None) -> "Lake":
        """The session's lake, or a separate one for a named scope (a scenario of its own)."""
        root = lake_root(spark)
        return cls(root if scope is None else f"{root}/scopes/{scope}")

    @classmethod
    def for_run(cls, spark: SparkSession) -> "Lake":
        """A new lake, so that no earlier or parallel run can change what this one stores."""
        return cls.of(spark, scope=uuid.uuid4().hex)

    @property
    def name(self) -> str:
        """The last part of the root, which tells the lakes of separate runs apart."""
        return self.root.rstrip("/").rpartition("/")[2]

    def bronze(self, service: str) -> str:
        return f"{self.root}/bronze/{service}"

    def silver(self) -> str:
        return f"{self.root}/silver/trips"

    def beside_silver(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    def export(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/_stream_checkpoints/{name}"


def build_session(app_name: str = "tripflow", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs expect: UTC, adaptive execution, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (builder
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.ui.enabled", "false")
             .getOrCreate())
    return spark
