"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marketlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and skew-join handling on.

    In local mode the driver is the only JVM, so it gets the memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", "12g")
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Folder for intermediate tables and checkpoints shared by all executors.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh local folder of its own, which is then
    also registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder for "
            "intermediate tables")
    path = tempfile.mkdtemp(prefix="marketlens-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame, name: str = "table", **options: int | str) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared work folder and
    read it back, cutting the lineage.

    Used for inputs that several later plans read (purchases, interactions,
    model tables, a load's new rows): they are then scanned rather than
    derived again, plans stay small, a lost executor re-reads the files, and
    the scan carries real sizes for the planner's join choice. The table is
    deleted when the session's JVM ends. ``options`` are those of Spark's writer.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.options(**options).parquet(path)
    delete_at_exit(spark, path)
    return spark.read.parquet(path)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Delete a table of this run, made under ``new_work_path``, when the session's
    JVM ends."""
    files, place = _file_system(spark, path)
    files.deleteOnExit(place)


def _file_system(spark: SparkSession, path: str):
    """The file system that Spark reads a path through, and the path for it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path in any store that Spark reads is a folder."""
    files, place = _file_system(spark, path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the work folder for one run's output."""
    import uuid

    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
