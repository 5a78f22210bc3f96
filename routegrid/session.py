"""Session settings and shared work folders."""

from __future__ import annotations

import uuid
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> None:
    """Ride stamps are wall-clock times of the feed; read and print them as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, stream state and checkpoints.

    It is the one the session names in ``spark.checkpoint.dir``, or else the one
    given to ``SparkContext.setCheckpointDir``. Executors and the driver must
    all see it, so none is made up here when neither is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir when the session is built, "
            "or call spark.sparkContext.setCheckpointDir with a folder that all executors see"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``DataFrame.checkpoint`` write under the shared checkpoint root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the checkpoint root and read back. Plans that use it know
    its true size, and neither recompute it nor guess whether it can be broadcast."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str = "_row") -> DataFrame:
    """Adds ``name``, a number that only this row has and that it keeps whenever the
    plan runs again. For a Parquet table it is the row's place in its file; the rows
    of any other plan are stored with their numbers."""
    ensure_checkpoint_dir(df.sparkSession)
    placed = None
    path, at, no = (free_name(df, n) for n in ("_file", "_at", "_no"))
    # Joins and generators pass the place on to several rows, so only a plain table has it.
    if df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation":
        with suppress(AnalysisException):  # other formats have no row numbers
            file = df.metadataColumn("_metadata")
            placed = df.select("*", file["file_path"].alias(path), file["row_index"].alias(at))
    if placed is None:
        return stored(df.withColumn(name, F.monotonically_increasing_id()), "numbered")
    order = Window.orderBy(path)  # one small row per file
    files = stored(placed.select(path).distinct().withColumn(no, F.row_number().over(order).cast("long")), "files")
    row = F.shiftleft(no, 36) + F.col(at)
    return placed.join(files, path).select(*df.columns, row.alias(name))


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object, through the JVM."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote itself earlier in the same run."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


class temporary_settings:
    """Gives session settings other values for the length of a ``with`` block.

    A streaming query keeps the settings of the moment when it starts, and fixes its
    state partitions then; this chooses them without changing the caller's session
    for good.
    """

    def __init__(self, spark: SparkSession, settings: dict[str, str]):
        self.spark = spark
        self.settings = settings
        self.saved: dict[str, str | None] = {}

    def __enter__(self):
        self.saved = {name: self.spark.conf.get(name, None) for name in self.settings}
        for name, value in self.settings.items():
            self.spark.conf.set(name, value)
        return self

    def __exit__(self, *exc):
        for name, value in self.saved.items():
            if value is None:
                self.spark.conf.unset(name)
            else:
                self.spark.conf.set(name, value)
        return False
