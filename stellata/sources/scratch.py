"""Intermediate frames of one job, as Parquet files that every executor can read."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data: ``spark.checkpoint.dir``, or the context's checkpoint folder.

    Only a session that runs in this one machine may do without; it gets a
    temporary folder. A cluster without a shared folder is an error, since
    each executor would write to a disk that the others cannot read.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if named:
        return named.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local") and not master.startswith("local-cluster"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stellata-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("No shared folder for intermediate data: set spark.checkpoint.dir")


def path_exists(spark: SparkSession, name: str) -> bool:
    """Whether a file or folder exists, in whatever store its name points to."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


class Scratch:
    """A fresh folder under the shared one; its files go when Spark ends, or earlier with ``drop``.

    Writing a frame and reading it back cuts its lineage as a reliable
    checkpoint does: a lost executor costs no recomputation. It computes the
    plan once and stores columns.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._root = f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
        self._written: dict[int, tuple[DataFrame, str]] = {}
        path = self._path(self._root)
        self._files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # Only a folder that exists is deleted on exit.
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)

    def _path(self, name: str):
        return self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)

    def folder(self) -> str:
        """A new place for files that the caller writes."""
        return f"{self._root}/{uuid.uuid4().hex}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the frame that reads it back."""
        folder = self.folder()
        df.write.parquet(folder)
        stored = self._spark.read.schema(df.schema).parquet(folder)
        self._written[id(stored)] = (stored, folder)
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete the files of a frame that ``keep`` returned and nothing reads any more."""
        _, folder = self._written.pop(id(stored))
        self._files.delete(self._path(folder), True)
