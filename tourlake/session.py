"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


# Folders written by ``materialize`` inside the innermost ``temporary_folders`` block.
_made: ContextVar[list[str] | None] = ContextVar("made_folders", default=None)


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """Delete, on leaving the block, the intermediate tables that ``materialize`` wrote inside it.

    Whatever is computed from them must be written before the block ends.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for folder in made:
            delete_folder(spark, folder)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder through the Hadoop file system API; callers pass only folders they wrote themselves."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``); jobs never fall back to a local
    temporary folder, which other executors could not read.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        # Local mode runs on one machine, so a local folder is shared by all tasks.
        import tempfile

        d = tempfile.mkdtemp(prefix="tourlake-work-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the work folder (not created yet)."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (``addPyFile`` of a zip, once per context).

    Jobs that run pandas functions on executors call this first; clusters that
    already install the package on every node lose nothing by it.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_tourlake_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tourlake-pkg-")
    path = os.path.join(out_dir, "tourlake.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.join("tourlake", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(path)
    sc._tourlake_shipped = True


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh Parquet folder in the work folder and read it back.

    This cuts the lineage (a lost executor recomputes from the stored files,
    not from the whole upstream plan) and, unlike ``DataFrame.checkpoint``,
    computes the plan only once.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
