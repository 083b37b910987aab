"""Versioned Parquet folders: each write is a complete new version of a table.

Layout: ``<root>/<table>/v=<version>/``.  A version counts only once its
``_SUCCESS`` marker exists, which the Parquet committer writes after every
file, so readers never see a half-written version.  Writing a version again
(a replayed micro-batch) overwrites that folder instead of adding to it.
Listing goes through the Hadoop file system API, so any shared store works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def version_path(root: str, table: str, version: int) -> str:
    return f"{root}/{table}/v={version:012d}"


def _folders(spark: SparkSession, root: str, table: str) -> list[int]:
    """Versions of a table that have a folder, complete or not, ascending."""
    fs, base = _fs(spark, f"{root}/{table}")
    if not fs.exists(base):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(base) if st.isDirectory()]
    return sorted(int(n[2:]) for n in names if n.startswith("v="))


def _is_complete(spark: SparkSession, root: str, table: str, version: int) -> bool:
    fs, marker = _fs(spark, f"{version_path(root, table, version)}/{MARKER}")
    return fs.exists(marker)


def complete_versions(spark: SparkSession, root: str, table: str) -> list[int]:
    """Versions of a table whose marker exists, ascending."""
    return [v for v in _folders(spark, root, table) if _is_complete(spark, root, table, v)]


def latest_version(spark: SparkSession, root: str, table: str, below: int | None = None) -> int | None:
    """The newest complete version; markers are looked up from the newest folder down to the first found."""
    for v in reversed(_folders(spark, root, table)):
        if (below is None or v < below) and _is_complete(spark, root, table, v):
            return v
    return None


def write_version(df: DataFrame, root: str, table: str, version: int) -> str:
    """Write ``df`` as version ``version`` of ``table``, replacing any earlier attempt."""
    path = version_path(root, table, version)
    df.write.mode("overwrite").parquet(path)
    return path


def read_version(spark: SparkSession, root: str, table: str, schema: T.StructType | None, below: int | None = None) -> DataFrame | None:
    """The newest complete version (below ``below`` when given), or None."""
    v = latest_version(spark, root, table, below)
    if v is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(root, table, v))


def read_all_versions(spark: SparkSession, root: str, table: str, schema: T.StructType,
                      after: int | None = None, through: int | None = None) -> DataFrame:
    """Union of the complete versions above ``after`` and up to ``through``, for append-only outputs such as rejects."""
    paths = [
        version_path(root, table, v)
        for v in _folders(spark, root, table)
        if (after is None or v > after) and (through is None or v <= through) and _is_complete(spark, root, table, v)
    ]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
