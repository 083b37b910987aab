"""Reading the state tables and the envelope table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stored state table as it is, cast to its declared schema (no rows changed)."""
    st = schemas.TABLES[name]
    df = spark.read.parquet(table_path(base, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])


def read_tables(spark: SparkSession, base: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in (names or schemas.TABLES)}


def read_envelopes(spark: SparkSession, base: str, queues: list[str] | None = None) -> DataFrame:
    """The raw envelope table (``seq``, ``queue``, ``published_at``, ``body``), or only some queues' part of it."""
    df = spark.read.parquet(table_path(base, "queue_messages"))
    if queues is not None:
        df = df.where(F.col("queue").isin(list(queues)))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.ENVELOPE.fields])


def table_scan(spark: SparkSession, base: str, name: str = "services") -> DataFrame:
    """Read a state table for the reports: every row, unchanged."""
    return read_table(spark, base, name)


def read_catalog_table(spark: SparkSession, name: str, table_name: str | None = None) -> DataFrame:
    """A state table registered in the session catalog, cast to its declared schema."""
    st = schemas.TABLES[name]
    df = spark.read.table(table_name or name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    db_table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A state table read over JDBC, split into parallel range reads on a numeric column.

    Without ``partition_column`` the whole table comes through one connection,
    which only suits small tables; give the column and its bounds for large ones.
    """
    st = schemas.TABLES[name]
    if partition_column is not None:
        df = spark.read.jdbc(url, db_table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions, properties=properties or {})
    else:
        df = spark.read.jdbc(url, db_table, properties=properties or {})
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])
