"""Report export: each report written as JSON lines, one object per row, nulls kept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.plans import reports as R
from tourlake.session import materialize


def json_records(df: DataFrame) -> DataFrame:
    """Rows as JSON object text named by column, in column order, NULL members written as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per line; a report without rows still gets its folder."""
    df.write.option("ignoreNullFields", "false").json(path)


def read_records(spark: SparkSession, path: str, report: str | None = None) -> DataFrame:
    """The exported lines as text, optionally tagged with the report name."""
    df = spark.read.text(path).withColumnRenamed("value", "record")
    if report is not None:
        df = df.select(F.lit(report).alias("report"), "record")
    return df


def report_json(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Export one report as JSON lines and read the records back."""
    write_json_lines(report, path)
    return read_records(spark, path)


def export_reports(spark: SparkSession, reports: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each report to ``root/<name>`` and return (report, record) for all of them."""
    out = None
    for name, df in reports.items():
        path = f"{root}/{name}"
        write_json_lines(df, path)
        part = read_records(spark, path, name)
        out = part if out is None else out.unionByName(part)
    return out


def export_marketplace_reports(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """The ten whole-marketplace reports, exported."""
    return export_reports(spark, {n: R.marketplace_report(n, tables) for n in R.MARKETPLACE_REPORTS}, root)


def export_provider_reports(spark: SparkSession, tables: dict[str, DataFrame], root: str, p=1) -> DataFrame:
    """The nine reports of provider ``p``, exported; a bad ``p`` fails before anything is read."""
    R.check_provider(p)
    # Six of the reports read the provider's bookings, which are few: they are looked up once.
    mine = tables["services"].where(F.col("idProveedor") == p).select(F.col("serviceid").alias("_idServicio"))
    tables = {**tables, "bookings": materialize(tables["bookings"].join(mine, "_idServicio", "left_semi"), "provider-bookings")}
    return export_reports(spark, {n: R.provider_report(n, tables, p) for n in R.PROVIDER_REPORTS}, root)


def reports_of_state(tables: dict[str, DataFrame]) -> DataFrame:
    """The marketplace reports and those over all providers, as (report, record) with one row per report row.

    Left out is the list of bookings with their services, which is a table rather than a report.
    """
    reports = {n: R.marketplace_report(n, tables) for n in R.MARKETPLACE_REPORTS if n != "bookings_with_service"}
    reports |= {n: R.all_provider_report(n, tables) for n in R.ALL_PROVIDER_REPORTS}
    return reduce(DataFrame.unionByName, [
        json_records(df).select(F.lit(name).alias("report"), "record") for name, df in reports.items()])
