"""Catalog tables and report exports.

Mart tables are replaced whole (data and schema) on every load; dimension
tables are created when absent and then have their rows replaced. Report
exports are one ordered, headed CSV file per report: reports are small
aggregates, so writing each through a single task is bounded by the
report's size, never by the data's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from stayflow.session import fresh_dir, join_path


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a stage whole and return it as read back, so later steps don't compute it again."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace a catalog table's data and schema and return the table.

    The table lives at ``path``, so a session whose catalog doesn't know it
    yet can replace it as well.
    """
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def replace_rows(df: DataFrame, name: str, ddl: str, path: str) -> DataFrame:
    """Create a table at ``path`` if it is absent, replace its rows and return it."""
    spark = df.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{path}'")
    df.write.insertInto(name, overwrite=True)
    return spark.table(name)


def export_report(df: DataFrame, folder: str, name: str, order: Sequence[Column] | None = None) -> str:
    """Write a report as ``<folder>/<name>.csv``: one headed file, rows in report order."""
    spark = df.sparkSession
    staged = fresh_dir(spark, f"export-{name}")
    one = df.repartition(1)
    (one.sortWithinPartitions(*order) if order else one).write.options(
        header="true", quote='"', escape='"',
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(staged)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source, path = hadoop.Path(staged), join_path(folder, f"{name}.csv")
    target = hadoop.Path(path)
    fs = source.getFileSystem(conf)
    part = fs.globStatus(hadoop.Path(source, "part-*"))[0].getPath()
    hadoop.FileUtil.copy(fs, part, target.getFileSystem(conf), target, False, True, conf)
    fs.delete(source, True)
    return path
