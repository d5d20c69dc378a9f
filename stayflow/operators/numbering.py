"""Number the rows of a table in order without bringing them into one task.

The rows are cut into ranges of the ordering column and numbered inside each;
a range's numbers start after the rows of all ranges before it. Only the row
counts of the ranges, one row each, meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayflow.session import fresh_dir

_RANGE = "__range"


def number_in_order(df: DataFrame, column: str, id_name: str) -> DataFrame:
    """The rows with ``id_name``: 1, 2, 3 and so on by ascending ``column``, nulls first.

    Values should be distinct; rows with equal values get neighbouring numbers in any order.
    The ranges are written to the shared folder first, so that counting and numbering see
    the same ones even if an executor is lost in between.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, f"{id_name}-ranges")
    df.repartitionByRange(column).withColumn(_RANGE, F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    earlier = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(_RANGE).agg(F.count(F.lit(1)).alias("rows")).select(
        _RANGE, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("__start"))
    inside = F.row_number().over(Window.partitionBy(_RANGE).orderBy(column))
    return ranged.withColumn("__inside", inside).join(starts, _RANGE).select(
        (F.col("__start") + F.col("__inside")).alias(id_name), *df.columns)
