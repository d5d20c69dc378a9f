"""Headed CSV files in the feed dialect.

Files are written double-quoted with doubled quotes inside values, white
space kept, and read back by header name as text. Values equal to a null
token (see ``stayflow.functions.text.NULL_TOKENS``) become null on reading.
``multiLine`` CSV files cannot be split, so writers produce several files,
and more of them the more rows there are: no task reads a growing file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from stayflow.functions.text import nullify_tokens

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
ROWS_PER_FILE = 200_000


def write_csv(df: DataFrame, path: str, files: int | None = None,
              columns: Sequence[str] | None = None, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as headed CSV files, overwriting ``path``.

    With ``files`` there are at least that many, of about ``rows_per_file`` rows at most; without, the
    frame's own partitions are cut at ``rows_per_file``.
    """
    out = df.select(*columns) if columns else df
    if files:
        out = out.repartition(max(files, -(-df.count() // rows_per_file)))
    cut = {} if files else {"maxRecordsPerFile": rows_per_file}
    out.write.mode("overwrite").options(**WRITE_OPTIONS, **cut).csv(path)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str],
             types: dict[str, str] | None = None, missing_ok: bool = False) -> DataFrame:
    """Read headed CSV files as text and select ``columns`` by header name.

    Null tokens become null, then the columns named in ``types`` are cast.
    With ``missing_ok`` a missing file set gives an empty result instead of
    an error.
    """
    types = types or {}
    try:
        raw = spark.read.options(**READ_OPTIONS).csv(path)
    except AnalysisException:
        if not missing_ok:
            raise
        schema = StructType([StructField(c, StringType(), True) for c in columns])
        raw = spark.createDataFrame([], schema)
    df = raw.select(*[F.col(f"`{c}`").alias(c) for c in columns])
    df = nullify_tokens(df)
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()}) if types else df
