"""The two rounding rules of the reports.

Rollups computed in the cleaning stage round means half to even; the SQL
reports round half away from zero. A mean of 2.25 is 2.2 under the first rule
and 2.3 under the second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayflow.functions.text import as_column


def round_half_even_1(c: Column | str) -> Column:
    """Round to one decimal, ties to even (mean x 10 to the nearest integer)."""
    return F.rint(as_column(c).cast("double") * 10.0) / 10.0


def round_half_up_1(c: Column | str) -> Column:
    """Round to one decimal, halves away from zero."""
    return F.round(as_column(c).cast("double"), 1)


def percent_1(part: Column | str, whole: Column | str) -> Column:
    """100 x part / whole, rounded to one decimal, halves away from zero."""
    return round_half_up_1(F.lit(100.0) * as_column(part) / as_column(whole))
