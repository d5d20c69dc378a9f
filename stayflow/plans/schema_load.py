"""The mart's declared tables: created where absent, filled whole, checked and profiled.

Each table is read once for its profile. Its cells are counted by column and value, so a column's
frequent values are reduced before they are shuffled, and the same counts tell whether declared keys hold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.plans import mart
from stayflow.plans.refresh import DIMENSION_DDL
from stayflow.session import join_path
from stayflow.sources import tables

_INTS = {"has_name", "intake_year", "intake_month", "is_mix", "outcome_year", "outcome_month", "is_live_outcome", "length_of_stay_days"}
_DOUBLES = {"age_years_intake", "age_days_intake"}
KEY = "(key)"


@dataclass(frozen=True)
class DeclaredTable:
    """``keys`` are unique and never null, each by itself; columns in ``filled`` are never null."""

    ddl: str
    keys: tuple[tuple[str, ...], ...] = ()
    filled: tuple[str, ...] = ()


DECLARED = {
    "fact_animal": DeclaredTable(
        ", ".join(f"{c} {'INT' if c in _INTS else 'DOUBLE' if c in _DOUBLES else 'STRING'}" for c in mart.FACT_COLUMNS), filled=("animal_id",)),
    "agg_monthly_intake": DeclaredTable("year INT, month INT, animal_type STRING, intake_count BIGINT", (("year", "month", "animal_type"),)),
    "agg_outcome_summary": DeclaredTable("animal_type STRING, outcome_category STRING, outcome_count BIGINT, avg_los_days DOUBLE",
                                         (("animal_type", "outcome_category"),)),
    "dim_animal_type": DeclaredTable(DIMENSION_DDL["dim_animal_type"], (("animal_type_id",), ("animal_type",))),
    "dim_breed": DeclaredTable(DIMENSION_DDL["dim_breed"], (("breed_id",), ("primary_breed",))),
    "dim_outcome_category": DeclaredTable(DIMENSION_DDL["dim_outcome_category"], (("outcome_category_id",), ("outcome_category",)), ("is_live_outcome",)),
}


class BrokenTable(ValueError):
    """A table's rows break its declaration."""


def profile(df: DataFrame, keys: tuple[tuple[str, ...], ...] = ()) -> dict[str, tuple[int, int, int]]:
    """Rows, nulls and distinct values per column; keys of several columns are listed as ``(key)`` and their number."""
    cells = {c: F.col(c).cast("string") for c in df.columns}
    cells |= {f"{KEY}{i}": F.to_json(F.struct(*key), {"ignoreNullFields": "false"}) for i, key in enumerate(keys) if len(key) > 1}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), value.alias("value")) for name, value in cells.items()]))
    counted = df.select(each.alias("cell")).groupBy("cell.name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    rows = counted.groupBy("name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"), F.count("value").alias("values"))
    found = {r["name"]: (r["rows"], r["nulls"], r["values"]) for r in rows.collect()}
    return {name: found.get(name, (0, 0, 0)) for name in cells}


def violations(declared: DeclaredTable, found: dict[str, tuple[int, int, int]]) -> list[str]:
    broken = []
    for i, key in enumerate(declared.keys):
        rows, _, values = found[key[0] if len(key) == 1 else f"{KEY}{i}"]
        if values < rows or any(found[c][1] for c in key):
            broken.append(f"{', '.join(key)} is no key")
    return broken + [f"{c} has nulls" for c in declared.filled if found[c][1]]


def load_table(df: DataFrame, name: str, folder: str, qualified: str) -> tuple[DataFrame, list[tuple]]:
    """Fill one declared table, and return it with one profile row per column.

    Raises ``BrokenTable`` if a declared key or never-null column is violated.
    """
    declared = DECLARED[name]
    columns = [c.split()[0] for c in declared.ddl.split(", ")]
    table = tables.replace_rows(df.select(*columns), qualified, declared.ddl, join_path(folder, name))
    found = profile(table, declared.keys)
    broken = violations(declared, found)
    if broken:
        raise BrokenTable(f"{name}: {'; '.join(broken)}")
    types = dict(c.split() for c in declared.ddl.split(", "))
    return table, [(name, column, types[column], *found[column]) for column in columns]


def load_mart(spark: SparkSession, fact: DataFrame, agg_monthly: DataFrame, folder: str, database: str) -> DataFrame:
    """Fill all six tables in ``database``; one row per table and column with its type, rows, nulls and distinct values."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table, rows = load_table(fact, "fact_animal", folder, f"{database}.fact_animal")
    others: dict[str, Callable[[], DataFrame]] = {
        "agg_monthly_intake": lambda: agg_monthly, "agg_outcome_summary": lambda: mart.agg_outcome_summary(table),
        "dim_animal_type": lambda: mart.dim_animal_type(table), "dim_breed": lambda: mart.dim_breed(table),
        "dim_outcome_category": lambda: mart.dim_outcome_category(table)}
    for name, build in others.items():
        rows += load_table(build(), name, folder, f"{database}.{name}")[1]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, row_count long, nulls long, distinct_values long")
