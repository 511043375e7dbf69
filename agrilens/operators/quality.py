"""Load-time checks of required fields (Spark's readers do not enforce NOT NULL)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RequiredFieldError(ValueError):
    """A table holds NULLs in a field its schema declares required."""


def null_counts(df: DataFrame, table_name: str, fields: Sequence[str]) -> DataFrame:
    """One row per field: ``table_name, field, null_rows`` from a single aggregation pass."""
    agg = df.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in fields])
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("long").alias("null_rows")) for f in fields])
    return agg.select(F.lit(table_name).alias("table_name"), F.inline(pairs))


def required_field_check(tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]]) -> DataFrame:
    """NULL counts of every required field of every table (empty text is not NULL)."""
    parts = [null_counts(tables[name], name, fields) for name, fields in required.items()]
    return reduce(DataFrame.unionByName, parts)


def failing_tables(counts: DataFrame) -> DataFrame:
    """Tables whose load fails: those with a NULL in any required field."""
    return counts.where("null_rows > 0").groupBy("table_name").agg(
        F.collect_list(F.struct("field", "null_rows")).alias("violations")
    )


def assert_required(df: DataFrame, table_name: str, fields: Sequence[str]) -> None:
    """Fail the load of ``table_name`` when any required field holds a NULL."""
    bad = [r for r in null_counts(df, table_name, fields).collect() if r["null_rows"] > 0]
    if bad:
        detail = ", ".join(f"{r['field']}={r['null_rows']}" for r in bad)
        raise RequiredFieldError(f"{table_name}: NULL in required fields ({detail})")
