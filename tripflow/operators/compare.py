"""Comparison of two tables by key, returning the rows that differ.

Used to check generated OD tables and matrices against known-good ones. Rows are
matched on their key rather than by position; values compare exactly, or within a
relative and absolute tolerance for floating-point columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _close(a: Column, b: Column, rel: float, abs_: float) -> Column:
    """Near numbers; null and NaN match only themselves."""
    near = F.abs(a - b) <= F.greatest(F.lit(abs_), F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))
    return a.eqNullSafe(b) | F.coalesce(near & ~F.isnan(a) & ~F.isnan(b), F.lit(False))


def compare_tables(expected: DataFrame, actual: DataFrame, key: list[str],
                   rel: float = 0.0, abs_: float = 0.0) -> DataFrame:
    """Rows that differ: the key, `copy`, `status`, and both sides' values.

    Rows that share a key are compared as a multiset: each side's rows are put in order,
    and the first is held against the first, and so on; `copy` counts them. `status` is
    'missing' (only in expected), 'extra' (only in actual) or 'different'. A column that
    one side lacks is a difference too: one row with a null key, the status 'missing
    column' or 'extra column', and its name in `column`.
    """
    values = [c for c in expected.columns if c not in key and c in actual.columns]
    floats = {f.name for f in expected.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    order = sorted(values, key=lambda c: c in floats)  # near numbers must not change the order of rows

    def side(df: DataFrame, tag: str) -> DataFrame:
        copy = F.row_number().over(Window.partitionBy(*key).orderBy(*(order or key)))
        return df.withColumn("_copy", copy).select(
            F.lit(True).alias(f"_in_{tag}"), *[F.col(k).alias(f"_{tag}_{k}") for k in [*key, "_copy"]],
            *[F.col(c).alias(f"{c}_{tag}") for c in values])

    e, a = side(expected, "expected"), side(actual, "actual")
    keys = [*key, "_copy"]
    matched = reduce(Column.__and__, [e[f"_expected_{k}"].eqNullSafe(a[f"_actual_{k}"]) for k in keys])
    same = reduce(Column.__and__, [
        _close(e[f"{c}_expected"], a[f"{c}_actual"], rel, abs_) if c in floats and (rel or abs_)
        else e[f"{c}_expected"].eqNullSafe(a[f"{c}_actual"]) for c in values], F.lit(True))
    status = (F.when(F.col("_in_actual").isNull(), "missing").when(F.col("_in_expected").isNull(), "extra")
              .when(~same, "different"))
    found = (e.join(a, matched, "full").withColumn("status", status).where("status is not null").select(
        *[F.coalesce(f"_expected_{k}", f"_actual_{k}").alias(k.lstrip("_") if k == "_copy" else k) for k in keys],
        "status", F.lit(None).cast("string").alias("column"),
        *[f"{c}_{tag}" for c in values for tag in ("expected", "actual")]))
    lacking = ([(c, "missing column") for c in expected.columns if c not in actual.columns]
               + [(c, "extra column") for c in actual.columns if c not in expected.columns])
    if not lacking:
        return found
    columns = expected.sparkSession.createDataFrame(lacking, "column string, status string")
    return found.unionByName(columns, allowMissingColumns=True)
