"""Differences between two versions of the warehouse, whatever their surrogate keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas


def _by_natural_key(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """(natural_key, row): a table's rows without its own surrogate key.

    A fact's restaurant and user keys are swapped for the ids that they stand for.
    """
    df = tables[name]
    if name == "fact_reviews":
        for dim, key, own in (("dim_restaurant", "restaurant_key", "business_id"),
                              ("dim_user", "user_key", "user_id")):
            df = df.join(tables[dim].select(key, own), key, "left").drop(key).withColumnRenamed(own, key)
    return df.select(F.col(schemas.UNIQUE[name][1]).cast("string").alias("natural_key"),
                     F.struct(*_compared(name)).alias("row"))


def _compared(name: str) -> list[str]:
    own, natural = schemas.UNIQUE[name]
    surrogate = () if name == "dim_date" else (own,)
    return [c for c in schemas.WAREHOUSE[name].fieldNames() if c not in (natural, *surrogate)]


def compare_warehouses(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """A row for each row that only one version has or that differs.

    ``change`` is added, removed or changed; ``changed_columns`` names the columns
    that differ, in table order, and is null unless the row changed.
    """
    def differences(name: str) -> DataFrame:
        before = _by_natural_key(old, name).withColumnRenamed("row", "before")
        after = _by_natural_key(new, name).withColumnRenamed("row", "after")
        changed = F.array_compact(F.array(*[
            F.when(~F.col("before")[c].eqNullSafe(F.col("after")[c]), F.lit(c)) for c in _compared(name)]))
        change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
                  .when(F.size(changed) > 0, "changed"))
        return (before.join(after, "natural_key", "full")
                .select(F.lit(name).alias("table_name"), "natural_key", change.alias("change"),
                        F.when(change == "changed", changed).alias("changed_columns"))
                .where("change is not null"))
    return reduce(DataFrame.unionByName, map(differences, schemas.WAREHOUSE))
