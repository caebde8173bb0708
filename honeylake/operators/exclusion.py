"""The operator's address exclusion list and the anti join that applies it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def excluded_addresses(exclusion_lists: DataFrame, column: str = "entries") -> DataFrame:
    """One row per excluded address text: comma-split entries, spaces trimmed.

    Empty entries stay (as ''), so an empty address text is excluded too.
    """
    return (exclusion_lists
            .select(F.explode(F.split(F.col(column), ",", -1)).alias("entry"))
            .select(F.trim("entry").alias("excluded_ip"))
            .distinct())


def exclusion_from_text(spark: SparkSession, text: str) -> DataFrame:
    """The same list from a single comma-separated setting string."""
    return excluded_addresses(spark.createDataFrame([(text,)], "entries string"))


def drop_excluded(df: DataFrame, excluded: DataFrame, ip_col: str,
                  keep_null: bool = False) -> DataFrame:
    """Remove rows whose address is on the list (exact text).

    With ``keep_null=False`` rows without an address are removed as well, as
    the curated tables require; archive maintenance keeps them. The list is
    joined without a hint: Catalyst broadcasts it when its estimated size is
    under the broadcast threshold and shuffles otherwise.
    """
    if not keep_null:
        df = df.where(F.col(ip_col).isNotNull())
    return df.join(excluded, df[ip_col] == excluded["excluded_ip"], "left_anti")


def is_excluded(df: DataFrame, excluded: DataFrame, ip_col: str, flag: str) -> DataFrame:
    """Add a boolean column telling whether the row's address is on the list."""
    marks = excluded.select(F.col("excluded_ip").alias("__xip"), F.lit(True).alias(flag))
    out = df.join(marks, df[ip_col] == marks["__xip"], "left").drop("__xip")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
