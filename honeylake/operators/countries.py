"""Country dimension and the lookup from country code to name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def country_dim(country_names: DataFrame) -> DataFrame:
    """One row per space-trimmed code with its smallest trimmed name.

    Padded duplicates and repeated rows collapse into their code; 'NA' is an
    ordinary code; codes differing in case stay apart. String ``min`` in
    Spark compares UTF-8 bytes, which is code-point order.
    """
    return (country_names
            .select(F.trim("Code").alias("country_code"), F.trim("Name").alias("name"))
            .groupBy("country_code")
            .agg(F.min("name").alias("country_name")))


def with_country(df: DataFrame, dim: DataFrame, code_col: str,
                 out_col: str = "country_name") -> DataFrame:
    """Left join the country name for an exact code match (else NULL).

    The dimension has one row per code, so the join never fans out; it is
    small and fixed, and Catalyst broadcasts it by its estimated size.
    """
    d = dim.select(F.col("country_code").alias("__code"), F.col("country_name").alias(out_col))
    return df.join(d, df[code_col] == d["__code"], "left").drop("__code")
