"""Removal of duplicate deliveries of log records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_records(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per distinct key (NULLs equal); other columns are dropped.

    Plans as a hash aggregate on the key with map-side partial aggregation,
    so repeated copies collapse before the shuffle.
    """
    return df.select(*key).dropDuplicates()


def record_digest(key: list[str]) -> Column:
    """32 bytes that stand for the values of ``key``, NULLs included.

    Each value comes with its length, so that values cannot run into one another.
    """
    def spelled(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*[spelled(c) for c in key]), 256))


def dedup_events(df: DataFrame, key: list[str], payload: list[str], placed_by: str | None = None) -> DataFrame:
    """One row per distinct key, keeping the payload of its earliest delivery.

    The payload (file name, receive time, late-added fields) comes from the
    copy with the smallest (received_at, source_file, ...) tuple, so the
    choice is deterministic and matches what a stream keeps: the first copy
    to arrive.

    The struct minimum is a sort-based aggregate (with map-side partial
    aggregation, so a hot group of copies collapses before the shuffle). A
    64-bit hash of the key leads the grouping columns: it does not change
    the groups, but it lets the sorter decide almost every comparison on the
    first eight bytes instead of comparing long text columns.

    ``placed_by`` names a column that follows from the key, such as a record's date. Rows
    are then shuffled in ranges of it and of the hash, which brings repeats together as
    well, and the result keeps the column and can be stored by it without another shuffle.
    Copies do not collapse before that shuffle.
    """
    if not payload:
        return distinct_records(df, key)
    picked = F.min(F.struct(*[F.col(c) for c in payload])).alias("__first")
    place = [placed_by] if placed_by else []
    hashed = df.withColumn("__key_hash", F.xxhash64(*key))
    if placed_by:
        hashed = hashed.repartitionByRange(placed_by, "__key_hash")
    return (hashed.groupBy(*place, "__key_hash", *key).agg(picked)
            .select(*key, *[F.col("__first")[c].alias(c) for c in payload], *place))
