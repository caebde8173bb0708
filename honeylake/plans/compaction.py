"""Compaction: lay the raw log archive out as evenly filled files in time order.

The archive's many tiny and few huge files become files of equal length, however the records
were spread before. The new version is written beside the old one, compared with it and then
published in one step, so a stopped run leaves the old archive readable. A list of files with
their time ranges is stored with it; readers of a period open only the files they need.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from honeylake.plans.ingest import new_run_dir, new_run_id
from honeylake.plans.published import Published, publish
from honeylake.session import new_work_path
from honeylake.sources.tables import LogTables

ROWS_PER_FILE = 100_000
LOGS = {"http": "http_events", "firewall": "fw_events"}


def number_in_order(rows: DataFrame, time: str, path: str) -> DataFrame:
    """Store rows at ``path`` sorted by time, NULL last, and number them from 0 as ``position``.

    Rows of one time keep the order in which they were read, which also lets a time
    with very many rows be spread over several tasks. Each stored part is counted, so
    that no task has to count through all rows.
    """
    order = [F.col(time).asc_nulls_last(), F.col("read_at")]
    (rows.withColumn("read_at", F.monotonically_increasing_id())
     .repartitionByRange(*order).sortWithinPartitions(*order).drop("read_at")
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    stored = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("place", 33))
    parts = stored.groupBy("part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    # One row for each stored part.
    return (stored.join(F.broadcast(starts), "part").withColumn("position", F.col("place") + F.col("shift"))
            .drop("part", "place", "shift"))


def contents(rows: DataFrame, columns: list[str]) -> tuple:
    """Number of rows and two sums over their hashes, which do not depend on the order."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(rows.agg(F.count("*"), *sums).first())


def compact(rows: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write rows as numbered files of ``rows_per_file`` records; returns the list of files."""
    numbered = number_in_order(rows, "datetime", f"{folder}/sorted")
    file_no = F.floor(F.col("position") / rows_per_file).cast("long") + 1
    (numbered.withColumn("file_no", file_no).repartition("file_no").sortWithinPartitions("file_no", "position")
     .drop("position").write.partitionBy("file_no").parquet(f"{folder}/records"))
    schema = StructType([*rows.schema.fields, StructField("file_no", LongType())])
    written = rows.sparkSession.read.schema(schema).parquet(f"{folder}/records")
    if contents(written, rows.columns) != contents(rows, rows.columns):
        raise RuntimeError(f"the records in {folder} differ from the archive; it is not published")
    files = written.groupBy("file_no").agg(
        F.count("*").alias("records"), F.min("datetime").alias("first_event"), F.max("datetime").alias("last_event"))
    files.coalesce(1).write.parquet(f"{folder}/files")
    return rows.sparkSession.read.parquet(f"{folder}/files")


def compact_archive(logs: dict[str, DataFrame], out_root: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact the logs and publish them together; one row for each new file."""
    spark, run_id = next(iter(logs.values())).sparkSession, new_run_id()
    run_dir, lists, folders = new_run_dir(out_root, run_id), None, {}
    for log, rows in logs.items():
        files = compact(rows, f"{run_dir}/{log}", rows_per_file).select(F.lit(log).alias("log"), "*")
        lists = files if lists is None else lists.unionByName(files)
        folders |= {f"{log}_archive": f"{run_dir}/{log}/records", f"{log}_archive_files": f"{run_dir}/{log}/files"}
    publish(spark, out_root, run_id, run_dir, folders, {})
    return lists


def read_compacted(spark: SparkSession, out_root: str, log: str, start: datetime | None = None,
                   end: datetime | None = None) -> DataFrame:
    """Archived records, all or those with a time from ``start`` up to ``end``, from the files that hold them."""
    published = Published(spark, out_root)
    rows = published.table(f"{log}_archive")
    if start is None and end is None:
        return rows.drop("file_no")
    files, within = published.table(f"{log}_archive_files"), F.col("datetime").isNotNull()
    if start is not None:
        files, within = files.where(F.col("last_event") >= start), within & (F.col("datetime") >= start)
    if end is not None:
        files, within = files.where(F.col("first_event") < end), within & (F.col("datetime") < end)
    span = files.agg(F.min("file_no"), F.max("file_no")).first()
    return rows.where(F.col("file_no").between(*[n or 0 for n in span])).where(within).drop("file_no")


def compact_log_archive(spark: SparkSession, root: str, out_root: str | None = None,
                        rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact both raw logs of a folder; one row for each new file with its time range."""
    tables = LogTables(spark, root)
    return compact_archive({log: tables.table(name) for log, name in LOGS.items()},
                           out_root or new_work_path(spark, "archive"), rows_per_file)
