"""The raw log archive: JSON records in one folder per source file.

Each archive file of the original feed becomes a partition ``source_file``,
so a scrub or a backfill rewrites exactly the files it changes and leaves
every other file untouched. Records are JSON lines; an emptied
partition holds the single line ``[]`` (an empty JSON array), which reads
back as no rows, so replacing a partition never requires deleting one.
Partitions are replaced with Spark's dynamic partition overwrite, which
leaves every partition absent from the written data untouched. Files are written
compressed, as log records repeat their field names and most of their values;
uncompressed files are read as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ARCHIVE_PARTITIONS = ["source_file"]
EMPTY_MARKER = "[]"
COMPRESSION = "gzip"
# Microsecond timestamps survive the JSON round trip.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def archive_lines(records: DataFrame, columns: list[str]) -> DataFrame:
    """(value, source_file) JSON lines for records carrying ``columns``."""
    body = [c for c in columns if c != "source_file"]
    return records.select(F.to_json(F.struct(*body), JSON_OPTIONS).alias("value"),
                          "source_file")


def empty_partitions(partitions: DataFrame) -> DataFrame:
    """Marker lines that empty the given source_file partitions."""
    return partitions.select(F.lit(EMPTY_MARKER).alias("value"), *ARCHIVE_PARTITIONS)


def write_files(records: DataFrame, emptied: DataFrame, root: str, columns: list[str]) -> None:
    """Replace exactly the partitions that ``records`` or ``emptied`` name.

    Records are clustered by partition before they become text, which is longer, so
    each partition is written by one task as one file, like the archive file it stands for.
    """
    (archive_lines(records.repartition(*ARCHIVE_PARTITIONS), columns).unionByName(empty_partitions(emptied))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*ARCHIVE_PARTITIONS).text(root, compression=COMPRESSION))


def import_archive(records: DataFrame, root: str, columns: list[str]) -> None:
    """Create a new archive at ``root`` from records (fails if it exists).

    Records are clustered before they become text, which is longer.
    """
    (archive_lines(records.repartition(*ARCHIVE_PARTITIONS), columns)
     .write.mode("errorifexists").partitionBy(*ARCHIVE_PARTITIONS).text(root, compression=COMPRESSION))


def read_archive(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Archive records with the given schema (``source_file`` from the folder)."""
    fields = [f for f in schema.fields if f.name != "source_file"]
    full = StructType(fields + [StructField("source_file", StringType())])
    df = spark.read.schema(full).options(**JSON_OPTIONS).json(root)
    return df.select(*[f.name for f in schema.fields])
