"""The input tables of a deployment, read from one folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from honeylake import schemas
from honeylake.session import ensure_utc

# Explicit schemas for the log tables; side tables are read as stored.
_SCHEMAS = {
    "http_events": schemas.HTTP_SCHEMA,
    "fw_events": schemas.FIREWALL_SCHEMA,
    "fetched_events": schemas.FETCHED_SCHEMA,
    "incident_records": schemas.INCIDENT_SCHEMA,
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types.

    A stored value that does not fit its declared type becomes NULL
    (``try_cast``) instead of failing the job; a missing column is NULL;
    columns not in the schema are dropped.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in stored:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif stored[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; the logs are conformed to their schemas."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return conform(df, _SCHEMAS[name]) if name in _SCHEMAS else df


@dataclass
class LogTables:
    """Lazily loaded input tables of one deployment folder.

    Each property is a fresh lazy DataFrame; nothing is read until a query
    runs, and Catalyst prunes the columns and rows each query does not need.
    """

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        ensure_utc(self.spark)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> LogTables:
        """The same folder with some tables replaced, as by the records that arrived last."""
        return LogTables(self.spark, self.root, {**self._cache, **tables})

    @property
    def http(self) -> DataFrame:
        return self.table("http_events")

    @property
    def firewall(self) -> DataFrame:
        return self.table("fw_events")

    @property
    def fetched(self) -> DataFrame:
        return self.table("fetched_events")

    @property
    def incidents(self) -> DataFrame:
        return self.table("incident_records")

    @property
    def countries(self) -> DataFrame:
        return self.table("country_names")

    @property
    def feeds(self) -> DataFrame:
        return self.table("feed_lines")

    @property
    def exclusions(self) -> DataFrame:
        return self.table("exclusion_lists")

    @property
    def zones(self) -> DataFrame:
        return self.table("zones")
