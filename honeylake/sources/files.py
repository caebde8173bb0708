"""Readers for the raw inputs as they are delivered: JSON log files, the
incident JSON, the countries CSV and one-entry-per-line feed files.

Log JSON is read with an explicit all-text schema and then conformed to the
typed schema with ``try_cast``, so one mistyped value becomes NULL instead
of dropping its whole file. Framing is explicit: ``array`` files hold one
JSON array (or object) per file, ``lines`` files hold one record per line;
reading array files line by line would lose rows, and vice versa.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from honeylake import schemas
from honeylake.session import ensure_utc
from honeylake.sources.tables import conform

# Log timestamps are ISO-8601 text with a zone ('2026-11-01T00:00:01Z').
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"


def _text_schema(schema: StructType, keep: tuple = ()) -> StructType:
    return StructType([f if f.name in keep else StructField(f.name, StringType())
                       for f in schema.fields])


def _typed_column(df: DataFrame, f: StructField):
    c = F.col(f.name)
    if f.name in ("datetime", "received_at"):
        c = F.coalesce(F.try_to_timestamp(c, F.lit(JSON_TIME_FORMAT)), c.try_cast("timestamp"))
    elif f.dataType != StringType():
        c = c.try_cast(f.dataType)
    return c.alias(f.name)


def read_json_records(spark: SparkSession, root: str, schema: StructType,
                      framing: str = "array", pattern: str = "*.json") -> DataFrame:
    """Every file under ``root`` whose name fits ``pattern``, at any depth, one row per record.

    A file (``array``) or line (``lines``) that is not complete JSON adds no row.
    """
    if framing not in ("array", "lines"):
        raise ValueError("framing must be 'array' or 'lines'")
    reader = (spark.read.schema(schema).option("recursiveFileLookup", "true")
              .option("pathGlobFilter", pattern).option("multiLine", framing == "array")
              .option("mode", "DROPMALFORMED"))
    return reader.json(root)


def read_event_logs(spark: SparkSession, root: str, kind: str, framing: str = "array",
                    with_file: bool = True, infer: bool = False,
                    pattern: str = "*.json") -> DataFrame:
    """Raw firewall or HTTP records under ``root`` with their typed schema.

    ``source_file`` is the file's path relative to ``root`` when it is not in
    the records; ``received_at`` is taken from the records (NULL if absent).
    With ``infer=True`` the files' own fields are inferred and merged by name
    across files (missing fields NULL), and fields outside the schema are
    kept after the known columns, as text.
    """
    ensure_utc(spark)
    schema = schemas.FIREWALL_SCHEMA if kind == "firewall" else schemas.HTTP_SCHEMA
    extra = []
    if infer:
        found = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
                 .option("multiLine", framing == "array").option("primitivesAsString", "true")
                 .json(root).schema)
        known = {f.name for f in schema.fields}
        extra = [f.name for f in found.fields if f.name not in known
                 and f.name != "_corrupt_record"]
        text = StructType(_text_schema(schema).fields
                          + [StructField(n, StringType()) for n in extra])
    else:
        text = _text_schema(schema)
    raw = read_json_records(spark, root, text, framing, pattern)
    if with_file:
        base = root.rstrip("/").split("://")[-1] + "/"
        rel = F.substring_index(F.col("_metadata.file_path"), base, -1)
        raw = raw.withColumn("source_file", F.coalesce(F.col("source_file"), rel))
    return raw.select(*[_typed_column(raw, f) for f in schema.fields], *extra)


def read_incidents(spark: SparkSession, root: str, framing: str = "array",
                   pattern: str = "*.json") -> DataFrame:
    """Raw honeytoken alerts; the nested details stay JSON text."""
    ensure_utc(spark)
    schema = _text_schema(schemas.INCIDENT_SCHEMA)
    raw = read_json_records(spark, root, schema, framing, pattern)
    return conform(raw.withColumn("is_tor_relay", F.col("is_tor_relay").try_cast("boolean")),
                   schemas.INCIDENT_SCHEMA)


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """The headered country CSV as text columns (Code, Name)."""
    return (spark.read.option("header", "true").option("escape", '"')
            .schema("Code string, Name string").csv(path))


def read_feed_files(spark: SparkSession, feeds: dict[str, str]) -> DataFrame:
    """(line_id, feed, entry) from one text file per feed, lines untouched."""
    out = None
    for feed, path in feeds.items():
        lines = spark.read.option("lineSep", "\n").text(path).select(
            F.lit(feed).alias("feed"), F.col("value").alias("entry"))
        out = lines if out is None else out.unionByName(lines)
    return out.select(F.monotonically_increasing_id().alias("line_id"), "feed", "entry")


@dataclass
class RawInputs:
    """Raw inputs in the shape of ``LogTables``, for jobs such as the ingest.

    ``exclusions`` is the operator's comma-separated setting.
    """

    spark: SparkSession
    firewall_root: str
    http_root: str
    incident_root: str
    countries_path: str
    feed_paths: dict[str, str]
    exclusions_text: str = ""
    framing: str = "array"
    incident_framing: str = "array"
    pattern: str = "*.json"
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name, make):
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    @property
    def firewall(self) -> DataFrame:
        return self._get("fw", lambda: read_event_logs(self.spark, self.firewall_root, "firewall",
                                                       self.framing, pattern=self.pattern))

    @property
    def http(self) -> DataFrame:
        return self._get("http", lambda: read_event_logs(self.spark, self.http_root, "http",
                                                         self.framing, pattern=self.pattern))

    @property
    def incidents(self) -> DataFrame:
        return self._get("inc", lambda: read_incidents(self.spark, self.incident_root,
                                                       self.incident_framing, self.pattern))

    @property
    def countries(self) -> DataFrame:
        return self._get("cn", lambda: read_countries(self.spark, self.countries_path))

    @property
    def feeds(self) -> DataFrame:
        return self._get("feeds", lambda: read_feed_files(self.spark, self.feed_paths))

    @property
    def exclusions(self) -> DataFrame:
        # Made of literals, so that Spark knows how short the list is and sends it to the log instead of moving the log.
        return self._get("ex", lambda: self.spark.range(1).select(
            F.lit(1).cast("long").alias("list_id"), F.lit(self.exclusions_text).alias("entries")))
