"""The ingest job: rebuild the curated tables from the raw inputs.

Write-audit-publish: every run writes into folders of its own (threat scores once,
then firewall and HTTP events by date, then incidents newest first) and only then
publishes them in one step (``plans.published``). Readers take what was published
last. No folder is written twice, so a stopped or failed run, also a rerun of a
published id, leaves the previous tables readable.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeylake.plans.curate import Deployment, newest_first
from honeylake.plans.published import Published, publish, write_events
from honeylake.session import ensure_utc, new_work_path
from honeylake.sources.files import RawInputs

TABLES = ("firewall", "http", "incidents")


def new_run_id() -> str:
    """Sortable unique run id: UTC time, then a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def ingest(d: Deployment, out_root: str, run_id: str | None = None) -> str:
    """Run the ingest for one deployment; returns the published run folder."""
    spark = d.spark
    run_id = run_id or new_run_id()
    run_dir = new_run_dir(out_root, run_id)
    run = run_dir.rsplit("/", 1)[-1]
    # Scores are computed once and shared by the three writes; the written
    # table also cuts the lineage, so each write re-reads only its own log.
    d.scores.write.mode("overwrite").parquet(f"{run_dir}/threat_scores")
    scores = spark.read.parquet(f"{run_dir}/threat_scores")
    d.countries.write.parquet(f"{run_dir}/countries")
    parts = {"firewall": write_events(d.curated_firewall(scores, True), out_root, "firewall", run, placed=True),
             "http": write_events(d.curated_http(scores, True), out_root, "http", run, placed=True)}
    newest_first(d.curated_incidents(scores)).write.mode("overwrite").parquet(
        f"{run_dir}/incidents")
    publish(spark, out_root, run_id, run_dir,
            {name: f"{run_dir}/{name}" for name in ("threat_scores", "countries", "incidents")}, parts)
    return run_dir


def new_run_dir(out_root: str, run_id: str) -> str:
    """A folder of its own for every run, also for one that repeats an id."""
    return f"{out_root.rstrip('/')}/runs/{run_id}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, out_root: str) -> str:
    """Folder of the run published last."""
    return max(Published(spark, out_root).marks.values(), key=lambda mark: mark.published_at).run_dir


def load_curated(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The three curated tables as last published, by name."""
    published = Published(spark, out_root)
    return {name: published.table(name) for name in TABLES}


class CuratedRun(Deployment):
    """The newest published run, for reports that should not curate the raw logs again.

    Reports take it in place of a folder of raw tables and give the same rows.
    Those on raw deliveries or feed entries still need the raw tables.
    """

    def __init__(self, spark: SparkSession, out_root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = out_root
        self.published = Published(spark, out_root)

    def _stored(self, name: str) -> DataFrame:
        return self.published.table(name)

    @property
    def t(self):
        raise ValueError("this report needs the raw tables, not a published run")

    @property
    def countries(self) -> DataFrame:
        return self._stored("countries")

    @property
    def scores(self) -> DataFrame:
        return self._stored("threat_scores")

    http_scores = scores

    def scores_of(self, rows: DataFrame, ip_col: str) -> DataFrame:
        return self.scores

    def http_kept(self) -> DataFrame:
        return self._stored("http")

    def firewall_kept(self) -> DataFrame:
        return self._stored("firewall")

    def http_rows(self, payload: bool = True) -> DataFrame:
        return self.http_kept()

    def firewall_rows(self, payload: bool = True) -> DataFrame:
        return self.firewall_kept()

    def incidents_kept(self) -> DataFrame:
        return self._stored("incidents")

    def curated_http(self, scores: DataFrame | None = None) -> DataFrame:
        return self.http_kept()

    def curated_firewall(self, scores: DataFrame | None = None) -> DataFrame:
        return self.firewall_kept()

    def curated_incidents(self, scores: DataFrame | None = None, threat: bool = True,
                          country: bool = True) -> DataFrame:
        return self.incidents_kept()


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in TABLES:
        c = tables[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def run_ingest(spark: SparkSession, root: str, out_root: str | None = None,
               run_id: str | None = None) -> DataFrame:
    """Rebuild the curated tables from the inputs in ``root``; report row counts.

    ``out_root`` defaults to a new folder under the session's shared folder.
    """
    out_root = out_root or new_work_path(spark, "curated")
    ingest(Deployment(spark, root), out_root, run_id)
    return table_counts(load_curated(spark, out_root))


def ingest_files(inputs: RawInputs, out_root: str, run_id: str | None = None) -> DataFrame:
    """Build the curated tables straight from raw files.

    One row per log: complete records read (repeats counted) and curated rows.
    Records that break off or are not JSON are left out.
    """
    spark = inputs.spark
    ingest(Deployment(spark, "", inputs), out_root, run_id)
    raw = table_counts({name: getattr(inputs, name) for name in TABLES})
    return (raw.withColumnRenamed("row_count", "raw_records")
            .join(table_counts(load_curated(spark, out_root)), "table_name"))
