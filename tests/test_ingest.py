"""The ingest job writes the curated tables, publishes them, and reruns cleanly."""

from pyspark.sql import functions as F

from honeylake import schemas
from honeylake.plans import curate, ingest
from tests.compare import spark_rows


def test_ingest_counts_publish_and_rerun(spark, sf0001, scratch):
    out = f"{scratch}/curated"
    counts = {r.table_name: r.row_count
              for r in ingest.run_ingest(spark, sf0001, out, run_id="r1").collect()}
    assert counts == {"firewall": curate.curate_firewall(spark, sf0001).count(),
                      "http": curate.curate_http(spark, sf0001).count(),
                      "incidents": curate.curate_incidents(spark, sf0001).count()}
    tables = ingest.load_curated(spark, out)
    assert set(tables["http"].columns) == set(schemas.HTTP_COLUMNS + schemas.ENRICHED_COLUMNS)
    first = spark_rows(tables["incidents"])
    ingest.run_ingest(spark, sf0001, out, run_id="r1")
    assert spark_rows(ingest.load_curated(spark, out)["incidents"]) == first


def test_unpublished_run_leaves_previous_tables(spark, sf0001, scratch):
    out = f"{scratch}/curated"
    ingest.run_ingest(spark, sf0001, out, run_id="r1")
    before = ingest.latest_run(spark, out)
    # A run that wrote its scores but stopped before publishing.
    d = curate.Deployment(spark, sf0001)
    d.scores.write.parquet(f"{out}/runs/r2/threat_scores")
    assert ingest.latest_run(spark, out) == before
    assert ingest.load_curated(spark, out)["firewall"].where(F.col("event_date").isNotNull()).count() > 0


def test_the_run_published_last_wins_and_a_stopped_rerun_changes_nothing(spark, sf0001, scratch, monkeypatch):
    out = f"{scratch}/curated"
    runs = [ingest.ingest(curate.Deployment(spark, sf0001), out, run_id=r) for r in ("run9", "run10")]
    assert ingest.latest_run(spark, out) == runs[1]

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(curate.Deployment, "curated_http", stop)
    try:
        ingest.ingest(curate.Deployment(spark, sf0001), out, run_id="run10")
    except RuntimeError:
        pass
    assert ingest.latest_run(spark, out) == runs[1]
    assert all(t.count() for t in ingest.load_curated(spark, out).values())
