"""Flagged-address classifier: learn from request behaviour which addresses
carry a positive threat score, to surface addresses the feeds miss.

Per-address behaviour features are aggregated from the curated HTTP and
firewall logs in one grouped pass each; a logistic regression (Spark ML,
trained distributed) predicts ``threat_score > 0``. Addresses are split
into training and held-out sets by a hash of the address, so the split is
stable across runs; the held-out accuracy is reported on every row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeylake.functions.useragent import browser, device
from honeylake.plans.curate import Deployment, deployment
from honeylake.session import shared_dir

FEATURES = ["log_requests", "log_firewall", "distinct_paths_ratio", "error_share", "tor_share",
            "bot_share", "unknown_agent_share", "root_share", "query_share", "night_share",
            "block_share", "distinct_zones", "distinct_agents_ratio"]
HOLDOUT_BUCKETS = 5          # one address in five is held out
THRESHOLD = 0.5


def address_features(d: Deployment) -> DataFrame:
    """Behaviour features per observed address from the curated logs."""
    http = d.http_rows(payload=False)
    agent = F.col("userAgent")
    h = http.groupBy("clientIP").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("clientRequestPath").alias("paths"),
        F.countDistinct("zone").alias("distinct_zones"),
        F.countDistinct("userAgent").alias("agents"),
        F.avg((F.col("edgeResponseStatus") >= 400).cast("double")).alias("error_share"),
        F.avg((F.col("clientCountryName") == "T1").cast("double")).alias("tor_share"),
        F.avg((device(agent) == "Bot").cast("double")).alias("bot_share"),
        F.avg((browser(agent) == "Unknown").cast("double")).alias("unknown_agent_share"),
        F.avg((F.col("clientRequestPath") == "/").cast("double")).alias("root_share"),
        F.avg((F.coalesce(F.col("clientRequestQuery"), F.lit("")) != "").cast("double"))
        .alias("query_share"),
        F.avg((F.hour("datetime") < 6).cast("double")).alias("night_share"))
    fw = d.firewall_rows(payload=False).groupBy("clientIP").agg(
        F.count(F.lit(1)).alias("firewall_events"),
        F.avg((F.col("action") == "block").cast("double")).alias("block_share"))
    feats = d.scores.join(h, "clientIP", "left").join(fw, "clientIP", "left")
    return feats.select(
        "clientIP", "threat_score",
        (F.col("threat_score") > 0).cast("double").alias("label"),
        F.log1p(F.coalesce("requests", F.lit(0))).alias("log_requests"),
        F.log1p(F.coalesce("firewall_events", F.lit(0))).alias("log_firewall"),
        F.coalesce(F.col("paths") / F.col("requests"), F.lit(0.0)).alias("distinct_paths_ratio"),
        F.coalesce(F.col("agents") / F.col("requests"), F.lit(0.0)).alias("distinct_agents_ratio"),
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in
          ["error_share", "tor_share", "bot_share", "unknown_agent_share", "root_share",
           "query_share", "night_share", "block_share", "distinct_zones"]])


def flagged_ip_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Per address: score label, predicted probability, prediction, split and
    held-out accuracy; ``missed_by_feeds`` marks predicted-positive addresses
    no source names."""
    d = deployment(spark, root)
    shared_dir(spark)
    # The optimizer passes over the features many times; checkpointing them
    # to the shared folder computes the log aggregates once.
    feats = address_features(d).withColumn(
        "split", F.when(F.pmod(F.xxhash64("clientIP"), F.lit(HOLDOUT_BUCKETS)) == 0,
                        F.lit("holdout")).otherwise(F.lit("train"))).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(feats.where(F.col("split") == "train"))
    scored = model.transform(feats).select(
        "clientIP", "threat_score", "label", "split",
        F.element_at(vector_to_array("probability"), 2).alias("probability"))
    scored = scored.withColumn("predicted", F.col("probability") >= THRESHOLD)
    # One number comes back to the Spark driver and is attached as a literal.
    accuracy = (scored.where(F.col("split") == "holdout")
                .agg(F.avg(((F.col("label") == 1.0) == F.col("predicted")).cast("double")))
                .first()[0])
    scored = scored.withColumn("holdout_accuracy", F.lit(accuracy).cast("double"))
    return scored.select(
        "clientIP", "threat_score", (F.col("label") == 1.0).alias("flagged"), "probability",
        "predicted", (F.col("predicted") & (F.col("label") == 0.0)).alias("missed_by_feeds"),
        "split", "holdout_accuracy")
