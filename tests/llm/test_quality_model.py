"""The quality model on held-out labels, and what it must not depend on."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from honeylake.llm import quality_model, sentencepiece


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = quality_model.document_quality_scores(spark, folder).collect()
    judged = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert len(judged) > 50 and sum(r.predicted == labels[r.doc_id] for r in judged) / len(judged) > 0.95


def test_neighbours_are_summed_alike_however_the_texts_are_spread(spark):
    texts = ["one two three two", "", None, "four, five!", "two three " * 30_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    one = quality_model._neighbour_sums(docs.coalesce(1))
    assert (one == quality_model._neighbour_sums(docs.repartition(4))).all()
    index, wanted = quality_model._index_vectors(), np.zeros_like(one)
    for text in texts:
        data, offsets = quality_model.text_buffer(quality_model.pa.array([text or ""]))
        rows = quality_model._tokens(data, offsets)[0]
        for gap in (-2, -1, 0, 1, 2):
            at = np.arange(max(0, -gap), len(rows) - max(0, gap))
            if gap:
                np.add.at(wanted[:, :-1], rows[at], index[rows[at + gap]])
            else:
                np.add.at(wanted[:, -1], rows, 1)
    assert (one == wanted).all()


@pytest.mark.parametrize("label", [None, 1])
def test_labels_of_one_kind(spark, label):
    rows = spark.createDataFrame([("a b", label), ("c", label)], "text string, label int")
    assert quality_model.learn_quality(rows) == {"constant": 0.5 if label is None else 1}


def test_a_text_with_most_rows_is_learnt_from_once(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 2 == 0, "hot text").otherwise(
        F.concat(F.lit("text of "), "id")).alias("text"), (F.col("id") % 4 < 2).cast("int").alias("label"))
    assert quality_model.learn_quality(rows, most=500)["net"]["w1"].shape == (49, 24)


def test_encoding_replaces_columns_of_its_own_names(spark):
    docs = spark.createDataFrame([("a text", "x", 1)], "text string, ids string, n_ids int")
    row = sentencepiece.encode_stage(docs).first()
    assert row.n_ids == len(row.ids) > 0
