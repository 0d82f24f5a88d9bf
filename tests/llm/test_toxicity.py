"""Toxicity scores.  All insulting sentences here are made up for the tests."""

import os
import zlib

import numpy as np

from paddock.llm import toxicity
from paddock.llm.toxicity import ToxicityModel, fit, score_documents, train


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scores = score_documents(documents, labels)
    rows = scores.join(labels, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    out = [r for r in rows if r.held_out]
    assert np.mean([r.predicted == r.toxic for r in out]) > 0.97
    toxic = [r.predicted for r in out if r.toxic]
    assert np.mean(toxic) > 0.85
    assert np.mean([r.toxic for r in out if r.predicted]) > 0.95


def test_naming_a_group_does_not_raise_the_score(spark):
    rows = [(f"you {w} are idiots {i}", 1) for i in range(30) for w in ("muslims", "women")]
    rows += [(f"the {w} met at the market {i}", 0) for i in range(30) for w in ("christians", "men")]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, text string, toxic int")
    model = train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert abs(model.score("muslims and women cook") - model.score("cook")) < 0.02
    assert model.score("market") < 0.2 < 0.8 < model.score("you idiots")
    assert abs(model.score("the muslims") - model.score("the christians")) < 0.05


def test_counts_handed_on_in_parts_give_the_same_model(spark, monkeypatch):
    rows = [(i, f"{'you idiots' if i % 2 else 'good day'} word{i % 7} more{i % 5}", i % 2) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int").coalesce(1)
    whole = train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    monkeypatch.setattr(toxicity, "COUNTED_FEATURES", 20)
    assert train(table.select("doc_id", "text"), table.select("doc_id", "toxic")) == whole != ToxicityModel({}, 0.0)


def test_penalty_brings_swapped_weights_together():
    rows, columns = np.arange(40), np.repeat([0, 1], 20)
    toxic = np.repeat([1, 0], 20)
    free = fit(rows, columns, toxic, [], 2)
    tied = fit(rows, columns, toxic, [(k, f, s) for k in range(40) for f, s in ((0, 1.0), (1, -1.0))], 2)
    assert abs(tied[0] - tied[1]) < 0.1 * abs(free[0] - free[1])


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "word", "b"), (2, "", "c"), (3, "x " * 50_000, "")],
                                      "doc_id int, text string, score string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (3, 7)], "doc_id int, toxic int")
    rows = score_documents(documents, labels).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    assert score_documents(documents.limit(0), labels.limit(0)).count() == 0
    assert ToxicityModel({}, 0.0).score(None) == 0.5
