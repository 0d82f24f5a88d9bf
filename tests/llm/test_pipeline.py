"""The corpus pipeline on small rows.  All insults and credentials here are made up for the tests."""

import random

from corpus_pipeline import STAGES, run
from paddock.llm.decontamination import without_leaks
from paddock.llm.toxicity import without_toxic

SECRET = "password=0123456789abcdef0"


def tables(spark, folder):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(60)]
    item = " ".join(rng.choices(vocabulary, k=20))
    rows = [(i, t + (" you moron" if i < 20 else ""), "en", "s", len(t), None) for i, t in enumerate(texts)]
    rows += [(100, texts[30] + " end", "en", "s", 1, 1), (101, texts[31], None, None, None, 2), (101, texts[31], None, None, None, 2),
             (102, f"{texts[32][:90]} {item}", "en", "s", 1, 3), (103, f"key {SECRET} kept", "en", "s", 1, 4), (104, None, None, "s", 0, 5),
             (None, "nobody's text", "en", "s", 1, 6)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans int"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 20)) for i in range(60)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    docs = tables(spark, tmp_path)
    columns, kept = docs.columns, {}
    for name, stage in STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert docs.columns == columns
        kept[name] = [r.doc_id for r in docs.collect()]
    clean = [*range(20, 60), 102, 103, 104, None]
    assert sorted(kept["toxicity"], key=str) == sorted([*clean, 100, 101, 101], key=str)
    assert sorted(kept["near_duplicates"], key=str) == sorted(clean, key=str)
    clean.remove(102)
    assert sorted(kept["decontamination"], key=str) == sorted(clean, key=str)
    masked = {r.doc_id: r for r in spark.read.parquet(f"{tmp_path}/secrets").collect()}
    assert masked[103].text == "key [SECRET] kept" and masked[103].n_chars == 17 and len(masked) == len(clean)
    assert masked[104].text is None
    assert set(kept["packing"]) == set(clean)


def test_run(spark, tmp_path):
    tables(spark, tmp_path)
    out = run(spark, str(tmp_path))
    assert out.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").count() == 0
    assert out.select("doc_id").distinct().count() == 43


def test_clean_documents_stay(spark):
    item = "one two three four five six seven eight nine ten"
    documents = spark.createDataFrame([(None, item), (None, "clean"), (1, item), (1, "clean too"), (2, None)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    kept = without_leaks(documents, benchmark).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, "clean"), (1, "clean too"), (2, "")]
    labels = spark.createDataFrame([(77, 1)], "doc_id bigint, toxic int")
    assert without_toxic(documents, labels).count() == without_toxic(documents, labels.limit(0)).count() == 5
