"""Loads replace captures whole, in one step.  All packets are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paddock.plans import datagrams, ingest
from paddock.sources import storage

from .test_incremental import CAPTURES, T0
from .test_datagrams import packed
from paddock import schemas

SCHEMA = StructType([StructField("session_uid", StringType()), StructField("n", LongType()), StructField("capture_id", StringType())])


def test_a_load_replaces_its_captures_only(spark, tmp_path):
    folder = str(tmp_path)

    def load(rows, captures=None):
        captures = None if captures is None else spark.createDataFrame([(c,) for c in captures], "capture_id string")
        storage.store_captures({"t": spark.createDataFrame(rows, SCHEMA)}, folder, captures)

    def stored():
        return sorted((tuple(r) for r in storage.read_captures(spark, folder, "t", SCHEMA).collect()), key=str)

    assert stored() == []
    load([("1", 1, "a"), ("2", 2, "b"), ("3", 3, None)])
    assert stored() == [("1", 1, "a"), ("2", 2, "b"), ("3", 3, None)]
    load([("2", 4, "b")], ["b", "c"])
    load([], ["a"])
    assert stored() == [("2", 4, "b"), ("3", 3, None)]
    load([("3", 5, None)], [None])
    assert stored() == [("2", 4, "b"), ("3", 5, None)]
    load([("9", 9, "z")])
    assert stored() == [("9", 9, "z")]


def test_readers_never_see_half_a_load(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    first = spark.createDataFrame([("1", 1, "a")], SCHEMA)
    storage.store_captures({"t": first, "u": first}, folder)
    monkeypatch.setattr(storage, "stored_files", lambda *_: 1 / 0)  # stops after the files, before the manifest
    with pytest.raises(ZeroDivisionError):
        storage.store_captures({"t": first.limit(0), "u": first.union(first)}, folder)
    monkeypatch.undo()
    assert [storage.read_captures(spark, folder, n, SCHEMA).count() for n in "tu"] == [1, 1]


def test_one_session_is_found_without_reading_the_others(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("cast(id * 2 as string) as session_uid", "id as n", "'a' as capture_id")
    storage.store_captures({"t": rows}, str(tmp_path))

    def rows_read(session):
        found = storage.read_captures(spark, str(tmp_path), "t", SCHEMA).where(f"session_uid = '{session}'")
        number = len(found.collect())
        nodes, read = [found._jdf.queryExecution().executedPlan()], 0
        while nodes:
            node = nodes.pop()
            if node.nodeName().startswith("AdaptiveSparkPlan"):
                nodes.append(node.executedPlan())
            elif node.nodeName().endswith("QueryStage"):
                nodes.append(node.plan())
            elif node.nodeName().startswith("Scan parquet") and "session_uid#" in node.toString():
                read += node.metrics().apply("numOutputRows").value()
            children = node.children()
            nodes += [children.apply(i) for i in range(children.size())]
        return number, read

    assert rows_read("20002")[0] == 1
    assert rows_read("20003") == (0, 0)  # within the range of ids, but in no file


def raw_table(spark, root, records):
    rows = [(i, c, T0, text) for i, (c, text) in enumerate(records)]
    spark.createDataFrame(rows, schemas.RAW_PACKETS).write.mode("overwrite").parquet(f"{root}/raw_packets.parquet")


def test_conversion_forgets_what_the_archive_no_longer_has(spark, tmp_path):
    root = str(tmp_path)
    records = [(c, text) for c in "ab" for text in CAPTURES[c]]
    raw_table(spark, root, records)
    first = {tuple(r) for r in ingest.convert_raw_captures(spark, root).collect()}
    assert ("a", "1", 2, 2, 4) in first and ("b", "1", 2, 2, 4) in first
    raw_table(spark, root, [(c, text) for c, text in records if c == "a" and '"packetId": 2' not in text])
    again = {tuple(r) for r in ingest.convert_raw_captures(spark, root).collect()}
    assert again == {r for r in first if r[0] == "a" and r[2] == 1}


def test_datagrams_that_are_gone(spark, tmp_path):
    import numpy as np

    from paddock.sources.binary import LAYOUTS_2019

    root, rng = str(tmp_path), np.random.default_rng(3)
    spark.createDataFrame([], schemas.SESSION_PACKETS).write.parquet(f"{root}/session_packets.parquet")
    rows = [(k, "ab"[k % 2], T0, packed(LAYOUTS_2019[p], rng, session_uid=5, session_time=k).tobytes()) for k, p in enumerate((0, 5, 6, 6))]

    def convert(some):
        spark.createDataFrame(some, "ingest_seq bigint, capture_id string, publish_time timestamp, payload binary").write.mode(
            "overwrite").parquet(f"{root}/datagrams.parquet")
        return {(r.capture_id, r.packet_id): (r.packets, r.kept) for r in datagrams.convert_datagrams(spark, root).collect()}

    assert convert(rows) == {("a", 0): (1, 1), ("b", 5): (1, 1), ("a", 6): (1, 1), ("b", 6): (1, 1)}
    assert convert(rows[:1]) == {("a", 0): (1, 1)}


def test_text_partitions_are_compressed_and_replaced_alone(spark, tmp_path):
    folder = str(tmp_path / "lines")
    rows = spark.range(2000).selectExpr("id % 2 AS part", "id", "'the same text in every line' AS text")
    storage.write_partitions(rows, folder, ["part"], fmt="json")
    storage.write_partitions(rows.where("part = 1 and id < 100"), folder, ["part"], fmt="json")
    files = list((tmp_path / "lines").rglob("part-*"))
    assert files and sum(f.stat().st_size for f in files) < 20_000
    assert {r.part: r["count"] for r in spark.read.json(folder).groupBy("part").count().collect()} == {0: 1000, 1: 50}
