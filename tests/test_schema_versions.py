"""Schema versions follow what the captures bring.  All packets are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import types as T

from paddock import schemas
from paddock.plans.schema_versions import convert_by_schemas
from paddock.sources.storage import read_captures

from .test_incremental import T0

HEAD = {"packetId": 2, "sessionUID": 5}
PACKETS = [
    ("a", {"header": HEAD, "x": 1, "cars": [{"v": 1}, {"v": None}]}),
    ("b", {"header": HEAD, "x": 2, "cars": []}),
    ("c", {"header": HEAD, "x": 2.5, "cars": [{"v": 1, "w": "NaN"}]}),  # x widens, w is new
    ("d", {"header": HEAD, "x": "NaN", "cars": [{"v": 1, "w": 2.0}]}),  # w was a text that is a number
    ("e", {"header": HEAD, "x": 1, "cars": 7}),  # a list and a value: one text
    ("e", {"header": {"packetId": 1, "sessionUID": 5}, "y": True}),
]


def convert(spark, packets, folder):
    rows = [(ord(c) * 10 + len(p), c, T0, json.dumps(p)) for c, p in packets]
    raw = spark.createDataFrame([*rows, rows[0], (1, "a", T0, "junk")], schemas.RAW_PACKETS)
    return {(r.capture_id, r.packet_id): tuple(r)[2:] for r in convert_by_schemas(spark, raw, folder).collect()}


def test_versions(spark, tmp_path):
    whole = convert(spark, PACKETS, str(tmp_path / "whole"))
    head = ["header.packetId", "header.sessionUID"]
    assert whole == {
        ("a", 2): (1, 1, ["cars[].v", *head, "x"], 4), ("b", 2): (1, 1, [], 3), ("c", 2): (2, 1, ["cars[].w", "x"], 5),
        ("d", 2): (3, 1, ["cars[].w"], 4), ("e", 2): (4, 1, ["cars", "cars[].v", "cars[].w"], 4), ("e", 1): (1, 1, [*head, "y"], 3)}
    # one capture after the other gives the same, and older rows keep their schema
    step = str(tmp_path / "step")
    for n in range(1, len(PACKETS) + 1):
        if n in (1, 3, len(PACKETS)):
            found = convert(spark, PACKETS[:n], step)
            assert found == {k: v for k, v in whole.items() if k in found}
    payload = T.StructType([T.StructField("payload", T.StructType([T.StructField("x", T.LongType())])), T.StructField("capture_id", T.StringType())])
    assert {(r.capture_id, r.payload.x) for r in read_captures(spark, step + "/packets", "lap_v1", payload).collect()} == {("a", 1), ("b", 2)}


def test_no_records(spark, tmp_path):
    assert convert_by_schemas(spark, spark.createDataFrame([], schemas.RAW_PACKETS), str(tmp_path)).collect() == []
