"""Raw payload validation, routing, streaming archive and incremental processing laws."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from paddock import schemas
from paddock.operators.ordering import global_position
from paddock.plans import ingest
from paddock.sources import raw as rawsrc
from paddock.sources.inventory import field_paths, leaf_types, parse_payload
from paddock.streaming import archive as arch

from pyspark.sql import functions as F

T0 = datetime(2026, 3, 2, 12, 0, 0)

# Made-up payloads for the test, including deliberately corrupted ones.
GOOD = '{"header":{"packetId":3,"sessionUID":18446744073709551615,"sessionTime":1.5,' \
       '"frameIdentifier":7,"playerCarIndex":2},"eventStringCode":"FTLP","vehicleIdx":2,' \
       '"lapTime":null}'
PAYLOADS = [
    (1, GOOD, None),
    (2, "", "unparsable"),
    (3, "null", "unparsable"),
    (4, "[]", "unparsable"),
    (5, '{"a":1} tail', "unparsable"),
    (6, '{"header":{"packetId":2', "unparsable"),
    (7, "{}", "no_header"),
    (8, '{"header":{"packetId":2,"sessionUID":null}}', "no_header"),
    (9, '{"header":{"packetId":9,"sessionUID":1}}', "unknown_type"),
    (10, '{"header":{"packetId":"2","sessionUID":1}}', "unknown_type"),
    (11, None, "unparsable"),
]

# More made-up payloads around what counts as one complete JSON object.
HEAD = '"header":{"packetId":3,"sessionUID":5,"frameIdentifier":7,"sessionTime":1.5,"playerCarIndex":2}'
EDGES = [
    (1, " \n{" + HEAD + "}\t\r\n", None),
    (2, "{" + HEAD + "}] junk }", "unparsable"),
    (3, "{" + HEAD + "},{}", "unparsable"),
    (4, "{" + HEAD + "},1]", "unparsable"),
    (5, "{" + HEAD + '} {"a":1}', "unparsable"),
    (6, "{" + HEAD + ',"a":1,"a":2}', None),
    (7, '{"header":{"packetId":9,"packetId":3,"sessionUID":5}}', None),
    (8, '{"header":{"packetId":"3","packetId":"3","sessionUID":5}}', "unknown_type"),
    (9, '{"header":{"packetId":3},"b":1,"b":1}', "no_header"),
    (10, "{'header':{},'header':{}}", "unparsable"),
    (11, '{"a":NaN,"a":1}', "unparsable"),
]


def raw_df(spark, rows):
    return spark.createDataFrame([(seq, "cap", T0, text) for seq, text, _ in rows],
                                 schemas.RAW_PACKETS)


def test_quarantine_reasons(spark):
    got = {r.ingest_seq: r.reason for r in rawsrc.quarantine(raw_df(spark, PAYLOADS)).collect()}
    assert got == {seq: reason for seq, _, reason in PAYLOADS if reason}


def test_one_complete_object(spark):
    rows = rawsrc.envelopes(raw_df(spark, EDGES)).collect()
    assert {r.ingest_seq: r.reason for r in rows} == {seq: reason for seq, _, reason in EDGES}
    for r in rows:
        if r.ingest_seq in (1, 6):
            assert (r.packet_id, r.session_uid, r.frame_id, r.session_time, r.player_car_index) == (3, "5", 7, 1.5, 2)
    assert {r.ingest_seq for r in rawsrc.of_type(raw_df(spark, EDGES), 3).collect()} == {1, 6, 7, 9}


def test_route_writes_unsigned_ids_as_decimal_text(spark):
    rows = {r.ingest_seq: r for r in rawsrc.route(raw_df(spark, PAYLOADS)).collect()}
    assert rows[1].session_uid == "18446744073709551615"
    assert rows[1].packet_id == 3 and rows[1].frame_id == 7 and rows[1].routable
    assert not rows[9].routable and rows[9].packet_id == 9
    assert rows[2].packet_id is None and not rows[2].routable


def test_event_parse_keeps_optional_fields_null(spark):
    recs = rawsrc.loadable(raw_df(spark, PAYLOADS))
    ev = rawsrc.parse_packets(recs, 3).collect()
    assert len(ev) == 1
    assert ev[0].vehicle_idx == 2 and ev[0].lap_time is None and ev[0].event_string_code == "FTLP"


def test_ingest_report_reconciles(spark):
    rows = PAYLOADS + [(1, GOOD, None), (12, GOOD, None)]
    r = rawsrc.ingest_report(raw_df(spark, rows)).collect()[0]
    assert r.records == 13 and r.repeats == 1
    assert (r.unparsable, r.no_header, r.unknown_type) == (6, 2, 2)
    assert r.loadable == 3 and r.sessions == 1 and r.redelivered == 1


def test_field_paths_tell_integers_from_numbers():
    payload = parse_payload('{"h":{"a":1,"b":1.0},"l":[{"w":[1,2]},{"w":null}],"s":"x","t":true}')
    got = field_paths(payload)
    assert ("h.a", "integer") in got and ("h.b", "number") in got
    assert ("l[].w[]", "integer") in got and ("l[].w", "null") in got and ("l[].w", "array") in got
    assert ("h", "object") in got and ("s", "string") in got and ("t", "boolean") in got
    assert parse_payload('{"a":1} x') is None and parse_payload("[1]") is None


def test_leaf_types(spark):
    head = '"header":{"packetId":2,"sessionUID":5}'
    payloads = ['{%s,"a":1,"b":"NaN","c":true,"d":[{"e":1,"f":null}],"g":{"h":1},"i":null,"j":"x","k":[[1]],"l":"NaN"}',
                '{%s,"a":1,"b":1,"c":1,"d":[{"e":1.0}],"g":3,"i":null,"j":2,"k":[],"lapTime":null}', '{"header":{"packetId":1,"sessionUID":1},"a":"x"}']
    rows = [(i, p.replace("%s", head), None) for i, p in enumerate(payloads)]
    got = {(r.packet_id, r.path): r.type for r in leaf_types(raw_df(spark, rows + rows[:1])).collect()}
    assert got == {
        (2, "header.packetId"): "bigint", (2, "header.sessionUID"): "string", (2, "a"): "bigint", (2, "b"): "double", (2, "c"): "string",
        (2, "d[].e"): "double", (2, "d[].f"): "string", (2, "g"): "string", (2, "i"): "string", (2, "j"): "string", (2, "k[][]"): "bigint",
        (2, "l"): "string", (2, "lapTime"): "double", (1, "header.packetId"): "bigint", (1, "header.sessionUID"): "string", (1, "a"): "string"}
    schema = ingest.nested_schema([(p, t) for (pid, p), t in got.items() if pid == 2])
    assert schema["d"].dataType.simpleString() == "array<struct<e:double,f:string>>"
    assert schema["k"].dataType.simpleString() == "array<array<bigint>>"


def test_inferred_schemas_read_the_stored_payloads(spark, sf001):
    leaves = ingest.infer_packet_schemas(spark, sf001).collect()
    assert ("header.sessionUID", "string") in {(r.path, r.type) for r in leaves}
    assert any(r.path == "lapData[].currentLapTime" and r.type == "double" for r in leaves)


def test_global_position_and_groups(spark):
    df = spark.createDataFrame([(i, "g" + str(i % 2)) for i in range(25)], "k int, g string")
    out = global_position(df, [F.col("k").desc()]).collect()
    assert sorted((r.position, r.k) for r in out) == [(i + 1, 24 - i) for i in range(25)]
    grouped = global_position(df, [F.col("k")], groups=["g"]).collect()
    for g in ("g0", "g1"):
        ks = sorted(r.k for r in grouped if r.g == g)
        assert sorted(r.position for r in grouped if r.g == g) == list(range(1, len(ks) + 1))
        assert all(r.position == ks.index(r.k) + 1 for r in grouped if r.g == g)


def test_global_position_is_complete_for_many_wide_rows(spark):
    n = 100_000
    df = spark.range(n).select(F.xxhash64("id").alias("k"), "id", (F.col("id") % 3).alias("g"),
                               F.repeat(F.sha2(F.col("id").cast("string"), 256), F.lit(4)).alias("wide"))
    ranked = global_position(df, [F.col("k").desc(), F.col("id")])
    rows = ranked.select("position", "k").orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, n + 1))
    assert all(a.k >= b.k for a, b in zip(rows, rows[1:]))
    grouped = global_position(df, [F.col("k")], groups=["g"]).groupBy("g").agg(
        F.count("*").alias("n"), F.count_distinct("position").alias("d"), F.max("position").alias("top")).collect()
    assert len(grouped) == 3 and all(r.n == r.d == r.top for r in grouped)


def test_archive_survives_restart_without_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="archive-test-")
    src = os.path.join(work, "in")
    rows = [(i, f"c{i % 2}", datetime(2026, 3, 2, 12, i % 3, 10 * (i % 6)), f"p{i}")
            for i in range(12)]
    rows.append(rows[0])
    spark.createDataFrame(rows[:6], schemas.RAW_PACKETS).write.mode("append").parquet(src)
    out, cp = os.path.join(work, "archive"), os.path.join(work, "cp")

    def stream():
        return arch.read_packet_stream(spark, src)

    arch.start_archive(stream(), out, cp).awaitTermination()
    first = arch.read_archive(spark, out).count()
    spark.createDataFrame(rows[6:], schemas.RAW_PACKETS).write.mode("append").parquet(src)
    arch.start_archive(stream(), out, cp).awaitTermination()
    arch.start_archive(stream(), out, cp).awaitTermination()
    back = arch.read_archive(spark, out)
    got = sorted((r.ingest_seq, r.packet_encoded) for r in back.collect())
    want = sorted((r.ingest_seq, r.packet_encoded) for r in
                  spark.read.parquet(src).collect())
    assert first == 6 and got == want
    w = back.where(F.col("ingest_seq") == 1).first()
    assert w.window_start == datetime(2026, 3, 2, 12, 1, 0)


def test_pending_is_raw_minus_converted(spark, sf001):
    pend = ingest.pending_captures(spark, sf001).collect()
    raw_ids = {r.capture_id for r in spark.read.parquet(os.path.join(sf001, "raw_packets.parquet"))
               .select("capture_id").distinct().collect()}
    lap_ids = {r.capture_id for r in spark.read.parquet(os.path.join(sf001, "lap_packets.parquet"))
               .select("capture_id").distinct().collect()}
    assert {r.capture_id for r in pend} == raw_ids - lap_ids


def test_process_new_captures_is_incremental(spark, sf001):
    first = ingest.process_new_captures(spark, sf001).collect()
    again = ingest.process_new_captures(spark, sf001).collect()
    assert len(first) >= 1 and all(r.sessions >= 1 for r in first)
    assert again == []
