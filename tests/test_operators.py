"""Hand-computed cases for the operators, on small rows built by the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from paddock.functions import formats, labels
from paddock.operators import laps, ordering, thinning
from paddock.operators.packets import clean_cars, explode_cars, with_session_type

from .builders import (
    EMPTY_LAP_CAR,
    car_status_packets,
    header,
    lap_car,
    lap_packets,
    session_packet,
    session_packets,
    status_car,
)

SAMPLE = "ingest_seq bigint, session_uid string, car_idx int, frame_id bigint, " \
         "session_time double, current_lap_num bigint, pit_status bigint"


def samples(spark, laps_=None, pits=None, car=0):
    n = len(laps_ or pits)
    laps_ = laps_ or [1] * n
    pits = pits or [0] * n
    return spark.createDataFrame(
        [(i, "s1", car, i, float(i), laps_[i], pits[i]) for i in range(n)], SAMPLE)


def seqs(df, flag=None):
    if flag is not None:
        df = df.where(flag)
    return sorted(r.ingest_seq for r in df.select("ingest_seq").collect())


def test_downsample_keeps_first_packet_of_each_rounded_second(spark):
    times = [0.2, 0.5, 0.6, 1.5, 2.5, 2.6]
    df = car_status_packets(spark, [(header(i, time=t), [status_car()]) for i, t in enumerate(times)])
    assert seqs(thinning.downsample_per_second(df)) == [0, 2, 3, 5]


def test_downsample_drops_seconds_replayed_after_a_rewind(spark):
    df = car_status_packets(spark, [(header(i, time=t), [status_car()])
                                    for i, t in enumerate([0, 1, 2, 1, 3])])
    assert seqs(thinning.downsample_per_second(df)) == [0, 1, 2, 4]
    df = car_status_packets(spark, [(header(i, time=t), [status_car()])
                                    for i, t in enumerate([10.1, 10.2, 11.0])])
    assert seqs(thinning.downsample_per_second(df)) == [0, 2]


def test_lap_run_ends(spark):
    marked = thinning.mark_runs(samples(spark, laps_=[1, 1, 2, 2, 1, 1, 2]))
    assert seqs(marked, "lap_end") == [1, 3, 5, 6]
    runs = {r.ingest_seq: r.lap_run_no for r in marked.collect()}
    assert [runs[i] for i in range(7)] == [1, 1, 2, 2, 3, 3, 4]


def test_lap_run_ends_treat_null_as_equal(spark):
    marked = thinning.mark_runs(samples(spark, laps_=[None, None, 1, None]))
    assert seqs(marked, "lap_end") == [1, 2, 3]


def test_pit_run_edges(spark):
    marked = thinning.mark_runs(samples(spark, pits=[0, 1, 1, 1, 2, 2, 2, 1, 0]))
    assert seqs(marked, F.col("pit_first") | F.col("pit_last")) == [1, 3, 4, 6, 7]
    assert seqs(marked, "pit_first") == [1, 4, 7]
    assert seqs(marked, "pit_last") == [3, 6, 7]


def test_thinning_keeps_whole_packets(spark):
    car0 = samples(spark, laps_=[1, 1, 2, 2, 2], car=0)
    car1 = samples(spark, laps_=[1, 1, 1, 2, 2], car=1)
    kept = thinning.thin_lap_samples(car0.unionByName(car1))
    rows = kept.collect()
    assert sorted({r.ingest_seq for r in rows}) == [1, 2, 4]
    assert len(rows) == 6


def test_thinning_ignores_exact_copies(spark):
    base = samples(spark, laps_=[1, 1, 2])
    kept = thinning.thin_lap_samples(base.unionByName(base))
    assert sorted(r.ingest_seq for r in kept.collect()) == [1, 2]


def test_slot_cleaning_keeps_positions_and_blank_looking_content(spark):
    nan = float("nan")
    cars = [lap_car(current=5.0), EMPTY_LAP_CAR, lap_car(current=7.0),
            (0, 0, 0, 0, 0, 0, nan, 0.0, 0.0, 0.0, 0.0, 0.0)]
    pk = lap_packets(spark, [(header(0), cars)])
    st = session_packets(spark, [session_packet(0, session_type=10)])
    out = explode_cars(clean_cars(with_session_type(pk, st)), ["ingest_seq"]).collect()
    assert [r.car_idx for r in out] == [0, 2, 3]
    assert out[2].current_lap_time is None


def test_time_trial_keeps_first_remaining_car(spark):
    cars = [EMPTY_LAP_CAR, lap_car(current=5.0), lap_car(current=7.0)]
    pk = lap_packets(spark, [(header(0), cars)])
    st = session_packets(spark, [session_packet(0, session_type=12)])
    out = explode_cars(clean_cars(with_session_type(pk, st)), ["ingest_seq"]).collect()
    assert [r.car_idx for r in out] == [1]


def test_session_incidents(spark):
    zones = [[(0.25, 0), (0.5, 0)], [(0.25, 0), (0.5, 0)], [(0.25, 0), (0.5, 3)],
             [(0.25, 3), (0.5, 3)], [(0.25, 0), (0.5, 0)]]
    status = [0, 1, 0, 0, 0]
    df = session_packets(spark, [session_packet(i, time=float(i), safety=s, zones=z)
                                 for i, (s, z) in enumerate(zip(status, zones))])
    out = thinning.session_incidents(df)
    assert seqs(out) == [1, 2, 4]
    assert seqs(out, "is_last") == [4]


def test_race_total_time_counts_the_report_way_and_the_elapsed_way(spark):
    schema = ("ingest_seq bigint, session_uid string, car_idx int, frame_id bigint, "
              "session_time double, current_lap_num bigint, sector bigint, penalties bigint, "
              "current_lap_time double, last_lap_time double")
    rows = [(1, "s", 0, 1, 1.0, 1, 2, 0, 90.0, 0.0), (2, "s", 0, 2, 2.0, 2, 2, 5, 91.0, 90.0),
            (3, "s", 0, 3, 3.0, 3, 2, 5, 93.0, 91.0)]
    out = laps.race_total_time(spark.createDataFrame(rows, schema)).collect()[0]
    assert (out.total_time, out.elapsed_time, out.laps, out.penalties) == (276.0, 279.0, 3, 5)


def _stints(spark, rows):
    cp = spark.createDataFrame(
        [("s", 0, i, pit, i) for i, (pit, _) in enumerate(rows)],
        "session_uid string, car_idx int, row_no bigint, pit_status bigint, second bigint")
    ty = spark.createDataFrame([("s", 0, i, t) for i, (_, t) in enumerate(rows)],
                               "session_uid string, car_idx int, second bigint, tyre string")
    out = laps.tyre_stints(cp, ty).collect()[0]
    return out.stints, out.stops


def test_tyre_stints(spark):
    assert _stints(spark, [(0, "Soft"), (1, "Soft"), (0, "Medium"), (1, "Medium"),
                           (0, "Soft")]) == (["Soft", "Medium"], 1)
    assert _stints(spark, [(1, "Soft"), (0, "Soft"), (1, "Soft"), (0, "Soft")]) == (
        ["Soft", "Soft"], 1)
    assert _stints(spark, [(0, None), (0, "Hard")]) == (["Hard"], 0)


def test_record_progression_scans_every_lap(spark):
    leaders = spark.createDataFrame(
        [("s", lap, "lap_time", v, 0) for lap, v in zip(range(1, 6), [90.0, 91.0, 89.0, 89.0, 88.0])],
        "session_uid string, lap bigint, metric string, value double, car_idx int")
    assert sorted(r.lap for r in laps.record_progression(leaders).collect()) == [1, 3, 5]


def test_lap_leaders_match_on_lap_and_value(spark):
    fl = spark.createDataFrame(
        [("s", 0, 1, 90.0, 30.0, 30.0, 30.0), ("s", 1, 1, 90.0, 29.0, 31.0, 30.0),
         ("s", 0, 2, 89.0, 29.0, 30.0, 30.0)],
        "session_uid string, car_idx int, lap bigint, lap_time double, sector1 double, "
        "sector2 double, sector3 double")
    got = {(r.lap, r.metric, r.car_idx) for r in laps.lap_leaders(fl).collect()}
    assert (1, "lap_time", 0) in got and (1, "lap_time", 1) in got
    assert (1, "sector1", 1) in got and (1, "sector1", 0) not in got
    assert (2, "sector1", 0) in got


def _one(spark, col, value, dtype):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(col("x").alias("y")).first().y


def test_formats(spark):
    assert _one(spark, formats.lap_time_text, 83.4567, "double") == "01:23.456"
    assert _one(spark, formats.lap_time_text, 83.0, "double") == "01:23.000"
    assert _one(spark, formats.lap_time_text, None, "double") is None
    assert _one(spark, formats.duration_text, 90061, "bigint") == "25h 01m 01s"
    assert _one(spark, formats.km_text, 1234567, "bigint") == "1 234.567km"
    assert _one(spark, formats.km_text, 5000, "bigint") == "5.0km"
    assert _one(spark, formats.km_text, 0, "bigint") == "0.0km"
    assert _one(spark, formats.count_text, 1234567, "bigint") == "1 234 567"
    assert _one(spark, formats.gap_text, 1.25, "double") == "+1.25s"
    assert _one(spark, formats.gap_text, 2.0, "double") == "+2.0s"
    assert _one(spark, formats.gap_text, -0.5, "double") == "-0.5s"
    assert _one(spark, formats.gap_text, 0.0, "double") == "+/-"
    assert _one(spark, formats.penalty_text, 0, "bigint") == "None"
    assert _one(spark, formats.penalty_text, 5, "bigint") == "+5s"
    assert _one(spark, formats.session_second, 2.5, "double") == 2
    assert _one(spark, formats.session_second, 3.5, "double") == 4


def test_session_start(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 2, 12, 0, 0), 90.5)], "p timestamp, t double")
    row = df.select(formats.session_second("t").alias("d"),
                    formats.session_start("p", formats.session_second("t")).alias("s")).first()
    assert row.d == 90 and row.s == datetime(2026, 3, 2, 11, 58, 30)


def test_labels(spark):
    assert _one(spark, labels.driver_code, "Ada de Vries", "string") == "DE"
    assert _one(spark, labels.driver_code, "Player", "string") == "PLA"
    assert _one(spark, labels.driver_code, "Ana  Lu", "string") == ""
    assert _one(spark, labels.driver_code, None, "string") is None
    assert _one(spark, lambda c: labels.decode(c, labels.TYRES), 17, "bigint") == "Medium"
    assert _one(spark, lambda c: labels.decode(c, labels.TYRES), 99, "bigint") == "99"
    assert _one(spark, labels.session_title, 9, "bigint") == "Hot Lap Qualification"
    assert _one(spark, labels.session_category, 0, "bigint") is None


def test_rare_repeats_are_dropped_without_a_shuffle_of_other_rows(spark, monkeypatch):
    rows = [(k, f"packet {k}") for k in (1, 2, 2, 2, 3, None, None, 4)]
    table = spark.createDataFrame(rows, "ingest_seq bigint, text string")
    want = sorted(set(rows), key=str)
    assert sorted(map(tuple, ordering.drop_rare_repeats(table).collect()), key=str) == want
    monkeypatch.setattr(ordering, "BROADCAST_REPEATS", 0)
    assert sorted(map(tuple, ordering.drop_rare_repeats(table).collect()), key=str) == want
