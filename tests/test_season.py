"""Every report on one small season, whose values can be worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from paddock.plans import full_tier, history, ingest, reports, sessions, statistics

from .world import IDLE, RACE, TRIAL, write_world

A, B = (RACE, 0), (RACE, 2)
EXPECTED = {
    reports.race_classification: (
        "session_uid car_idx position driver_code nationality team laps penalty penalty_text fastest_lap gap gap_text stops stints own "
        "total_time leader_gap elapsed_time finish_position", [
            (*A, 1, "DE", "Dutch", "Redline", 3, 0, "None", 88.0, 1.0, "+1.0s", 0, ["Soft"], True, 268.0, 0.0, 267.5, 1),
            (*B, 2, "PLA", "Danish", "Redline", 3, 5, "+5s", 87.0, 0.0, "+/-", 1, ["Medium", "Hard"], False, 274.0, 6.0, 275.0, 2)]),
    reports.timed_classification: (
        "session_uid car_idx position laps penalty fastest_lap_text stops stints", [(TRIAL, 0, 1, 1, 0, "01:20.000", 0, ["Unknown"])]),
    reports.penalties_vary: ("session_uid varies", [(RACE, True), (TRIAL, False)]),
    reports.roster_countries: ("session_uid car_idx country country_code", [
        (*A, "Netherlands", "NL"), (*B, "Denmark", "DK"), (TRIAL, 0, "Netherlands", "NL")]),
    reports.field_laps: ("session_uid car_idx lap lap_time sector1 sector2 sector3 own", [
        *((*A, n + 1, t, 30.0, 31.0, t - 61, True) for n, t in enumerate((90.0, 88.0, 89.5))),
        *((*B, n + 1, t, 30.0, 31.0, t - 61, False) for n, t in enumerate((91.0, 87.0, 92.0))),
        (TRIAL, 0, 1, 80.0, 30.0, 25.0, 25.0, True)]),
    reports.tyre_at_lap: ("session_uid car_idx lap second tyre", [
        (*A, 1, 30, "Soft"), (*A, 2, 60, "Soft"), (*A, 3, 90, "Soft"), (*B, 1, 30, "Medium"), (*B, 2, 60, "Hard"),
        (*B, 3, 90, "Hard"), (TRIAL, 0, 1, 80, None)]),
    reports.lap_deltas: ("session_uid car_idx lap delta_lap_time delta_sector1 delta_sector3", [
        (*A, 1, None, None, None), (*A, 2, -2.0, 0.0, -2.0), (*A, 3, 1.5, 0.0, 1.5), (TRIAL, 0, 1, None, None, None)]),
    reports.lap_achievements: ("session_uid kind lap best_time_text gap", [
        (RACE, "BL", 2, "01:28.000", None), (TRIAL, "BL", 1, "01:20.000", None)]),
    reports.lap_analysis: ("session_uid lap gap_text invalid_text tyre delta_lap_time record_lap_time record_sector2", [
        (RACE, 1, "+2.0s", "No", "Soft", None, True, True), (RACE, 2, "+/-", "No", "Soft", -2.0, False, False),
        (RACE, 3, "+1.5s", "No", "Soft", 1.5, False, False), (TRIAL, 1, "+/-", "No", None, None, True, True)]),
    reports.lap_highlights: ("session_uid lap metric highlight", [
        *((s, 1, m, "record") for s in (RACE, TRIAL) for m in ("lap_time", "sector1", "sector2", "sector3")),
        *((RACE, n, m, "improvement" if n == 2 and m in ("lap_time", "sector3") else "none")
          for n in (2, 3) for m in ("lap_time", "sector1", "sector2", "sector3"))]),
    reports.pit_checkpoints: ("session_uid car_idx row_no ingest_seq current_lap_num", [
        *((*car, k, 3 * k + 3, k + 1) for car in (A, B) for k in range(3)), (TRIAL, 0, 0, 50, 1)]),
    sessions.session_list: ("position position_text session_start track lap_count duration_text fastest_lap_text weather_label session_uid", [
        (1, "1.", datetime(2026, 3, 2, 12, 7), "Hill", 1, "00h 01m 20s", None, "Clear", TRIAL),
        (2, "2.", datetime(2026, 3, 2, 12, 0), "Lakeside", 3, "00h 01m 40s", "01:28.000", "Light Rain", RACE)]),
    sessions.sessions_by_facet: ("facet position session_uid", [
        ("All Sessions", 1, TRIAL), ("All Sessions", 2, RACE), ("Offline", 1, TRIAL), ("Offline", 2, RACE), ("Race", 1, RACE),
        ("Time Trial", 1, TRIAL)]),
    sessions.session_list_page: ("position session_uid page pages", [(1, TRIAL, 0, 1), (2, RACE, 0, 1)]),
    sessions.session_header: ("session_uid track distance_text datapoint_text record_lap_text air_temperature traction anti_lock", [
        (RACE, "Lakeside", "15.0km", "19", "01:28.000", "25°C", "High", "Off"), (TRIAL, "Hill", "5.0km", "3", None, "20°C", None, None),
        (IDLE, "Lakeside", None, "1", None, "20°C", None, None)]),
    sessions.latest_session: ("session_uid duration_text datapoint_text", [(IDLE, "00h 00m 01s", "1")]),
    sessions.track_records: ("track_id track record_lap session_uid car_idx", [(1, "Lakeside", 87.0, *B)]),
    sessions.lap_time_quantiles_by_track: ("track_id laps p50 p90 p99", [(1, 6, 89.5, 92.0, 92.0)]),
    sessions.record_lap_lookup: ("session_uid car_idx", []),
    sessions.career_totals: ("sessions wins fastest_laps total_duration_text distance_text datapoints", [(3, 1, 0, "00h 03m 01s", "20.0km", 23)]),
    sessions.facet_counts: ("facet sessions", [
        ("All Sessions", 3), ("Online", 1), ("Offline", 2), ("Practice", 0), ("Qualifications", 1), ("Race", 1), ("Time Trial", 1)]),
    statistics.player_lap_records: ("session_uid fastest_lap record_lap_text", [(RACE, 88.0, "01:28.000"), (TRIAL, None, None)]),
    statistics.full_lap_distance: ("session_uid lap_count distance_driven", [(RACE, 3, 15000), (TRIAL, 1, 5000)]),
    statistics.player_profile: ("session_uid team_id nationality_id assist_traction_control assist_anti_lock_brakes", [
        (RACE, 1, 2, 2, 0), (TRIAL, 1, 2, None, None)]),
    statistics.datapoint_count: ("session_uid datapoint_count", [(RACE, 19), (TRIAL, 3), (IDLE, 1)]),
    ingest.session_statistics: ("session_uid capture_id session_type duration fastest_lap lap_count event_win team_id datapoint_count", [
        (RACE, "c1", 10, 100, 88.0, 3, 1, 1, 19), (TRIAL, "c2", 12, 80, None, 1, 0, 1, 3), (IDLE, "c3", 6, 1, None, None, 0, None, 1)]),
    ingest.serving_tier: ("packet_id session_uid total kept", [
        (1, RACE, 2, 1), (1, TRIAL, 1, 1), (1, IDLE, 1, 1), (2, RACE, 10, 5), (2, TRIAL, 1, 1), (3, RACE, 2, 2), (4, RACE, 1, 1),
        (4, TRIAL, 1, 1), (7, RACE, 10, 10)]),
    full_tier.tyre_samples: ("session_uid car_idx second tyre", [
        (*A, 10 * s, "Soft") if k == 0 else (*B, 10 * s, "Medium" if s < 6 else "Hard") for s in range(1, 11) for k in (0, 1)]),
    history.stint_history: ("session_uid car_idx stint_no first_frame last_frame first_lap last_lap tyre report_stints", [
        (*A, 1, 1, 10, 1, 4, "Soft", ["Soft"]), (*B, 1, 1, 4, 1, 2, "Medium", ["Medium", "Hard"]),
        (*B, 2, 6, 10, 2, 4, "Hard", ["Medium", "Hard"]), (TRIAL, 0, 1, 1, 1, 1, 1, None, ["Unknown"])]),
    history.tyre_age: ("session_uid car_idx stint_no lap age lap_time wear_rl", [
        (*A, 1, 1, 0, 90.0, 3), (*A, 1, 2, 1, 88.0, 6), (*A, 1, 3, 2, 89.5, 9), (*A, 1, 4, 3, None, 10), (*B, 1, 1, 0, 91.0, 3),
        (*B, 1, 2, 1, 87.0, 4), (*B, 2, 2, 0, 87.0, 6), (*B, 2, 3, 1, 92.0, 9), (*B, 2, 4, 2, None, 10), (TRIAL, 0, 1, 1, 0, None, None)]),
    history.driver_ranking: ("name position races wins podiums best_finish mean_finish", [
        ("Ada de Vries", 1, 1, 1, 1, 1, 1.0), ("Player", 2, 1, 0, 1, 2, 2.0)]),
}


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory):
    return write_world(spark, str(tmp_path_factory.mktemp("season")))


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report(spark, season, report):
    columns, rows = EXPECTED[report]
    got = [tuple(r) for r in report(spark, season).select(columns.split()).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_lookup_binds_the_session_id(spark, season):
    assert sessions.session_lookup_for(spark, season, RACE).count() == 10
    assert sessions.session_lookup_for(spark, season, "' OR '1'='1").count() == 0


def test_rows_of_one_page(spark, season):
    pages = sessions.session_list_page(spark, season)
    assert [r.session_uid for r in sessions.session_list_page_rows(pages, 0).collect()] == [TRIAL, RACE]
    assert sessions.session_list_page_rows(pages, 1).count() == 0


def test_drivers_equal_in_all_share_a_position(spark):
    rows = [("a", "1", 1), ("b", "2", 1), ("c", "1", 2), ("d", "1", 3), ("d", "1", 4), (None, "1", 5)]
    ranked = history.rank_drivers(spark.createDataFrame(rows, "name string, session_uid string, finish_position bigint"))
    assert {r.name: (r.position, r.races) for r in ranked.collect()} == {"a": (1, 1), "b": (1, 1), "c": (3, 1), "d": (4, 1)}


def test_stints_leave_out_what_a_flashback_undid(spark):
    rows = [("s", 0, f, t, f, lap, pit) for f, (t, lap, pit) in enumerate(
        [(1.0, 1, 0), (2.0, 1, 0), (3.0, 2, 1), (4.0, 2, 0), (1.5, 1, 0), (2.5, 2, 0), (3.5, 2, 2), (4.5, 3, 0)])]
    samples = spark.createDataFrame(rows, "session_uid string, car_idx int, frame_id bigint, session_time double, ingest_seq bigint, "
                                          "current_lap_num bigint, pit_status bigint")
    assert {(r.frame_id, r.stint_no) for r in history.stint_samples(samples).collect()} == {(0, 1), (4, 1), (5, 1), (7, 2)}


def test_player_reports_thin_the_lap_packets_once(spark, season):
    for report in (statistics.player_lap_records, statistics.full_lap_distance):
        assert "explode(" not in report(spark, season)._jdf.queryExecution().optimizedPlan().toString()


def test_wear_samples_are_never_broadcast(spark, season):
    plan = history.tyre_age(spark, season)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("strategy=merge") >= 2
