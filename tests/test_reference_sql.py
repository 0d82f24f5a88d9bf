"""Spark jobs against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from paddock.plans import full_tier, ingest, reports, sessions, statistics
from paddock.plans.reference_sql import REFERENCE_SQL

from .compare import assert_same, duck, rows_of_duck, rows_of_spark

JOBS = {
    "lap_samples": full_tier.lap_samples,
    "thin_lap_packets": full_tier.thin_lap_packets,
    "clean_lap_samples": full_tier.clean_lap_samples,
    "driver_fastest_lap": reports.driver_fastest_lap,
    "packet_sequence": full_tier.packet_sequence,
    "downsample_car_status": full_tier.downsample_car_status,
    "session_incidents": full_tier.session_incidents,
    "session_facts": statistics.session_facts,
    "latest_participants": full_tier.latest_participants,
    "packet_batches": ingest.packet_batches,
    "pending_captures": ingest.pending_captures,
    "player_event_counts": statistics.player_event_counts,
    "race_total_time": reports.race_total_time,
    "participant_roster": reports.participant_roster,
    "fastest_lap_gaps": reports.fastest_lap_gaps,
    "session_conditions": sessions.session_conditions,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    import os

    root = os.path.join(data_dir, folder) if folder != "odd" else os.path.join(
        os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_dir, folder)
    got = rows_of_spark(JOBS[name](spark, root))
    want = rows_of_duck(duck(root), REFERENCE_SQL[name])
    assert_same(got, want)
