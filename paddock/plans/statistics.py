"""Per-session statistics from the serving tier.

One statistics row per session joins several independent summaries, each a
grouping on ``session_uid`` with partial aggregation (so a busy session is
pre-aggregated inside every task before the shuffle):

* facts of the last session packet (type, track, duration, start);
* the player's fastest and record lap;
* the player's full clean laps and the distance they cover;
* race-win and fastest-lap events of the player;
* the player's team, nationality and assists;
* the number of serving-tier packets (datapoints).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.formats import (
    count_text,
    duration_text,
    km_text,
    lap_time_text,
    session_second,
    session_start,
)
from paddock.operators.ordering import order_key
from paddock.operators.packets import element_type, slot_at
from paddock.plans import tiers
from paddock.sources.storage import materialized
from paddock.sources.tables import Tables

S = "session_uid"


def session_facts_of(incidents: DataFrame) -> DataFrame:
    """Facts from each session's last serving-tier session packet."""
    fields = ["session_type", "network_game", "track_id", "track_length", "weather",
              "session_time", "publish_time"]
    last = incidents.groupBy(S).agg(
        F.max_by(F.struct(*fields), order_key()).alias("_l"))
    dur = session_second(F.col("_l.session_time"))
    return last.select(
        S, *[F.col("_l")[f].alias(f) for f in fields[:5]],
        dur.alias("duration"),
        session_start(F.col("_l.publish_time"), dur).alias("session_start"),
        duration_text(dur).alias("duration_text"),
    )


def session_facts(spark: SparkSession, root: str) -> DataFrame:
    """Per session: type, network flag, track, length, duration and start time."""
    return session_facts_of(tiers.incident_session_packets(Tables(spark, root)))


def player_rows(samples: DataFrame) -> DataFrame:
    """The player's serving-tier samples.

    The player is the car at ``player_car_index`` of the session's last
    sample packet; spectating (255) or an absent slot selects nobody.
    """
    player = samples.groupBy(S).agg(
        F.max_by("player_car_index", order_key()).alias("_player"))
    return samples.join(player, S).where(F.col("car_idx") == F.col("_player")).drop("_player")


def player_lap_records_of(samples: DataFrame) -> DataFrame:
    """Per session: the player's fastest official lap and record lap."""
    sessions = samples.select(S).distinct()
    pl = player_rows(samples).groupBy(S).agg(
        F.min(F.when(F.col("last_lap_time") > 0, F.col("last_lap_time"))).alias("fastest_lap"),
        F.max_by("best_lap_time", order_key()).alias("_last_best"),
    )
    best = F.when(F.col("_last_best") != 0, F.col("_last_best"))
    record = F.least(F.col("fastest_lap"), best)
    out = sessions.join(pl, S, "left")
    return out.select(
        S, "fastest_lap", lap_time_text("fastest_lap").alias("fastest_lap_text"),
        record.alias("record_lap"), lap_time_text(record).alias("record_lap_text"),
    )


def player_lap_records(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the player's fastest official lap and record lap."""
    return player_lap_records_of(materialized(tiers.lap_samples(Tables(spark, root))))


def full_lap_distance_of(samples: DataFrame, facts: DataFrame) -> DataFrame:
    """Per session: the player's full clean laps and the distance they cover."""
    sessions = samples.select(S).distinct()
    clean = ((F.col("sector") == 2) & (F.col("sector1_time") > 0)
             & (F.col("sector2_time") > 0) & (F.col("pit_status") == 0))
    laps = player_rows(samples).groupBy(S).agg(
        F.count_distinct(F.when(clean, F.col("current_lap_num"))).alias("lap_count"))
    out = sessions.join(laps, S, "left").join(facts.select(S, "track_length"), S, "left")
    lap_count = F.coalesce(F.col("lap_count"), F.lit(0)).cast("bigint")
    dist = (lap_count * F.col("track_length")).cast("bigint")
    return out.select(S, lap_count.alias("lap_count"), dist.alias("distance_driven"),
                      km_text(dist).alias("distance_text"))


def full_lap_distance(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the player's count of full clean laps and the distance driven."""
    t = Tables(spark, root)
    return full_lap_distance_of(materialized(tiers.lap_samples(t)), session_facts_of(tiers.incident_session_packets(t)))


def player_event_counts_of(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Race wins and fastest-lap events that went to the player, per session."""
    mine = F.col("vehicle_idx") == F.col("player_car_index")
    counts = events.groupBy(S).agg(
        F.count_if(mine & (F.col("event_string_code") == "RCWN")).alias("event_win"),
        F.count_if(mine & (F.col("event_string_code") == "FTLP")).alias("event_fastest_lap"),
    )
    return sessions.join(counts, S, "left").select(
        S,
        F.coalesce("event_win", F.lit(0)).cast("bigint").alias("event_win"),
        F.coalesce("event_fastest_lap", F.lit(0)).cast("bigint").alias("event_fastest_lap"),
    )


def player_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per session of the lap packets, the player's race wins and fastest-lap events."""
    t = Tables(spark, root)
    sessions = t.lap_packets.select(S).distinct()
    return player_event_counts_of(tiers.event_packets(t), sessions)


def player_profile_of(latest_participants: DataFrame, car_status: DataFrame) -> DataFrame:
    """The player's team, nationality and assists per session.

    Team and nationality come from the original slot ``player_car_index``
    of the last participant packet; assists from the same slot of the last
    serving-tier car status packet.  Out-of-range or empty slots give null.
    """
    p_el = element_type(latest_participants)
    slot = slot_at(F.col("cars"), F.col("player_car_index"), p_el)
    part = latest_participants.select(
        S, slot["team_id"].alias("team_id"), slot["nationality"].alias("nationality_id"))
    c_el = element_type(car_status)
    last_status = car_status.groupBy(S).agg(
        F.max_by(F.struct("player_car_index", "cars"), order_key()).alias("_l"))
    cslot = slot_at(F.col("_l.cars"), F.col("_l.player_car_index"), c_el)
    assists = last_status.select(
        S, cslot["traction_control"].alias("assist_traction_control"),
        cslot["anti_lock_brakes"].alias("assist_anti_lock_brakes"))
    return part.join(assists, S, "full").select(
        S, "team_id", "nationality_id", "assist_traction_control", "assist_anti_lock_brakes")


def player_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the player's last team, nationality, traction control and anti-lock."""
    t = Tables(spark, root)
    return player_profile_of(tiers.latest_participant_packets(t), tiers.downsampled_car_status(t))


def datapoint_count_of(t: Tables, samples: DataFrame | None = None,
                       incidents: DataFrame | None = None) -> DataFrame:
    """Serving-tier packets per session across all packet types."""
    lap = tiers.kept_lap_packets(t) if samples is None else samples.select(S, "ingest_seq")
    if incidents is None:
        incidents = tiers.incident_session_packets(t)
    parts = [
        lap.groupBy(S).agg(F.count_distinct("ingest_seq").alias("n")),
        tiers.downsampled_car_status(t).groupBy(S).agg(F.count(F.lit(1)).alias("n")),
        incidents.groupBy(S).agg(F.count(F.lit(1)).alias("n")),
        tiers.latest_participant_packets(t).groupBy(S).agg(F.count(F.lit(1)).alias("n")),
        tiers.event_packets(t).groupBy(S).agg(F.count(F.lit(1)).alias("n")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    total = union.groupBy(S).agg(F.sum("n").cast("bigint").alias("datapoint_count"))
    return total.select(S, "datapoint_count", count_text("datapoint_count").alias("datapoint_text"))


def datapoint_count(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the number of serving-tier packets across all packet types."""
    return datapoint_count_of(Tables(spark, root))


STATISTICS_COLUMNS = [
    "session_uid", "capture_id", "session_start", "session_type", "network_game", "track_id",
    "duration", "duration_text", "fastest_lap", "fastest_lap_text", "record_lap",
    "record_lap_text", "lap_count", "distance_driven", "distance_text", "event_win",
    "event_fastest_lap", "team_id", "nationality_id", "assist_traction_control",
    "assist_anti_lock_brakes", "datapoint_count", "datapoint_text",
]


def statistics_of(t: Tables, incidents: DataFrame | None = None, samples: DataFrame | None = None,
                  columns: list[str] = STATISTICS_COLUMNS) -> DataFrame:
    """One statistics row per session having a session packet (not yet stored).

    The serving-tier lap samples and session packets are each read by
    several summaries, so both are materialised once in the shared
    checkpoint folder (pass ``incidents`` or ``samples`` to reuse an existing copy).
    Summaries that hold none of the ``columns`` are left out.
    """
    if incidents is None:
        incidents = materialized(tiers.incident_session_packets(t))
    out = facts = session_facts_of(incidents)
    if samples is None:
        samples = materialized(tiers.lap_samples(t))
    summaries = [
        t.session_packets.groupBy(S).agg(F.min("capture_id").alias("capture_id")),
        player_lap_records_of(samples),
        full_lap_distance_of(samples, facts),
        player_event_counts_of(tiers.event_packets(t), facts.select(S)),
        player_profile_of(tiers.latest_participant_packets(t), tiers.downsampled_car_status(t)),
        datapoint_count_of(t, samples, incidents),
    ]
    for summary in summaries:
        if set(summary.columns) & set(columns) - {S}:
            out = out.join(summary, S, "left")
    return out.select(*columns)
