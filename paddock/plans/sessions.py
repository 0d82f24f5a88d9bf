"""Session list, overview totals, facets, session header and history queries.

These read the per-session statistics rows (one row per session) and the
serving-tier session packets.  Numbering the whole session list uses a
distributed global position (range partitioning plus per-partition offsets),
never a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import labels
from paddock.functions.formats import (
    count_text,
    degrees_text,
    duration_text,
    km_text,
    position_text,
)
from paddock.operators.dims import attach_label, nationality_table
from paddock.operators.ordering import global_position, order_key
from paddock.operators.packets import lap_samples_full
from paddock.plans import tiers
from paddock.plans.reports import field_laps_of
from paddock.plans.statistics import session_facts_of, statistics_of
from paddock.sources.storage import materialized
from paddock.sources.tables import SessionTables, Tables

S = "session_uid"
PAGE_SIZE = 10


def session_conditions_of(incidents: DataFrame) -> DataFrame:
    """Final weather and track length, hottest temperatures and every weather seen."""
    agg = incidents.groupBy(S).agg(
        F.max_by(F.struct("weather", "track_length"), order_key()).alias("_l"),
        F.max("air_temperature").alias("max_air_temperature"),
        F.max("track_temperature").alias("max_track_temperature"),
        F.array_sort(F.collect_set("weather")).alias("weathers"),
    )
    return agg.select(
        S, F.col("_l.weather").alias("weather"),
        labels.decode(F.col("_l.weather"), labels.WEATHER).alias("weather_label"),
        F.col("_l.track_length").alias("track_length"),
        "max_air_temperature", "max_track_temperature", "weathers",
    )


def session_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Per session: final weather and length, hottest temperatures, weathers seen."""
    return session_conditions_of(tiers.incident_session_packets(Tables(spark, root)))


def session_titles(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the display name and the category of its session type."""
    facts = session_facts_of(tiers.incident_session_packets(Tables(spark, root)))
    return facts.select(S, "session_type", labels.session_title("session_type").alias("title"),
                        labels.session_category("session_type").alias("category"))


def career_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals over all sessions: count, wins, fastest laps, time, distance, datapoints."""
    st = statistics_of(Tables(spark, root))
    def z(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    agg = st.agg(
        F.count(F.lit(1)).alias("sessions"), z("event_win").alias("wins"),
        z("event_fastest_lap").alias("fastest_laps"), z("duration").alias("total_duration"),
        z("distance_driven").alias("distance"), z("datapoint_count").alias("datapoints"),
    )
    return agg.select(
        "sessions", "wins", "fastest_laps", "total_duration",
        duration_text("total_duration").alias("total_duration_text"),
        "distance", km_text("distance").alias("distance_text"),
        "datapoints", count_text("datapoints").alias("datapoint_text"),
    )


def facet_counts_of(st: DataFrame) -> DataFrame:
    counts = st.agg(
        F.count(F.lit(1)).alias("All Sessions"),
        F.count_if(F.col("network_game") > 0).alias("Online"),
        F.count_if(F.col("network_game") == 0).alias("Offline"),
        *[F.count_if(F.col("session_type").between(lo, hi)).alias(name)
          for name, lo, hi in labels.SESSION_CATEGORIES],
    )
    return counts.unpivot([], list(labels.FACETS), "facet", "sessions").select(
        "facet", F.col("sessions").cast("bigint"))


def facet_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions in seven overlapping facets: all, online, offline and four categories."""
    return facet_counts_of(statistics_of(Tables(spark, root)))


def latest_session(spark: SparkSession, root: str) -> DataFrame:
    """The newest session's duration, distance and datapoints (a top-1 report)."""
    st = statistics_of(Tables(spark, root))
    return st.orderBy(F.col("session_start").desc_nulls_last(), F.col(S)).limit(1).select(
        S, "session_start", "duration_text", "distance_text", "datapoint_text")


def session_list_unnumbered(t: Tables) -> DataFrame:
    incidents = materialized(tiers.incident_session_packets(t))
    st = statistics_of(t, incidents)
    cond = session_conditions_of(incidents).select(S, "weather_label")
    df = st.join(cond, S, "left")
    df = attach_label(df, t.code_labels, "team", "team_id", "team", how="inner")
    df = attach_label(df, t.code_labels, "track", "track_id", "track", how="inner")
    nat = nationality_table(t.nationalities).select(
        F.col("nationality_id").alias("_nid"), F.col("nationality"))
    return df.join(nat, df["nationality_id"] == nat["_nid"], "inner").drop("_nid")


def list_order() -> list:
    """Session-list order: newest start first, then session id."""
    return [F.col("session_start").desc(), F.col(S).asc()]


def session_list_of(t: Tables) -> DataFrame:
    df = global_position(session_list_unnumbered(t), list_order())
    return df.select(
        "position", position_text("position").alias("position_text"), "session_start", "team",
        "nationality", "track", "lap_count", "duration_text", "fastest_lap_text",
        "weather_label", S, "session_type", "network_game",
    )


def session_list(spark: SparkSession, root: str) -> DataFrame:
    """All sessions newest first with position, start, team, track, laps and weather."""
    return session_list_of(Tables(spark, root)).drop("session_type", "network_game")


def sessions_by_facet(spark: SparkSession, root: str) -> DataFrame:
    """The session list restricted to each facet and numbered again from 1."""
    sl = session_list_of(Tables(spark, root))
    per_facet = sl.select(
        S, "session_start", "position",
        F.explode(labels.facets_of("session_type", "network_game")).alias("facet"))
    ranked = global_position(per_facet.withColumnRenamed("position", "_list_pos"),
                             [F.col("_list_pos")], name="position", groups=["facet"])
    return ranked.select("facet", "position", S)


def session_list_page(spark: SparkSession, root: str) -> DataFrame:
    """Page (of ten rows, from 0) and page count of every session-list row."""
    sl = session_list_of(Tables(spark, root)).select("position", S)
    n = sl.agg(F.count(F.lit(1))).scalar()
    pages = F.greatest(F.lit(1), F.ceil(n / F.lit(PAGE_SIZE))).cast("bigint")
    return sl.select(
        "position", S,
        F.floor((F.col("position") - 1) / F.lit(PAGE_SIZE)).cast("bigint").alias("page"),
        pages.alias("pages"))


def session_list_page_rows(session_list_pages: DataFrame, page: int) -> DataFrame:
    """Rows of one page in position order (a filter on the page column)."""
    return session_list_pages.where(F.col("page") == page).orderBy("position")


def session_header(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the detail header: start, track, duration, temperatures, assists."""
    t = Tables(spark, root)
    incidents = materialized(tiers.incident_session_packets(t))
    st = statistics_of(t, incidents)
    cond = session_conditions_of(incidents)
    df = st.join(cond.select(S, "max_air_temperature", "max_track_temperature", "track_length",
                             "weather_label"), S, "left")
    df = attach_label(df, t.code_labels, "track", "track_id", "track", how="left")
    return df.select(
        S, "session_start", "track", "duration_text", "distance_text", "datapoint_text",
        "record_lap_text", degrees_text("max_air_temperature").alias("air_temperature"),
        degrees_text("max_track_temperature").alias("track_temperature"), "track_length",
        "weather_label",
        labels.decode("assist_traction_control", labels.TRACTION_CONTROL).alias("traction"),
        labels.decode("assist_anti_lock_brakes", labels.ANTI_LOCK_BRAKES).alias("anti_lock"),
    )


def session_lookup_for(spark: SparkSession, root: str, session_uid: str) -> DataFrame:
    """Serving-tier lap samples of one session; the id is a value that every scan filters by."""
    one = SessionTables(Tables(spark, root), lambda df: df.where(F.col(S) == F.lit(session_uid)))
    return tiers.lap_samples(one).select("ingest_seq", "car_idx", "frame_id", "current_lap_num", "current_lap_time")


def session_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Lap samples of the session that started last, the first id of equals."""
    facts = session_facts_of(tiers.incident_session_packets(Tables(spark, root)))
    newest = facts.orderBy(F.col("session_start").desc_nulls_last(), S).select(S).first()
    return session_lookup_for(spark, root, newest[0] if newest else "")


def track_of_sessions(session_packets: DataFrame) -> DataFrame:
    """``(session_uid, track_id)`` from each session's last session packet."""
    return session_packets.groupBy(S).agg(F.max_by("track_id", order_key()).alias("track_id"))


def track_records(spark: SparkSession, root: str) -> DataFrame:
    """Per track, the fastest official lap over the full tier and every holder."""
    t = Tables(spark, root)
    # repeated packets change neither a minimum nor who holds it
    samples = lap_samples_full(t.lap_packets, t.session_packets, ["last_lap_time"]).where("last_lap_time > 0")
    tracked = samples.join(track_of_sessions(t.session_packets), S, "inner")
    holders = tracked.groupBy("track_id", S, "car_idx").agg(
        F.min("last_lap_time").alias("best"))
    records = holders.groupBy("track_id").agg(F.min("best").alias("record_lap"))
    out = holders.join(records.withColumnRenamed("track_id", "_track"), (F.col("_track").eqNullSafe(F.col("track_id")))
                       & (F.col("best") == F.col("record_lap"))).drop("_track")
    out = attach_label(out, t.code_labels, "track", "track_id", "track", how="left")
    return out.select("track_id", "track", "record_lap", S, "car_idx")


def lap_time_quantiles_by_track(spark: SparkSession, root: str,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed lap times per track.

    ``percentile_approx`` merges per-task summaries, so a popular track is
    pre-aggregated in every task; its rank error is at most
    ``laps / accuracy``.
    """
    t = Tables(spark, root)
    samples = lap_samples_full(t.lap_packets, t.session_packets, ["current_lap_num", "last_lap_time"])
    laps = samples.where(F.col("last_lap_time") > 0).select(
        S, "car_idx", "current_lap_num", "last_lap_time").distinct()
    tracked = laps.join(track_of_sessions(t.session_packets), S, "inner")
    return tracked.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("last_lap_time", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select("track_id", "laps", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"))


def record_lap_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Samples carrying the session's record lap where it beats every own lap shown."""
    t = Tables(spark, root)
    samples = materialized(tiers.lap_samples(t))
    st = statistics_of(t, samples=samples, columns=[S, "record_lap"]).where(F.col("record_lap").isNotNull())
    own_best = field_laps_of(t, samples).where(F.col("own")).groupBy(S).agg(
        F.min("lap_time").alias("_own_best"))
    chosen = st.join(own_best, S, "left").where(
        F.col("_own_best").isNull() | (F.col("record_lap") < F.col("_own_best")))
    return samples.join(chosen.select(S, "record_lap"), S, "inner").where(
        F.col("current_lap_time") == F.col("record_lap")).select(
        S, "ingest_seq", "car_idx", "current_lap_num", "current_lap_time")

