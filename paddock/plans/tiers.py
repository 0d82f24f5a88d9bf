"""The full (cleaned) and serving (thinned) tiers, derived lazily from the parsed tables.

Every report reads the serving tier, as a dashboard would; a few history
queries (track records, lap-time quantiles) read the full tier.  Each
function returns a lazy DataFrame; callers compose them into one plan, and
Spark reuses shared shuffles inside that plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import labels
from paddock.functions.formats import session_second
from paddock.operators import thinning
from paddock.operators.ordering import drop_exact_repeats, without_undone
from paddock.operators.packets import (
    explode_arrays,
    explode_cars,
    first_session_type,
    lap_samples_full,
    participant_slots,
    slot_arrays,
)
from paddock.schemas import PARSED_TABLES
from paddock.sources.tables import Tables

class ServingTables(Tables):
    """A stored serving tier in place of the parsed tables; labels come from ``root``.

    Its packets are thinned and cleaned already, so the functions below take
    them as they are.
    """

    def __init__(self, stored: Tables, root: str):
        super().__init__(stored.spark, root)
        self._stored = stored

    def __getattr__(self, name: str) -> DataFrame:
        if name in PARSED_TABLES.values():
            return getattr(self._stored, name)
        return super().__getattr__(name)


def is_thinned(t: Tables) -> bool:
    return isinstance(t, ServingTables)


def clean_lap_samples(t: Tables, fields: list[str] | None = None) -> DataFrame:
    """Full-tier lap samples: one row per (ingest_seq, car_idx), repeats removed."""
    samples = lap_samples_full(t.lap_packets, t.session_packets, fields)
    return thinning.dedupe_samples(samples)


def driven_lap_samples(t: Tables, fields: list[str]) -> DataFrame:
    """The clean lap samples but for driving that a flashback undid.

    Repeats don't change what was undone, so they go last, in the order that
    readers of successive samples need next.
    """
    return thinning.dedupe_samples(without_undone(lap_samples_full(t.lap_packets, t.session_packets, fields)))


def changing_lap_samples(t: Tables, changing: list[str], present: list[str] = (), others: list[str] = ()) -> DataFrame:
    """The clean lap samples next to a change of some car's fields; see :func:`thinning.packets_at_changes`."""
    return thinning.dedupe_samples(thinning.samples_at_changes(t.lap_packets, t.session_packets, changing, present, others))


def kept_lap_packets(t: Tables) -> DataFrame:
    """``(session_uid, ingest_seq)`` of the serving tier's lap packets, found on two narrow fields."""
    return thinning.kept_packets(thinning.samples_at_changes(
        t.lap_packets, t.session_packets, ["current_lap_num", "pit_status"], flashbacks=False))


def thinned_lap_samples(t: Tables, fields: list[str] | None = None) -> DataFrame:
    """Samples of the serving tier's lap packets.

    The packets to keep are found first; only they are read and exploded
    with all ``fields``.
    """
    packets = t.lap_packets.join(kept_lap_packets(t), ["session_uid", "ingest_seq"], "left_semi")
    return lap_samples_full(drop_exact_repeats(packets), t.session_packets, fields)


REPORT_FIELDS = ["current_lap_num", "sector", "pit_status", "penalties", "car_position",
                 "current_lap_invalid", "current_lap_time", "last_lap_time", "best_lap_time",
                 "sector1_time", "sector2_time"]


def lap_samples(t: Tables) -> DataFrame:
    """Serving-tier lap samples, the base of every report."""
    header = ["ingest_seq", "session_uid", "frame_id", "session_time", "player_car_index"]
    samples = (explode_cars(t.lap_packets, header, REPORT_FIELDS) if is_thinned(t)
               else thinned_lap_samples(t, REPORT_FIELDS))
    return samples.select("ingest_seq", "car_idx", *header[1:], *REPORT_FIELDS)


def downsampled_car_status(t: Tables) -> DataFrame:
    """Serving-tier car status packets: first packet per rounded second."""
    if is_thinned(t):
        return t.car_status_packets.withColumn("second", session_second("session_time"))
    return thinning.downsample_per_second(t.car_status_packets)


def tyre_samples(t: Tables) -> DataFrame:
    """One row per car of the serving tier's car status packets, with its tyre."""
    header, compound = ["ingest_seq", "session_uid", "session_time"], ["tyre_visual_compound"]
    pk = slot_arrays(t.car_status_packets, [*header, "frame_id"], compound)
    if is_thinned(t):
        pk = pk.withColumn("second", session_second("session_time"))
    else:
        pk = thinning.downsample_per_second(pk).join(first_session_type(t.session_packets), "session_uid", "left")
    return explode_arrays(pk, [*header, "second"], compound, trim_time_trial=not is_thinned(t)).select(
        "ingest_seq", "car_idx", "session_uid", "second", F.col("tyre_visual_compound").alias("compound"),
        labels.decode("tyre_visual_compound", labels.TYRES).alias("tyre"),
    )


def incident_session_packets(t: Tables) -> DataFrame:
    """Serving-tier session packets (incidents plus each session's last)."""
    return t.session_packets if is_thinned(t) else thinning.session_incidents(t.session_packets)


def latest_participant_packets(t: Tables) -> DataFrame:
    """Serving-tier participant packets: each session's last one."""
    return t.participant_packets if is_thinned(t) else thinning.latest_packets(t.participant_packets)


def roster_slots(t: Tables) -> DataFrame:
    """Non-empty slots of each session's last participant packet."""
    pk = latest_participant_packets(t)
    return pk.select("session_uid", F.inline(participant_slots(pk)))


def event_packets(t: Tables) -> DataFrame:
    """Event packets, exact repeats removed (events are not thinned)."""
    return t.event_packets if is_thinned(t) else drop_exact_repeats(t.event_packets)

