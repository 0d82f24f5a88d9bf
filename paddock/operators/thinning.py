"""Thinning of the full tier into the serving tier.

* Lap packets: keep a packet whole when any of its cars ends a run of one lap
  number or starts or ends a run of one positive pit status.
* Car status: the first packet of each rounded session second.
* Session packets: incidents (safety car, differing marshal flags) and each
  session's last packet.
* Participants: each session's last packet.

Run detection looks at neighbours in packet order, per session *and car*.
Packets amid others that are alike tell nothing of runs, so they are left out
before cars are unpacked; for this a session's packets are sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.cleaning import null_non_finite
from paddock.functions.formats import session_second
from paddock.operators.ordering import (
    drop_adjacent_repeats,
    drop_exact_repeats,
    first_per_group,
    last_order_key,
    order_key,
    ordered,
)
from paddock.operators.packets import clean_zones, explode_arrays, slot_arrays, with_session_type

CAR = ["session_uid", "car_idx"]


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """Exact repeats out of car samples, in the per-car window used next."""
    return drop_adjacent_repeats(samples, *CAR)


def packets_at_changes(packets: DataFrame, changing: list[str], present: list[str] = (), flashbacks: bool = True) -> DataFrame:
    """Flag ``kept`` for the packets next to a change, which tell as much of runs as all packets.

    ``packets`` come from ``slot_arrays``.  One isn't kept if the packets right before and after it in its
    session hold the same cars with equal ``changing`` fields and values in the same ``present`` ones.
    So each run of equal values keeps its first and last sample, for every car.  With ``flashbacks``
    all packets are kept that a flashback may have undone, and those that tell so:
    ``without_undone`` then finds the same among their samples as among all.
    """
    state, keep = ["car_idx", "occupied", *changing], F.lit(False)
    for name in present:
        kind = packets.schema[name].dataType.elementType
        packets = packets.withColumn(f"_has_{name}", F.transform(name, lambda v, kind=kind: null_non_finite(v, kind).isNotNull()))
        state.append(f"_has_{name}")
    if flashbacks:
        clock, session = F.col("session_time"), Window.partitionBy("session_uid")
        later = F.min(clock).over(session.orderBy(F.desc("frame_id")).rangeBetween(Window.unboundedPreceding, -1))
        earlier = F.max(clock).over(session.orderBy("frame_id").rangeBetween(Window.unboundedPreceding, -1))
        packets = packets.withColumn("_undone", F.coalesce(later < clock, F.lit(False))).withColumn(
            "_undoes", F.coalesce(earlier > clock, F.lit(False)))
        state.append("_undone")
        keep = F.col("_undone") | F.col("_undoes")
    w = ordered("session_uid")
    for beside in (F.lag, F.lead):
        keep = keep | beside("ingest_seq").over(w).isNull()
        for name in state:
            keep = keep | ~beside(name).over(w).eqNullSafe(F.col(name))
    return packets.withColumn("kept", keep)


def samples_at_changes(lap_packets: DataFrame, session_packets: DataFrame, changing: list[str],
                       present: list[str] = (), others: list[str] = (), flashbacks: bool = True) -> DataFrame:
    """The car samples of the packets that :func:`packets_at_changes` keeps, with all fields named.

    Sessions are sorted packet by packet, before their cars are unpacked.
    """
    header, fields = ["ingest_seq", "session_uid", "frame_id", "session_time", "player_car_index"], [*changing, *present, *others]
    kept = packets_at_changes(slot_arrays(lap_packets, header, fields), changing, present, flashbacks).where("kept")
    return explode_arrays(with_session_type(kept, session_packets), [*header, "session_type"], fields)


def mark_runs(samples: DataFrame) -> DataFrame:
    """Add run flags per car in packet order.

    * ``lap_end``: last sample of a consecutive run of one lap number (null
      equal to null); the car's final sample always ends a run.
    * ``lap_run_no``: 1-based number of the lap-number run.
    * ``pit_first`` / ``pit_last``: first / last sample of a consecutive run
      of one positive pit status; a null status ends a run and starts none.
    """
    w = ordered(*CAR)
    lap, pit = F.col("current_lap_num"), F.col("pit_status")
    nxt = F.lead(F.struct(lap.alias("v"))).over(w)
    prv = F.lag(F.struct(lap.alias("v"))).over(w)
    positive = F.coalesce(pit > 0, F.lit(False))
    return (
        samples.withColumn("lap_end", nxt.isNull() | ~lap.eqNullSafe(nxt["v"]))
        .withColumn("_lap_start", (prv.isNull() | ~lap.eqNullSafe(prv["v"])).cast("int"))
        .withColumn("lap_run_no", F.sum("_lap_start").over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint"))
        .withColumn("pit_first", positive & ~F.coalesce(F.lag(pit).over(w) == pit, F.lit(False)))
        .withColumn("pit_last", positive & ~F.coalesce(F.lead(pit).over(w) == pit, F.lit(False)))
        .drop("_lap_start")
    )


def thin_lap_samples(samples: DataFrame) -> DataFrame:
    """Samples of the lap packets kept for serving, with a ``selected`` flag.

    ``samples`` are cleaned full-tier samples (repeats may remain).  A
    packet is kept whole when any of its samples is selected; the packet
    level decision is a window over ``(session_uid, ingest_seq)``, whose
    groups are at most twenty rows.
    """
    marked = mark_runs(dedupe_samples(samples))
    selected = F.col("lap_end") | F.col("pit_first") | F.col("pit_last")
    keep = F.max(selected).over(Window.partitionBy("session_uid", "ingest_seq"))
    return (
        marked.withColumn("selected", selected)
        .withColumn("_keep", keep)
        .where("_keep")
        .drop("_keep", "lap_end", "lap_run_no", "pit_first", "pit_last")
    )


def kept_packets(samples: DataFrame) -> DataFrame:
    """Keys ``(session_uid, ingest_seq)`` of the packets in which some car ends or starts a run."""
    marked = mark_runs(dedupe_samples(samples))
    return marked.where(F.col("lap_end") | F.col("pit_first") | F.col("pit_last")).select(
        "session_uid", "ingest_seq").distinct()


def downsample_per_second(packets: DataFrame) -> DataFrame:
    """First packet of each rounded session second per session, with ``second``.

    Buckets span the session, so a second replayed after the game clock
    jumps back yields no further packet.  The window is partitioned by
    ``(session_uid, second)`` (many small groups) and limited to one row,
    which Spark also applies before the shuffle.
    """
    return first_per_group(
        packets.withColumn("second", session_second("session_time")),
        ["session_uid", "second"],
    )


def session_incidents(session_packets: DataFrame) -> DataFrame:
    """Session packets showing an incident, plus each session's last packet.

    Empty marshal zones are removed first.  A packet is kept when the
    safety car is out, its zones hold more than one distinct flag, or it is
    the session's last packet.  Adds ``zones_clean``, ``distinct_flags`` and
    ``is_last``.
    """
    pk = drop_exact_repeats(session_packets).withColumn("zones_clean", clean_zones(session_packets))
    pk = pk.withColumn(
        "distinct_flags",
        F.size(F.array_distinct(F.filter(F.col("zones_clean")["zone_flag"],
                                         lambda f: f.isNotNull()))).cast("bigint"),
    )
    last = last_order_key(pk, ["session_uid"])
    pk = pk.join(last, "session_uid", "left").withColumn(
        "is_last", order_key() == F.col("last_key")
    ).drop("last_key")
    keep = (F.coalesce(F.col("safety_car_status") != 0, F.lit(False))
            | (F.col("distinct_flags") > 1) | F.col("is_last"))
    return pk.where(keep)


def latest_packets(packets: DataFrame) -> DataFrame:
    """Each session's last packet in packet order."""
    return first_per_group(packets, ["session_uid"], last=True)
