"""Small made-up packet tables for operator tests (not real telemetry)."""

from __future__ import annotations

from datetime import datetime

from paddock import schemas

T0 = datetime(2026, 3, 2, 12, 0, 0)


def lap_car(lap=1, sector=0, pit=0, penalties=0, position=1, invalid=0, current=10.0,
            last=0.0, best=0.0, s1=0.0, s2=0.0, distance=1.0):
    return (lap, sector, pit, penalties, position, invalid, current, last, best, s1, s2, distance)


EMPTY_LAP_CAR = (0, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)


def header(seq, session="s1", time=0.0, frame=None, player=0, packet_id=2, capture="c1"):
    return (seq, packet_id, session, float(time), seq if frame is None else frame, player, T0, T0,
            capture)


def lap_packets(spark, rows):
    """``rows``: (header tuple, list of car tuples)."""
    return spark.createDataFrame([h + (cars,) for h, cars in rows], schemas.LAP_PACKETS)


def session_packet(seq, session="s1", time=0.0, frame=None, session_type=10, safety=0,
                   zones=((0.25, 0), (0.5, 0)), weather=0, track_id=1, track_length=5000,
                   network=0, air=20, track_temp=30, capture="c1"):
    h = header(seq, session, time, frame, packet_id=1, capture=capture)
    return h + (session_type, network, track_id, track_length, weather, air, track_temp, safety,
                5, 3600, 0, [tuple(z) for z in zones])


def session_packets(spark, rows):
    return spark.createDataFrame(rows, schemas.SESSION_PACKETS)


def status_car(compound=16, tc=0, abs_=0, fuel=10.0, wear=(0, 0, 0, 0), damage=(0, 0, 0, 0)):
    return (tc, abs_, 1, fuel, compound, compound, list(wear), list(damage))


def car_status_packets(spark, rows):
    return spark.createDataFrame([h + (cars,) for h, cars in rows], schemas.CAR_STATUS_PACKETS)
