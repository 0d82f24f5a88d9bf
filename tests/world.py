"""A small made-up season on disk: one race, one time trial, one session without laps."""

from __future__ import annotations

from datetime import datetime, timedelta

from paddock import schemas

from .builders import EMPTY_LAP_CAR, lap_car, session_packet, status_car

T0 = datetime(2026, 3, 2, 12, 0, 0)
RACE, TRIAL, IDLE = "o'1", "2", "3"
#: Lap times of the race's cars in slots 0 and 2; the first two sectors always take 30 and 31 s.
LAPS = {0: [90.0, 88.0, 89.5], 2: [91.0, 87.0, 92.0]}
EMPTY_PARTICIPANT = (0, 0, 0, 0, 0, "", 0)
EMPTY_STATUS = (0, 0, 0, 0.0, 0, 0, [0] * 4, [0] * 4)


def at(h, seconds):
    return (*h[:6], T0 + timedelta(seconds=seconds), *h[7:])


def race_laps():
    """Three samples a lap, one per sector, and one after the flag; car 2 pits during lap 2."""
    rows, seq = [], 0
    for lap in range(1, 5):
        for sector in range(3 if lap < 4 else 1):
            cars = [EMPTY_LAP_CAR] * 20
            for slot, times in LAPS.items():
                done = times[:lap - 1]
                now = times[lap - 1] if sector == 2 else 5.0 + 30 * sector
                cars[slot] = lap_car(lap=lap, sector=sector, pit=int(slot == 2 and lap == 2 and sector == 1),
                                     penalties=5 * (slot == 2), position=1 + slot // 2, current=now,
                                     last=done[-1] if done else 0.0, best=min(done, default=0.0),
                                     s1=30.0 if sector else 0.0, s2=31.0 if sector == 2 else 0.0)
            seq += 1
            rows.append(((seq, 2, RACE, seq * 10.0, seq, 0, T0 + timedelta(seconds=seq * 10), T0, "c1"), cars))
    return rows


def write_world(spark, root: str) -> str:
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")

    laps = race_laps()
    laps.append(((50, 2, TRIAL, 80.0, 1, 0, T0, T0, "c2"), [lap_car(sector=2, current=80.0, s1=30.0, s2=25.0)] + [EMPTY_LAP_CAR] * 19))
    save("lap_packets", [(*h, cars) for h, cars in laps], schemas.LAP_PACKETS)
    sessions = [at(session_packet(101, RACE, 0, 1, weather=0, air=20), 0), at(session_packet(102, RACE, 100, 11, weather=3, air=25), 100),
                at(session_packet(103, TRIAL, 80, 1, session_type=12, track_id=2, capture="c2"), 500),
                at(session_packet(104, IDLE, 1, 1, session_type=6, network=1, capture="c3"), 900)]
    save("session_packets", sessions, schemas.SESSION_PACKETS)
    status = [((200 + s, 7, RACE, s * 10.0, s, 0, T0, T0, "c1"),
               [status_car(16, tc=2, wear=(s, 2, 3, 4)), EMPTY_STATUS, status_car(17 if s < 6 else 18, wear=(s, s, s, s))])
              for s in range(1, 11)]
    save("car_status_packets", [(*h, cars) for h, cars in status], schemas.CAR_STATUS_PACKETS)
    save("event_packets", [(301, 3, RACE, 100.0, 10, 0, T0, T0, "c1", "RCWN", 0, None), (302, 3, RACE, 90.0, 9, 0, T0, T0, "c1", "FTLP", 2, 87.0)],
         schemas.EVENT_PACKETS)
    people = [(0, 255, 1, 44, 2, "Ada de Vries", 0), EMPTY_PARTICIPANT, (1, 7, 1, 5, 1, "Player", 1)]
    save("participant_packets", [(401, 4, RACE, 5.0, 1, 0, T0, T0, "c1", 2, people), (402, 4, TRIAL, 5.0, 1, 0, T0, T0, "c2", 1, people[:1])],
         schemas.PARTICIPANT_PACKETS)
    save("code_labels", [("team", "1", "Redline ", None), ("track", "1", "Lakeside", None), ("track", "2", "Hill", None)], schemas.CODE_LABELS)
    save("nationalities", [(1, "Danish", "Denmark", "DK"), (2, "Dutch", "Netherlands", "NL")], schemas.NATIONALITIES)
    save("raw_packets", [], schemas.RAW_PACKETS)
    return root
