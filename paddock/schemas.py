"""Declared schemas of the telemetry tables.

Tables are always read with these schemas so that Spark never infers types
from data (a 20-digit session id would otherwise become a decimal, and
digit-only partition values would become numbers).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import types as T

from paddock.sources.binary import LAYOUTS_2019

L = T.LongType()
D = T.DoubleType()
S = T.StringType()
TS = T.TimestampType()

# Packet ids of the game's packet types, with the name of each parsed table.
PACKET_TYPES = {
    0: "motion",
    1: "session",
    2: "lap",
    3: "event",
    4: "participant",
    5: "car_setup",
    6: "car_telemetry",
    7: "car_status",
}

# The five packet types that are parsed into tables, by packet id.
PARSED_TABLES = {
    1: "session_packets",
    2: "lap_packets",
    3: "event_packets",
    4: "participant_packets",
    7: "car_status_packets",
}

# All types that raw records are converted to, by packet id.
CONVERTED_TABLES = PARSED_TABLES | {
    0: "motion_packets",
    5: "car_setup_packets",
    6: "car_telemetry_packets",
}

# Sort key of a session's packets: game frame, then game clock, then source
# offset, which breaks ties between packets of one frame and redeliveries.
ORDER_COLUMNS = ("frame_id", "session_time", "ingest_seq")

HEADER_FIELDS = [
    T.StructField("ingest_seq", L),
    T.StructField("packet_id", L),
    T.StructField("session_uid", S),
    T.StructField("session_time", D),
    T.StructField("frame_id", L),
    T.StructField("player_car_index", L),
    T.StructField("publish_time", TS),
    T.StructField("insert_time", TS),
    T.StructField("capture_id", S),
]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


LAP_CAR = _struct(
    ("current_lap_num", L),
    ("sector", L),
    ("pit_status", L),
    ("penalties", L),
    ("car_position", L),
    ("current_lap_invalid", L),
    ("current_lap_time", D),
    ("last_lap_time", D),
    ("best_lap_time", D),
    ("sector1_time", D),
    ("sector2_time", D),
    ("lap_distance", D),
)

CAR_STATUS_CAR = _struct(
    ("traction_control", L),
    ("anti_lock_brakes", L),
    ("fuel_mix", L),
    ("fuel_in_tank", D),
    ("tyre_actual_compound", L),
    ("tyre_visual_compound", L),
    ("tyres_wear", T.ArrayType(L)),
    ("tyres_damage", T.ArrayType(L)),
)

PARTICIPANT_CAR = _struct(
    ("ai_controlled", L),
    ("driver_id", L),
    ("team_id", L),
    ("race_number", L),
    ("nationality", L),
    ("name", S),
    ("your_telemetry", L),
)

MARSHAL_ZONE = _struct(("zone_start", D), ("zone_flag", L))

LAP_PACKETS = T.StructType(HEADER_FIELDS + [T.StructField("cars", T.ArrayType(LAP_CAR))])
CAR_STATUS_PACKETS = T.StructType(
    HEADER_FIELDS + [T.StructField("cars", T.ArrayType(CAR_STATUS_CAR))]
)
PARTICIPANT_PACKETS = T.StructType(
    HEADER_FIELDS
    + [
        T.StructField("num_active_cars", L),
        T.StructField("cars", T.ArrayType(PARTICIPANT_CAR)),
    ]
)
SESSION_PACKETS = T.StructType(
    HEADER_FIELDS
    + [
        T.StructField(n, L)
        for n in (
            "session_type",
            "network_game",
            "track_id",
            "track_length",
            "weather",
            "air_temperature",
            "track_temperature",
            "safety_car_status",
            "total_laps",
            "session_duration",
            "session_time_left",
        )
    ]
    + [T.StructField("marshal_zones", T.ArrayType(MARSHAL_ZONE))]
)
EVENT_PACKETS = T.StructType(
    HEADER_FIELDS
    + [
        T.StructField("event_string_code", S),
        T.StructField("vehicle_idx", L),
        T.StructField("lap_time", D),
    ]
)
RAW_PACKETS = _struct(
    ("ingest_seq", L), ("capture_id", S), ("publish_time", TS), ("packet_encoded", S)
)
CODE_LABELS = _struct(("kind", S), ("code", S), ("value", S), ("description", S))
NATIONALITIES = _struct(
    ("nationality_id", L), ("nationality", S), ("country", S), ("country_code", S)
)

TABLE_SCHEMAS = {
    "lap_packets": LAP_PACKETS,
    "car_status_packets": CAR_STATUS_PACKETS,
    "participant_packets": PARTICIPANT_PACKETS,
    "session_packets": SESSION_PACKETS,
    "event_packets": EVENT_PACKETS,
    "raw_packets": RAW_PACKETS,
    "code_labels": CODE_LABELS,
    "nationalities": NATIONALITIES,
}

# JSON payload schemas, with the game's camelCase names.  Numbers that the
# game sends as 32-bit floats are read as doubles; the session id, an
# unsigned 64-bit integer, is read as a 20-digit decimal.
PAYLOAD_HEADER = _struct(
    ("packetFormat", L),
    ("gameMajorVersion", L),
    ("gameMinorVersion", L),
    ("packetVersion", L),
    ("packetId", L),
    ("sessionUID", T.DecimalType(20, 0)),
    ("sessionTime", D),
    ("frameIdentifier", L),
    ("playerCarIndex", L),
)

PAYLOAD_LAP_CAR = _struct(
    ("currentLapNum", L),
    ("sector", L),
    ("pitStatus", L),
    ("penalties", L),
    ("carPosition", L),
    ("currentLapInvalid", L),
    ("currentLapTime", D),
    ("lastLapTime", D),
    ("bestLapTime", D),
    ("sector1Time", D),
    ("sector2Time", D),
    ("lapDistance", D),
)
PAYLOAD_CAR_STATUS_CAR = _struct(
    ("tractionControl", L),
    ("antiLockBrakes", L),
    ("fuelMix", L),
    ("fuelInTank", D),
    ("tyreActualCompound", L),
    ("tyreVisualCompound", L),
    ("tyresWear", T.ArrayType(L)),
    ("tyresDamage", T.ArrayType(L)),
)
PAYLOAD_PARTICIPANT_CAR = _struct(
    ("aiControlled", L),
    ("driverId", L),
    ("teamId", L),
    ("raceNumber", L),
    ("nationality", L),
    ("name", S),
    ("yourTelemetry", L),
)
PAYLOAD_MARSHAL_ZONE = _struct(("zoneStart", D), ("zoneFlag", L))

PAYLOADS = {
    1: T.StructType(
        [T.StructField("header", PAYLOAD_HEADER)]
        + [
            T.StructField(n, L)
            for n in (
                "weather",
                "trackTemperature",
                "airTemperature",
                "totalLaps",
                "trackLength",
                "sessionType",
                "trackId",
                "networkGame",
                "safetyCarStatus",
                "sessionDuration",
                "sessionTimeLeft",
                "numMarshalZones",
            )
        ]
        + [T.StructField("marshalZones", T.ArrayType(PAYLOAD_MARSHAL_ZONE))]
    ),
    2: _struct(("header", PAYLOAD_HEADER), ("lapData", T.ArrayType(PAYLOAD_LAP_CAR))),
    3: _struct(
        ("header", PAYLOAD_HEADER),
        ("eventStringCode", S),
        ("vehicleIdx", L),
        ("lapTime", D),
    ),
    4: _struct(
        ("header", PAYLOAD_HEADER),
        ("numActiveCars", L),
        ("participants", T.ArrayType(PAYLOAD_PARTICIPANT_CAR)),
    ),
    7: _struct(
        ("header", PAYLOAD_HEADER),
        ("carStatusData", T.ArrayType(PAYLOAD_CAR_STATUS_CAR)),
    ),
}

# Name of the per-car list inside each payload type.
PAYLOAD_CAR_LISTS = {
    0: "carMotionData",
    2: "lapData",
    4: "participants",
    5: "carSetups",
    6: "carTelemetryData",
    7: "carStatusData",
}


def camel(name: str) -> str:
    """snake_case to the game's camelCase."""
    first, *rest = name.split("_")
    return first + "".join("RPM" if part == "rpm" else part.capitalize() for part in rest)


def _fields(record: np.dtype, rename=str) -> list[T.StructField]:
    """The fields of a binary record; four wheel values are a list."""
    out = []
    for name in record.names or ():
        kind = D if record.fields[name][0].base.kind == "f" else L
        out.append(T.StructField(rename(name), T.ArrayType(kind) if record.fields[name][0].shape else kind))
    return out


# Motion, setup and telemetry packets have the same fields in both formats.
for _id in (0, 5, 6):
    _layout = LAYOUTS_2019[_id]
    PAYLOADS[_id] = T.StructType(
        [T.StructField("header", PAYLOAD_HEADER),
         T.StructField(PAYLOAD_CAR_LISTS[_id], T.ArrayType(T.StructType(_fields(_layout.car, camel))))]
        + _fields(_layout.player, camel))
    TABLE_SCHEMAS[CONVERTED_TABLES[_id]] = T.StructType(
        HEADER_FIELDS + [T.StructField("cars", T.ArrayType(T.StructType(_fields(_layout.car))))]
        + _fields(_layout.player))
