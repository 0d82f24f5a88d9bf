"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant is a complete query over the telemetry tables registered as
views under their own names.  The test suite runs them with DuckDB and
compares the results with the Spark jobs; they are written independently of
the DataFrame code, directly from the definitions in the docstrings.
"""

from __future__ import annotations

_ORD = "frame_id, session_time, ingest_seq"

_LAP_FIELDS = ["current_lap_num", "sector", "pit_status", "penalties", "car_position",
               "current_lap_invalid", "current_lap_time", "last_lap_time", "best_lap_time",
               "sector1_time", "sector2_time", "lap_distance"]
_LAP_DOUBLES = {"current_lap_time", "last_lap_time", "best_lap_time", "sector1_time",
                "sector2_time", "lap_distance"}


def _lap_field(f: str) -> str:
    if f in _LAP_DOUBLES:
        return (f"CASE WHEN isnan(c.{f}) OR isinf(c.{f}) THEN NULL ELSE c.{f} END AS {f}")
    return f"c.{f} AS {f}"


_EMPTY_LAP_SLOT = " AND ".join(f"coalesce(c.{f} = 0, true)" for f in _LAP_FIELDS)

# Cleaned full-tier lap samples: copies removed, empty slots dropped, car_idx
# kept, non-finite doubles null, time trials trimmed to the lowest slot.
CLEAN_LAP_SAMPLES_CTE = f"""
lp AS (SELECT DISTINCT ON (ingest_seq) * FROM lap_packets),
first_type AS (
  SELECT session_uid, session_type FROM (
    SELECT session_uid, session_type,
           row_number() OVER (PARTITION BY session_uid ORDER BY {_ORD}) AS rn
    FROM session_packets) WHERE rn = 1),
slots AS (
  SELECT lp.ingest_seq, lp.session_uid, lp.frame_id, lp.session_time, lp.player_car_index,
         ft.session_type, CAST(r.idx AS INTEGER) AS car_idx, lp.cars[r.idx + 1] AS c
  FROM lp LEFT JOIN first_type ft USING (session_uid),
       LATERAL (SELECT unnest(range(len(lp.cars))) AS idx) r),
kept_slots AS (
  SELECT * FROM slots WHERE NOT ({_EMPTY_LAP_SLOT})
  QUALIFY session_type IS DISTINCT FROM 12
       OR car_idx = min(car_idx) OVER (PARTITION BY ingest_seq)),
clean_lap_samples AS (
  SELECT ingest_seq, car_idx, session_uid, frame_id, session_time, player_car_index,
         {", ".join(_lap_field(f) for f in _LAP_FIELDS)}, session_type
  FROM kept_slots)
"""

# Serving-tier lap samples: packets where some car ends a lap-number run or
# starts/ends a run of one positive pit status, kept with all their cars.
LAP_SAMPLES_CTE = CLEAN_LAP_SAMPLES_CTE + f""",
marked AS (
  SELECT *,
    lead(ingest_seq) OVER w IS NULL
      OR current_lap_num IS DISTINCT FROM lead(current_lap_num) OVER w
      OR (coalesce(pit_status > 0, false)
          AND (lag(pit_status) OVER w IS DISTINCT FROM pit_status
               OR lead(pit_status) OVER w IS DISTINCT FROM pit_status)) AS selected
  FROM clean_lap_samples
  WINDOW w AS (PARTITION BY session_uid, car_idx ORDER BY {_ORD})),
lap_samples AS (
  SELECT * FROM marked QUALIFY bool_or(selected) OVER (PARTITION BY ingest_seq))
"""

LAP_SAMPLES_SQL = "WITH " + LAP_SAMPLES_CTE + """
SELECT ingest_seq, car_idx, session_uid, frame_id, session_time, player_car_index,
       current_lap_num, sector, pit_status, penalties, car_position, current_lap_invalid,
       current_lap_time, last_lap_time, best_lap_time, sector1_time, sector2_time
FROM lap_samples
"""

THIN_LAP_PACKETS_SQL = "WITH " + LAP_SAMPLES_CTE + """
SELECT ingest_seq, car_idx, session_uid, frame_id, session_time, current_lap_num, pit_status,
       selected
FROM lap_samples
"""

CLEAN_LAP_SAMPLES_SQL = "WITH " + CLEAN_LAP_SAMPLES_CTE + f"""
SELECT ingest_seq, car_idx, session_uid, frame_id, session_time,
       {", ".join(_LAP_FIELDS)}, session_type
FROM clean_lap_samples
"""

# MM:SS.mmm of a lap time: rounded to microseconds, truncated to milliseconds.
_LAP_TEXT = """CASE WHEN {x} IS NULL THEN NULL ELSE
  lpad(CAST((CAST(round_even({x} * 1000000, 0) AS BIGINT) // 1000) // 60000 AS VARCHAR), 2, '0')
  || ':' || lpad(CAST(((CAST(round_even({x} * 1000000, 0) AS BIGINT) // 1000) % 60000) // 1000 AS VARCHAR), 2, '0')
  || '.' || lpad(CAST((CAST(round_even({x} * 1000000, 0) AS BIGINT) // 1000) % 1000 AS VARCHAR), 3, '0')
END"""

DRIVER_FASTEST_LAP_CTE = LAP_SAMPLES_CTE + f""",
timed_ends AS (
  SELECT * FROM lap_samples
  WHERE sector = 2 AND pit_status = 0 AND current_lap_time > 60
  QUALIFY row_number() OVER (PARTITION BY session_uid, car_idx, current_lap_num
                             ORDER BY frame_id DESC, session_time DESC, ingest_seq DESC) = 1),
fastest AS (
  SELECT session_uid, car_idx, min(current_lap_time) AS fastest_lap
  FROM timed_ends GROUP BY session_uid, car_idx),
driver_fastest_lap AS (
  SELECT s.session_uid, s.car_idx, f.fastest_lap,
         {_LAP_TEXT.format(x="f.fastest_lap")} AS fastest_lap_text,
         min(CASE WHEN s.last_lap_time > 0 THEN s.last_lap_time END) AS official_fastest_lap
  FROM lap_samples s LEFT JOIN fastest f USING (session_uid, car_idx)
  GROUP BY s.session_uid, s.car_idx, f.fastest_lap)
"""

DRIVER_FASTEST_LAP_SQL = "WITH " + DRIVER_FASTEST_LAP_CTE + """
SELECT session_uid, car_idx, fastest_lap, fastest_lap_text, official_fastest_lap
FROM driver_fastest_lap
"""

PACKET_SEQUENCE_SQL = f"""
SELECT ingest_seq, session_uid, frame_id, session_time,
       row_number() OVER (PARTITION BY session_uid ORDER BY {_ORD}) AS seq
FROM (SELECT DISTINCT ON (ingest_seq) ingest_seq, session_uid, frame_id, session_time
      FROM lap_packets)
"""

DOWNSAMPLE_CAR_STATUS_SQL = f"""
SELECT ingest_seq, session_uid, second, frame_id, session_time FROM (
  SELECT ingest_seq, session_uid, CAST(round_even(session_time, 0) AS BIGINT) AS second,
         frame_id, session_time,
         row_number() OVER (PARTITION BY session_uid, round_even(session_time, 0)
                            ORDER BY {_ORD}) AS rn
  FROM car_status_packets)
WHERE rn = 1
"""

_ZONES = ("list_filter(marshal_zones, lambda z: NOT (coalesce(z.zone_start = 0, true)"
          " AND coalesce(z.zone_flag = 0, true)))")

SESSION_INCIDENTS_CTE = f"""
sp AS (SELECT DISTINCT ON (ingest_seq) * FROM session_packets),
flagged AS (
  SELECT *,
    CAST(len(list_distinct(list_filter(list_transform({_ZONES}, lambda z: z.zone_flag),
                                       lambda f: f IS NOT NULL))) AS BIGINT) AS distinct_flags,
    row_number() OVER (PARTITION BY session_uid
                       ORDER BY frame_id DESC, session_time DESC, ingest_seq DESC) = 1 AS is_last
  FROM sp),
incidents AS (
  SELECT * FROM flagged
  WHERE coalesce(safety_car_status <> 0, false) OR distinct_flags > 1 OR is_last)
"""

SESSION_INCIDENTS_SQL = "WITH " + SESSION_INCIDENTS_CTE + """
SELECT ingest_seq, session_uid, frame_id, safety_car_status, distinct_flags, is_last
FROM incidents
"""

SESSION_FACTS_SQL = "WITH " + SESSION_INCIDENTS_CTE + """
SELECT session_uid, session_type, network_game, track_id, track_length, weather,
       CAST(round_even(session_time, 0) AS BIGINT) AS duration,
       publish_time - to_seconds(CAST(round_even(session_time, 0) AS BIGINT)) AS session_start,
       lpad(CAST(CAST(round_even(session_time, 0) AS BIGINT) // 3600 AS VARCHAR), 2, '0') || 'h '
       || lpad(CAST((CAST(round_even(session_time, 0) AS BIGINT) % 3600) // 60 AS VARCHAR), 2, '0') || 'm '
       || lpad(CAST(CAST(round_even(session_time, 0) AS BIGINT) % 60 AS VARCHAR), 2, '0') || 's'
       AS duration_text
FROM incidents WHERE is_last
"""

LATEST_PARTICIPANTS_SQL = """
SELECT session_uid, ingest_seq, frame_id, session_time, num_active_cars FROM (
  SELECT *, row_number() OVER (PARTITION BY session_uid
                               ORDER BY frame_id DESC, session_time DESC, ingest_seq DESC) AS rn
  FROM participant_packets)
WHERE rn = 1
"""

PACKET_BATCHES_SQL = """
WITH all_packets AS (
  SELECT DISTINCT ON (ingest_seq) 1 AS packet_id, session_uid, publish_time, frame_id, ingest_seq FROM session_packets
  UNION ALL SELECT DISTINCT ON (ingest_seq) 2, session_uid, publish_time, frame_id, ingest_seq FROM lap_packets
  UNION ALL SELECT DISTINCT ON (ingest_seq) 3, session_uid, publish_time, frame_id, ingest_seq FROM event_packets
  UNION ALL SELECT DISTINCT ON (ingest_seq) 4, session_uid, publish_time, frame_id, ingest_seq FROM participant_packets
  UNION ALL SELECT DISTINCT ON (ingest_seq) 7, session_uid, publish_time, frame_id, ingest_seq FROM car_status_packets)
SELECT CAST(packet_id AS BIGINT) AS packet_id, session_uid, count(*) AS packets,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish,
       min(frame_id) AS first_frame, max(frame_id) AS last_frame
FROM all_packets GROUP BY packet_id, session_uid
"""

PENDING_CAPTURES_SQL = """
SELECT capture_id, count(*) AS records, min(publish_time) AS first_publish,
       max(publish_time) AS last_publish
FROM raw_packets
WHERE capture_id NOT IN (
  SELECT capture_id FROM lap_packets UNION SELECT capture_id FROM session_packets
  UNION SELECT capture_id FROM event_packets UNION SELECT capture_id FROM participant_packets
  UNION SELECT capture_id FROM car_status_packets)
GROUP BY capture_id
"""

PLAYER_EVENT_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT ON (ingest_seq) * FROM event_packets)
SELECT s.session_uid,
       CAST(count(*) FILTER (WHERE ev.event_string_code = 'RCWN'
                             AND ev.vehicle_idx = ev.player_car_index) AS BIGINT) AS event_win,
       CAST(count(*) FILTER (WHERE ev.event_string_code = 'FTLP'
                             AND ev.vehicle_idx = ev.player_car_index) AS BIGINT) AS event_fastest_lap
FROM (SELECT DISTINCT session_uid FROM lap_packets) s
LEFT JOIN ev USING (session_uid)
GROUP BY s.session_uid
"""

RACE_TOTAL_TIME_SQL = "WITH " + SESSION_INCIDENTS_CTE + "," + LAP_SAMPLES_CTE + f""",
races AS (SELECT session_uid FROM incidents WHERE is_last AND session_type IN (10, 11)),
s2 AS (SELECT * FROM lap_samples WHERE sector = 2 AND session_uid IN (SELECT session_uid FROM races)),
ends AS (
  SELECT * FROM s2
  QUALIFY row_number() OVER (PARTITION BY session_uid, car_idx, current_lap_num
                             ORDER BY frame_id DESC, session_time DESC, ingest_seq DESC) = 1),
sums AS (
  SELECT session_uid, car_idx,
         arg_min(current_lap_time, [frame_id, session_time, ingest_seq]) AS first_current,
         arg_max(current_lap_time, [frame_id, session_time, ingest_seq]) AS last_current,
         CASE WHEN count(last_lap_time) = count(*) THEN sum(last_lap_time) END AS sum_last
  FROM ends GROUP BY session_uid, car_idx),
summary AS (
  SELECT session_uid, car_idx, max(current_lap_num) AS laps, max(penalties) AS penalties
  FROM s2 GROUP BY session_uid, car_idx)
SELECT m.session_uid, m.car_idx, m.laps, m.penalties,
       x.first_current + x.sum_last + m.penalties AS total_time,
       x.sum_last + x.last_current + m.penalties AS elapsed_time
FROM summary m LEFT JOIN sums x USING (session_uid, car_idx)
"""

REFERENCE_SQL = {
    "lap_samples": LAP_SAMPLES_SQL,
    "thin_lap_packets": THIN_LAP_PACKETS_SQL,
    "clean_lap_samples": CLEAN_LAP_SAMPLES_SQL,
    "driver_fastest_lap": DRIVER_FASTEST_LAP_SQL,
    "packet_sequence": PACKET_SEQUENCE_SQL,
    "downsample_car_status": DOWNSAMPLE_CAR_STATUS_SQL,
    "session_incidents": SESSION_INCIDENTS_SQL,
    "session_facts": SESSION_FACTS_SQL,
    "latest_participants": LATEST_PARTICIPANTS_SQL,
    "packet_batches": PACKET_BATCHES_SQL,
    "pending_captures": PENDING_CAPTURES_SQL,
    "player_event_counts": PLAYER_EVENT_COUNTS_SQL,
    "race_total_time": RACE_TOTAL_TIME_SQL,
}

_PARTICIPANT_FIELDS = ["ai_controlled", "driver_id", "team_id", "race_number", "nationality",
                       "your_telemetry"]
_EMPTY_ROSTER_SLOT = " AND ".join(
    [f"coalesce(c.{f} = 0, true)" for f in _PARTICIPANT_FIELDS] + ["coalesce(c.name = '', true)"])

# Roster of each session's last participant packet, with team label (trimmed,
# least value per code) and nationality, both inner-joined.
PARTICIPANT_ROSTER_CTE = f"""
last_part AS (
  SELECT * FROM participant_packets
  QUALIFY row_number() OVER (PARTITION BY session_uid
                             ORDER BY frame_id DESC, session_time DESC, ingest_seq DESC) = 1),
roster_slots AS (
  SELECT p.session_uid, CAST(r.idx AS INTEGER) AS car_idx, p.cars[r.idx + 1] AS c
  FROM last_part p, LATERAL (SELECT unnest(range(len(p.cars))) AS idx) r),
team_labels AS (
  SELECT trim(code) AS code, min(trim(value)) AS team FROM code_labels
  WHERE trim(kind) = 'team' GROUP BY trim(code)),
participant_roster AS (
  SELECT s.session_uid, s.car_idx, s.c.name AS name,
         upper(substring(coalesce(string_split(s.c.name, ' ')[2], s.c.name), 1, 3)) AS driver_code,
         t.team, n.nationality, s.c.your_telemetry AS your_telemetry,
         s.c.your_telemetry = 0 AS own
  FROM roster_slots s
  JOIN team_labels t ON t.code = CAST(s.c.team_id AS VARCHAR)
  JOIN nationalities n ON n.nationality_id = s.c.nationality
  WHERE NOT ({_EMPTY_ROSTER_SLOT}))
"""

PARTICIPANT_ROSTER_SQL = "WITH " + PARTICIPANT_ROSTER_CTE + """
SELECT session_uid, car_idx, name, driver_code, team, nationality, your_telemetry, own
FROM participant_roster
"""

_GAP_TEXT = """CASE WHEN {g} IS NULL THEN NULL WHEN {g} = 0 THEN '+/-' ELSE
  (CASE WHEN {g} > 0 THEN '+' ELSE '-' END)
  || CAST(abs(CAST(round_even({g} * 1000, 0) AS BIGINT)) // 1000 AS VARCHAR) || '.'
  || coalesce(nullif(rtrim(lpad(CAST(abs(CAST(round_even({g} * 1000, 0) AS BIGINT)) % 1000
                                     AS VARCHAR), 3, '0'), '0'), ''), '0') || 's'
END"""

FASTEST_LAP_GAPS_SQL = "WITH " + DRIVER_FASTEST_LAP_CTE + "," + PARTICIPANT_ROSTER_CTE + f""",
joined AS (
  SELECT d.session_uid, d.car_idx, r.driver_code, d.fastest_lap, d.fastest_lap_text,
         d.fastest_lap - min(d.fastest_lap) OVER (PARTITION BY d.session_uid) AS gap
  FROM driver_fastest_lap d JOIN participant_roster r USING (session_uid, car_idx))
SELECT session_uid, car_idx, driver_code, fastest_lap, fastest_lap_text, gap,
       {_GAP_TEXT.format(g="gap")} AS gap_text,
       row_number() OVER (PARTITION BY session_uid
                          ORDER BY fastest_lap ASC NULLS LAST, car_idx) AS position,
       CAST(row_number() OVER (PARTITION BY session_uid
                               ORDER BY fastest_lap ASC NULLS LAST, car_idx) AS VARCHAR) || '.'
         AS position_text
FROM joined
"""

REFERENCE_SQL["participant_roster"] = PARTICIPANT_ROSTER_SQL
REFERENCE_SQL["fastest_lap_gaps"] = FASTEST_LAP_GAPS_SQL

# Final weather and length, hottest temperatures and every weather seen among
# the serving-tier session packets.
SESSION_CONDITIONS_SQL = "WITH " + SESSION_INCIDENTS_CTE + """
SELECT session_uid,
       arg_max(weather, [frame_id, session_time, ingest_seq]) AS weather,
       CASE arg_max(weather, [frame_id, session_time, ingest_seq])
         WHEN 0 THEN 'Clear' WHEN 1 THEN 'Light Cloud' WHEN 2 THEN 'Overcast'
         WHEN 3 THEN 'Light Rain' WHEN 4 THEN 'Heavy Rain' WHEN 5 THEN 'Storm'
         ELSE CAST(arg_max(weather, [frame_id, session_time, ingest_seq]) AS VARCHAR) END
         AS weather_label,
       arg_max(track_length, [frame_id, session_time, ingest_seq]) AS track_length,
       max(air_temperature) AS max_air_temperature,
       max(track_temperature) AS max_track_temperature,
       coalesce(list_sort(list_distinct(list(weather) FILTER (WHERE weather IS NOT NULL))), [])
         AS weathers
FROM incidents GROUP BY session_uid
"""

REFERENCE_SQL["session_conditions"] = SESSION_CONDITIONS_SQL
