"""Racing-game telemetry analytics on Spark.

Packets of a racing game (lap timing, car status, session conditions, events
and rosters) are archived, cleaned into nested tables, thinned for serving and
summarised into per-session statistics, classifications and lap analyses.
Every job is a lazy DataFrame plan over all sessions at once, keyed by
``session_uid``; nothing is gathered on the Spark driver.

Sub-packages:

* ``functions``  - column expressions (formatting, labels, slot cleaning).
* ``operators``  - DataFrame -> DataFrame building blocks (ordering, thinning,
  lap and stint logic, ranking).
* ``sources``    - table readers, raw JSON routing and parsing, sinks.
* ``plans``      - end-to-end jobs taking ``(spark, root)``.
* ``streaming``  - Structured Streaming archive and window counts.
"""

__version__ = "0.1.0"
