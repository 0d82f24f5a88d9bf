"""Display formats for times, distances and counts, as native Column expressions.

All formats are computed from integers so that they do not depend on how a
double prints; every function returns null for a null input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_second(t: Column | str) -> Column:
    """Session clock to the nearest whole second, halves to even (2.5 -> 2)."""
    return F.bround(_col(t), 0).cast("bigint")


def lap_time_text(seconds: Column | str) -> Column:
    """``MM:SS.mmm``: rounded to microseconds, then truncated to milliseconds.

    83.4567 gives ``01:23.456`` and 83.0 gives ``01:23.000``; minutes keep
    at least two digits and never wrap.
    """
    us = F.bround(_col(seconds) * F.lit(1_000_000.0), 0).cast("bigint")
    ms = F.floor(us / F.lit(1000)).cast("bigint")
    return F.when(ms.isNotNull(), F.format_string(
        "%02d:%02d.%03d",
        F.floor(ms / F.lit(60_000)).cast("bigint"),
        F.floor(F.pmod(ms, F.lit(60_000)) / F.lit(1000)).cast("bigint"),
        F.pmod(ms, F.lit(1000)),
    ))


def duration_text(seconds: Column | str) -> Column:
    """Whole seconds as ``01h 02m 03s``; hours keep growing past 24."""
    s = _col(seconds).cast("bigint")
    return F.when(s.isNotNull(), F.format_string(
        "%02dh %02dm %02ds",
        F.floor(s / F.lit(3600)).cast("bigint"),
        F.floor(F.pmod(s, F.lit(3600)) / F.lit(60)).cast("bigint"),
        F.pmod(s, F.lit(60)),
    ))


def _group_thousands(n: Column) -> Column:
    """Non-negative integer with thousands separated by one space."""
    return F.regexp_replace(F.format_number(n, 0), ",", " ")


def _short_fraction(thousandths: Column) -> Column:
    """Three-digit fraction with trailing zeros dropped, at least one digit."""
    stripped = F.regexp_replace(F.format_string("%03d", thousandths), "0+$", "")
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def count_text(n: Column | str) -> Column:
    """Integer with thousands grouped by one space: ``1 234 567``."""
    c = _col(n).cast("bigint")
    text = _group_thousands(F.abs(c))
    return F.when(c < 0, F.concat(F.lit("-"), text)).otherwise(text)


def km_text(metres: Column | str) -> Column:
    """Metres as kilometres: ``1 234.567km``, ``5.0km``, ``0.0km``."""
    m = _col(metres).cast("bigint")
    a = F.abs(m)
    text = F.concat(
        _group_thousands(F.floor(a / F.lit(1000)).cast("bigint")),
        F.lit("."),
        _short_fraction(F.pmod(a, F.lit(1000))),
        F.lit("km"),
    )
    return F.when(m < 0, F.concat(F.lit("-"), text)).otherwise(text)


def gap_text(seconds: Column | str, zero_label: str = "+/-") -> Column:
    """Signed gap to whole milliseconds (halves to even): ``+1.25s``, ``-0.5s``.

    A gap of exactly zero reads ``zero_label``.
    """
    g = _col(seconds)
    ms = F.abs(F.bround(g * F.lit(1000.0), 0).cast("bigint"))
    body = F.concat(
        F.floor(ms / F.lit(1000)).cast("bigint").cast("string"),
        F.lit("."),
        _short_fraction(F.pmod(ms, F.lit(1000))),
        F.lit("s"),
    )
    return (
        F.when(g.isNull(), F.lit(None).cast("string"))
        .when(g == 0, F.lit(zero_label))
        .when(g > 0, F.concat(F.lit("+"), body))
        .otherwise(F.concat(F.lit("-"), body))
    )


def penalty_text(seconds: Column | str) -> Column:
    """Penalty seconds: ``None`` for zero or null, else ``+5s``."""
    p = _col(seconds)
    return F.when(p.isNull() | (p == 0), F.lit("None")).otherwise(
        F.concat(F.lit("+"), p.cast("string"), F.lit("s"))
    )


def position_text(position: Column | str) -> Column:
    """Position followed by a dot: ``1.``."""
    return F.concat(_col(position).cast("string"), F.lit("."))


def session_start(publish_time: Column | str, duration_seconds: Column | str) -> Column:
    """Publish time of a packet minus its (rounded) session clock."""
    return F.timestamp_seconds(
        F.unix_seconds(_col(publish_time)) - _col(duration_seconds).cast("bigint")
    )


def degrees_text(c: Column | str) -> Column:
    """Temperature in whole degrees Celsius: ``24°C``."""
    return F.concat(_col(c).cast("string"), F.lit("°C"))
