"""Code-to-label lookups as literal maps, and the driver code of a name.

Unknown codes pass through as their decimal text, so a new code never drops a
row; a null code stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of session types 1-12.
SESSION_TITLES = {
    1: "Practice 1",
    2: "Practice 2",
    3: "Practice 3",
    4: "Short Practice",
    5: "Qualification 1",
    6: "Qualification 2",
    7: "Qualification 3",
    8: "Short Qualification",
    9: "Hot Lap Qualification",
    10: "Race",
    11: "Race 2",
    12: "Time Trial",
}

# Session categories (facets) by session type range.
SESSION_CATEGORIES = (
    ("Practice", 1, 4),
    ("Qualifications", 5, 9),
    ("Race", 10, 11),
    ("Time Trial", 12, 12),
)

# Facets of the session list, in display order.
FACETS = ("All Sessions", "Online", "Offline") + tuple(c[0] for c in SESSION_CATEGORIES)

# Visual tyre compounds.
TYRES = {16: "Soft", 17: "Medium", 18: "Hard", 7: "Inter", 8: "Wet"}

# Weather codes 0-5.
WEATHER = {
    0: "Clear",
    1: "Light Cloud",
    2: "Overcast",
    3: "Light Rain",
    4: "Heavy Rain",
    5: "Storm",
}

# Driving assists and the lap-validity flag.
TRACTION_CONTROL = {0: "Off", 1: "Medium", 2: "High"}
ANTI_LOCK_BRAKES = {0: "Off", 1: "On"}
LAP_INVALID = {0: "No", 1: "Yes"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(code: Column | str, mapping: dict[int, str]) -> Column:
    """Label of an integer code; other codes as decimal text, null as null."""
    c = _col(code)
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, c.cast("bigint")), c.cast("string"))


def session_title(code: Column | str) -> Column:
    return decode(code, SESSION_TITLES)


def session_category(code: Column | str) -> Column:
    """Category of a session type; null for types outside the categories."""
    c = _col(code)
    expr = None
    for name, lo, hi in SESSION_CATEGORIES:
        cond = c.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def facets_of(session_type: Column | str, network_game: Column | str) -> Column:
    """Array of the facets a session belongs to ('All Sessions' always)."""
    t, n = _col(session_type), _col(network_game)
    items = [
        F.lit("All Sessions"),
        F.when(n > 0, F.lit("Online")),
        F.when(n == 0, F.lit("Offline")),
    ] + [F.when(t.between(lo, hi), F.lit(name)) for name, lo, hi in SESSION_CATEGORIES]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def driver_code(name: Column | str) -> Column:
    """First three letters of the second blank-separated word, upper-cased.

    The name is split at every single blank, empty pieces included; a name
    with no second piece uses the whole name.  'Ada de Vries' gives 'DE' and
    'Player' gives 'PLA'.
    """
    n = _col(name)
    piece = F.coalesce(F.get(F.split(n, " ", -1), 1), n)
    return F.upper(F.substring(piece, 1, 3))
