"""Header-list expressions.

A record's headers are an ordered list of (key, value bytes).  The map form
skips entries whose value is NULL and lets the last of repeated keys win,
so ``a=1, b=NULL, a=2, a=NULL`` becomes ``{a: 2}``.  Everything is built
from higher-order functions, so it runs inside whole-stage code generation
and needs no session setting for duplicate map keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.text import lossy_text


def present_entries(headers: Column) -> Column:
    """Header entries with a non-NULL key and value; an empty list for NULL."""
    return F.filter(
        F.coalesce(headers, F.array()),
        lambda e: e["value"].isNotNull() & e["key"].isNotNull(),
    )


def last_entries(headers: Column) -> Column:
    """Present entries whose key does not occur again later in the list."""
    present = present_entries(headers)
    return F.filter(
        present,
        lambda e, i: ~F.exists(
            F.slice(present, i + 2, F.greatest(F.size(present), F.lit(1))),
            lambda later: later["key"] == e["key"],
        ),
    )


def header_map(headers: Column) -> Column:
    """Map from header key to value bytes; an empty map, never NULL."""
    return F.map_from_entries(last_entries(headers))


def header_text_entries(headers: Column) -> Column:
    """The map's entries with values decoded as lossy UTF-8."""
    return F.transform(
        last_entries(headers),
        lambda e: F.struct(e["key"].alias("key"), lossy_text(e["value"]).alias("value")),
    )
