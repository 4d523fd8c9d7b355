"""Where a pattern matches in a text, with column functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: So many matches are placed at a time, as adding to a long array copies it.
_GROUP = 256
_SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed only once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def find_spans(text: Column, pattern: str, context: int = 0, maybe: Column | None = None) -> Column:
    """All non-overlapping matches of ``pattern`` from left to right, as an array of structs.

    start and end (exclusive) count code points from 0; before and after are up to ``context``
    characters on either side, not reaching into neighbouring matches. The pattern must not match
    an empty string. A null text has no matches. ``maybe`` is a cheap test; where it is false the
    text is taken to have no match.

    Splitting at the matches gives the text between them, whose lengths tell the positions.
    """
    none = F.array().cast(_SPAN)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    after = F.slice(between, 2, F.greatest(F.size(between) - 1, F.lit(0)))
    parts = F.arrays_zip(between.alias("gap"), found.alias("value"), after.alias("next"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        before = F.substring(part["gap"], -context, context) if context else F.lit("")
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), before.alias("before"), F.substring(part["next"], 1, context).alias("after"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def place(matches: Column) -> Column:
        def group(state: Column, first: Column) -> Column:
            begin = F.struct(state["at"].alias("at"), none.alias("spans"))
            own = F.aggregate(F.slice(matches, first + 1, F.lit(_GROUP)), begin, add)
            return _with(own, lambda own: F.struct(own["at"].alias("at"), F.array_append(state["groups"], own["spans"]).alias("groups")))

        firsts = F.sequence(F.lit(0), F.greatest(F.size(matches) - 1, F.lit(0)), F.lit(_GROUP))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("groups"))
        return F.flatten(F.aggregate(firsts, begin, group, lambda state: state["groups"]))

    spans = _with(F.slice(parts, 1, F.size(found)), place)
    has = F.regexp_like(text, F.lit(pattern)) if maybe is None else maybe
    return F.when(has, spans).otherwise(none)
