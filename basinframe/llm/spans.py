"""Places of pattern matches in texts, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basinframe.llm.storage import once

# Sums are carried in blocks of so many values, so that long lists are not copied for each value.
BLOCK = 128


def sums_before(values: Column) -> Column:
    """For every entry of an array of integers, the sum of all entries before it."""
    def carried(some: Column, value) -> Column:
        return F.aggregate(some, F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + value(x))))

    starts = F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))
    blocks = F.transform(starts, lambda start: carried(F.slice(values, start, BLOCK), lambda x: x))
    moved = once(blocks, lambda parts: once(carried(parts, lambda p: F.element_at(p, -1)), lambda bases: F.flatten(F.transform(
        parts, lambda part, i: F.transform(F.slice(part, 1, F.size(part) - 1), lambda v: v + F.get(bases, i))))))
    return F.when(F.size(values) > 0, moved).otherwise(F.array().cast("array<int>"))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches, leftmost and non-overlapping: ``start``, ``end``, ``found``, ``value`` and ``before``.

    Offsets count code points, the end is exclusive.  ``value`` is the text of
    ``group``, ``before`` the text since the match before.  Splitting by
    the pattern gives the text between matches, whose lengths tell the places.
    """
    def placed(parts: Column, found: Column) -> Column:
        steps = F.zip_with(F.slice(parts, 1, F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match))
        values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        rows = F.arrays_zip(once(steps, sums_before).alias("at"), F.slice(parts, 1, F.size(found)).alias("before"),
                            found.alias("found"), values.alias("value"))
        return F.transform(rows, lambda m: F.struct(
            (m["at"] + F.length(m["before"])).alias("start"),
            (m["at"] + F.length(m["before"]) + F.length(m["found"])).alias("end"),
            m["found"].alias("found"), m["value"].alias("value"), m["before"].alias("before")))

    some = once(F.split(text, pattern, -1), lambda parts: once(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: placed(parts, found)))
    return F.when(text.rlike(pattern), some).otherwise(
        F.array().cast("array<struct<start:int,end:int,found:string,value:string,before:string>>"))
