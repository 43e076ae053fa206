"""Places of pattern matches in a text, with built-in SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import functions as F
from pyspark.sql.column import Column


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, combine: Callable[[Column, Column], Column], nothing: Column) -> Column:
    """For each of ``values``, all those before it combined; ``nothing`` for the first.

    ``combine`` must be associative, with ``nothing`` as its neutral value. A fold copies all
    it holds at every step, so the values are folded in blocks of about the root of their
    number, and the blocks' totals after that.
    """

    def fold(part: Column) -> Column:
        return F.aggregate(
            part, F.array(nothing), lambda held, value: F.concat(held, F.array(combine(F.element_at(held, -1), value)))
        )

    def in_blocks(values: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(values))).cast("int"), F.lit(1))
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), size)
        return with_value(F.transform(starts, lambda at: fold(F.slice(values, at, size))), joined)

    def joined(blocks: Column) -> Column:
        totals = fold(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return with_value(
            totals,
            lambda before: F.flatten(
                F.transform(
                    blocks,
                    lambda block, i: F.transform(
                        F.slice(block, F.lit(1), F.size(block) - 1), lambda value: combine(before[i], value)
                    ),
                )
            ),
        )

    return with_value(values, in_blocks)


def match_spans(text: Column, pattern: str, measure=F.length, context: int = 0) -> Column:
    """Every non-overlapping match of ``pattern`` as struct(start, end, match), leftmost first.

    ``measure`` says how long a stretch of text is (characters by default); starts count from
    0 and ends are exclusive. With ``context``, a field ``before`` has up to so many characters
    in front of the match. The pattern must not match an empty text. The matches and the
    stretches between them make up the text, so their running lengths are the places.
    """
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def end_of(text: Column) -> Column:
        return F.right(text, F.lit(context))

    measured = F.transform(
        # The last stretch has no match after it.
        F.filter(parts, lambda part: part["match"].isNotNull()),
        lambda part: F.struct(
            measure(part["gap"]).cast("long").alias("gap"),
            measure(part["match"]).cast("long").alias("size"),
            part["match"].alias("match"),
            *([end_of(part["gap"]).alias("gap_end")] if context else []),
        ),
    )

    def placed(found: Column) -> Column:
        lengths = F.transform(found, lambda part: part["gap"] + part["size"])
        places = running(lengths, lambda a, b: a + b, F.lit(0).cast("long"))
        if not context:
            return with_value(places, lambda places: F.transform(found, lambda part, i: span(part, places[i])))
        endings = F.transform(found, lambda part: end_of(F.concat(part["gap_end"], part["match"])))
        return with_value(
            F.struct(places.alias("at"), running(endings, lambda a, b: end_of(F.concat(a, b)), F.lit("")).alias("text")),
            lambda known: F.transform(
                found,
                lambda part, i: span(
                    part, known["at"][i], end_of(F.concat(known["text"][i], part["gap_end"])).alias("before")
                ),
            ),
        )

    def span(part: Column, at: Column, *more: Column) -> Column:
        start = at + part["gap"]
        return F.struct(start.alias("start"), (start + part["size"]).alias("end"), part["match"].alias("match"), *more)

    return with_value(measured, placed)
