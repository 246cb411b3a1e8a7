"""Edit-distance joins of short texts without comparing all pairs.

A text is cut into one segment more than the edits allowed.  If few enough edits turn
it into another text, one segment stays whole and appears there, moved by no more
places than edits.  So texts are joined on their segments, and only those pairs are
measured.  Nothing within the distance is missed, however short the texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _segment(length: Column, number: int, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a segment; later ones take what doesn't divide."""
    short, longer = F.floor(length / parts), length % parts
    first_longer = parts - longer
    return number * short + F.greatest(F.lit(0), number - first_longer), short + (F.lit(number) >= first_longer).cast("int")


def within_edits(left: DataFrame, right: DataFrame, column: str, edits: int) -> DataFrame:
    """Pairs of distinct texts at most ``edits`` insertions, deletions or replacements apart.

    ``left`` and ``right`` each have ``column``.  Returns ``left, right, distance``.
    """
    parts = edits + 1
    texts = right.where(F.col(column).isNotNull()).select(F.col(column).alias("right")).distinct()
    length = F.length("right")

    def own(number: int) -> Column:
        start, size = _segment(length, number, parts)
        return F.struct(length.alias("length"), F.lit(number).alias("number"),
                        F.substring("right", start + 1, size).alias("segment"))

    indexed = texts.select("right", F.inline(F.array(*map(own, range(parts)))))

    probes = left.where(F.col(column).isNotNull()).select(F.col(column).alias("left")).distinct()
    own_length = F.length("left")
    probes = probes.withColumn("length", F.explode(F.sequence(F.greatest(F.lit(0), own_length - edits), own_length + edits)))

    def moved(number: int) -> Column:
        start, size = _segment(F.col("length"), number, parts)
        places = F.sequence(start - edits, start + edits)
        inside = F.filter(places, lambda at: (at >= 0) & (at + size <= own_length))
        return F.transform(inside, lambda at: F.struct(F.lit(number).alias("number"),
                                                       F.substring(F.col("left"), at + 1, size).alias("segment")))

    probes = probes.select("left", "length", F.inline(F.array_distinct(F.concat(*map(moved, range(parts))))))
    distance = F.levenshtein("left", "right")
    return (probes.join(indexed, ["length", "number", "segment"]).select("left", "right").distinct()
            .withColumn("distance", distance).where(F.col("distance") <= edits))
