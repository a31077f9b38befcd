"""Everyone above everyone else, from direct links alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.sources.locations import new_location


def all_above(links: DataFrame, below: str, above: str, within: Sequence[str] = (), level: str = "level") -> DataFrame:
    """``(within, below, above, level)`` for each pair that a chain of links joins.

    ``level`` counts the links of the shortest chain.  A chain stays inside one
    value of ``within``.  Links with a NULL, or from someone to themselves, don't
    count, repeated ones count once.  Chains may be of any length and run in
    circles; nobody is above themselves.

    Each round doubles the length of the chains known so far: a shortest chain of up
    to 2n links is one of exactly n links and one of at most n.  So ten rounds reach a
    thousand levels.  Only the farthest pairs are joined, to what lies above their
    upper end: however many people one manager has, each meets that manager's own
    managers alone.  Every round is stored, and the next one reads it from there.
    """
    spark, pair = links.sparkSession, [*within, below, above]
    direct = links.select(*pair).dropna().where(F.col(below) != F.col(above)).distinct()
    rounds, reach = [new_location(spark, "chains")], 1
    direct.withColumn(level, F.lit(1)).write.parquet(rounds[0])
    while True:
        known = spark.read.parquet(*rounds)
        farthest = known.where(F.col(level) == reach)
        if farthest.isEmpty():
            return known
        lower = farthest.select(*within, below, F.col(above).alias("_middle"))
        upper = known.select(*within, F.col(below).alias("_middle"), above, (F.col(level) + reach).alias(level))
        longer = lower.join(upper, [*within, "_middle"]).where(F.col(below) != F.col(above))
        shortest = longer.groupBy(*pair).agg(F.min(level).alias(level))
        rounds.append(new_location(spark, "chains"))
        shortest.join(known, pair, "left_anti").write.parquet(rounds[-1])
        reach *= 2
