"""Recognise people who left and came back under a new id."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.sources.locations import new_location


def _meet(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join two tables that grow with the number of people: both are dealt by key, as a
    copy of one for every executor would pass through the driver in each round."""
    return left.join(right.hint("merge"), on, how)


def _plain(c: str) -> Column:
    """Text without case and surrounding white space; NULL if nothing is left."""
    text = F.regexp_replace(F.lower(c), r"^\s+|\s+$", "")
    return F.when(text != "", text)


def _blocks(people: DataFrame, traits: Sequence[str], size: int) -> DataFrame:
    """``(id, day, block)``: a block for each ``size`` traits of each record."""
    block = lambda i, some: F.when(
        reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in some]), F.sha2(F.concat(F.lit(f"{i}:"), F.to_json(F.array(*some))), 256)
    )
    found = F.array_compact(F.array(*[block(i, some) for i, some in enumerate(combinations(traits, size))]))
    return people.select("id", "day", F.explode(found).alias("block")).distinct()


def _first_choice(people: DataFrame, others: DataFrame, fits) -> DataFrame:
    """For each of ``people`` the smallest id among the fitting ``others`` of its blocks.

    Of each block only the smallest id for each day is looked at: as many as there are
    snapshots, whoever else is in it.
    """
    smallest = others.groupBy("block", "day").agg(F.min("id").alias("id"))
    offers = smallest.groupBy("block").agg(F.collect_list(F.struct("day", "id")).alias("_offers"))
    choice = F.array_min(F.transform(F.filter("_offers", lambda o: fits(F.col("day"), o.day)), lambda o: o.id))
    return _meet(people, offers, "block").groupBy("id").agg(F.min(choice).alias("choice")).where("choice IS NOT NULL")


def returned_under_new_id(records: DataFrame, person: str, day: str, traits: Sequence[str], at_least: int = 2) -> DataFrame:
    """``(leaver_id, joiner_id, last_seen, first_seen, score)`` for people who came back.

    A leaver is absent from the latest snapshot, a joiner from the earliest.  The score
    of a pair is the number of ``traits`` in which a record of the leaver's last
    snapshot equals one of the joiner's first, whatever their case and surrounding white
    space.  Only a joiner first seen after the leaver was last seen is compared.  Pairs
    are taken by falling score, then by leaver and joiner id, each person once in
    each role.

    Pairs are never listed.  People who share n traits meet in a block for those n,
    and in each round everyone names the smallest free id that fits.  Two who name each
    other are a pair, as no pair before theirs can take either.  Rounds go on until nobody
    is left to name, then the next lower score begins.  A round costs a few rows per
    person, also where a name is very common; but of people alike in the same
    traits, one pair is found in each round.
    """
    spark = records.sparkSession
    seen = records.where(F.col(person).isNotNull() & F.col(day).isNotNull()).select(
        F.col(person).alias("id"), F.col(day).alias("day"), *[_plain(c).alias(c) for c in traits]
    ).distinct()
    everyone, own = Window.partitionBy("id"), new_location(spark, "people")
    seen.withColumns({"_first": F.min("day").over(everyone), "_last": F.max("day").over(everyone)}).where("day IN (_first, _last)").write.parquet(own)
    ends = spark.read.parquet(own)
    span = ends.agg(F.min("_first").alias("first"), F.max("_last").alias("last")).first()
    leavers = ends.where((F.col("day") == F.col("_last")) & (F.col("_last") < F.lit(span.last))).drop("_first", "_last")
    joiners = ends.where((F.col("day") == F.col("_first")) & (F.col("_first") > F.lit(span.first))).drop("_first", "_last")

    pairs = "leaver_id bigint, joiner_id bigint, last_seen date, first_seen date, score int"
    taken_at = new_location(spark, "returned")
    spark.createDataFrame([], pairs).write.parquet(taken_at)
    free = lambda people, role: _meet(people, spark.read.parquet(taken_at).select(F.col(role).alias("id")), "id", "left_anti")
    for score in range(len(traits), at_least - 1, -1):
        left, came = _blocks(free(leavers, "leaver_id"), traits, score), _blocks(free(joiners, "joiner_id"), traits, score)
        shared = [new_location(spark, "leavers"), new_location(spark, "joiners")]
        _meet(left, came.select("block").distinct(), "block", "left_semi").write.parquet(shared[0])
        _meet(came, spark.read.parquet(shared[0]).select("block").distinct(), "block", "left_semi").write.parquet(shared[1])
        left, came = (spark.read.parquet(at) for at in shared)
        while True:
            still, new = free(left, "leaver_id"), free(came, "joiner_id")
            wished = _first_choice(still, new, lambda last, first: first > last).toDF("leaver_id", "joiner_id")
            wishing = _first_choice(new, still, lambda first, last: last < first).toDF("joiner_id", "leaver_id")
            days = lambda people, role, name: people.select(F.col("id").alias(role), F.col("day").alias(name)).distinct()
            mutual = _meet(_meet(wished, wishing, ["leaver_id", "joiner_id"]), days(left, "leaver_id", "last_seen"), "leaver_id")
            found = _meet(mutual, days(came, "joiner_id", "first_seen"), "joiner_id").withColumn("score", F.lit(score))
            at = new_location(spark, "round")
            found.select("leaver_id", "joiner_id", "last_seen", "first_seen", "score").write.parquet(at)
            if spark.read.parquet(at).isEmpty():
                break
            spark.read.parquet(at).write.mode("append").parquet(taken_at)
    return spark.read.parquet(taken_at)
