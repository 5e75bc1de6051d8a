"""Friend recommendations: the strangers with whom a user shares the most friends.

Counting shared friends by listing all pairs of each user's friends takes the square of
a popular user's friends.  So a few very popular users are counted apart: which of them a
user knows fits into the bits of one number, and the common bits of two numbers are their
shared popular friends.  Users with the same bits are alike in this, so only distinct
numbers are compared, block by block, and each keeps just its first candidates.

That is exact.  A stranger who shares no other friend ranks among a user's first ``k``
only if fewer than ``k`` strangers share more popular friends, or as many with a smaller
id.  Strangers who do share another friend are counted in full from the listed pairs.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrule.operators.joins import salted_inner_join
from ferrule.session import session_setting
from ferrule.sources.tables import materialize

MOST_POPULAR = 32
POPULAR_FRIENDS = 200
QUERIES_PER_BLOCK = 10_000
CANDIDATES_PER_BLOCK = 50_000
MEETINGS_PER_TASK = 300_000


def _with_popular_friends(friendships: DataFrame, most: int, least_friends: int) -> tuple[DataFrame, DataFrame]:
    """Users with ``n_friends``, ``known`` (bits of popular friends) and ``own`` (own bit); popular users."""
    spark = friendships.sparkSession
    sizes = materialize(friendships.groupBy("user").agg(F.count("*").alias("n_friends")), "friend-counts")
    top = sizes.filter(F.col("n_friends") > least_friends).orderBy(F.desc("n_friends"), "user").limit(most).collect()
    popular = F.broadcast(spark.createDataFrame([(r.user, 1 << i) for i, r in enumerate(top)], "friend long, bit long"))
    known = friendships.join(popular, "friend").groupBy("user").agg(F.bit_or("bit").alias("known"))
    own = popular.select(F.col("friend").alias("user"), F.col("bit").alias("own"))
    users = sizes.join(known, "user", "left").join(own, "user", "left").fillna(0, ["known", "own"])
    return materialize(users, "users"), popular


def _first_by_popular(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
    """For each query, its ``needed`` candidates with the most common bits, then the smallest ids."""
    candidates = candidates.sort_values("candidate")
    ids, bits = candidates["candidate"].to_numpy(), candidates["known"].to_numpy()
    found = []
    for known, own, needed in zip(queries["known"], queries["own"], queries["needed"], strict=True):
        shared = np.bitwise_count(bits & known)
        shared[bits & own != 0] = 0  # friends of the popular user who asks
        for n in range(shared.max(initial=0), 0, -1):
            at = np.flatnonzero(shared == n)[:needed]
            found.append(pd.DataFrame({"known": known, "own": own, "candidate": ids[at], "shared": n}))
            needed -= len(at)
            if not needed:
                break
    return pd.concat(found) if found else pd.DataFrame({"known": [], "own": [], "candidate": [], "shared": []}, dtype="int64")


def _by_popular(users: DataFrame, k: int) -> DataFrame:
    """For each user, candidates that hold its first ``k`` strangers by shared popular friends.

    A user's list is longer than ``k`` by the number of its friends, who may take places in it.
    """
    knowing = users.filter("known <> 0")
    queries = materialize(knowing.groupBy("known", "own").agg(F.max("n_friends").alias("most")).select(
        "known", "own", (F.when(F.col("own") == 0, F.col("most")).otherwise(0) + k + 1).alias("needed")), "queries")
    longest = queries.agg(F.max("needed")).first()[0] or 0
    first = Window.partitionBy("known").orderBy("candidate")
    candidates = materialize(knowing.select("known", F.col("user").alias("candidate")).withColumn("at", F.row_number().over(first))
                             .filter(F.col("at") <= longest).drop("at"), "candidates")
    rows, columns = queries.count() // QUERIES_PER_BLOCK + 1, candidates.count() // CANDIDATES_PER_BLOCK + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", F.pmod(F.xxhash64("known", "own"), F.lit(rows)).cast("int").alias("row"), every(columns).alias("column"))
    right = candidates.select("*", F.pmod(F.xxhash64("candidate"), F.lit(columns)).cast("int").alias("column"), every(rows).alias("row"))
    found = left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInPandas(
        _first_by_popular, "known long, own long, candidate long, shared long")
    best = Window.partitionBy("known", "own").orderBy(F.desc("shared"), "candidate")
    lists = found.withColumn("at", F.row_number().over(best)).filter(F.col("at") <= longest)
    return (knowing.join(lists, ["known", "own"])
            .filter((F.col("at") <= F.when(F.col("own") == 0, F.col("n_friends")).otherwise(0) + k + 1) & (F.col("user") != F.col("candidate")))
            .select("user", "n_friends", "candidate", F.col("shared").cast("int").alias("popular")))


def recommend_friends(pairs: DataFrame, k: int = 5, most_popular: int = MOST_POPULAR,
                      popular_friends: int = POPULAR_FRIENDS) -> DataFrame:
    """For each user, the ``k`` non-friends with the most shared friends, then the smallest ids.

    ``pairs`` holds each friendship once (``a`` < ``b``).  Returns ``user``, ``candidate``,
    ``shared`` and ``pos`` from 1.  The ``most_popular`` users (62 at most) of over
    ``popular_friends`` friends are counted apart; the result doesn't depend on either.
    """
    pairs = materialize(pairs.select("a", "b"), "friend-pairs")
    friendships = pairs.select(F.col("a").alias("user"), F.col("b").alias("friend")).unionByName(
        pairs.select(F.col("b").alias("user"), F.col("a").alias("friend")))
    users, popular = _with_popular_friends(friendships, most_popular, popular_friends)
    others = users.join(popular.select(F.col("friend").alias("user")), "user", "left_anti")
    met, widest = others.agg(F.sum(F.col("n_friends") * F.col("n_friends")), F.max("n_friends")).first()
    spark, setting = pairs.sparkSession, "spark.sql.shuffle.partitions"
    tasks = max(int(spark.conf.get(setting)), ceil((met or 0) / MEETINGS_PER_TASK))
    # pairs of strangers outnumber friendships by far, so more of them need more tasks, not larger ones
    with session_setting(spark, setting, str(tasks)):
        return materialize(_first_strangers(friendships, users, popular, k, tasks, widest or 0), "recommendations")


def _first_strangers(friendships: DataFrame, users: DataFrame, popular: DataFrame, k: int, tasks: int, widest: int) -> DataFrame:
    """The first ``k`` strangers of each user, with shared friends counted in ``tasks`` tasks.

    Whatever is known about a user and its candidates goes to one task, which counts them and
    keeps the first ``k``, so that each meeting is shuffled once.  No friend but the popular has
    more than ``widest`` friends; users who may meet more than ``MEETINGS_PER_TASK`` candidates
    through such friends have them in several tasks.
    """
    links = materialize(friendships.join(users.select(F.col("user").alias("friend"), "n_friends", "known"), "friend"), "links")
    spokes = links.join(popular.select(F.col("friend").alias("user")), "user", "left_anti")
    met = (salted_inner_join(spokes.select("user", F.col("friend").alias("a"), "n_friends", F.col("known").alias("known_a")),
                             spokes.select(F.col("user").alias("same"), F.col("friend").alias("b"), F.col("known").alias("known_b")), ["user"], ["same"])
           .filter("a <> b").select(F.col("a").alias("user"), "n_friends", F.col("b").alias("candidate"), F.lit(1).alias("others"),
                                    F.bit_count(F.col("known_a").bitwiseAND(F.col("known_b"))).alias("popular")))
    popular_only = _by_popular(users, k).withColumn("others", F.lit(0))
    # rows without a count mark candidates who are friends already
    friends = links.select(F.col("friend").alias("user"), "n_friends", F.col("user").alias("candidate"),
                           F.lit(None).cast("int").alias("others"), F.lit(None).cast("int").alias("popular"))
    parts = F.ceil(F.col("n_friends") * (widest + 1) / MEETINGS_PER_TASK)
    strangers = (met.unionByName(popular_only).unionByName(friends)
                 .select("user", F.pmod(F.xxhash64("candidate"), parts).alias("part"), "candidate", "others", "popular")
                 .repartition(tasks, "user", "part").groupBy("user", "part", "candidate")
                 .agg((F.sum("others") + F.max("popular")).alias("shared"), F.count_if(F.col("others").isNull()).alias("marks"))
                 .filter("marks = 0"))
    best = Window.partitionBy("user").orderBy(F.desc("shared"), "candidate")
    return strangers.select("user", "candidate", "shared", F.row_number().over(best).alias("pos")).filter(F.col("pos") <= k)
