"""Ranking metrics with binary relevance.

``hits`` is the number of the first K positions that hold a relevant item; a
repeated recommendation counts at each position. ``n_rel`` is the number of
distinct relevant items. The users that are averaged are decided by the ground
truth: every user with a relevant item counts, with 0 when they got no list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnrank.functions.columns import ideal_dcg, inverse_log2_rank, safe_ratio
from learnrank.operators.interactions import check_k

METRICS = ("precision", "recall", "ndcg", "hit_rate")


def relevant_items(test_cells: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``*by, user_id, item_id, n_rel``: distinct held-out items of each user."""
    keys = (by or []) + ["user_id"]
    rel = test_cells.select(*keys, "item_id").distinct()
    n_rel = rel.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n_rel"))
    return rel.join(n_rel, keys)


def relevant_counts(relevant: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``*by, user_id, n_rel`` for every evaluated user."""
    keys = (by or []) + ["user_id"]
    return relevant.select(*keys, "item_id").distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n_rel")
    )


def recommendation_hits(recs: DataFrame, relevant: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per evaluated user and recommended rank: ``user_id, rank, item_id, hit``.

    An evaluated user without recommendations gets one row whose rank, item and hit
    are null. Users without relevant items are absent.
    """
    keys = (by or []) + ["user_id"]
    rel = relevant.select(*keys, "item_id").distinct().withColumn("_rel", F.lit(True))
    evaluated = relevant_counts(relevant, by).select(*keys)
    flagged = recs.select(*keys, "rank", "item_id").join(rel, keys + ["item_id"], "left").select(
        *keys, "rank", "item_id", F.coalesce("_rel", F.lit(False)).alias("hit")
    )
    return evaluated.join(flagged, keys, "left").select(
        *keys, F.col("rank").cast("int"), "item_id", "hit"
    )


def user_metrics(recs: DataFrame, relevant: DataFrame, ks: list[int],
                 by: list[str] | None = None, users: DataFrame | None = None) -> DataFrame:
    """Per evaluated user and k: ``*by, user_id, k, n_rel, hits, precision, recall, ndcg, hit_rate``.

    Evaluated users are those with a relevant item, or the rows of ``users`` when
    given (a user without relevant items then scores 0 everywhere). All k values
    come out of one aggregation over the hit rows, so the recommendations are ranked
    once at the largest k and shuffled once.
    """
    ks = sorted({check_k(k) for k in ks})
    keys = (by or []) + ["user_id"]
    rel = relevant.select(*keys, "item_id").distinct()
    n_rel = rel.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n_rel"))
    if users is not None:
        n_rel = users.select(*keys).distinct().join(n_rel, keys, "left").select(
            *keys, F.coalesce("n_rel", F.lit(0)).cast("long").alias("n_rel"))
    hit_rows = recs.where(F.col("rank") <= F.lit(max(ks))).select(*keys, "rank", "item_id").join(
        rel, keys + ["item_id"], "left_semi"
    )
    return _metrics_at(ks, n_rel.join(hit_rows.groupBy(*keys).agg(*_hit_sums(ks)), keys, "left"), keys)


def _hit_sums(ks: list[int]) -> list[Column]:
    aggs = []
    for k in ks:
        in_k = F.col("rank") <= F.lit(k)
        aggs.append(F.count_if(in_k).cast("long").alias(f"hits_{k}"))
        aggs.append(F.sum(F.when(in_k, inverse_log2_rank("rank")).otherwise(F.lit(0.0))).alias(f"dcg_{k}"))
    return aggs


def _metrics_at(ks: list[int], joined: DataFrame, keys: list[str]) -> DataFrame:
    per_k = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).cast("int").alias("k"),
                    F.coalesce(F.col(f"hits_{k}"), F.lit(0)).cast("long").alias("hits"),
                    F.coalesce(F.col(f"dcg_{k}"), F.lit(0.0)).alias("dcg"),
                )
                for k in ks
            ]
        )
    ).alias("_m")
    long = joined.select(*keys, "n_rel", per_k).select(*keys, "_m.k", "n_rel", "_m.hits", "_m.dcg")
    return long.select(
        *keys,
        "k",
        "n_rel",
        "hits",
        (F.col("hits").cast("double") / F.col("k").cast("double")).alias("precision"),
        safe_ratio(F.col("hits"), F.col("n_rel")).alias("recall"),
        safe_ratio(F.col("dcg"), ideal_dcg(F.least(F.col("k"), F.col("n_rel")))).alias("ndcg"),
        (F.col("hits") > 0).cast("double").alias("hit_rate"),
    )


def evaluate(per_user: DataFrame, ks: list[int], by: list[str] | None = None,
             key_rows: DataFrame | None = None) -> DataFrame:
    """Means of the per-user metrics: ``*by, k, precision, recall, ndcg, hit_rate, n_users``.

    Without any evaluated user a k still yields one row with zeros. ``key_rows``
    lists the expected ``by`` combinations (for example every fold) so that an
    empty group also yields zeros.
    """
    keys = (by or []) + ["k"]
    means = per_user.groupBy(*keys).agg(
        *[F.avg(m).alias(m) for m in METRICS], F.count(F.lit(1)).cast("long").alias("n_users")
    )
    k_values = F.explode(F.array(*[F.lit(int(k)).cast("int") for k in sorted(set(ks))])).alias("k")
    if by:
        if key_rows is None:
            raise ValueError("key_rows is required when grouping by extra keys")
        expected = key_rows.select(*by).distinct().select(*by, k_values)
    else:
        expected = per_user.sparkSession.range(1).select(k_values)
    out = expected.join(means, keys, "left")
    return out.select(
        *keys,
        *[F.coalesce(F.col(m), F.lit(0.0)).cast("double").alias(m) for m in METRICS],
        F.coalesce(F.col("n_users"), F.lit(0)).cast("long").alias("n_users"),
    )


def evaluate_hits(hits: DataFrame, relevant: DataFrame, ks: list[int], by: list[str], key_rows: DataFrame) -> DataFrame:
    """What ``evaluate`` gives for every row of ``key_rows``, from the places that hold a relevant item alone.

    ``hits`` has ``*by, user_id, rank``. All keys share the relevant items, and a learner without a
    hit scores 0 everywhere, so neither is repeated for each key.
    """
    ks, keys = sorted({check_k(k) for k in ks}), [*by, "user_id"]
    counts = relevant_counts(relevant)
    found = hits.where(F.col("rank") <= F.lit(max(ks))).groupBy(*keys).agg(*_hit_sums(ks)).join(counts, "user_id")
    n_users = counts.count()
    sums = _metrics_at(ks, found, keys).groupBy(*by, "k").agg(*[F.sum(m).alias(m) for m in METRICS])
    expected = key_rows.select(*by).distinct().withColumn("k", F.explode(F.array(*[F.lit(k).cast("int") for k in ks])))
    means = [F.coalesce(F.col(m) / F.lit(float(max(n_users, 1))), F.lit(0.0)).alias(m) for m in METRICS]
    return expected.join(sums, [*by, "k"], "left").select(*by, "k", *means, F.lit(n_users).cast("long").alias("n_users"))
