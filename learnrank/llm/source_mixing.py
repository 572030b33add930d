"""Temperature mixing of sources.

Each source's share of all tokens is raised to an exponent between 0 (all sources alike) and
1 (as they are), found by bisection so that the mixture reaches a wanted entropy or
repeats no source more than allowed. The weights are realised block by block: documents are
hashed into blocks, each epoch is a fresh permutation of a source's blocks, and blocks are
taken in that order until the source's budget of tokens is spent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.llm.quality_rules import split_on_space
from learnrank.sources.tables import read_raw

#: Tokens in one block of all sources together, and least blocks of a source.
BLOCK_TOKENS, LEAST_BLOCKS = 1_000_000, 64
#: Most rows of the block plan (about 100 bytes each) that are broadcast; more are joined by a shuffle.
MOST_BROADCAST_ROWS = 200_000

_ADDED = ("n_tokens", "epoch", "mix_position")


def mixture(totals: Mapping[str, int], exponent: float) -> dict[str, float]:
    """Normalised weights of sources from their token counts."""
    raised = {s: (n / sum(totals.values())) ** exponent for s, n in totals.items() if n}
    return {s: x / sum(raised.values()) for s, x in raised.items()}


def entropy(weights: Mapping[str, float]) -> float:
    """Entropy in bits."""
    return -sum(w * math.log2(w) for w in weights.values() if w > 0)


def most_repeated(totals: Mapping[str, int], weights: Mapping[str, float]) -> float:
    """Passes over the most repeated source when the least repeated one is used exactly once."""
    needed = [weights[s] / totals[s] for s in weights]
    return max(needed) / min(needed) if needed else 1.0


def _bisect(fits: Callable[[float], bool]) -> float:
    """Smallest exponent in [0, 1] that fits, where larger ones fit as well."""
    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def exponent_for(totals: Mapping[str, int], max_repeats: float | None = None, target_entropy: float | None = None) -> float:
    """The flattest mixture within ``max_repeats``, or else the one with ``target_entropy`` bits (or the closest to it)."""
    if max_repeats is not None:
        return _bisect(lambda a: most_repeated(totals, mixture(totals, a)) <= max_repeats)
    return _bisect(lambda a: entropy(mixture(totals, a)) <= target_entropy)


def mix_sources(docs: DataFrame, max_repeats: float | None = 2.0, target_entropy: float | None = None, seed: int = 1, tokens: Column | None = None) -> DataFrame:
    """Repeat documents (``doc_id``, ``text``, ``source``) so that sources reach their weights.

    The budget is the smallest at which every document of every source occurs at least
    once; further occurrences come in whole blocks and end within one block of the source's
    budget. Added columns: ``n_tokens`` (words, unless ``tokens`` says otherwise), ``epoch``
    (from 1) and ``mix_position`` in [0, 1): sorted by it, every stretch of the data has the
    mixture's weights. Input columns with these names are replaced, others pass through. A
    null source is one of its own; documents without tokens occur once. An empty input gives
    an empty result.
    """
    size = tokens if tokens is not None else F.size(split_on_space(F.col("text"))).cast("long")
    docs = docs.drop(*_ADDED)
    sized = docs.withColumn("n_tokens", size).withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
    by_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    fine = sized.groupBy("_source", F.pmod(by_hash, F.lit(LEAST_BLOCKS)).alias("part")).agg(F.sum("n_tokens").alias("n"))
    # One row per source; a mixture names its sources, so they are few.
    totals = {r["_source"]: r.n for r in fine.groupBy("_source").agg(F.sum("n").alias("n")).orderBy("_source").collect()}
    weights = mixture(totals, exponent_for(totals, max_repeats, target_entropy))
    n_blocks = max(LEAST_BLOCKS, sum(totals.values()) // BLOCK_TOKENS)
    budget = max([totals[s] / w for s, w in weights.items()], default=0.0)
    spark = docs.sparkSession
    shares = spark.createDataFrame([(s, n, max(float(n), budget * weights.get(s, 0.0))) for s, n in totals.items()], "_source string, total long, budget double")
    placed = sized.withColumn("_block", F.pmod(by_hash, F.lit(n_blocks)))
    blocks = placed.groupBy("_source", "_block").agg(F.sum("n_tokens").alias("n"))
    epochs = F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil(F.col("budget") / F.greatest("total", F.lit(1))).cast("int")))
    turns = blocks.join(F.broadcast(shares), "_source").withColumn("epoch", F.explode(epochs))
    # A window per source and epoch runs over blocks, not documents.
    order = F.xxhash64(F.lit(seed), "epoch", "_source", "_block")
    before = "coalesce(sum(n) OVER (PARTITION BY _source, epoch ORDER BY place, _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + (epoch - 1) * total"
    taken = turns.withColumn("place", order).selectExpr("*", f"{before} AS before").where("epoch = 1 OR (n > 0 AND before + n <= budget)")
    plan = taken.groupBy("_source", "_block").agg(F.collect_list(F.struct("epoch", (F.col("before") / F.greatest("budget", F.lit(1.0))).alias("mix_position"))).alias("_turns"))
    if len(totals) * n_blocks <= MOST_BROADCAST_ROWS:
        plan = F.broadcast(plan)
    joined = placed.join(plan, ["_source", "_block"]).withColumn("_turn", F.explode(F.when(F.col("n_tokens") > 0, F.col("_turns")).otherwise(F.filter("_turns", lambda x: x["epoch"] == 1))))
    return joined.select(*docs.columns, "n_tokens", "_turn.epoch", "_turn.mix_position")


def source_mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of every document in a mixture that repeats no source more than twice."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, max_repeats=2.0).drop("text")
