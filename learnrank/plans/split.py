"""The temporal split: cutoff, train and test cells, id spaces and candidate pools."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.operators.candidates import Pools, scoped_pools, unscoped_pools
from learnrank.operators.joins import fits_broadcast
from learnrank.operators.interactions import check_test_fraction, interaction_log, temporal_cutoff_value
from learnrank.session import stored
from learnrank.sources.tables import read_table


@dataclass(frozen=True)
class Split:
    """A temporal train/test split of an interaction log.

    ``train`` and ``test`` hold one row per stored cell (``user_id, item_id,
    weight``); a pair can be on both sides. ``users`` and ``items`` are the distinct
    ids of the whole log, undated rows included, so both sides share one shape.
    ``pools`` are the course-scoped candidate pools before seen items are removed.
    """

    cutoff: int
    test_fraction: float
    train: DataFrame
    test: DataFrame
    users: DataFrame
    items: DataFrame
    pools: Pools

    def items_fit(self) -> bool:
        """Whether item-keyed tables of this split (one row per log item at most) may be broadcast."""
        if "_items_fit" not in self.__dict__:
            object.__setattr__(self, "_items_fit", fits_broadcast(self.items))
        return self.__dict__["_items_fit"]

    def cells(self) -> DataFrame:
        """``side, user_id, item_id, weight`` for both sides."""
        return self.train.select(F.lit("train").alias("side"), "user_id", "item_id", "weight").unionByName(
            self.test.select(F.lit("test").alias("side"), "user_id", "item_id", "weight")
        )

    def unscoped_pools(self) -> Pools:
        """Every log item for every log user."""
        return unscoped_pools(self.users, self.items, self.items_fit())

    def pools_for(self, scoped: bool) -> Pools:
        return self.pools if scoped else self.unscoped_pools()


def build_split(log: DataFrame, vle: DataFrame, student_registration: DataFrame,
                test_fraction: float = 0.2) -> Split:
    """Split ``log`` at its cutoff day and derive the shared id spaces and pools."""
    f = check_test_fraction(test_fraction)
    cutoff = temporal_cutoff_value(log, f)
    # Stored once: every branch (cells, id spaces, pools) reads the columns it needs of
    # these rows instead of rescanning and reshuffling the log.
    pairs = stored(pair_sides(log, cutoff), "pairs")
    users = pairs.select("user_id").distinct()
    return Split(
        cutoff=cutoff,
        test_fraction=f,
        train=pairs.where(F.col("n_train") > 0).select("user_id", "item_id", F.col("train_weight").alias("weight")),
        test=pairs.where(F.col("n_test") > 0).select("user_id", "item_id", F.col("test_weight").alias("weight")),
        users=users,
        items=pairs.select("item_id").distinct(),
        pools=scoped_pools(pairs, vle, student_registration, users),
    )


def with_stored_ids(split: Split) -> Split:
    """The split with its id spaces and factored pools stored.

    They are small beside the cells that they come from, and a job that fits models reads them many times.
    """
    pools = replace(split.pools, user_scope=stored(split.pools.user_scope, "user-scope"),
                    item_scope=stored(split.pools.item_scope, "item-scope"))
    return replace(split, users=stored(split.users, "users"), items=stored(split.items, "items"), pools=pools)


def pair_sides(log: DataFrame, cutoff: int) -> DataFrame:
    """One row per (user, item) of the whole log with both sides' row counts and click sums.

    Every part of the split derives from this one aggregate, so the log is shuffled
    once and Spark reuses that exchange for the train cells, the test cells and the
    id spaces. Undated rows count toward neither side but still place the pair,
    and with it the user and the item, in the id spaces.
    """
    in_train = F.col("day") <= F.lit(cutoff)
    in_test = F.col("day") > F.lit(cutoff)
    return log.groupBy("user_id", "item_id").agg(
        F.count_if(in_train).alias("n_train"),
        F.coalesce(F.sum(F.when(in_train, F.col("weight"))), F.lit(0)).cast("long").alias("train_weight"),
        F.count_if(in_test).alias("n_test"),
        F.coalesce(F.sum(F.when(in_test, F.col("weight"))), F.lit(0)).cast("long").alias("test_weight"),
    )


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction log of the click table in ``folder``."""
    return interaction_log(read_table(spark, folder, "student_vle"))


def split_from_folder(spark: SparkSession, folder: str, test_fraction: float = 0.2) -> Split:
    """Read the click log, catalogue and registrations from ``folder`` and split them."""
    return build_split(
        load_log(spark, folder),
        read_table(spark, folder, "vle"),
        read_table(spark, folder, "student_registration"),
        test_fraction,
    )
