"""Top-K lists from scores of whole course-scoped pools.

A learner's pool holds the items of a few presentations. Its pairs are scored, scaled and ranked
together in the learner's task, and only the lists leave it: no pair is stored, moved or sorted.
The items' side of the scores is packed once per presentation and joined to the learners.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrank.operators.candidates import Pools, learner_tasks
from learnrank.operators.interactions import check_k
from learnrank.operators.joins import join_catalogue

#: Scores and other columns of a pool by name, a value for each item in ascending order of their ids.
Pool = dict[str, np.ndarray]

KINDS = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}


@dataclass(frozen=True)
class Component:
    """Scores for all items of a presentation at once.

    ``score`` gets the learner's row of ``learners`` (missing values are None) and the columns of
    ``items``, and returns named scores. A list column of ``items`` comes as an array with a row per
    place, a map column as its names and an array with a row per name, and missing numbers as 0.
    """

    score: Callable[[dict, dict], Pool]
    items: DataFrame  # item_id and more, a row per item at most
    learners: DataFrame | None = None  # user_id and more, a row per learner at most


def _as_array(column: pa.ChunkedArray):
    if pa.types.is_map(column.type):
        rows = [dict(x or ()) for x in column.to_pylist()]
        names = sorted({name for row in rows for name in row})
        return names, np.array([[row.get(name, 0.0) for row in rows] for name in names])
    if pa.types.is_list(column.type):
        rows = column.to_pylist()
        width = max(len(x or ()) for x in rows)
        return np.array([x or [0.0] * width for x in rows]).T.copy()
    return column.fill_null(0).to_numpy()


def _pack(scope: tuple, items: pa.Table) -> pa.Table:
    columns = {name: _as_array(items.column(name)) for name in items.column_names if name != "scope"}
    return pa.table({"scope": pa.array([scope[0].as_py()]), "items": pa.array([pickle.dumps(columns)], pa.binary())})


def _merged(parts: list[Pool], exclude_seen: bool) -> Pool:
    pool = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    order = np.argsort(pool["item_id"])
    if exclude_seen:
        order = order[~pool["seen"][order]]
    return {name: values[order] for name, values in pool.items()}


def _rank(scores: list[Callable], rankings: Callable, k: int, exclude_seen: bool, kinds: dict[str, pa.DataType]):
    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        *keys, users, ranks, items, numbers, seen = zip(*found)
        at = np.repeat(np.arange(len(items)), [len(x) for x in items])
        single = [pa.array(x, kind).take(pa.array(at)) for x, kind in zip([*keys, users], kinds.values())]
        lists = [pa.array(x).cast(kind) for x, kind in zip(
            map(np.concatenate, (ranks, items, numbers, seen)), list(kinds.values())[len(single):], strict=True)]
        return pa.RecordBatch.from_arrays(single + lists, names=list(kinds))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun: dict[int, list[Pool | None]] = {}  # learners whose presentations have not all come yet
        for batch in batches:
            found = []
            for learner in batch.to_pylist():
                part = None
                if learner["items"] is not None:
                    items = pickle.loads(learner["items"])
                    part = {"item_id": items["item_id"], "seen": np.isin(items["item_id"], learner["seen_items"] or [])}
                    if "wanted_items" in learner:
                        part["wanted"] = np.isin(items["item_id"], learner["wanted_items"])
                    for score in scores:
                        part |= score(learner, items)
                parts = begun.setdefault(learner["user_id"], [])
                parts.append(part)
                if len(parts) == learner["n_scopes"]:
                    del begun[learner["user_id"]]
                    pool = _merged([x for x in parts if x], exclude_seen) if any(parts) else {"item_id": ()}
                    for keys, score in rankings(pool) if len(pool["item_id"]) else ():
                        places = np.argsort(-score, kind="stable")[:k]
                        places = places[score[places] != -np.inf]
                        ranks = np.arange(1, len(places) + 1)
                        if "wanted_items" in learner:
                            wanted = pool["wanted"][places]
                            places, ranks = places[wanted], ranks[wanted]
                        if len(places):
                            found.append((*keys, learner["user_id"], ranks, *(x[places] for x in (pool["item_id"], score, pool["seen"]))))
            if found:
                yield batch_of(found)

    return rank


def rank_pools(pools: Pools, train: DataFrame, components: Iterable[Component],
               rankings: Callable[[Pool], Iterable[tuple[tuple, np.ndarray]]], k: int, keys: str = "",
               exclude_seen: bool = True, only: DataFrame | None = None) -> DataFrame:
    """``*keys, user_id, rank, item_id, score, seen``: the k best items of each learner in every ranking.

    ``rankings`` gets a learner's pool with the components' scores, without items that have a
    training cell if ``exclude_seen``, and yields the values of ``keys`` and a double for each item,
    minus infinity for items that a ranking leaves out.
    Ties go to the smaller item id. With ``only``, just the places that hold one of its pairs
    ``user_id, item_id`` are returned, and learners without such a pair are not ranked.
    """
    if not pools.scoped:
        raise ValueError("only course-scoped pools are small enough to be ranked as a whole")
    components, fits = list(components), pools.catalogue_fits()
    items = pools.item_scope.select("item_id", "scope")
    learners = pools.user_scope.groupBy("user_id").agg(F.collect_list("scope").alias("scopes")).join(
        train.groupBy("user_id").agg(F.collect_set("item_id").alias("seen_items")), "user_id", "left")
    if only is not None:
        learners = learners.join(only.groupBy("user_id").agg(F.collect_set("item_id").alias("wanted_items")), "user_id")
    for component in components:
        items = items.join(component.items, "item_id", "left")
        if component.learners is not None:
            learners = learners.join(component.learners, "user_id", "left")
    packed = items.groupBy("scope").applyInArrow(_pack, "scope string, items binary")
    tasks = learner_tasks(pools)
    parts = learners.repartition(tasks, "user_id").withColumns(
        {"n_scopes": F.size("scopes"), "scope": F.explode("scopes")}).drop("scopes")
    joined = join_catalogue(parts, packed, ["scope"], "left", spread_by=["user_id"], small_fits=fits)
    if not fits:
        joined = joined.repartition(tasks, "user_id")
    schema = ", ".join(x for x in (keys, "user_id long, rank int, item_id long, score double, seen boolean") if x)
    kinds = {name: KINDS[kind] for name, kind in (x.split(" ") for x in schema.split(", "))}
    return joined.mapInArrow(_rank([c.score for c in components], rankings, check_k(k), exclude_seen, kinds), schema)
