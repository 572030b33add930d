"""Near-duplicate documents by an LSH forest of MinHash signatures.

A document is its set of word shingles. Equal sets form one class, and each class has MinHash
signatures. The forest keeps several orders of signature values; in an order, documents are
neighbours as far as they have a common prefix, and those with a prefix of the wanted depth
share a region. Regions only propose candidates: links are confirmed on the full shingle sets,
and connected documents form one group.

The depth adapts to the region. Documents of a region that is too large for one task are
ordered anew by longer prefixes. These are rarer among alike documents too, so deeper orders
are more numerous, which keeps the share of missed pairs the same at every depth. What is too
large even at the greatest depth holds copies of one text in the main. It is dealt into chunks,
which joins nearly all of them; then every document outside the largest group meets all others
of the region, so no pair of a region is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.llm.components import component_roots
from learnrank.llm.store import stored
from learnrank.llm.words import mix, slices, split_words, window_hashes, window_index
from learnrank.sources.tables import read_raw

#: Length of a common prefix, and number of orders in which it is looked for. Of the pairs with a
#: similarity of 0.8, each row misses about one in 100,000: (1 - 0.8 ** depth) ** orders.
DEPTHS = ((3, 16), (6, 40), (10, 104))
#: Shingles of all documents that one task compares at a time; larger regions are compared in parts.
REGION_SHINGLES = 4_000_000

_SEEDS = [np.random.default_rng(level).integers(1, 2**63, (depth * orders, 2), dtype=np.uint64) | np.uint64(1) for level, (depth, orders) in enumerate(DEPTHS)]


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles, A-Z folded; a shorter text is one shingle."""
    words = split_words(texts, lower=True)
    counts = np.diff(words.first)
    starts, _ = window_index(words.first, size)
    hashes = window_hashes(words.hashes, size)[starts] if len(starts) else np.zeros(0, np.uint64)
    bounds = np.concatenate([[0], np.cumsum(np.maximum(counts - size + 1, 0))])
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        ordered = np.sort(hashes[a:b])
        fresh = np.ones(len(ordered), dtype=bool)
        np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
        sets.append(ordered[fresh])
    for length in range(1, size):
        whole = window_hashes(words.hashes, length)
        for k in np.flatnonzero(counts == length):
            sets[k] = mix(whole[words.first[k] : words.first[k] + 1] + np.uint64(length))
    return sets


def signatures(sets: list[np.ndarray], level: int = 0) -> np.ndarray:
    """MinHash values of each set for a row of ``DEPTHS``, one row per set; rows of empty sets are zero."""
    out = np.zeros((len(sets), len(_SEEDS[level])), dtype=np.uint32)
    full = [k for k, x in enumerate(sets) if len(x)]
    if full:
        joined = np.concatenate([sets[k] for k in full])
        heads = np.concatenate([[0], np.cumsum([len(sets[k]) for k in full])[:-1]])
        for j, (flip, factor) in enumerate(_SEEDS[level]):
            out[full, j] = np.minimum.reduceat((joined ^ flip) * factor, heads) >> np.uint64(32)
    return out


_SKETCH = "doc_id long, n_shingles long, set_digest binary, signature array<int>"


def _sketch(size: int, level: int = 0):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column(1), size)
                values = signatures(sets, level).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": part.column(0),
                    "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                    "set_digest": pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                    "signature": pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * values.shape[1], pa.int32()), pa.array(values.reshape(-1))),
                })

    return sketch


def _regions(classes: DataFrame, level: int) -> DataFrame:
    """Documents of each region at one depth: the region's smallest id ``leader``, ``doc_id`` and ``n_shingles``.

    Regions of several orders with the same leader count as one.
    """
    depth, orders = DEPTHS[level]
    rows = classes.select("doc_id", "n_shingles", "signature", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))).alias("place"))
    keyed = rows.select("doc_id", "n_shingles", F.xxhash64("place", F.slice("signature", F.col("place") * depth + 1, depth)).alias("prefix"))
    regions = keyed.groupBy("prefix").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(regions.drop("n"), "prefix").select("leader", "doc_id", "n_shingles").distinct()


def _share(salt: int, parts: Column) -> Column:
    """A document's part, from 0."""
    return F.pmod(F.xxhash64(F.lit(salt), "doc_id"), parts)


def _first_chunks(crowded: DataFrame) -> DataFrame:
    """Large regions dealt into chunks twice, so that groups of different chunks meet."""
    chunks = F.ceil(F.col("size") / REGION_SHINGLES)
    return crowded.select("leader", "doc_id", F.explode(F.array(_share(0, chunks), chunks + _share(1, chunks))).alias("chunk"))


def _other_chunks(crowded: DataFrame, roots: DataFrame) -> DataFrame:
    """Chunks in which each document outside a large region's largest group meets every document of the region.

    They form a grid: columns hold the whole region, rows what is outside the largest group.
    """
    members = crowded.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = stored(members.withColumn("root", F.coalesce("root", "doc_id")), "crowded-members")
    groups = members.groupBy("leader", "root").agg(F.sum("n_shingles").alias("held"))
    largest = groups.groupBy("leader").agg(F.max(F.struct("held", "root")).alias("largest"))
    half = REGION_SHINGLES / 2
    columns, rows = F.ceil(F.col("size") / half), F.ceil((F.col("size") - F.col("largest.held")) / half)
    numbers = lambda count: F.sequence(F.lit(0).cast("long"), count - 1)
    down = F.transform(numbers(rows), lambda row: row * columns + _share(2, columns))
    across = F.transform(numbers(columns), lambda column: _share(3, rows) * columns + column)
    cells = F.when(F.col("root") == F.col("largest.root"), down).otherwise(F.array_union(down, across))
    return members.join(largest, "leader").where("size > largest.held").select("leader", "doc_id", F.explode(cells).alias("chunk"))


class _Postings:
    """Which of some sets hold each value."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.members = members
        owner = np.repeat(np.arange(len(members)), [len(sets[k]) for k in members])
        values = np.concatenate([sets[k] for k in members])
        order = np.argsort(values, kind="stable")
        ordered, self.owners = values[order], owner[order]
        heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        self.values, self.heads = ordered[heads], np.append(heads, len(ordered))

    def shared(self, values: np.ndarray) -> np.ndarray:
        """How many of ``values`` each member holds."""
        at = np.minimum(np.searchsorted(self.values, values), len(self.values) - 1)
        at = at[self.values[at] == values]
        begin, length = self.heads[at], self.heads[at + 1] - self.heads[at]
        index = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
        return np.bincount(self.owners[index], minlength=len(self.members))


def link_sets(ids: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all sets connected by pairs with 100 * intersection >= percent * union.

    Each set is compared with those not reached yet, so the links form trees: their number
    never exceeds the number of sets, however many pairs are alike.
    """
    sizes = np.array([len(x) for x in sets])
    waiting = np.ones(len(sets), dtype=bool)
    postings = _Postings(sets, np.arange(len(sets)))
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached = [seed]
        while reached:
            k = reached.pop()
            left = int(np.count_nonzero(waiting))
            if not left:
                return
            if 2 * left < len(postings.members):
                postings = _Postings(sets, np.flatnonzero(waiting))
            shared, others = postings.shared(sets[k]), postings.members
            alike = others[((100 + percent) * shared >= percent * (sizes[k] + sizes[others])) & waiting[others]]
            waiting[alike] = False
            for other in alike.tolist():
                yield ids[k], ids[other]
            reached += alike.tolist()


def _confirm(size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def links():
            found = list(link_sets(ids, sets, percent)) if len(ids) > 1 else []
            return pa.record_batch({"node": pa.array([x for x, _ in found], pa.int64()), "root": pa.array([y for _, y in found], pa.int64())})

        for batch in batches:
            for part in slices(batch, "text"):
                keys = zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)
                for here, doc_id, values in zip(keys, part.column(2).to_pylist(), shingle_sets(part.column(3), size), strict=True):
                    if here != key:
                        yield links()
                        key, ids, sets = here, [], []
                    ids.append(doc_id)
                    sets.append(values)
        yield links()

    return confirm


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents linked by shingle sets with 100 * intersection >= ``percent`` * union.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links, the document's own included) and ``kept`` (it is that document).
    Texts without words, null ones among them, have no shingles and are linked with nothing.
    Rows with equal ids count as one document. A row with a null id is linked with nothing,
    has a null ``component_id`` and is kept. An empty input gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketches = stored(texts.mapInArrow(_sketch(shingle_words), _SKETCH), "sketches")
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(usable.groupBy("set_digest").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "classes")
    def links(chunks: DataFrame) -> DataFrame:
        # Candidates grow with the documents: the merge hint keeps them from being broadcast while they are few.
        return (
            chunks.hint("merge").join(texts, "doc_id")
            .select("leader", "chunk", "doc_id", "text")
            .repartition("leader", "chunk")
            .sortWithinPartitions("leader", "chunk")
            .mapInArrow(_confirm(shingle_words, percent), "node long, root long")
        )

    members, found = classes, []
    for level in range(len(DEPTHS)):
        regions = stored(_regions(members, level), "regions")
        large = stored(regions.groupBy("leader").agg(F.sum("n_shingles").alias("size")).where(F.col("size") > REGION_SHINGLES), "large-regions")
        found.append(stored(links(regions.join(large, "leader", "left_anti").select("leader", "doc_id", F.lit(0).cast("long").alias("chunk"))), "links"))
        if large.isEmpty():
            break
        crowded = regions.join(large, "leader")
        if level + 1 < len(DEPTHS):
            again = texts.join(crowded.select("doc_id").distinct(), "doc_id")
            members = stored(again.select("doc_id", "text").mapInArrow(_sketch(shingle_words, level + 1), _SKETCH), "sketches")
        else:
            roots = component_roots(reduce(DataFrame.unionByName, [*found, links(_first_chunks(crowded))]))
            found = [roots, links(_other_chunks(crowded, roots))]
    roots = component_roots(reduce(DataFrame.unionByName, found))
    groups = classes.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("set_digest", F.coalesce("root", "doc_id").alias("root"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return (
        sketches.drop("signature")
        .join(groups, "set_digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 80 % or more."""
    return near_duplicate_groups(read_raw(spark, folder, "documents"), shingle_words=4, percent=80)
