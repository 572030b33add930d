"""Exact ranked search for a set of long queries, by scanning the documents instead of an index.

All different terms of the queries form one Aho-Corasick automaton. Each term stands in it
between two guards, and every separator of a text is turned into a guard, so that only whole
terms match. One pass over a text yields the occurrences of all terms of all queries. The
documents are scanned twice: first for the statistics of the collection, then for the scores.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnrank.llm.store import stored
from learnrank.llm.words import slices
from learnrank.sources.tables import read_raw

#: Terms (with repeats) and queries that are searched at a time; more take further scans.
BLOCK_TERMS, BLOCK_QUERIES = 200_000, 2_000
#: Scores that a task holds at a time, one for each document and query.
SCORES_AT_ONCE = 2_000_000

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z are folded.
_FOLD = bytes((b + 32 if 65 <= b <= 90 else b) if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_N_DOCS, _N_TERMS = -1, -2
_AUTOMATA: dict[bytes, ahocorasick.Automaton] = {}


def terms_of(text: bytes | None) -> list[bytes]:
    """Folded terms of a UTF-8 text in their order; none for a null text."""
    return (text or b"").translate(_FOLD).split()


class Block(NamedTuple):
    """Some queries: their ids, all different terms, and the queries that hold each term.

    ``heads`` says where a term's entries begin in ``queries`` (positions in ``ids``) and
    ``repeats`` (how often that query names the term).
    """

    ids: list[int]
    terms: list[bytes]
    heads: np.ndarray
    queries: np.ndarray
    repeats: np.ndarray


def make_block(queries: list[tuple[int, Counter]]) -> Block:
    """Invert a list of query ids and term counts."""
    held: dict[bytes, list[tuple[int, int]]] = {}
    for k, (_, counts) in enumerate(queries):
        for term, n in counts.items():
            held.setdefault(term, []).append((k, n))
    entries = np.array([e for postings in held.values() for e in postings], np.int64).reshape(-1, 2)
    heads = np.concatenate([[0], np.cumsum([len(x) for x in held.values()], dtype=np.int64)])
    return Block([q for q, _ in queries], list(held), heads, entries[:, 0], entries[:, 1])


def query_blocks(rows: Iterable[tuple[int, bytes | None]]) -> Iterator[Block]:
    """Blocks of bounded size from rows of query id and text in the order of the id."""
    held: list[tuple[int, Counter]] = []
    size = 0
    for query, text in rows:
        if not held or held[-1][0] != query:
            if size >= BLOCK_TERMS or len(held) >= BLOCK_QUERIES:
                yield make_block(held)
                held, size = [], 0
            held.append((query, Counter()))
        terms = terms_of(text)
        held[-1][1].update(terms)
        size += len(terms)
    if held:
        yield make_block(held)


def automaton_of(terms: list[bytes]) -> ahocorasick.Automaton:
    """The worker's automaton for these terms; it works on bytes, each written as one character."""
    key = hashlib.sha256(b" ".join(terms)).digest()
    if key not in _AUTOMATA:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for k, term in enumerate(terms):
            automaton.add_word(f" {term.decode('latin-1')} ", k)
        automaton.make_automaton()
        _AUTOMATA.clear()
        _AUTOMATA[key] = automaton
    return _AUTOMATA[key]


def count_terms(texts: list[bytes | None], terms: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms, and its occurrences of ``terms``: text, term and count, by text."""
    lengths, found, ends = np.zeros(len(texts), np.int64), [], np.zeros(len(texts), np.int64)
    automaton = automaton_of(terms) if terms else None
    for k, text in enumerate(texts):
        folded = (text or b"").translate(_FOLD)
        lengths[k] = len(folded.split())
        if automaton and lengths[k]:
            found += [term for _, term in automaton.iter(f" {folded.decode('latin-1')} ")]
        ends[k] = len(found)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    codes, counts = np.unique(owner * max(len(terms), 1) + np.array(found, np.int64), return_counts=True)
    return lengths, *np.divmod(codes, max(len(terms), 1)), counts


def _statistics(terms: list[bytes]):
    """Per task: documents that hold each term, documents with any term, and the number of all terms."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, n_docs, n_terms = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                lengths, _, term, _ = count_terms(part.column(1).to_pylist(), terms)
                holding += np.bincount(term, minlength=len(terms))
                n_docs, n_terms = n_docs + int(np.count_nonzero(lengths)), n_terms + int(lengths.sum())
        seen = np.flatnonzero(holding)
        yield pa.record_batch({"term": pa.array([_N_DOCS, _N_TERMS, *seen.tolist()], pa.int64()), "n": pa.array([n_docs, n_terms, *holding[seen].tolist()], pa.int64())})

    return scan


class _Best:
    """The highest scores of each query so far; equal scores go by document id."""

    def __init__(self, n_queries: int, k: int):
        self.k, self.floor = k, np.ones(n_queries, np.int64)
        self.query, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in a table of scores, one row per document and one column per query."""
        if len(docs) >= self.k:
            self.floor = np.maximum(self.floor, np.partition(scores, len(docs) - self.k, axis=0)[len(docs) - self.k])
        row, query = np.nonzero(scores >= self.floor)
        query, doc, score = (np.concatenate(x) for x in ((self.query, query), (self.doc, docs[row]), (self.score, scores[row, query])))
        order = np.lexsort((doc, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        best = order[place < self.k]
        self.query, self.doc, self.score = query[best], doc[best], score[best]
        full = np.bincount(self.query, minlength=len(self.floor)) == self.k
        lowest = np.full(len(self.floor), np.iinfo(np.int64).max)
        np.minimum.at(lowest, self.query, self.score)
        self.floor[full] = np.maximum(self.floor, lowest)[full]


def _score(block: Block, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, width = _Best(len(block.ids), k), np.diff(block.heads)
        for batch in batches:
            for part in slices(batch, "text"):
                docs = part.column(0).to_numpy()
                lengths, doc, term, count = count_terms(part.column(1).to_pylist(), block.terms)
                damping = 100 - 75 + (75 * lengths * n_docs) // n_terms
                impact = weights[term] * ((1_000_000_000 * count) // (1000 * count + 8 * damping[doc]))
                step = max(1, SCORES_AT_ONCE // len(block.ids))
                for begin in range(0, len(docs), step):
                    low, high = np.searchsorted(doc, [begin, begin + step])
                    scores = np.zeros((min(step, len(docs) - begin), len(block.ids)), np.int64)
                    # Every occurrence becomes an entry for each query with the term: go on in bounded steps.
                    stride = max(1, SCORES_AT_ONCE // max(1, int(width.max(initial=1))))
                    for at in range(low, high, stride):
                        here = slice(at, min(at + stride, high))
                        n = width[term[here]]
                        entry = np.repeat(block.heads[term[here]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                        np.add.at(scores, (np.repeat(doc[here] - begin, n), block.queries[entry]), np.repeat(impact[here], n) * block.repeats[entry])
                    best.add(docs[begin : begin + step], scores)
        yield pa.record_batch({"item_id": pa.array(np.array(block.ids, np.int64)[best.query]), "doc_id": pa.array(best.doc), "score": pa.array(best.score)})

    return scan


def _search_block(docs: DataFrame, block: Block, k: int) -> DataFrame:
    """The best documents of each task for a block of queries, from two scans."""
    counts = docs.mapInArrow(_statistics(block.terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    # One row per term of the block at most.
    totals = {r.term: r.n for r in counts.collect()}
    n_docs, n_terms = totals.get(_N_DOCS, 0), totals.get(_N_TERMS, 0)
    holding = (totals.get(t, 0) for t in range(len(block.terms)))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding], np.int64)
    return docs.mapInArrow(_score(block, weights, n_docs, max(n_terms, 1), k), "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for the text of each item (``item_id``, ``text``).

    The score adds up, over the item's terms with repeats, the term's rarity times its damped
    count in the document; long documents are damped more. All of it is whole-number arithmetic,
    so results are exact and repeatable. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score``; equal scores go by document id, and documents that score 0 aren't listed.

    Null texts have no terms. Rows with a null id take no part. Repeated documents are documents
    of their own; the terms of different rows with one item id are taken together, repeated
    rows once. Other columns are ignored, and an empty table on either side gives an empty result.
    Items are searched in blocks of bounded size, each of which scans the documents twice.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    queries = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).distinct()
    rows = ((r.item_id, None if r.text is None else bytes(r.text)) for r in queries.orderBy("item_id").toLocalIterator())
    found = [stored(_search_block(texts, block, k), "ranked-documents") for block in query_blocks(rows)]
    if not found:
        found = [docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def lexical_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, for finding leaked test questions."""
    return rank_documents(read_raw(spark, folder, "documents"), read_raw(spark, folder, "benchmark"))
