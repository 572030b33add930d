"""From raw documents to packed training windows.

Five stages, each on all that the one before it kept: quality rules, near-duplicate removal,
removal of repeated passages, mixing of sources, and packing. Every stage is a function of
``(spark, docs, folder)``; its result is stored as Parquet before the next one reads it.

Null and empty texts have no words, so the quality rules drop them; a later stage that meets
them keeps them. Rows with equal ids are one document to the duplicate search, and repeated
rows otherwise. Columns beyond those of ``documents`` pass through unchanged, whatever their
names, up to the last stage. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.llm.near_dedup import near_duplicate_groups
from learnrank.llm.packing import pack_documents
from learnrank.llm.quality_rules import judge_quality, measure_documents
from learnrank.llm.source_mixing import mix_sources
from learnrank.llm.store import stored
from learnrank.llm.substring_dedup import remove_repeated_passages
from learnrank.llm.tokens import vocabulary_path
from learnrank.sources.tables import read_raw

#: The columns that stages read or change.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Words from which on a passage counts as repeated across documents.
PASSAGE_WORDS = 30


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_other_columns(stage: Stage) -> Stage:
    """Set further input columns apart while a stage runs, so that none is taken for one of its own."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = {c: f"_other_{c}" for c in docs.columns if c not in DOCUMENT_COLUMNS}
        return stage(spark, docs.withColumnsRenamed(others), folder).withColumnsRenamed({v: k for k, v in others.items()})

    return run_stage


@keeping_other_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or don't look like their language."""
    return judge_quality(stored(measure_documents(docs), "measures")).where("kept").select(*docs.columns)


@keeping_other_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop near-duplicates of documents with a smaller id (five-word shingles, 80 % overlap)."""
    copies = near_duplicate_groups(docs, shingle_words=5, percent=80).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


@keeping_other_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that a document with a smaller id holds as well."""
    cut = remove_repeated_passages(docs, window=PASSAGE_WORDS)
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast(dict(docs.dtypes).get("n_chars", "int"))}
    return cut.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


@keeping_other_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, for a flatter mixture; every document stays.

    ``mix_position`` is added, or replaced: the place of each occurrence in the mixture.
    """
    docs = docs.drop("_other_mix_position")
    return mix_sources(docs, max_repeats=2.0).select(*docs.columns, "mix_position")


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all tokens into windows of 2048 that keep the mixture, in the order of ``mix_position``."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"), position="mix_position")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the packed pieces."""
    docs = read_raw(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
