"""Running click aggregates maintained over the click log read as a stream.

The log arrives as Parquet files in a folder; each trigger reads a bounded number of
new files. Running totals live in Spark's checkpointed state store, so a stopped
query resumes from its checkpoint without losing or re-counting a row. Every
micro-batch emits the keys whose totals changed; ``foreachBatch`` writes them to the
output folder under the batch id, overwriting that batch's folder, so a replayed
batch replaces its own rows instead of adding to them. After each run the changes
since the last merge are merged into a new table with one row per key, so that a
reader never goes through old batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.sources.schemas import SCHEMAS


def click_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The click table in ``source_dir`` as a stream, ``files_per_batch`` files per trigger."""
    return (
        spark.readStream.schema(SCHEMAS["student_vle"])
        .option("maxFilesPerTrigger", int(files_per_batch))
        .parquet(source_dir)
    )


def daily_click_totals(stream: DataFrame) -> DataFrame:
    """``day, clicks`` running totals; undated rows are left out; late rows count on their day."""
    return stream.where(F.col("date").isNotNull()).groupBy(F.col("date").alias("day")).agg(
        F.sum("sum_click").cast("long").alias("clicks")
    )


def item_click_totals(stream: DataFrame, cutoff: int) -> DataFrame:
    """``item_id, score``: clicks on dated rows up to ``cutoff`` per item seen (0 if none)."""
    in_train = F.col("date").isNotNull() & (F.col("date") <= F.lit(int(cutoff)))
    return stream.groupBy(F.col("id_site").alias("item_id")).agg(
        F.sum(F.when(in_train, F.col("sum_click")).otherwise(F.lit(0))).cast("long").alias("score")
    )


def learner_engagement(stream: DataFrame) -> DataFrame:
    """``user_id, n_rows, total_clicks, n_items, first_day, last_day`` per learner.

    The distinct sites of a learner are kept as a set in the state, which is bounded
    by the catalogue; late rows can lower ``first_day``.
    """
    return stream.groupBy(F.col("id_student").alias("user_id")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.sum("sum_click").cast("long").alias("total_clicks"),
        F.collect_set("id_site").alias("_sites"),
        F.min("date").cast("int").alias("first_day"),
        F.max("date").cast("int").alias("last_day"),
    ).select("user_id", "n_rows", "total_clicks", F.size("_sites").cast("long").alias("n_items"),
             "first_day", "last_day")


def upsert_by_batch(output_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that stores each batch's changed rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/changes/batch={int(batch_id)}")
    return write


def run_to_end(aggregate: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Process every file available now, then stop; state and progress go to ``checkpoint_dir``."""
    query = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(upsert_by_batch(output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def last_merge(spark: SparkSession, output_dir: str) -> int:
    """The last batch that a complete merge holds, -1 before the first merge."""
    try:
        merges = spark.read.schema("batch long").parquet(f"{output_dir.rstrip('/')}/merges")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1
    return merges.agg(F.max("batch")).first()[0]


def merge_changes(spark: SparkSession, output_dir: str, keys: list[str]) -> DataFrame:
    """Merge the batches since the last merge into the table and return it, one row per key.

    A merge counts only once its batch id is noted, which happens last: one that was cut short is
    done again from the same rows.
    """
    root = output_dir.rstrip("/")
    merged = last_merge(spark, root)
    changes = spark.read.parquet(f"{root}/changes").where(F.col("batch") > merged)
    newest = changes.agg(F.max("batch")).first()[0]
    if newest is not None:
        if merged >= 0:
            table = spark.read.parquet(f"{root}/merged-{merged}").withColumn("batch", F.lit(merged))
            changes = changes.unionByName(table)
        values = F.struct("batch", *[c for c in changes.columns if c not in (*keys, "batch")])
        latest = changes.groupBy(*keys).agg(F.max_by(values, "batch").alias("last")).select(*keys, "last.*").drop("batch")
        latest.write.mode("overwrite").parquet(f"{root}/merged-{newest}")
        spark.range(1).select(F.lit(newest).cast("long").alias("batch")).write.mode("append").parquet(f"{root}/merges")
        merged = newest
    return spark.read.parquet(f"{root}/merged-{merged}")


def daily_clicks_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Bring the per-day totals up to date with the files in ``source_dir`` and return them."""
    run_to_end(daily_click_totals(click_stream(spark, source_dir, files_per_batch)), output_dir, checkpoint_dir)
    return merge_changes(spark, output_dir, ["day"]).select("day", "clicks")


def item_popularity_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                           cutoff: int, files_per_batch: int = 1) -> DataFrame:
    """Bring the per-item training click totals up to date and return them."""
    run_to_end(item_click_totals(click_stream(spark, source_dir, files_per_batch), cutoff), output_dir,
               checkpoint_dir)
    return merge_changes(spark, output_dir, ["item_id"]).select("item_id", "score")


def user_engagement_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Bring the per-learner engagement summaries up to date and return them."""
    run_to_end(learner_engagement(click_stream(spark, source_dir, files_per_batch)), output_dir, checkpoint_dir)
    return merge_changes(spark, output_dir, ["user_id"]).select(
        "user_id", "n_rows", "total_clicks", "n_items", "first_day", "last_day")
