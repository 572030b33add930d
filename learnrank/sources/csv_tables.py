"""Reading the seven tables from headed CSV exports.

In the exports ``?`` marks a missing value; empty fields are missing too. Other
text is kept exactly (no trimming, no case change). Columns are bound by header
name and cast to the declared types; under ANSI mode a value that does not parse
fails the job instead of silently becoming null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.sources.schemas import SCHEMAS, TABLE_NAMES
from learnrank.sources.tables import MissingTableError

# Text that marks a missing value in the exports, besides an empty field.
MISSING_MARKERS = ("?", "")


def read_csv_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.csv`` bound to the declared schema of ``name``."""
    path = f"{folder.rstrip('/')}/{name}.csv"
    try:
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("mode", "FAILFAST")
            .csv(path)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingTableError(f"missing source table {name}: {path}") from exc
        raise
    present = set(raw.columns)
    schema = SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{path} lacks declared columns {missing}")
    return raw.select(
        [
            F.when(F.col(f.name).isin(*MISSING_MARKERS), F.lit(None))
            .otherwise(F.col(f.name))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema.fields
        ]
    )


def read_csv_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All seven tables from CSV, failing on the first missing file in load order."""
    return {name: read_csv_table(spark, folder, name) for name in TABLE_NAMES}


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``table, column, data_type, rows, nulls`` for every column of every table.

    One aggregate per table counts rows and the nulls of all its columns at once.
    """
    parts = []
    for name, df in tables.items():
        agg = df.agg(
            F.count(F.lit(1)).cast("long").alias("_rows"),
            *[F.count_if(F.col(c).isNull()).cast("long").alias(f"_n{i}") for i, c in enumerate(df.columns)],
        )
        entries = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_n{i}").alias("nulls"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        ).alias("_c")
        parts.append(
            agg.select(F.lit(name).alias("table"), "_rows", entries).select(
                "table", "_c.column", "_c.data_type", F.col("_rows").alias("rows"), "_c.nulls"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def csv_ingest(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Read the CSV exports in ``csv_folder`` and profile every column."""
    return column_profile(read_csv_tables(spark, csv_folder))
