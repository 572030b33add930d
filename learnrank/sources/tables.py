"""Loading the seven source tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.sources.schemas import SCHEMAS, TABLE_NAMES


class MissingTableError(FileNotFoundError):
    """Raised when a source table is absent; the message names the table."""


def bind_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` by header name, cast to their types."""
    schema = SCHEMAS[name]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as stored; a missing file names the table."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingTableError(f"missing source table {name}: {path}") from exc
        raise


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table bound to its declared schema."""
    return bind_schema(read_raw(spark, folder, name), name)


@dataclass(frozen=True)
class Tables:
    """The seven lazily read source tables."""

    courses: DataFrame
    assessments: DataFrame
    vle: DataFrame
    student_registration: DataFrame
    student_info: DataFrame
    student_assessment: DataFrame
    student_vle: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Read all seven tables, failing on the first missing one in the declared order.

    Reading is lazy: only the schema footers are touched until an action runs.
    """
    return Tables(**{name: read_table(spark, folder, name) for name in TABLE_NAMES})


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read only the named tables, bound to their schemas, in the order given."""
    return [read_table(spark, folder, n) for n in names]
