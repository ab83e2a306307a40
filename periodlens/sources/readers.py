"""Reading the ledger from files and catalog tables with declared types."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodlens.sources.schemas import (
    DIM_REQUIRED,
    DIM_SCHEMA,
    FACT_REQUIRED,
    FACT_SCHEMA,
    LANDING_REQUIRED,
    LANDING_SCHEMA,
    RUNS_REQUIRED,
    RUNS_SCHEMA,
)


class MissingColumnsError(ValueError):
    """A source lacks columns the report needs."""

    def __init__(self, table: str, missing: Sequence[str], present: Sequence[str]):
        self.table = table
        self.missing = tuple(missing)
        super().__init__(
            f"{table} is missing required column(s) {', '.join(self.missing)}; "
            f"found {', '.join(present) or 'no columns'}"
        )


def conform(
    df: DataFrame,
    schema: T.StructType,
    required: Sequence[str],
    table: str,
) -> DataFrame:
    """Select the declared columns of ``df`` cast to their declared types.

    Missing required columns raise :class:`MissingColumnsError`; a missing
    optional column becomes a typed NULL. Names match case-insensitively, as
    Spark resolves them.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise MissingColumnsError(table, missing, df.columns)
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform_fact(df: DataFrame) -> DataFrame:
    return conform(df, FACT_SCHEMA, FACT_REQUIRED, "fact_date_customer_campaign")


def conform_dim(df: DataFrame) -> DataFrame:
    return conform(df, DIM_SCHEMA, DIM_REQUIRED, "dim_customer")


def conform_landing(df: DataFrame) -> DataFrame:
    return conform(df, LANDING_SCHEMA, LANDING_REQUIRED, "fact_landing")


def conform_runs(df: DataFrame) -> DataFrame:
    return conform(df, RUNS_SCHEMA, RUNS_REQUIRED, "report_runs")


def read_source(spark: SparkSession, location: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a file folder (``parquet``, ``orc``, ``csv``, ``json``) or, with
    ``fmt="table"``, a catalog table."""
    if fmt == "table":
        return spark.table(location)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.options(**options).load(location)


@dataclass(frozen=True)
class Ledger:
    """The fact and the customer dimension, conformed to declared types."""

    fact: DataFrame
    dim: DataFrame

    @classmethod
    def from_frames(cls, fact: DataFrame, dim: DataFrame) -> Ledger:
        return cls(conform_fact(fact), conform_dim(dim))

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        fact_location: str,
        dim_location: str,
        fmt: str = "parquet",
    ) -> Ledger:
        return cls.from_frames(
            read_source(spark, fact_location, fmt), read_source(spark, dim_location, fmt)
        )


def read_ledger(spark: SparkSession, root: str, fmt: str = "parquet") -> Ledger:
    """Read ``fact_date_customer_campaign`` and ``dim_customer`` stored side
    by side under ``root`` as ``<name>.<fmt>`` folders."""
    return Ledger.read(
        spark,
        f"{root}/fact_date_customer_campaign.{fmt}",
        f"{root}/dim_customer.{fmt}",
        fmt,
    )


def read_landing(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    return conform_landing(read_source(spark, location, fmt))


def read_runs(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    return conform_runs(read_source(spark, location, fmt))
