"""Publishing dated reports.

A report is published under a name such as ``report_2018-09-23`` (Parquet)
or ``report_2018-09-23.csv`` (CSV with a header row, no index column and NULL
as an empty field). The folder of that name holds nothing but the report's
files, so any tool can read it. Publishing again replaces the report: every
publication gets a version folder of its own, with the named folder inside, and
becomes the current one only when its commit record is written. So a reader
never sees a partly written report, a failed rerun leaves the previous one in
place, and nothing published before is deleted. :func:`published_path` tells
where the current one is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from periodlens.sources.committed import CommitLog, unique_name

FORMATS = ("parquet", "csv")


def report_name(as_of_text: str, fmt: str, prefix: str = "report_") -> str:
    """``report_<cutoff>``, with ``.csv`` for CSV reports."""
    return f"{prefix}{as_of_text}.csv" if fmt == "csv" else f"{prefix}{as_of_text}"


def publish(df: DataFrame, root: str, name: str, fmt: str = "parquet", single_file: bool = True) -> dict:
    """Write ``df`` as the new version of report ``name`` under ``root``.

    Reports are small (one row per week), so by default each is written as a
    single file in column order.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    version = unique_name("v")
    path = f"{root.rstrip('/')}/{version}/{name}"
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", "true").option("nullValue", "").csv(path)
    else:
        writer.parquet(path)
    return CommitLog(df.sparkSession, f"{root.rstrip('/')}/_commits/{name}").append(
        {"data": version, "format": fmt, "columns": df.columns}
    )


def published_version(spark: SparkSession, root: str, name: str) -> dict | None:
    return CommitLog(spark, f"{root.rstrip('/')}/_commits/{name}").last()


def published_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of the current publication of report ``name``, None if there is none."""
    rec = published_version(spark, root, name)
    return rec and f"{root.rstrip('/')}/{rec['data']}/{name}"


def read_published(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame | None:
    """The latest published version of report ``name`` with the given column
    types, or None if it was never published."""
    rec = published_version(spark, root, name)
    if rec is None:
        return None
    path = f"{root.rstrip('/')}/{rec['data']}/{name}"
    if rec["format"] == "csv":
        return spark.read.schema(schema).option("header", "true").option("nullValue", "").csv(path)
    return spark.read.schema(schema).parquet(path)
