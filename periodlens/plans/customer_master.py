"""The job that builds the clean customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from periodlens.operators.customer_master import clean_customers
from periodlens.plans.report_job import fresh_output_root
from periodlens.sources.readers import read_ledger


def build_customer_master(dim: DataFrame, out_root: str) -> DataFrame:
    """Write the clean table to ``dim_customer.parquet`` in the new folder
    ``out_root``, and the original rows of customers that need review to
    ``needs_review.parquet``; return the clean table."""
    spark = dim.sparkSession
    path = f"{out_root}/dim_customer.parquet"
    clean_customers(dim).write.mode("errorifexists").parquet(path)
    clean = spark.read.parquet(path)
    unclear = dim.join(clean.where("needs_review").select("customer_id"), "customer_id", "left_semi")
    unclear.write.mode("errorifexists").parquet(f"{out_root}/needs_review.parquet")
    return clean


def customer_master_build(spark: SparkSession, root: str) -> DataFrame:
    return build_customer_master(read_ledger(spark, root).dim, fresh_output_root(spark, "customer_master"))
