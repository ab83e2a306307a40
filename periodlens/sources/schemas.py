"""Declared schemas of the ledger tables.

Sources are read against these schemas: required columns must be present and
every column is cast to its declared type, so later arithmetic never depends on
what a file or database happened to store.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("revenue", MONEY),
        T.StructField("cost", MONEY),
        T.StructField("datacost", MONEY),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

DIM_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("customer_text", T.StringType()),
        T.StructField("campaign_text", T.StringType()),
        T.StructField("revenue_text", T.StringType()),
        T.StructField("cost_text", T.StringType()),
        T.StructField("datacost_text", T.StringType()),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("segment", T.StringType()),
        T.StructField("net_yoy_scale", T.IntegerType()),
        T.StructField("day_count", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

# Columns a report cannot be built without; the rest are optional.
FACT_REQUIRED = ("date", "customer_id", "revenue", "cost", "datacost")
DIM_REQUIRED = ("customer_id", "segment")
LANDING_REQUIRED = tuple(f.name for f in LANDING_SCHEMA.fields)
RUNS_REQUIRED = ("run_id", "run_date", "segment", "net_yoy_scale", "day_count")
