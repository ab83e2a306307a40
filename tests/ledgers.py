"""Small ledgers that tests build from plain rows."""

import datetime as dt
from decimal import Decimal

from periodlens.sources import Ledger
from periodlens.sources.schemas import DIM_SCHEMA, FACT_SCHEMA


def D(x):
    return None if x is None else Decimal(str(x))


# Dimension and fact of a hand-sized ledger made up for the tests: two years
# around a 2018-01-22 run date, one row per edge case (listed beside each row).
SMALL_DIM = [(1, "Segment A"), (2, "Segment A"), (3, "Segment B"), (4, None)]
SMALL_FACT = [
    ("2017-01-01", 1, 100, 80, 20),  # a year without a week 0
    ("2017-01-08", 1, 0, 50, 0),  # zero base for net growth
    ("2017-01-15", 2, 140, 100, 40),  # two rows in one week
    ("2017-01-21", 1, 70, 50, 20),  # on the prior cutoff
    ("2017-01-22", 1, 999, 999, 999),  # after the prior cutoff
    ("2018-01-01", 1, 60, 50, 10),  # six-day week 0
    ("2018-01-06", 2, 80, None, 10),  # one NULL measure
    ("2018-01-07", 1, 250, 120, 30),  # margin tie 62.5
    ("2018-01-07", 3, 999, 999, 999),  # other segment
    ("2018-01-08", 9, 999, 999, 999),  # unknown customer
    ("2018-01-09", 4, 999, 999, 999),  # NULL segment
    ("2018-01-14", 2, 218.75, 100.5, 30.75),  # negative growth tie -12.5
    ("2018-01-21", 1, 30.5, 20, 10),  # on the cutoff, one-day week
    ("2018-01-22", 1, 999, 999, 999),  # after the cutoff
]


def make_ledger(spark, fact_rows, dim_rows):
    fact = spark.createDataFrame(
        [
            (
                dt.date.fromisoformat(d) if d else None,
                c,
                None,
                D(r),
                D(co),
                D(dc),
                dt.datetime(2019, 1, 1),
            )
            for d, c, r, co, dc in fact_rows
        ],
        FACT_SCHEMA,
    )
    dim = spark.createDataFrame([(c, None, s, None, None) for c, s in dim_rows], DIM_SCHEMA)
    return Ledger.from_frames(fact, dim)


def shuffles_by_customer(df):
    """How many inputs the plan of ``df`` deals out by customer."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(customer_id")
