"""Parsing and validating raw extract lines into typed ledger rows.

Extract files arrive as text lines (``fact_landing``); a file may be
delivered more than once, unchanged. A line counts once per
``(source_file, line_no)``, with the ``received_at`` of its first delivery.

Every text is trimmed of surrounding white space, then validated strictly:

* date: an existing calendar date written ``YYYY-MM-DD``, nothing else;
* customer: one or more ASCII digits that fit a signed 64-bit integer;
* campaign: empty (NULL) or such digits;
* revenue, cost, datacost: empty (NULL), or an optional minus sign, at most
  14 digits, and optionally a point with one to four digits. Values keep
  their exact decimal value as ``decimal(18,4)``.

Any other form (other date orders, time suffixes, prefixes, thousands
separators, exponents, ``n/a``, more decimals, overflow) makes the whole line
invalid; :func:`quarantine` names the first failing field. Missing (NULL)
texts count as empty for the optional fields and as invalid for date and
customer. Everything is a column expression, so parsing is one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodlens.sources.schemas import MONEY

TEXT_COLUMNS = (
    "date_text",
    "customer_text",
    "campaign_text",
    "revenue_text",
    "cost_text",
    "datacost_text",
)
LINE_KEY = ("source_file", "line_no")
# Each value and the text that it is parsed from; the first two are required.
TEXTS = tuple(zip(("date", "customer_id", "campaign_id", "revenue", "cost", "datacost"), TEXT_COLUMNS, strict=True))

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DIGITS = r"^[0-9]+$"
_AMOUNT = r"^-?[0-9]{1,14}(\.[0-9]{1,4})?$"

# Field order decides which reason a line with several faults gets.
REASONS = (
    ("date", "bad_date"),
    ("customer_id", "bad_customer"),
    ("campaign_id", "bad_campaign"),
    ("revenue", "bad_revenue"),
    ("cost", "bad_cost"),
    ("datacost", "bad_datacost"),
)


def _trim(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def _key(text: Column) -> Column:
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def _amount(text: Column) -> Column:
    return F.when(text.rlike(_AMOUNT), text.try_cast(MONEY))


def first_deliveries(landing: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``: the texts of its earliest
    delivery and that delivery's ``received_at``."""
    texts = F.struct(*TEXT_COLUMNS)
    return (
        landing.groupBy(*LINE_KEY)
        .agg(F.min("received_at").alias("received_at"), F.min_by(texts, F.col("received_at")).alias("t"))
        .select(*LINE_KEY, "received_at", "t.*")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add typed values and ``reason`` (NULL for a valid line) to landing rows.

    Trimming, parsing and judging are projections of their own: in one, Spark would
    trim and parse a text again wherever its value is used."""
    required, optional = TEXTS[:2], TEXTS[2:]
    trimmed = {f"{name}_trimmed": _trim(F.col(text)) for name, text in required}
    trimmed |= {f"{name}_trimmed": _trim(F.coalesce(F.col(text), F.lit(""))) for name, text in optional}
    text = {name: F.col(f"{name}_trimmed") for name, _ in TEXTS}
    values = {
        "date": F.when(text["date"].rlike(_DATE), F.try_to_date(text["date"], "yyyy-MM-dd")),
        "customer_id": _key(text["customer_id"]),
        "campaign_id": _key(text["campaign_id"]),
        **{name: _amount(text[name]) for name in ("revenue", "cost", "datacost")},
    }
    valid = {name: F.col(name).isNotNull() for name, _ in required}
    valid |= {name: (text[name] == "") | F.col(name).isNotNull() for name, _ in optional}
    reason = F.lit(None).cast("string")
    for name, label in reversed(REASONS):
        reason = F.when(~valid[name], F.lit(label)).otherwise(reason)
    return lines.withColumns(trimmed).withColumns(values).withColumn("reason", reason).drop(*trimmed)


PARSED_COLUMNS = (
    "source_file",
    "line_no",
    "received_at",
    "date",
    "customer_id",
    "campaign_id",
    "revenue",
    "cost",
    "datacost",
)
QUARANTINE_COLUMNS = ("source_file", "line_no", "received_at", "reason", *TEXT_COLUMNS)


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def parse_validate(landing: DataFrame) -> DataFrame:
    """Typed ledger rows, one per valid distinct line."""
    return valid_rows(parse_lines(first_deliveries(landing)))


def quarantine(landing: DataFrame) -> DataFrame:
    """Invalid distinct lines with the first failing field and the raw texts."""
    return rejected_rows(parse_lines(first_deliveries(landing)))
