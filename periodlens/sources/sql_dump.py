"""Loading the ledger from a SQL dump, so that reports run without the database.

A dump, as MySQL's export tool writes it, is text: comments, a definition of each
table, and INSERT statements of many rows that name no columns. Texts stand in
single quotes, with quotes, backslashes and line breaks escaped.

An escaped text never ends a line, so a semicolon at the end of a line always ends
a statement, whatever the texts say. The files are therefore read as records that
end there. Spark cuts large files between any two of them, and each task parses
whole statements without knowing what came before. A statement must fit into
memory, as it must for the database (``max_allowed_packet``).

The order of the columns comes from the table's definition, or from the declared
schema if the dump has none. Triggers and stored procedures can hold statements of
their own; export without them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlens.sources.readers import Ledger, read_ledger
from periodlens.sources.schemas import DIM_SCHEMA, FACT_SCHEMA

TABLES = {"fact_date_customer_campaign": FACT_SCHEMA, "dim_customer": DIM_SCHEMA}

TEXT = r"'(?:[^'\\]++|\\.|'')*+'"
# Comments, and everything else that isn't an INSERT up to its semicolon.
SKIPPED = re.compile(rf"(?:\s++|--[^\n]*+|\#[^\n]*+|/\*.*?\*/|;)++", re.DOTALL)
OTHER = re.compile(rf"(?:{TEXT}|/\*.*?\*/|[^';])++", re.DOTALL)
INSERT = re.compile(r"INSERT\s+(?:IGNORE\s+)?INTO\s+(?:`?\w+`?\.)?`?(\w+)`?\s+VALUES\s*", re.IGNORECASE)
ROWS = re.compile(rf"(?:{TEXT}|[^';])*+", re.DOTALL)
VALUE = re.compile(rf"{TEXT}|[^'(),\s]++", re.DOTALL)
ESCAPED = re.compile(r"\\(.)|''", re.DOTALL)
ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}


def plain_value(value: str) -> str | None:
    """A value as text, without quotes and escapes; None for NULL."""
    if value[0] != "'":
        return None if value.upper() == "NULL" else value
    text = value[1:-1]
    if "\\" in text or "'" in text:
        text = ESCAPED.sub(lambda found: ESCAPES.get(found[1], found[1]) if found[1] else "'", text)
    return text


def inserted_values(statements: str, table: str) -> Iterator[list[str]]:
    """The values of all rows that each INSERT into ``table`` holds, row after row,
    as they are written."""
    at = 0
    while at < len(statements):
        if skipped := SKIPPED.match(statements, at):
            at = skipped.end()
        elif insert := INSERT.match(statements, at):
            at = ROWS.match(statements, insert.end()).end()
            if insert[1].lower() == table.lower():
                yield VALUE.findall(statements, insert.end(), at)
        else:
            other = OTHER.match(statements, at)
            at = other.end() if other else len(statements)


def read_statements(spark: SparkSession, location: str, line_end: str = "\n") -> DataFrame:
    """The statements of a dump's files as ``value``, with the comments before them."""
    return spark.read.option("lineSep", f";{line_end}").text(location)


def defined_columns(statements: DataFrame, table: str) -> list[str] | None:
    """Column names by the definition of ``table``, None if there is none."""
    start = rf"(?i)(?s)^(?:\s|--[^\n]*\n|/\*.*?\*/;?)*CREATE TABLE\s+(?:IF NOT EXISTS\s+)?`?{table}`?\s*\("
    found = statements.where(F.col("value").rlike(start)).head()
    return found and re.findall(r"^\s*`(\w+)`", found.value, re.MULTILINE)


def read_dumped_table(statements: DataFrame, table: str) -> DataFrame:
    """All rows that ``statements`` insert into ``table``, every column as text."""
    columns = defined_columns(statements, table) or TABLES[table].names

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                for values in inserted_values(text.as_py(), table):
                    if len(values) % len(columns):
                        raise ValueError(f"{table} has {len(columns)} columns; {len(values)} values don't fill its rows")
                    parts = [[plain_value(v) for v in values[i :: len(columns)]] for i in range(len(columns))]
                    yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()) for part in parts], names=columns)

    wanted = statements.where(F.col("value").rlike(rf"(?i)INTO\s+\S*\b{table}\b"))
    return wanted.mapInArrow(parse, ", ".join(f"`{name}` string" for name in columns))


def read_dump(spark: SparkSession, location: str, line_end: str = "\n") -> Ledger:
    """The ledger that a dump's files hold, with declared column types."""
    statements = read_statements(spark, location, line_end)
    return Ledger.from_frames(*(read_dumped_table(statements, table) for table in TABLES))


def load_dump(spark: SparkSession, location: str, out_root: str, line_end: str = "\n") -> Ledger:
    """Write both tables of a dump to the new folder ``out_root``, where
    :func:`periodlens.sources.read_ledger` finds them, and return them."""
    ledger = read_dump(spark, location, line_end)
    for table, rows in zip(TABLES, (ledger.fact, ledger.dim), strict=True):
        rows.write.mode("errorifexists").parquet(f"{out_root}/{table}.parquet")
    return read_ledger(spark, out_root)


def labelled_rows(ledger: Ledger) -> DataFrame:
    """The rows of both tables in one, told apart by ``table_name``."""
    fact = ledger.fact.withColumn("table_name", F.lit("fact"))
    both = fact.unionByName(ledger.dim.withColumn("table_name", F.lit("dim")), allowMissingColumns=True)
    names = [*ledger.fact.columns, *(name for name in ledger.dim.columns if name not in ledger.fact.columns)]
    return both.select("table_name", *names)
