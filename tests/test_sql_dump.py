"""Dumps made up for the test, with texts that look like parts of a dump."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from periodlens.sources import read_ledger
from periodlens.sources.sql_dump import load_dump, read_dump

TEXTS = [
    None, "", "NULL", "null", " edge ", "it's", "back\\slash", "\\", "\\'", "'", "''", "a,b", "(1,2)", "),(", ";", "a;\nb", "-- no", "/* no",
    "*/", "# no", "INSERT INTO `dim_customer` VALUES (1,'x');\n", "\r\n\t\0\x1a", "é e\N{COMBINING ACUTE ACCENT}", "\N{NO-BREAK SPACE}x", "\\n", "%_",
]
HEAD = """-- MySQL dump
/*!40101 SET NAMES utf8 */;
DROP TABLE IF EXISTS `dim_customer`;
CREATE TABLE `dim_customer` (
  `customer_id` bigint NOT NULL,
  `created_at` datetime(6) DEFAULT NULL COMMENT 'not; the `end`',
  `segment` text,
  `customer_name` text,
  `country_code` char(2) DEFAULT 'x',
  KEY `by_id` (`customer_id`)
) ENGINE=InnoDB;
LOCK TABLES `dim_customer` WRITE;
INSERT INTO `other` VALUES (1,'INSERT INTO `dim_customer` VALUES (1)');
"""


def quoted(text):
    if text is None:
        return "NULL"
    for plain, escaped in {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r", "\0": "\\0", "\x1a": "\\Z"}.items():
        text = text.replace(plain, escaped)
    return f"'{text}'"


def dump_parts(rows_each, between):
    """Statements with some rows each, and the rows they should give."""
    rows = [(i, dt.datetime(2018, 1, 1, 0, 0, 0, i), text, TEXTS[-i], "DE") for i, text in enumerate(TEXTS)] * 2
    tuples = [f"({i},'{at:%Y-%m-%d %H:%M:%S.%f}',{quoted(a)},{quoted(b)},'{c}')" for i, at, a, b, c in rows]
    parts = [
        f"INSERT INTO `dim_customer` VALUES{between}" + f",{between}".join(tuples[i : i + rows_each]) + ";\n"
        for i in range(0, len(tuples), rows_each)
    ]
    facts = "INSERT INTO `fact_date_customer_campaign` VALUES ('2018-01-02',7,NULL,-1.2345,99999999999999.9999,0.0001,'2018-01-03 04:05:06.789012');\n"
    return [HEAD, *parts, "UNLOCK TABLES;\n", facts], sorted(((i, b, a, c, at) for i, at, a, b, c in rows), key=repr)


@pytest.mark.parametrize("rows_each,between,files", [(1, " ", 1), (7, "", 5), (1000, "\n", 2), (7, "\n  ", 40)])
@pytest.mark.parametrize("split_bytes", ["128m", "512"])
def test_rows_are_unchanged_however_the_dump_is_cut(spark, scratch, rows_each, between, files, split_bytes):
    parts, expected = dump_parts(rows_each, between)
    os.mkdir(f"{scratch}/dump")
    for i in range(files):
        with open(f"{scratch}/dump/{i:03}.sql", "w", newline="") as out:
            out.write("".join(parts[i * len(parts) // files : (i + 1) * len(parts) // files]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        ledger = read_dump(spark, f"{scratch}/dump")
        assert sorted(map(tuple, ledger.dim.collect()), key=repr) == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    load_dump(spark, f"{scratch}/dump", f"{scratch}/loaded")
    (fact,) = read_ledger(spark, f"{scratch}/loaded").fact.collect()
    assert tuple(fact) == (
        dt.date(2018, 1, 2), 7, None, Decimal("-1.2345"), Decimal("99999999999999.9999"), Decimal("0.0001"),
        dt.datetime(2018, 1, 3, 4, 5, 6, 789012),
    )


def test_rows_that_do_not_fit_their_table_are_an_error(spark, scratch):
    with open(f"{scratch}/a.sql", "w") as out:
        out.write("INSERT INTO dim_customer VALUES (1,'a','b');\n")
    with pytest.raises(Exception, match="dim_customer has 5 columns"):
        read_dump(spark, f"{scratch}/a.sql").dim.collect()
