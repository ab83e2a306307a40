"""Extract lines made up by Hypothesis (odd spacing, prefixes, exponents,
separators, overflow, impossible dates), parsed by Spark and by the
reference SQL."""

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from oracle import assert_same

from periodlens.operators import landing as LD
from periodlens.operators.landing_sql import LANDING_PARSE_VALIDATE_SQL, LANDING_QUARANTINE_SQL
from periodlens.sources.schemas import LANDING_SCHEMA

pad = st.sampled_from(["", " ", "  ", "\t", " "])
digits = st.text("0123456789", min_size=1, max_size=22)
dates = st.one_of(
    st.dates(dt.date(2016, 1, 1), dt.date(2019, 12, 31)).map(lambda d: d.isoformat()),
    st.dates(dt.date(2016, 1, 1), dt.date(2019, 12, 31)).map(lambda d: d.strftime("%Y/%m/%d")),
    st.dates(dt.date(2016, 1, 1), dt.date(2019, 12, 31)).map(lambda d: d.strftime("%m/%d/%Y")),
    st.dates(dt.date(2016, 1, 1), dt.date(2019, 12, 31)).map(lambda d: d.isoformat() + "T00:00:00"),
    st.sampled_from(["2018-02-30", "2017-02-29", "2018-13-01", "", "n/a"]),
)
keys = st.one_of(digits, digits.map(lambda s: "C-" + s), digits.map(lambda s: s + ".0"), st.just(""))
amounts = st.one_of(
    st.decimals(min_value=-10**15, max_value=10**15, places=4, allow_nan=False, allow_infinity=False).map(str),
    st.decimals(min_value=-1000, max_value=1000, places=6, allow_nan=False, allow_infinity=False).map(str),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda f: f"{f:.3E}"),
    st.sampled_from(["", "n/a", "1,234.50", "-0", "007.5", ".5", "5.", "+5"]),
)


def padded(strategy):
    return st.tuples(pad, strategy, pad).map(lambda t: "".join(t))


lines = st.lists(
    st.tuples(
        st.integers(2, 30), padded(dates), padded(keys), st.one_of(st.just(""), padded(digits)),
        padded(amounts), padded(amounts), padded(amounts),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(rows=lines)
def test_random_lines_match_sql(spark, rows):
    # Line numbers are unique per file, as in real extracts; lines with an
    # even draw are delivered a second time, unchanged, a day later.
    t0 = dt.datetime(2018, 8, 1)
    data = []
    for i, (n, *texts) in enumerate(rows):
        data.append(("f.csv", i + 2, t0, *texts))
        if n % 2 == 0:
            data.append(("f.csv", i + 2, t0 + dt.timedelta(days=1), *texts))
    folder = tempfile.mkdtemp(prefix="periodlens-lines-")
    spark.createDataFrame(data, LANDING_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "fact_landing.parquet")
    )
    landing = spark.read.parquet(os.path.join(folder, "fact_landing.parquet"))
    assert_same(LD.parse_validate(landing), LANDING_PARSE_VALIDATE_SQL, folder)
    assert_same(LD.quarantine(landing), LANDING_QUARANTINE_SQL, folder)
