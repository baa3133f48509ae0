"""Property tests: rewrites agree with their direct definitions on random inputs."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grosz.functions.amounts import fits_amount, to_amount
from grosz.operators.windows import next_date_gap

rows = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 2), st.integers(0, 12)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_next_date_gap_equals_groups_frame(spark, data):
    base = dt.date(2020, 1, 1)
    facts = [(i, g1, g2, base + dt.timedelta(days=3 * d)) for i, (g1, g2, d) in enumerate(data)]
    df = spark.createDataFrame(facts, "id long, a long, b long, d date")
    got = {
        (r.id, r.nxt, r.days)
        for r in next_date_gap(df, "d", ["a", "b"], "nxt", "days").select("id", "nxt", "days").collect()
    }
    frame = pd.DataFrame(facts, columns=["id", "a", "b", "d"])
    expected = duckdb.sql(
        """SELECT id, last_value(d) OVER w AS nxt, CAST(date_diff('day', d, last_value(d) OVER w) AS INTEGER) AS days
           FROM frame
           WINDOW w AS (PARTITION BY a, b ORDER BY d GROUPS BETWEEN CURRENT ROW AND 1 FOLLOWING EXCLUDE CURRENT ROW)"""
    ).fetchall()
    assert got == {(i, n, k) for i, n, k in expected}


amount_text = st.one_of(
    st.decimals(min_value=-10**8, max_value=10**8, places=3, allow_nan=False, allow_infinity=False).map(str),
    st.from_regex(r"\A\s?-?[0-9]{1,12}(\.[0-9]{0,4})?\s?\Z"),
    st.text(alphabet="0123456789.,- ab", max_size=8),
)


# Unicode White_Space characters, the outer white space that amounts may carry.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def _expected(text):
    t = text.strip(WHITE_SPACE)
    import re

    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) <= Decimal("9999999.99") else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(amount_text, min_size=1, max_size=30))
def test_amount_parsing_matches_decimal_rounding(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.ok, r.v) for r in df.select("i", fits_amount(F.col("t")).alias("ok"), to_amount(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        exp = _expected(t)
        assert got[i] == (exp is not None, exp), (t, got[i], exp)
