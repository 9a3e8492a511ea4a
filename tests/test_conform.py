"""The key reduction agrees with a plain-Python reduction on random rows with ties and nulls."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridpanel.operators.conform import latest_per_key

BASE = dt.datetime(2024, 1, 1)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", None]),
        st.integers(min_value=2019, max_value=2021) | st.none(),
        st.integers(min_value=0, max_value=3),
        st.sampled_from([None, 1.0, 2.0, -0.5]),
        st.sampled_from([None, "x", "y"]),
    ),
    min_size=0,
    max_size=40,
)


def _expected(rows):
    def order(v):
        # Spark orders nulls below every value inside a struct.
        return (0, 0) if v is None else (1, v)

    best = {}
    for name, year, ts, value, code in rows:
        key = (name, year)
        cand = (order(ts), order(value), order(code))
        if key not in best or cand > best[key][0]:
            best[key] = (cand, (name, year, ts, value, code))
    return sorted((r for _, r in best.values()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_latest_per_key_matches_python(spark, rows):
    data = [(n, y, BASE + dt.timedelta(days=t), v, c) for n, y, t, v, c in rows]
    df = spark.createDataFrame(data, "name string, year int, ts timestamp, value double, code string")
    got = sorted(
        ((r.name, r.year, (r.ts - BASE).days, r.value, r.code) for r in latest_per_key(df, ["name", "year"], ["ts"]).collect()),
        key=repr,
    )
    assert got == _expected(rows)
