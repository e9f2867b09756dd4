"""Property tests of surrogate-key numbering against a brute-force expectation."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripmart.operators.keys import assign_surrogate_keys

rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))),
    min_size=0,
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 5), buckets=st.integers(1, 7))
def test_keys_number_every_copy_once(spark, rows, parts, buckets):
    df = spark.createDataFrame(rows, "a int, b string").repartition(parts)
    out = [tuple(r) for r in assign_surrogate_keys(df, "k", buckets=buckets).collect()]
    assert sorted(k for k, *_ in out) == list(range(1, len(rows) + 1))
    assert Counter((a, b) for _, a, b in out) == Counter(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_distinct_rows_keep_their_keys_under_any_partitioning(spark, rows, parts):
    distinct = sorted(set(rows), key=repr)
    df = spark.createDataFrame(distinct, "a int, b string")
    first = {(a, b): k for k, a, b in assign_surrogate_keys(df, "k", rows_distinct=True, buckets=3).collect()}
    again = {(a, b): k for k, a, b in assign_surrogate_keys(df.repartition(parts), "k", rows_distinct=True, buckets=3).collect()}
    assert first == again
    ordered = {(a, b): k for k, a, b in assign_surrogate_keys(
        df.repartition(parts), "k", ["a", "b"], rows_distinct=True, bucket_by=df["a"]
    ).collect()}
    nulls_first = sorted(distinct, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or ""))
    assert [ordered[t] for t in nulls_first] == list(range(1, len(distinct) + 1))
