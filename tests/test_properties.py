"""Property tests: exact sampling and balancing hold for any multiset and any partitioning."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shiprisk.operators import sampling
from tests.test_sampling import brute_oversample, h

rows_strategy = st.lists(st.tuples(st.integers(1, 60), st.integers(0, 1)), min_size=2, max_size=80).map(
    # Rows equal in key are copies: every row of a key takes its last drawn label.
    lambda rows: [(k, dict(rows)[k]) for k, _ in rows])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 6), n=st.integers(0, 90))
def test_sample_exact_any_partitioning(spark, rows, parts, n):
    df = spark.createDataFrame(rows, "k long, y int").repartition(parts)
    got = Counter(tuple(r) for r in sampling.sample_exact(df, n, "k").collect())
    assert got == Counter(sorted(rows, key=lambda r: (h("sample", r[0]), r[0]))[:n])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 6))
def test_balancing_any_partitioning(spark, rows, parts):
    if len({y for _, y in rows}) < 2:
        return
    df = spark.createDataFrame(rows, "k long, y int").repartition(parts)
    got = Counter(tuple(r) for r in sampling.oversample_minority(df, "y", "k").collect())
    assert got == brute_oversample(rows)
    assert set(got) == set(rows)  # no row is lost
