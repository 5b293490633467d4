"""Exact sampling, numbering, splitting and balancing, checked against brute force."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shiprisk.operators import sampling
from shiprisk.operators.ordering import prefix_sum, row_index


def h(salt, key):
    return int(hashlib.md5(f"{salt}|42|{key}".encode()).hexdigest()[:8], 16)


def rows_with_copies(n, hot=None, seed=7):
    rnd = random.Random(seed)
    rows = [(k, rnd.randint(0, 1)) for k in range(1, n + 1)]
    rows += [rows[rnd.randrange(len(rows))] for _ in range(n // 10)]  # repeated rows
    if hot is not None:
        rows += [rows[0]] * hot  # one copy group holding many rows
    return rows


@pytest.mark.parametrize("parts", [1, 5])
def test_row_index_is_gap_free_and_ordered(spark, parts):
    rows = rows_with_copies(300, hot=200)
    df = spark.createDataFrame(rows, "k long, y int").repartition(parts)
    got = sorted((r.row_index, r.k) for r in row_index(df, "k", rows_per_bucket=50).collect())
    assert [i for i, _ in got] == list(range(len(rows)))
    assert [k for _, k in got] == sorted(k for k, _ in rows)


@pytest.mark.parametrize("rows_per_bucket", [10, 1_000])
def test_row_index_puts_null_keys_first(spark, rows_per_bucket):
    rows = [(k if k % 4 else None, k) for k in range(80)]
    df = spark.createDataFrame(rows, "k long, y int")
    got = sorted((r.row_index, r.k) for r in row_index(df, "k", rows_per_bucket=rows_per_bucket).collect())
    assert got == list(enumerate([None] * 20 + [k for k, _ in rows if k is not None]))


@pytest.mark.parametrize("n", [0, 1, 37, 500, 10_000])
def test_sample_exact_matches_brute_force(spark, n):
    rows = rows_with_copies(400, hot=50)
    df = spark.createDataFrame(rows, "k long, y int").repartition(3)
    got = Counter(tuple(r) for r in sampling.sample_exact(df, n, "k").collect())
    expected = Counter(sorted(rows, key=lambda r: (h("sample", r[0]), r[0]))[:n])
    assert got == expected


def brute_oversample(rows):
    by = {c: [r for r in rows if r[1] == c] for c in (0, 1)}
    (minor, small), (major, big) = sorted(((c, len(v)) for c, v in by.items()), key=lambda x: (x[1], x[0]))
    if small == big:
        return Counter(rows)
    q, r = divmod(big, small)
    ordered = sorted(by[minor], key=lambda x: (h("sample", x[0]), x[0]))
    return Counter(by[major]) + Counter({k: v * q for k, v in Counter(by[minor]).items()}) + Counter(ordered[:r])


@pytest.mark.parametrize("sizes", [(10, 3), (9, 3), (5, 5), (3, 10), (40, 7)])
def test_oversample_minority(spark, sizes):
    zeros, ones = sizes
    rows = [(k, 0) for k in range(zeros)] + [(1000 + k, 1) for k in range(ones)]
    df = spark.createDataFrame(rows, "k long, y int").repartition(2)
    got = Counter(tuple(r) for r in sampling.oversample_minority(df, "y", "k").collect())
    assert got == brute_oversample(rows)
    counts = Counter(y for (_, y), n in got.items() for _ in range(n))
    assert counts[0] == counts[1] == max(sizes)


def test_oversample_needs_two_classes(spark):
    df = spark.createDataFrame([(k, 0) for k in range(5)], "k long, y int")
    with pytest.raises(ValueError):
        sampling.oversample_minority(df, "y", "k")


def test_split_folds_and_balance_keep_copies_together(spark):
    rows = rows_with_copies(500)
    df = spark.createDataFrame(rows, "k long, y int")
    split = {(r.k, r.split) for r in sampling.train_test_split(df, "k").collect()}
    assert len({k for k, _ in split}) == len(split)  # one side per key
    assert all(s == ("test" if h("split", k) % 100 >= 80 else "train") for k, s in split)
    folds = {(r.k, r.fold) for r in sampling.assign_folds(df, "k").collect()}
    assert all(f == h("fold", k) % 5 for k, f in folds)
    balanced = sampling.balance_training_split(df, "y", "k").collect()
    test_keys = {r.k for r in balanced if r.split == "test"}
    assert not test_keys & {r.k for r in balanced if r.split == "train"}
    assert Counter(r.k for r in balanced if r.split == "test") == Counter(
        k for k, _ in rows if h("split", k) % 100 >= 80)


def test_replicate_union_and_holdout(spark):
    df = spark.createDataFrame([(k,) for k in range(10)], "k long")
    assert sampling.replicate_rows(df, 3).count() == 30
    assert sampling.replicate_rows(df, 0).count() == 0
    assert sampling.union_all(df, df, df.limit(2)).count() == 22
    indexed = row_index(df, "k")
    head, rest = sampling.index_holdout(indexed, 4)
    assert sorted(r.row_index for r in head.collect()) == [0, 1, 2, 3]
    assert sorted(r.row_index for r in rest.collect()) == list(range(4, 10))


def test_prefix_sum_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(float(s), rnd.randint(0, 9)) for s in rnd.sample(range(10_000), 700)]
    df = spark.createDataFrame(rows, "s double, v long")
    got = {r.s: r.below for r in prefix_sum(df, "s", "v", "below", buckets=16).collect()}
    for s, _ in rows:
        assert got[s] == sum(v for t, v in rows if t < s)


def test_expand_spreads_large_counts(spark):
    from shiprisk.operators.ordering import expand, expand_numbered
    df = spark.createDataFrame([(1, 0), (2, 3), (3, 10), (4, 25)], "k long, c long")
    got = Counter(r.k for r in expand(df, "c", chunk=4).collect())
    assert got == {2: 3, 3: 10, 4: 25}
    numbered = expand_numbered(df.withColumn("s", F.col("k") * 100), "s", "c", "i", chunk=4).collect()
    assert sorted((r.k, r.i) for r in numbered) == sorted(
        (k, k * 100 + j) for k, c in [(2, 3), (3, 10), (4, 25)] for j in range(c))
