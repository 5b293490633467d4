"""Reproducible splitting, folds, sampling and class balancing.

All randomness comes from ``key_hash`` of a stable row key, so results are exact,
identical on every run and independent of partitioning, and copies of a row (same
key) always land on the same side of a split and in the same fold. Nothing here
sorts the whole table or routes a class through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.hashing import DEFAULT_SEED, key_hash
from shiprisk.operators.ordering import HASH_BUCKET_SHIFT, expand, first_rows, first_rows_from_counts


def train_test_split(df: DataFrame, key: str, test_percent: int = 20, seed: int = DEFAULT_SEED,
                     split_col: str = "split") -> DataFrame:
    """Add ``split``: ``test`` when ``h(split) mod 100 >= 100 - test_percent``, else ``train``."""
    h = key_hash("split", key, seed)
    return df.withColumn(split_col, F.when(F.pmod(h, F.lit(100)) >= 100 - test_percent, "test").otherwise("train"))


def split_sides(df: DataFrame, key: str, test_percent: int = 20, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows of ``train_test_split``, without the split column."""
    tagged = train_test_split(df, key, test_percent, seed, "_split")
    return (tagged.where(F.col("_split") == "train").drop("_split"),
            tagged.where(F.col("_split") == "test").drop("_split"))


def assign_folds(df: DataFrame, key: str, k: int = 5, seed: int = DEFAULT_SEED, fold_col: str = "fold") -> DataFrame:
    """Add ``fold`` = ``h(fold) mod k``; copies of a row share its fold."""
    return df.withColumn(fold_col, F.pmod(key_hash("fold", key, seed), F.lit(k)).cast("int"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping every duplicate."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def replicate_rows(df: DataFrame, k: int) -> DataFrame:
    """Each row exactly ``k`` times (``k = 0`` gives no rows)."""
    if k < 0:
        raise ValueError("k must be at least 0")
    return df.select(*df.columns, F.explode(F.array_repeat(F.lit(0), F.lit(k))).alias("_r")).drop("_r")


def sample_exact(df: DataFrame, n: int, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``n`` rows without replacement: the first by ``(h(sample), key)``; all rows when fewer."""
    hashed = df.withColumn("_h", key_hash("sample", key, seed))
    return first_rows(hashed, n, "_h", [key]).drop("_h")


def balancing_copies(df: DataFrame, label: str, key: str, seed: int = DEFAULT_SEED,
                     copies_col: str = "_copies") -> tuple[DataFrame, int]:
    """``df`` with how often each row must count for two classes to weigh the same, and the largest count.

    With M majority and m minority rows, each minority row counts ``M div m`` times and the
    first ``M mod m`` of them by ``(h(sample), key)`` once more; majority rows count once.
    Where the remainder ends within copies of one row, that row comes again with the copies
    still missing. Anything other than exactly two classes is an error.
    """
    hashed = df.withColumn("_h", key_hash("sample", key, seed))
    # One aggregation gives both the class sizes and each class's hash-bucket counts
    # (at most 2 x 65,536 rows).
    cells = hashed.groupBy(F.col(label).alias("_y"), F.shiftright("_h", HASH_BUCKET_SHIFT).alias("_b")).agg(
        F.count(F.lit(1)).alias("_c")).collect()
    sizes: dict = {}
    for r in cells:
        sizes[r["_y"]] = sizes.get(r["_y"], 0) + r["_c"]
    if None in sizes:
        raise ValueError("the label has NULL values")
    if len(sizes) != 2:
        raise ValueError(f"balancing needs exactly two classes, found {sorted(sizes)}")
    (minor, m), (_, big) = sorted(sizes.items(), key=lambda kv: (kv[1], kv[0]))
    if m == big:
        return df.withColumn(copies_col, F.lit(1).cast("long")), 1
    repeats, remainder = divmod(big, m)
    is_minor = F.col(label) == F.lit(minor)
    counts = [(r["_b"], r["_c"]) for r in cells if r["_y"] == minor]
    whole, edge = first_rows_from_counts(hashed.where(is_minor), remainder, "_h", [key], counts)
    copies = F.when(~is_minor, 1).when(whole, repeats + 1).otherwise(repeats).cast("long")
    rows = hashed.withColumn(copies_col, copies).drop("_h")
    most = max(repeats + 1, edge.agg(F.max("_take")).first()[0] or 0)
    return rows.unionByName(edge.withColumnRenamed("_take", copies_col).drop("_h")), most


def oversample_minority(df: DataFrame, label: str, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Balance two classes to the majority size by repeating minority rows (see ``balancing_copies``)."""
    rows, most = balancing_copies(df, label, key, seed)
    return expand(rows, "_copies", most=most)


def balance_training_split(df: DataFrame, label: str, key: str, test_percent: int = 20,
                           seed: int = DEFAULT_SEED, split_col: str = "split") -> DataFrame:
    """Split first, then balance only the training side; test rows appear once, unchanged."""
    train, test = split_sides(df, key, test_percent, seed)
    balanced = oversample_minority(train, label, key, seed)
    return balanced.withColumn(split_col, F.lit("train")).unionByName(test.withColumn(split_col, F.lit("test")))


def index_holdout(indexed: DataFrame, n: int, index_col: str = "row_index") -> tuple[DataFrame, DataFrame]:
    """Rows with index below ``n`` and the rest: disjoint, half-open ranges."""
    return indexed.where(F.col(index_col) < n), indexed.where(F.col(index_col) >= n)


def with_side(indexed: DataFrame, n: int, index_col: str = "row_index", side_col: str = "side") -> DataFrame:
    """Tag each indexed row ``head`` (index < n) or ``rest``."""
    return indexed.withColumn(side_col, F.when(F.col(index_col) < n, "head").otherwise("rest"))
