"""Reproducible per-row randomness from a stable key.

``h(s)`` is the first 8 hex digits of the MD5 of the text ``s|42|<key>``, read as an
unsigned 32-bit integer. Different salts (``split``, ``fold``, ``sample``) give
independent draws for splitting, fold assignment and sampling. Because it depends
only on the key, copies of a row always draw alike and the result does not depend
on partitioning, unlike ``rand(seed)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def key_hash(salt: str, key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Unsigned 32-bit hash of ``salt|seed|key`` as a bigint."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{salt}|{seed}|"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_sql(salt: str, key: str, seed: int = DEFAULT_SEED) -> str:
    """The same hash written for DuckDB, used by the reference SQL of tests."""
    return f"('0x' || substr(md5('{salt}|{seed}|' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT"
