"""Joins that stay balanced when a few keys carry a large share of the rows.

Link targets are very uneven: one hub title can be named by a tenth (or a
third) of all link rows, and a few list pages link to thousands of titles.
A plain shuffle join sends every row of such a key to one task.
:func:`salted_join` spreads them instead:

* keys holding at least ``share`` of all rows are found with a map-side
  combined count over a 64-bit hash of the key, so there are at most
  ``1 / share`` of them (a proven bound); their hashes travel with the plan
  as a literal set, tested per row with a hash lookup;
* each fact row of a hot key gets a deterministic salt in ``[0, buckets)``
  (a hash of the whole row), every other row salt 0;
* the dimension rows of hot keys are repeated once per salt value;
* the join runs on (key, salt), so a hot key's rows spread over ``buckets``
  tasks while the facts are scanned and shuffled once.

A hash collision only salts a cold key as well, which changes no result.
No row is dropped, sampled or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.001
DEFAULT_BUCKETS = 64
# Frequent keys that a task keeps count of.
TRACKED = 10_000


def key_hash(columns: list[str]) -> Column:
    return F.xxhash64(*[F.col(c) for c in columns])


def hot_key_sets(rows: DataFrame, key_sets: list[list[str]], share: float = DEFAULT_HOT_SHARE) -> list[list[int]]:
    """For each key set, the hashes of keys holding at least ``share`` of ``rows``.

    One scan keeps a sketch of :data:`TRACKED` frequent hashes per key set and
    task.  Its counts are approximate, which is harmless: salting a key that is
    not hot changes no result.  At most ``1 / share`` hashes per set come back.
    """
    least = rows.count() * share
    hashed = rows.select(*[key_hash(keys).alias(f"k{i}") for i, keys in enumerate(key_sets)])
    top = min(TRACKED, int(1 / share))
    found = hashed.agg(*[F.expr(f"approx_top_k(k{i}, {top}, {TRACKED})") for i in range(len(key_sets))]).first()
    return [sorted(r["item"] for r in some or [] if r["count"] >= max(1, least)) for some in found]


def hot_keys(rows: DataFrame, keys: list[str], share: float = DEFAULT_HOT_SHARE) -> list[int]:
    """Hashes of the keys holding at least ``share`` of ``rows`` (at most ``1 / share``)."""
    return hot_key_sets(rows, [keys], share)[0]


def salted_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_keys: list[str],
    dim_keys: list[str],
    hot: list[int],
    extra: Column | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Inner join ``facts`` to ``dim`` on the key columns, salting hot keys.

    ``hot`` holds hot key hashes (see :func:`hot_key_sets`, computed over the
    fact keys); ``extra`` is an optional further join condition.  Key columns
    must have the same types on both sides and other column names must
    differ.  Without hot keys this is the plain join.
    """
    overlap = set(facts.columns) & set(dim.columns)
    if overlap:
        raise ValueError(f"columns on both sides of the join: {sorted(overlap)}")
    ftypes, dtypes = dict(facts.dtypes), dict(dim.dtypes)
    if [ftypes[c] for c in fact_keys] != [dtypes[c] for c in dim_keys]:
        raise ValueError("join keys differ in type; cast them first")
    if not hot:
        return facts.join(dim, _cond(fact_keys, dim_keys, extra), "inner")
    fact_hot = key_hash(fact_keys).isin(hot)
    salt = F.when(fact_hot, F.pmod(F.xxhash64(*facts.columns), F.lit(buckets))).otherwise(F.lit(0))
    salted_facts = facts.withColumn("_fact_salt", salt.cast("int"))
    repeat = F.when(key_hash(dim_keys).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.select("*", F.explode(repeat).alias("_dim_salt"))
    cond = _cond(fact_keys + ["_fact_salt"], dim_keys + ["_dim_salt"], extra)
    return salted_facts.join(salted_dim, cond, "inner").drop("_fact_salt", "_dim_salt")


def _cond(fact_keys: list[str], dim_keys: list[str], extra: Column | None) -> Column:
    cond = None
    for f, d in zip(fact_keys, dim_keys):
        c = F.col(f) == F.col(d)
        cond = c if cond is None else cond & c
    return cond if extra is None else cond & extra
