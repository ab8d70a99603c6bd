"""Joining rows to one row of facts about their group, however uneven the groups are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.skew import hot_keys, salted_join
# Facts about so many groups are sent to all executors.
BROADCAST = 100_000


def with_group_facts(rows: DataFrame, facts: DataFrame, key: str, few: int = BROADCAST) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row for each value of ``key`` in ``rows``; nulls are a value.

    ``facts`` is a stored table.  It is broadcast if it has at most ``few`` rows.
    Otherwise both are joined by ``key``, with the rows of its frequent values
    spread over tasks.
    """
    if facts.count() <= few:
        other = F.broadcast(facts.withColumnRenamed(key, "__key"))
        return rows.join(other, rows[key].eqNullSafe(other["__key"])).drop("__key")
    # Text that tells null from every value.
    name = F.when(F.col(key).isNull(), "").otherwise(F.concat(F.lit("="), F.col(key).cast("string")))
    left, right = rows.withColumn("__name", name), facts.withColumn("__key", name).drop(key)
    return salted_join(left, right, ["__name"], ["__key"], hot_keys(left, ["__name"])).drop("__name", "__key")
