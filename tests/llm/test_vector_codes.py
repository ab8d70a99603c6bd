"""Vector codes against a comparison with every codebook entry."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wikistale.llm import vector_codes

RNG = np.random.default_rng(5)


def plain(rows):
    """Codes, errors and codebooks of ``(vec_id, integer vector)`` rows, entry by entry."""
    points = [np.array_split(v, 4) for _, v in rows]
    first = sorted(range(len(rows)), key=lambda k: (rows[k][0], rows[k][1].astype("<i4").tobytes()))[:256]
    books = [[points[k][part] for k in first] for part in range(4)]

    def nearest(part, x):
        return min((int(((x - entry) ** 2).sum()), number) for number, entry in enumerate(books[part]))

    for _ in range(4):
        for part in range(4):
            near = defaultdict(list)
            for p in points:
                near[nearest(part, p[part])[1]].append(p[part])
            for number, some in near.items():
                books[part][number] = np.array([int(c) // len(some) for c in np.sum(some, axis=0)])
    found = [[nearest(part, p[part]) for part in range(4)] for p in points]
    components = ",".join(str(int(x)) for book in books for entry in book for x in entry)
    return found, hashlib.sha256(components.encode()).hexdigest()


def codes_of(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    return vector_codes.encode(table.withColumn("code", F.lit("x")).withColumn("error", F.lit(1))).collect()


@pytest.mark.parametrize("n", [5, 700])
def test_same_codes_as_a_plain_search(spark, n):
    # Few different values, so there are many ties and equal entries.
    vectors = (RNG.integers(-3, 4, (n, 8)) / 4 + RNG.choice([0, 0.1], (n, 8))).astype(np.float32)
    vectors[-1] = vectors[0]
    rows = [(k * 3, v.tolist(), [None, 1, 1, 2][k % 4]) for k, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [1.0, None] * 4, 1), (-3, [float("nan")] * 8, 2), (-4, [float("inf")] * 8, 2), (99999, [1.0], 3)]
    found = {r.vec_id: r for r in codes_of(spark, rows + odd)}
    wanted, digest = plain([(k, np.floor(np.array(v, np.float32).astype(float) * 1024).astype(np.int64)) for k, v, _ in rows])
    assert set(found) == {k for k, _, _ in rows}
    by_label = defaultdict(int)
    for (_, _, label), parts in zip(rows, wanted):
        by_label[label] += sum(error for error, _ in parts)
    for (vec_id, _, label), parts in zip(rows, wanted):
        row = found[vec_id]
        assert (row.code, row.error) == ("".join(f"{number:02x}" for _, number in parts), sum(error for error, _ in parts))
        assert (row.label_error, row.codebooks_sha256) == (by_label[label], digest)


def test_tree_search_is_exact():
    for size in (1, 3, 1 << 25):  # also where doubles do not hold the squares
        book = RNG.integers(-size, size + 1, (256, 16))
        points = RNG.integers(-size, size + 1, (2000, 16))
        best, at = np.full(2000, np.iinfo(np.int64).max), np.full(2000, 256)
        vector_codes.search(vector_codes.build(book, np.arange(256)), book, points, best, at, np.arange(2000))
        away = ((points[:, None] - book) ** 2).sum(2)
        assert (best == away.min(1)).all() and (at == away.argmin(1)).all()


def test_no_vectors(spark):
    assert codes_of(spark, []) == [] == codes_of(spark, [(1, None, 1)])
    assert [r.code for r in codes_of(spark, [(1, [1e30] * 4, 1), (1, [1e30] * 4, 1)])] == ["00000000"] * 2


def test_many_groups_are_joined(spark, monkeypatch):
    from wikistale.llm import groups

    monkeypatch.setattr(groups, "BROADCAST", 1)
    rows = spark.range(3000).selectExpr("id", "CASE WHEN id % 3 > 0 THEN 7 WHEN id % 2 = 0 THEN id END AS label")
    found = groups.with_group_facts(rows, rows.groupBy("label").agg(F.count("*").alias("n")), "label")
    assert found.groupBy("label").agg(F.count("*").alias("m"), F.max("n").alias("n")).where("m != n").count() == 0
    assert found.count() == 3000 and found.where("label IS NULL").first().n == 500
