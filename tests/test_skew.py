from collections import Counter

from pyspark.sql import functions as F

from wikistale.operators import skew
from wikistale.operators.skew import hot_key_sets, salted_join


def test_salted_join_equals_plain_join_on_skewed_keys(spark):
    # Made-up facts: key 7 holds 40% of the rows, key 8 a tenth, the rest spread out.
    facts = spark.range(5000).select(
        F.when(F.col("id") % 5 < 2, 7).when(F.col("id") % 10 == 2, 8).otherwise(F.col("id") % 97 + 100).alias("k"),
        (F.col("id") % 3).alias("v"),
    )
    dim = spark.range(0, 300).select(F.col("id").alias("dk"), (F.col("id") * 2).alias("w"))
    dim = dim.unionByName(dim.where("dk = 7"))  # a repeated dimension key
    hot = hot_key_sets(facts, [["k"]], share=0.05)[0]
    assert len(hot) == 2
    got = salted_join(facts, dim, ["k"], ["dk"], hot, extra=F.col("v") < F.col("w"), buckets=8)
    plain = facts.join(dim, (F.col("k") == F.col("dk")) & (F.col("v") < F.col("w")))
    assert Counter(map(tuple, got.select(*plain.columns).collect())) == Counter(map(tuple, plain.collect()))
    # The hot key's rows are spread over several tasks.
    spread = got.where("k = 7").groupBy(F.spark_partition_id().alias("p")).count().count()
    assert spread > 1


def test_hot_keys_are_found_at_any_table_size(spark):
    facts = spark.range(100).select(F.lit(1).alias("k"))
    assert len(hot_key_sets(facts, [["k"]], share=0.01)[0]) == 1
    assert hot_key_sets(facts.limit(0), [["k"], ["k"]], share=0.01) == [[], []]


def test_no_hot_keys_is_the_plain_join(spark):
    facts = spark.range(100).select(F.col("id").alias("k"))
    dim = spark.range(50).select(F.col("id").alias("dk"))
    assert hot_key_sets(facts, [["k"]], share=0.5) == [[]]
    assert salted_join(facts, dim, ["k"], ["dk"], []).count() == 50


def test_staleness_and_link_jobs_agree_with_and_without_salting(spark, small, monkeypatch):
    from wikistale.operators import links, staleness
    from wikistale.sources.tables import WikiTables

    t = WikiTables.load(spark, small)

    def run():
        q1 = staleness.outdated_pages(t.page, t.pagelinks, t.categorylinks, t.category)
        return (
            Counter(map(tuple, q1.collect())),
            Counter(map(tuple, staleness.most_outdated_all_categories(t.page, t.pagelinks, t.categorylinks, t.category).collect())),
            Counter(map(tuple, links.resolve_links(t.page, t.pagelinks).collect())),
            Counter(map(tuple, links.outdated_links(t.page, t.pagelinks).collect())),
        )

    assert hot_key_sets(t.pagelinks, [["pl_namespace", "pl_title"]])[0]
    salted = run()
    for module in (links, staleness):
        for name, none in (("hot_key_sets", lambda rows, sets, *_: [[] for _ in sets]), ("hot_keys", lambda *_: [])):
            if hasattr(module, name):
                monkeypatch.setattr(module, name, none)
    assert run() == salted
