from wikistale.__main__ import main
from wikistale.plans.store import TableStore
from wikistale.schema import MOST_OUTDATED_TABLE


def test_derive_lookup_query_and_export(spark, small, scratch, capsys):
    root = f"{scratch}/warehouse"
    assert main(["derive", small, root]) == 0
    store = TableStore(spark, root)
    title = store.read(MOST_OUTDATED_TABLE).orderBy("cat_id").first().cat_title
    assert main(["lookup", root, title]) == 0
    assert title[:20] in capsys.readouterr().out
    assert main(["query", root, "select count(*) as n from most_outdated_page_in_top_category"]) == 0
    assert main(["export", root, f"{scratch}/export"]) == 0
    assert spark.read.json(f"{scratch}/export").count() == store.read(MOST_OUTDATED_TABLE).count()
