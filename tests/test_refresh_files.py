import gzip
import os

from wikistale.__main__ import main
from wikistale.plans.store import TableStore
from wikistale.schema import MOST_OUTDATED_TABLE, OUTDATED_TABLE

from .wiki_fixture import CATEGORY, CATEGORYLINKS, PAGE, PAGELINKS


def _value(v):
    if v is None:
        return "NULL"
    if isinstance(v, int):
        return str(v)
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _dump(table, columns, rows):
    lines = [f"-- dump of {table} made up for the test", f"CREATE TABLE `{table}` ("]
    lines += [f"  `{c}` {t} NOT NULL," for c, t in columns[:-1]] + [f"  `{columns[-1][0]}` {columns[-1][1]} NOT NULL"]
    lines += [") ENGINE=InnoDB;", f"INSERT INTO `{table}` VALUES " + ",".join(
        "(" + ",".join(_value(v) for v in row) + ")" for row in rows) + ";", "UNLOCK TABLES;"]
    return "\n".join(lines) + "\n"


def test_refresh_from_landed_dump_files(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    dumps = {
        "page": _dump("page", [("page_id", "int"), ("page_namespace", "int"), ("page_title", "varbinary(255)"),
                               ("page_touched", "varbinary(14)")], PAGE),
        "pagelinks": _dump("pagelinks", [("pl_from", "int"), ("pl_namespace", "int"), ("pl_title", "varbinary(255)")],
                           PAGELINKS),
        "categorylinks": _dump("categorylinks", [("cl_from", "int"), ("cl_to", "varbinary(255)")], CATEGORYLINKS),
        "category": _dump("category", [("cat_id", "int"), ("cat_title", "varbinary(255)"), ("cat_pages", "int")],
                          CATEGORY),
    }
    for table, text in dumps.items():
        name = f"examplewiki-latest-{table}.sql"
        with gzip.open(os.path.join(landing, name + ".gz"), "wt", encoding="utf-8") as fh:
            fh.write(text)
        if table == "page":  # an unpacked copy beside the packed one
            with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
                fh.write(text)
    root = os.path.join(scratch, "warehouse")
    assert main(["refresh", landing, root]) == 0
    store = TableStore(spark, root)
    assert store.read("page").count() == len(PAGE)
    assert store.read(OUTDATED_TABLE).count() == 7
    best = sorted((r.cat_title, r.pl_from_page_id, r.pl_page_id) for r in store.read(MOST_OUTDATED_TABLE).collect())
    assert best == [("Big", 1, 2), ("Edge", 1, 2), ("Small", 1, 2), ("Tied", 3, 4), ("Tied", 3, 7)]
