"""MySQL scripts, read back by a plain parser."""

from collections import Counter

from .dump_parser import parse_values

from wikistale import jobs
from wikistale.schema import OUTDATED_SCHEMA


def loaded(lines):
    """The rows that a script inserts, in the stored columns' types."""
    kinds = {"long": int, "integer": int, "double": float, "string": str}
    to = [kinds[f.dataType.typeName()] for f in OUTDATED_SCHEMA.fields]
    tuples = [t for line in lines if line.startswith("INSERT INTO") for t in parse_values(line)]
    return Counter(tuple(None if v is None else kind(v) for kind, (_, v) in zip(to, t)) for t in tuples)


def scripts(df):
    found = {}
    for r in df.orderBy("file_name", "line_no").collect():
        found.setdefault(r.file_name, []).append(r.line)
        assert r.line_no == len(found[r.file_name])
    return found


def test_scripts_hold_both_tables(spark, small):
    found = scripts(jobs.export_mysql_dump(spark, small))
    for name, job in (("outdated_pages", jobs.outdated_pages), ("most_outdated_page", jobs.most_outdated_pages)):
        rows = loaded(found[f"{name}_in_top_category.sql"])
        assert rows == Counter(map(tuple, job(spark, small).collect()))
        assert rows
