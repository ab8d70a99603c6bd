"""Jobs over successive monthly dumps: versions of pages, staleness per month, and incremental loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators import links
from ..operators.categories import DEFAULT_K, category_members, top_categories
from ..operators.staleness import most_outdated_pages, outdated_pages, score_member_links
from ..schema import OUTDATED_SCHEMA
from ..session import new_run_id, reliable_checkpoint
from ..sources.dumps import DUMP_SCHEMAS
from ..sources.snapshots import Snapshots
from ..sources.tables import WIKI_TABLES, WikiTables
from .derive import stage_outdated_tables
from .refresh import QUARANTINE_TABLE
from .store import TableStore

HISTORY_TABLE = "outdated_pages_history"
HISTORY_SCHEMA = f"snapshot string, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in OUTDATED_SCHEMA.fields)}"
LEDGER_TABLE = "refresh_ledger"
LEDGER_SCHEMA = "snapshot string, table_name string, kept_rows bigint, added_rows bigint, removed_rows bigint"
# Base tables as of the last snapshot applied, until they are published under their own names.
APPLIED = "applied_"


def _place(names: list[str]) -> Column:
    """The position of ``snapshot`` among all snapshots."""
    return F.array_position(F.array(*map(F.lit, names)), F.col("snapshot")).cast("int")


def page_versions(lines: DataFrame) -> DataFrame:
    """Every version of each page: its values over the longest run of successive snapshots in which they stayed the same.

    ``valid_from`` is the run's first snapshot and ``valid_to`` the one after it,
    null if the run is still going on.  A page has at most one row a snapshot,
    so the rows of one page are few.
    """
    snapshots = Snapshots(lines, ("page",))
    names, values = F.array(*map(F.lit, snapshots.names)), DUMP_SCHEMAS["page"].names
    rows = snapshots.all("page").distinct().select("page_id", F.struct(*values).alias("page"), _place(snapshots.names).alias("at"))
    in_order = Window.partitionBy("page_id").orderBy("at")
    before = F.lag(F.struct("page", (F.col("at") + 1).alias("at"))).over(in_order)
    goes_on = before.eqNullSafe(F.struct("page", "at"))
    runs = rows.withColumn("starts", (~goes_on).cast("int")).withColumn("run", F.sum("starts").over(in_order))
    found = runs.groupBy("page_id", "run").agg(F.first("page").alias("page"), F.min("at").alias("first"), F.max("at").alias("last"))
    return found.select("page.*", names[F.col("first") - 1].alias("valid_from"), F.get(names, F.col("last")).alias("valid_to"))


def broken_link_repairs(lines: DataFrame) -> DataFrame:
    """Red links of the last snapshot whose target was a page in an earlier one, and where that page is now.

    ``last_seen`` is the latest snapshot with a page of that name.  Page ids
    outlive renames: if the page still exists, the link needs its new name
    ('renamed'), otherwise it is 'deleted'.
    """
    snapshots = Snapshots(lines, ("page", "pagelinks"))
    now = F.lit(snapshots.names[-1])
    pages, pagelinks = snapshots.all("page"), snapshots.all("pagelinks")
    current = pages.where(F.col("snapshot") == now)
    red = links.wanted_pages(current, pagelinks.where(F.col("snapshot") == now))
    # Of several pages with one name, the greatest negative id is the smallest id.
    seen = pages.where(F.col("snapshot") < now).groupBy(F.col("page_namespace").alias("pl_namespace"), F.col("page_title").alias("pl_title")).agg(
        F.max(F.struct("snapshot", -F.col("page_id"))).alias("seen")
    )
    names = current.groupBy("page_id").agg(F.min(F.struct("page_namespace", "page_title")).alias("name"))
    broken = red.join(seen, ["pl_namespace", "pl_title"]).withColumn("page_id", -F.col("seen")["col2"])
    return broken.join(names, "page_id", "left").select(
        "pl_namespace", "pl_title",
        F.when(F.col("name").isNull(), "deleted").otherwise("renamed").alias("outcome"),
        F.col("seen.snapshot").alias("last_seen"),
        "page_id",
        F.col("name.page_namespace").alias("new_namespace"),
        F.col("name.page_title").alias("new_title"),
        "links", "linking_pages",
    )


def _input_digest(lines: DataFrame) -> dict[str, str]:
    """For each snapshot, a number that changes with any of its lines."""
    hashed = F.xxhash64("file_name", "line_no", "line").cast("decimal(38,0)")
    return {r[0]: f"{r[1]}_{r[2]}" for r in lines.groupBy("snapshot").agg(F.count("*"), F.sum(hashed)).collect()}


def outdated_pages_history(lines: DataFrame, store: TableStore, k: int = DEFAULT_K) -> DataFrame:
    """The most outdated rows of every snapshot, stored as one part of a table for each.

    Only snapshots that are new, or whose lines have changed, are computed; each
    replaces its own part, so other months stay as they are.
    """
    digests, stored = _input_digest(lines), store.published()
    parts = {name: f"{HISTORY_TABLE}/{name}/{k}_{digest}" for name, digest in sorted(digests.items())}
    missing = [name for name, part in parts.items() if part not in stored]
    if missing:
        snapshots = Snapshots(lines.where(F.col("snapshot").isin(missing)))
        for name in missing:
            t = snapshots.tables(name)
            rows = most_outdated_pages(outdated_pages(t.page, t.pagelinks, t.categorylinks, t.category, k))
            stored |= store.write_tables({parts[name]: rows.select(F.lit(name).alias("snapshot"), "*")})
    spark = lines.sparkSession
    if not parts:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(*(stored[part] for part in parts.values()))


def outdated_page_turnover(lines: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per snapshot but the first and top category: pages that are still, newly or no longer outdated since the one before."""
    snapshots = Snapshots(lines)
    place, found, top = _place(snapshots.names), None, None
    for name in snapshots.names:
        t = snapshots.tables(name)
        rows = score_member_links(category_members(t.categorylinks, t.category), t.page, t.pagelinks)
        pages = reliable_checkpoint(rows.select(F.lit(name).alias("snapshot"), "cat_id", "pl_from_page_id").distinct())
        largest = top_categories(t.category, k).select(F.lit(name).alias("snapshot"), "cat_id", "cat_title", "cat_pages")
        found, top = (pages, largest) if found is None else (found.union(pages), top.union(largest))
    if found is None:
        kinds = "snapshot string, cat_id bigint, cat_title string, cat_pages int"
        return lines.sparkSession.createDataFrame([], f"{kinds}, still_outdated bigint, newly_outdated bigint, settled bigint")
    # Each page counts for its own snapshot and, as an earlier one, for the next.
    both = found.select("cat_id", "pl_from_page_id", F.explode(F.array(F.struct(place.alias("at"), F.lit(1).alias("now")), F.struct((place + 1).alias("at"), F.lit(0).alias("now")))).alias("_s"))
    pages = both.groupBy("_s.at", "cat_id", "pl_from_page_id").agg(F.max("_s.now").alias("now"), F.min("_s.now").alias("before"))
    is_now, was = F.col("now") == 1, F.col("before") == 0
    counts = pages.groupBy("at", "cat_id").agg(
        F.count(F.when(is_now & was, 1)).alias("still_outdated"),
        F.count(F.when(is_now & ~was, 1)).alias("newly_outdated"),
        F.count(F.when(~is_now, 1)).alias("settled"),
    )
    top = top.withColumn("at", place).where("at > 1")
    return top.join(counts, ["at", "cat_id"], "left").na.fill(0, ["still_outdated", "newly_outdated", "settled"]).select(
        "snapshot", "cat_id", "cat_title", "cat_pages", "still_outdated", "newly_outdated", "settled"
    )


def bag_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Rows that occur more often in one table than in the other, with ``change``: the number in ``now`` less that in ``before``."""
    counted = now.withColumn("change", F.lit(1)).unionByName(before.withColumn("change", F.lit(-1)))
    return counted.groupBy(*now.columns).agg(F.sum("change").alias("change")).where("change <> 0")


def apply_changes(before: DataFrame, changes: DataFrame) -> DataFrame:
    """``before`` with the rows of :func:`bag_changes` added and taken away."""
    times = F.sequence(F.lit(1), F.abs("change"))
    repeated = changes.select(*before.columns, (F.col("change") > 0).alias("_added"), F.explode(times)).drop("col")
    added, removed = repeated.where("_added").drop("_added"), repeated.where("NOT _added").drop("_added")
    return before.exceptAll(removed).unionByName(added)


def incremental_refresh(lines: DataFrame, store: TableStore, k: int = DEFAULT_K) -> DataFrame:
    """Bring the stored tables from snapshot to snapshot by their changes; return how many rows each one changed.

    Every snapshot is applied once: its tables, its changes and its lines in the
    ledger become visible together, and a later run goes on after the last one
    in the ledger.  The four base tables and both staleness tables are
    published under their own names together, when all snapshots are applied.
    Until then the old ones stay readable.
    """
    spark = lines.sparkSession
    stored = store.published()
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(stored[LEDGER_TABLE]) if LEDGER_TABLE in stored else spark.createDataFrame([], LEDGER_SCHEMA)
    last = ledger.agg(F.max("snapshot")).first()[0]
    fresh = lines if last is None else lines.where(F.col("snapshot") > last)
    snapshots = Snapshots(fresh) if fresh.take(1) else None
    bad = snapshots.quarantine() if snapshots else None
    for name in snapshots.names if snapshots else []:
        run_id, paths, report = new_run_id(), {}, ledger
        tables = snapshots.tables(name).as_dict()
        for table, now in tables.items():
            schema = DUMP_SCHEMAS[table]
            before = spark.read.schema(schema).parquet(stored[APPLIED + table]) if APPLIED + table in stored else spark.createDataFrame([], schema)
            path = store.stage(run_id, f"changes_{table}", bag_changes(before, now))
            changes = spark.read.parquet(path)
            paths |= {f"changes_{table}/{name}": path, APPLIED + table: store.stage(run_id, table, apply_changes(before, changes))}
            added, removed = changes.agg(
                F.coalesce(F.sum(F.greatest("change", F.lit(0))), F.lit(0)), F.coalesce(-F.sum(F.least("change", F.lit(0))), F.lit(0))
            ).first()
            report = report.union(spark.createDataFrame([(name, table, before.count() - removed, added, removed)], LEDGER_SCHEMA))
        paths[LEDGER_TABLE] = store.stage(run_id, LEDGER_TABLE, report.coalesce(1))
        paths[f"{QUARANTINE_TABLE}/{name}"] = store.stage(run_id, QUARANTINE_TABLE, bad.where(F.col("snapshot") == name))
        store.publish(run_id, paths)
        stored |= paths
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(paths[LEDGER_TABLE])
    applied = {table: stored.get(APPLIED + table) for table in WIKI_TABLES}
    if all(applied.values()) and applied != {table: stored.get(table) for table in WIKI_TABLES}:
        run_id = new_run_id()
        tables = WikiTables(*(spark.read.schema(DUMP_SCHEMAS[t]).parquet(applied[t]) for t in WIKI_TABLES))
        store.publish(run_id, applied | stage_outdated_tables(tables, store, run_id, k))
    return ledger
