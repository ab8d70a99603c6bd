"""Runnable jobs: each takes a session and the folder holding the tables.

Every function here reads the Parquet tables under ``location`` (``page``,
``pagelinks``, ``categorylinks``, ``category``, ``dump_lines`` and
``api_requests``, each stored as ``{name}.parquet``), runs one job with its
default parameters and returns the result as a DataFrame.  Jobs that store
tables or run streams keep them under the session's shared checkpoint folder
(:func:`wikistale.session.work_root`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import __version__
from .operators import categories, checks, graph, links, pages, redirects, requests, similar, staleness
from .plans import examples, history, mysql, refresh, service
from .plans.derive import rebuild_outdated_tables as _rebuild, stage_outdated_tables
from .plans.store import TableStore
from .schema import OUTDATED_SCHEMA, OUTDATED_TABLE
from .session import new_run_id, reliable_checkpoint, work_root
from .sources import dumps
from .sources.tables import WikiTables, read_table
from .streaming import requests as request_streams

K = categories.DEFAULT_K
EXAMPLE_PREFIX = "List_of_"


def _tables(spark: SparkSession, location: str) -> WikiTables:
    return WikiTables.load(spark, location)


def _requests(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "api_requests")


def _dump_lines(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "dump_lines")


def _key(location: str) -> str:
    """A short name for the tables of ``location``, different for each package version."""
    return hashlib.sha1(f"{location.rstrip('/')}|{__version__}".encode()).hexdigest()[:12]


def store_for(spark: SparkSession, location: str, name: str = "tables") -> TableStore:
    """The store of what is derived from the tables of ``location``."""
    return TableStore(spark, f"{work_root(spark)}/{name}/{_key(location)}")


def _stream_dir(spark: SparkSession, name: str, location: str, table: str) -> str:
    """The folder of a stream's state: a later run resumes from it if files of its input were only added.

    Path, size and time of the input's files are stored at every run.  If one of
    those of the last run has changed or gone, the stream starts afresh.
    """
    store = store_for(spark, location, f"streams/{name}")
    files = spark.read.format("binaryFile").load(_one_table(location, table)).select("path", "length", "modificationTime")
    stored, state = store.published(), new_run_id()
    if "consumed_files" in stored:
        known = spark.read.parquet(stored["consumed_files"])
        last = known.first()
        if last and not known.drop("state").exceptAll(files).take(1):
            state = last["state"]
    store.write_tables({"consumed_files": files.withColumn("state", F.lit(state))})
    return f"{store.root}/{state}"


def _outdated(t: WikiTables, k: int = K, metric: str = "digits") -> DataFrame:
    return staleness.outdated_pages(t.page, t.pagelinks, t.categorylinks, t.category, k, metric)


def _most_outdated(t: WikiTables, k: int = K) -> DataFrame:
    return staleness.most_outdated_pages(_outdated(t, k), k)


# Staleness ---------------------------------------------------------------

def top_categories(spark: SparkSession, location: str) -> DataFrame:
    return categories.top_categories(_tables(spark, location).category)


def outdated_pages(spark: SparkSession, location: str) -> DataFrame:
    """Outdated rows of the top-10 categories; stored and published as a table."""
    t = _tables(spark, location)
    paths = store_for(spark, location).write_tables({OUTDATED_TABLE: _outdated(t)})
    return spark.read.schema(OUTDATED_SCHEMA).parquet(paths[OUTDATED_TABLE])


def most_outdated_pages(spark: SparkSession, location: str) -> DataFrame:
    """The flagship answer; rebuilds and publishes both staleness tables."""
    return _rebuild(_tables(spark, location), store_for(spark, location), run_id=new_run_id())


def rebuild_outdated_tables(spark: SparkSession, location: str) -> DataFrame:
    return _rebuild(_tables(spark, location), store_for(spark, location))


def most_outdated_pages_seconds(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return staleness.most_outdated_pages(_outdated(t, metric="seconds"), K)


def most_outdated_all_categories(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return staleness.most_outdated_all_categories(t.page, t.pagelinks, t.categorylinks, t.category)


def category_min_score(spark: SparkSession, location: str) -> DataFrame:
    return staleness.category_min_score(_outdated(_tables(spark, location)))


def category_staleness_summary(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return staleness.category_staleness_summary(t.page, t.categorylinks, t.category, _outdated(t))


def outdated_page_listing(spark: SparkSession, location: str) -> DataFrame:
    return staleness.outdated_page_listing(_outdated(_tables(spark, location)), n=50, offset=100)


def stale_target_hubs(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return staleness.stale_target_hubs(_outdated(t), t.page, n=20)


def approx_staleness_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return staleness.approx_staleness_quantiles(_outdated(_tables(spark, location)))


def approx_distinct_linked_targets(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return staleness.approx_distinct_linked_targets(t.page, t.pagelinks, t.categorylinks, t.category, K)


def most_outdated_in_category_tree(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return staleness.most_outdated_in_category_tree(t.page, t.pagelinks, t.categorylinks, t.category, K)


def redirect_followed_staleness(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    redirect = read_table(spark, location, "redirect")
    return redirects.redirect_followed_staleness(t.page, t.pagelinks, t.categorylinks, t.category, redirect)


def resolve_redirects(spark: SparkSession, location: str) -> DataFrame:
    return redirects.resolve_redirects(_tables(spark, location).page, read_table(spark, location, "redirect"))


# Categories --------------------------------------------------------------

def top_category_members(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return categories.top_category_members(t.page, t.categorylinks, t.category)


def uncategorized_pages(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return categories.uncategorized_pages(t.page, t.categorylinks)


def wanted_categories(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return categories.wanted_categories(t.categorylinks, t.category)


def category_count_drift(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return categories.category_count_drift(t.categorylinks, t.category)


def category_member_overlap(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return categories.category_member_overlap(t.categorylinks, t.category)


def membership_additions_by_month(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return categories.membership_additions_by_month(t.categorylinks, t.category)


def category_tree_edges(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return categories.category_tree_edges(t.page, t.categorylinks)


def category_descendants(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return staleness.top_category_descendants(t.page, t.categorylinks, t.category, K)


def category_tree_sizes(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return graph.category_tree_sizes(t.page, t.categorylinks, categories.category_tree_edges(t.page, t.categorylinks))


def category_cycles(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return graph.category_cycles(reliable_checkpoint(categories.category_tree_edges(t.page, t.categorylinks)))


# Links -------------------------------------------------------------------

def resolve_links(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return links.resolve_links(t.page, t.pagelinks)


def outdated_links(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return links.outdated_links(t.page, t.pagelinks)


def wanted_pages(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return links.wanted_pages(t.page, t.pagelinks)


def orphan_pages(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return links.orphan_pages(t.page, t.pagelinks)


def misdirected_links(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return links.misdirected_links(t.page, t.pagelinks)


def link_degree(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return links.link_degree(t.page, t.pagelinks)


def most_linked_titles(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return links.most_linked_titles(t.page, t.pagelinks, n=100)


def namespace_link_matrix(spark: SparkSession, location: str) -> DataFrame:
    return links.namespace_link_matrix(_tables(spark, location).pagelinks)


def repeated_link_rows(spark: SparkSession, location: str) -> DataFrame:
    return links.repeated_link_rows(_tables(spark, location).pagelinks)


def referenced_titles(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return links.referenced_titles(t.page, t.pagelinks)


def approx_heavy_link_targets(spark: SparkSession, location: str) -> DataFrame:
    return links.approx_heavy_link_targets(_tables(spark, location).pagelinks)


def page_link_rank(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    edges = (
        links.resolve_links(t.page, t.pagelinks)
        .where(F.col("pl_from") != F.col("dst_page_id"))
        .select(F.col("pl_from").alias("src"), F.col("dst_page_id").alias("dst"))
        .distinct()
    )
    return graph.page_rank(t.page.select("page_id"), edges)


def red_link_suggestions(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return similar.red_link_suggestions(t.page, t.pagelinks)


def colinked_pages(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return similar.colinked_pages(t.page, t.pagelinks)


# Pages -------------------------------------------------------------------

def namespace_summary(spark: SparkSession, location: str) -> DataFrame:
    return pages.namespace_summary(_tables(spark, location).page)


def touched_rollup(spark: SparkSession, location: str) -> DataFrame:
    return pages.touched_rollup(_tables(spark, location).page)


def touched_by_month(spark: SparkSession, location: str) -> DataFrame:
    return pages.touched_by_month(_tables(spark, location).page)


def page_age_days(spark: SparkSession, location: str) -> DataFrame:
    return pages.page_age_days(_tables(spark, location).page)


def page_stamp_validation(spark: SparkSession, location: str) -> DataFrame:
    return pages.page_stamp_validation(_tables(spark, location).page)


def case_collision_titles(spark: SparkSession, location: str) -> DataFrame:
    return pages.case_collision_titles(_tables(spark, location).page)


def title_prefix_search(spark: SparkSession, location: str) -> DataFrame:
    return pages.title_prefix_search(_tables(spark, location).page, EXAMPLE_PREFIX, 0)


def base_table_checks(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return checks.base_table_checks(t.page, t.pagelinks, t.categorylinks, t.category)


# Service -----------------------------------------------------------------

def category_preview(spark: SparkSession, location: str) -> DataFrame:
    return service.preview(_tables(spark, location).category, 3)


def adhoc_select(spark: SparkSession, location: str) -> DataFrame:
    """Register the base and derived tables as views and run an example query."""
    t = _tables(spark, location)
    t.register_views()
    outdated = _outdated(t)
    outdated.createOrReplaceTempView(OUTDATED_TABLE)
    staleness.most_outdated_pages(outdated, K).createOrReplaceTempView("most_outdated_page_in_top_category")
    return service.select(spark, examples.ADHOC_EXAMPLE_SQL)


def _example(spark: SparkSession, location: str, sql: str) -> DataFrame:
    _tables(spark, location).register_views()
    return service.select(spark, sql)


def sql_predicates(spark: SparkSession, location: str) -> DataFrame:
    return _example(spark, location, examples.SQL_PREDICATES)


def sql_outer_join(spark: SparkSession, location: str) -> DataFrame:
    return _example(spark, location, examples.SQL_OUTER_JOIN)


def sql_theta_join(spark: SparkSession, location: str) -> DataFrame:
    return _example(spark, location, examples.SQL_THETA_JOIN)


def sql_semi_anti(spark: SparkSession, location: str) -> DataFrame:
    return _example(spark, location, examples.SQL_SEMI_ANTI)


def sql_scalar_subquery(spark: SparkSession, location: str) -> DataFrame:
    return _example(spark, location, examples.SQL_SCALAR_SUBQUERY)


def sql_aggregate(spark: SparkSession, location: str) -> DataFrame:
    return _example(spark, location, examples.SQL_AGGREGATE)


def sql_rollup(spark: SparkSession, location: str) -> DataFrame:
    return _example(spark, location, examples.SQL_ROLLUP)


def sql_union(spark: SparkSession, location: str) -> DataFrame:
    return _example(spark, location, examples.SQL_UNION)


def sql_sort_page(spark: SparkSession, location: str) -> DataFrame:
    return _example(spark, location, examples.SQL_SORT_PAGE)


def sql_string(spark: SparkSession, location: str) -> DataFrame:
    return _example(spark, location, examples.SQL_STRING)


def sql_date_math(spark: SparkSession, location: str) -> DataFrame:
    return _example(spark, location, examples.SQL_DATE_MATH)


def sql_json(spark: SparkSession, location: str) -> DataFrame:
    return _example(spark, location, examples.SQL_JSON)


def outdated_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Lookup of the title with the largest stored counter (the documented example)."""
    t = _tables(spark, location)
    first = categories.top_categories(t.category, 1).first()
    return staleness.most_outdated_of_category(
        t.page, t.pagelinks, t.categorylinks, t.category, first["cat_title"] if first else None, K
    )


def export_json_records(spark: SparkSession, location: str) -> DataFrame:
    """Write the most-outdated rows as JSON Lines and return the written records."""
    out = f"{work_root(spark)}/exports/most_outdated_page_in_top_category/{new_run_id()}"
    service.export_json_records(_most_outdated(_tables(spark, location)), out)
    return spark.read.text(out).select(F.col("value").alias("json"))


def export_mysql_dump(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild both staleness tables, write them as MySQL scripts and return the scripts' lines."""
    store, run_id = store_for(spark, location), new_run_id()
    paths = stage_outdated_tables(_tables(spark, location), store, run_id)
    store.publish(run_id, paths)
    tables = {name: spark.read.schema(OUTDATED_SCHEMA).parquet(path) for name, path in paths.items()}
    return mysql.export_scripts(tables, f"{work_root(spark)}/exports/mysql/{run_id}")


# Request log -------------------------------------------------------------

def dedupe_request_log(spark: SparkSession, location: str) -> DataFrame:
    """Write the cleaned request table and return it."""
    paths = store_for(spark, location).write_tables({"api_requests_clean": requests.dedupe_requests(_requests(spark, location))})
    return spark.read.parquet(paths["api_requests_clean"])


def screen_query_requests(spark: SparkSession, location: str) -> DataFrame:
    return requests.screen_query_requests(_requests(spark, location))


def batch_category_lookups(spark: SparkSession, location: str) -> DataFrame:
    return requests.batch_category_lookups(_requests(spark, location), _most_outdated(_tables(spark, location)))


def lookup_hit_rate(spark: SparkSession, location: str) -> DataFrame:
    return requests.lookup_hit_rate(batch_category_lookups(spark, location))


def lookup_suggestions(spark: SparkSession, location: str) -> DataFrame:
    stored = most_outdated_pages(spark, location)
    answered = requests.batch_category_lookups(_requests(spark, location), stored)
    return requests.lookup_suggestions(answered, stored)


def request_latency_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return requests.request_latency_quantiles(_requests(spark, location))


def _one_table(location: str, name: str) -> str:
    """A path that a stream can read whether the table is one file or a folder of them.

    A stream refuses the path of a single file, but not a pattern that only matches it.
    """
    return f"{location.rstrip('/')}/{name}.parque[t]"


def stream_category_lookups(spark: SparkSession, location: str) -> DataFrame:
    schema = _requests(spark, location).schema
    log = request_streams.read_log_stream(spark, _one_table(location, "api_requests"), schema)
    folder = _stream_dir(spark, "category_lookups", location, "api_requests")
    return request_streams.stream_category_lookups(
        log, _most_outdated(_tables(spark, location)), f"{folder}/out", f"{folder}/checkpoint"
    )


def stream_request_counts(spark: SparkSession, location: str) -> DataFrame:
    schema = _requests(spark, location).schema
    log = request_streams.read_log_stream(spark, _one_table(location, "api_requests"), schema)
    folder = _stream_dir(spark, "request_counts", location, "api_requests")
    return request_streams.stream_request_counts(log, f"{folder}/out", f"{folder}/checkpoint")


def request_sessions(spark: SparkSession, location: str) -> DataFrame:
    return requests.request_sessions(_requests(spark, location))


# Monthly dumps -----------------------------------------------------------

def page_versions(spark: SparkSession, location: str) -> DataFrame:
    return history.page_versions(read_table(spark, location, "dump_snapshots"))


def broken_link_repairs(spark: SparkSession, location: str) -> DataFrame:
    return history.broken_link_repairs(read_table(spark, location, "dump_snapshots"))


def outdated_pages_history(spark: SparkSession, location: str) -> DataFrame:
    return history.outdated_pages_history(read_table(spark, location, "dump_snapshots"), store_for(spark, location, "history"))


def outdated_page_turnover(spark: SparkSession, location: str) -> DataFrame:
    return history.outdated_page_turnover(read_table(spark, location, "dump_snapshots"))


def incremental_refresh(spark: SparkSession, location: str) -> DataFrame:
    return history.incremental_refresh(read_table(spark, location, "dump_snapshots"), store_for(spark, location, "incremental"))


# Dumps -------------------------------------------------------------------

def dump_scan(spark: SparkSession, location: str) -> DataFrame:
    return dumps.dump_inventory(_dump_lines(spark, location))


def dump_header_schema(spark: SparkSession, location: str) -> DataFrame:
    return dumps.header_columns(_dump_lines(spark, location))


def dump_quarantine(spark: SparkSession, location: str) -> DataFrame:
    return dumps.quarantine(_dump_lines(spark, location))


def _ingest(spark: SparkSession, location: str, table: str) -> DataFrame:
    decoded = dumps.decode_dump_table(_dump_lines(spark, location), table)
    paths = store_for(spark, location).write_tables({f"ingested_{table}": decoded})
    return spark.read.parquet(paths[f"ingested_{table}"])


def ingest_page_dump(spark: SparkSession, location: str) -> DataFrame:
    return _ingest(spark, location, "page")


def ingest_pagelinks_dump(spark: SparkSession, location: str) -> DataFrame:
    return _ingest(spark, location, "pagelinks")


def ingest_categorylinks_dump(spark: SparkSession, location: str) -> DataFrame:
    return _ingest(spark, location, "categorylinks")


def ingest_category_dump(spark: SparkSession, location: str) -> DataFrame:
    return _ingest(spark, location, "category")


def full_refresh(spark: SparkSession, location: str) -> DataFrame:
    return refresh.full_refresh(_dump_lines(spark, location), store_for(spark, location, "refresh"))


def stream_dump_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Stream the landed dump lines into the four typed tables; return per-table counts."""
    from .streaming import dumps as dump_streams

    schema = _dump_lines(spark, location).schema
    lines = spark.readStream.schema(schema).parquet(_one_table(location, "dump_lines"))
    folder = _stream_dir(spark, "dump_ingest", location, "dump_lines")
    return dump_streams.stream_dump_ingest(lines, f"{folder}/out", f"{folder}/checkpoint")
