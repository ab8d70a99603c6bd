"""Example read-only queries for the ad-hoc query path, one per SQL family.

Each runs over the base tables through :func:`wikistale.plans.service.select`
and is written in SQL that Spark and DuckDB read alike, so the same text can
check the answer.  They double as documentation of what the query path
accepts; every one reads whole tables and scales with them (the range join
is an equi-join on namespace with a band filter, not a cross product).
"""

# Predicates and conditionals: IN, BETWEEN, LIKE, IS NULL, null-safe equality, CASE, COALESCE.
SQL_PREDICATES = """
select page_id, case when page_is_redirect = 1 then 'redirect' else 'page' end as kind,
       coalesce(page_lang, 'none') as lang
from page
where page_namespace in (0, 14) and page_len between 1000 and 50000 and page_title like 'List%'
  and page_touched is not null and page_content_model is not distinct from 'wikitext'
"""

# Outer join: every category with its membership rows, also categories without members.
SQL_OUTER_JOIN = """
select c.cat_id, c.cat_title, coalesce(cl.members, 0) as membership_rows
from category c
left join (select cl_to, count(cl_from) as members from categorylinks group by cl_to) cl on cl.cl_to = c.cat_title
"""

# Range join: pages whose size lies between their namespace's smallest and mean size.
SQL_THETA_JOIN = """
select p.page_namespace, count(*) as pages_up_to_mean
from page p
join (select page_namespace, min(page_len) as lo, avg(page_len) as hi from page group by page_namespace) r
  on p.page_namespace = r.page_namespace and p.page_len between r.lo and r.hi
group by p.page_namespace
"""

# Semi and anti joins: categorised articles that no link names.
SQL_SEMI_ANTI = """
select page_id from page p
where page_namespace = 0
  and exists (select 1 from categorylinks cl where cl.cl_from = p.page_id)
  and not exists (select 1 from (select pl_namespace, pl_title, count(*) as links from pagelinks group by pl_namespace, pl_title) pl
                  where pl.pl_namespace = p.page_namespace and pl.pl_title = p.page_title)
"""

# Scalar subquery: categories whose stored counter is above the mean counter.
SQL_SCALAR_SUBQUERY = """
select cat_id, cat_pages from category where cat_pages > (select avg(cat_pages) from category)
"""

# Grouped aggregation with DISTINCT and HAVING.
SQL_AGGREGATE = """
select pl_namespace, count(*) as links, count(distinct pl_from) as sources, max(pl_from) as last_source
from pagelinks group by pl_namespace having count(*) > 1
"""

# Subtotals with ROLLUP.
SQL_ROLLUP = """
select page_namespace, page_is_redirect, count(*) as pages, sum(page_len) as total_len
from page group by rollup (page_namespace, page_is_redirect)
"""

# Set union: category titles that are used or declared.
SQL_UNION = """
select cl_to as title from categorylinks union select cat_title from category
"""

# Sorting and paging.
SQL_SORT_PAGE = """
select cat_id, cat_title, cat_pages from category order by cat_pages desc, cat_id limit 20 offset 10
"""

# String functions.
SQL_STRING = """
select page_id, concat(page_title, '#') as anchored, substring(page_title, 1, 5) as head,
       replace(page_title, '_', ' ') as spaced, trim(page_title) as trimmed, length(page_title) as chars,
       upper(page_title) as shouted
from page where page_namespace = 14
"""

# Date and numeric functions.
SQL_DATE_MATH = """
select cl_from, year(cl_timestamp) as y, month(cl_timestamp) as m, cast(cl_timestamp as date) as d,
       abs(cl_from - 1000) as distance, cast(floor(cl_from / 7) as bigint) as week_bucket,
       cast(round(cl_from / 3.0, 2) as double) as third
from categorylinks
"""

# JSON: build a document per category and read a field back from it (Spark functions).
SQL_JSON = """
select cat_id, to_json(named_struct('title', cat_title, 'pages', cat_pages)) as doc,
       cast(get_json_object(to_json(named_struct('pages', cat_pages)), '$.pages') as int) as pages
from category
"""

# The ad-hoc job's example: outdated rows and worst score per top category,
# over the stored staleness table.
ADHOC_EXAMPLE_SQL = """
select cat_title, count(*) as outdated_rows, min(page_touched_diff) as worst_score
from outdated_pages_in_top_category group by cat_title order by worst_score, cat_title
"""


def _adhoc_reference() -> str:
    from ..operators.staleness import OUTDATED_PAGES_SQL

    return f"WITH outdated_pages_in_top_category AS ({OUTDATED_PAGES_SQL}) {ADHOC_EXAMPLE_SQL}"


# The same example with the stored table spelled out as a CTE, for DuckDB.
ADHOC_EXAMPLE_REFERENCE_SQL = _adhoc_reference()

EXAMPLES = {
    "sql_predicates": SQL_PREDICATES,
    "sql_outer_join": SQL_OUTER_JOIN,
    "sql_theta_join": SQL_THETA_JOIN,
    "sql_semi_anti": SQL_SEMI_ANTI,
    "sql_scalar_subquery": SQL_SCALAR_SUBQUERY,
    "sql_aggregate": SQL_AGGREGATE,
    "sql_rollup": SQL_ROLLUP,
    "sql_union": SQL_UNION,
    "sql_sort_page": SQL_SORT_PAGE,
    "sql_string": SQL_STRING,
    "sql_date_math": SQL_DATE_MATH,
    "sql_json": SQL_JSON,
}
