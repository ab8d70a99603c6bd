"""A tiny hand-made wiki covering the semantic edges of the staleness job.

The rows are made up for the tests.  Stamps straddle a New Year so the
digit score and the elapsed-seconds score pick different winners; titles
differ by namespace and letter case; some links point at missing pages or
come from unknown ids; one category ties another on its stored counter.
"""

from wikistale.sources.tables import WikiTables

PAGE = [
    (1, 0, "Alpha", "20191231235959"),
    (2, 0, "Beta", "20200101000000"),
    (3, 0, "Gamma", "20200101000000"),
    (4, 0, "Delta", "20201231000000"),
    (5, 1, "Beta", "20250101000000"),
    (6, 0, "beta", "20240101000000"),
    (7, 0, "Café", "20201231000000"),
    (8, 0, "Orphan", "20000101000000"),
]
PAGELINKS = [
    (1, 0, "Beta"), (3, 0, "Delta"), (3, 0, "Café"), (2, 0, "Gamma"), (4, 0, "Alpha"),
    (1, 0, "Alpha"), (1, 0, "Missing"), (99, 0, "Delta"), (8, 0, "Delta"),
]
CATEGORYLINKS = [
    (1, "Big"), (3, "Big"), (3, "Tied"), (2, "Fresh"), (4, "Fresh"), (1, "Edge"), (1, "Small"), (1, "Unknown"),
]
CATEGORY = [(10, "Big", 100), (20, "Tied", 50), (30, "Fresh", 40), (40, "Edge", 40), (50, "Small", 1)]


def wiki(spark) -> WikiTables:
    return WikiTables(
        spark.createDataFrame(PAGE, "page_id bigint, page_namespace int, page_title string, page_touched string"),
        spark.createDataFrame(PAGELINKS, "pl_from bigint, pl_namespace int, pl_title string"),
        spark.createDataFrame(CATEGORYLINKS, "cl_from bigint, cl_to string"),
        spark.createDataFrame(CATEGORY, "cat_id bigint, cat_title string, cat_pages int"),
    )
