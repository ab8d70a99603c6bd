"""Main text of web pages by a wrapper learned for each host.

Pages of one host come from the same templates.  The block trees of a few pages
per host are aligned by simple tree matching, which finds the largest set of
nodes that pair up in order.  Texts that stay constant at aligned nodes are the
template.  Nodes whose text varies are slots; slots that mostly hold links, and
those in menus, sidebars, notices, adverts, forms or comments, are no content.
The text in all other slots is the page's main text, with the constant headings
between them: many articles have a section called "Background".
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .groups import with_group_facts
from .html import Block, Text, parse
from .storage import written

# Pages per host that a wrapper is learned from, and pages that must share a text to make it template.
PAGES, SHARED = 8, 3
# Texts of one kind with at least this share of linked characters are links, if they are so on most pages that have them.
LINKS, MOST = 0.6, 0.75
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt th summary".split())
# Child blocks with more changes of kind than this are matched kind by kind.
RUNS = 40
# Wrappers for so many hosts are sent to all executors.
HOSTS = 2000
# Elements, and words in a class, id or role, that mark parts beside the main text.
ASIDE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
ASIDE_MARKS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer gdpr login menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted"
    " recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar widget".split()
)
Path = tuple[str, ...]


def _runs(block: Block) -> list[list[Block]]:
    """Child blocks, with neighbours of the same kind (such as paragraphs) taken together.

    Where kinds alternate often, as in a long list of terms, all blocks of a kind are.
    """
    blocks = [item for item in block.items if isinstance(item, Block)]
    runs = [list(run) for _, run in groupby(blocks, key=lambda b: b.label)]
    if len(runs) <= RUNS:
        return runs
    kinds: dict[tuple[str, frozenset[str]], list[Block]] = {}
    for b in blocks:
        kinds.setdefault(b.label, []).append(b)
    return list(kinds.values())


def match(a: Block, b: Block, pairs: list[tuple[Block, Block]] | None = None) -> int:
    """Simple tree matching: number of nodes that pair up; ``pairs`` collects them."""
    if a.label != b.label:
        return 0
    left, right = _runs(a), _runs(b)
    scores = [[match(x[0], y[0]) for y in right] for x in left]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left)):
        for j in range(len(right)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + scores[i][j])
    if pairs is not None:
        pairs.append((a, b))
        i, j = len(left), len(right)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                # Nodes of a run pair up one by one; the longer run's further nodes pair with the last.
                for k in range(max(len(left[i]), len(right[j]))):
                    match(left[i][min(k, len(left[i]) - 1)], right[j][min(k, len(right[j]) - 1)], pairs)
    return 1 + best[-1][-1]


def slots(block: Block, path: Path = ()) -> Iterator[tuple[Path, Text, bool, bool]]:
    """``(path, text, beside, in_article)`` of each text in page order; ``beside`` marks parts beside the main text."""

    def walk(block: Block, path: Path, beside: bool, article: bool) -> Iterator[tuple[Path, Text, bool, bool]]:
        path = (*path, ".".join([block.tag, *sorted(block.marks)]))
        beside = beside or block.hidden or block.tag in ASIDE_TAGS or bool(block.marks & ASIDE_MARKS)
        article = article or block.tag in ("article", "main") or "main" in block.marks
        beside = beside or (not article and (block.tag == "header" or "header" in block.marks))
        for item in block.items:
            if isinstance(item, Text):
                yield path, item, beside, article
            else:
                yield from walk(item, path, beside, article)

    return walk(block, path, False, False)


def link_lists(found: list[tuple[Path, Text, bool, bool]]) -> tuple[set[str], set[str]]:
    """All paths of a page, and those whose texts are mostly links."""
    linked, total = defaultdict(int), defaultdict(int)
    for path, text, *_ in found:
        linked["/".join(path)] += text.linked
        total["/".join(path)] += len(text.text)
    return set(total), {p for p in total if linked[p] >= LINKS * total[p]}


def learn(pages: list[str]) -> str:
    """The wrapper of a host, as JSON: constant texts, and the paths that hold links on most pages that have them."""
    trees = [parse(page) for page in dict.fromkeys(pages)]
    votes: Counter[str] = Counter()
    distinct: list[Block] = []
    for tree in trees:
        size = sum(len(text.text) for _, text, *_ in slots(tree)) or 1
        same: set[str] = set()
        for other in distinct:
            pairs: list[tuple[Block, Block]] = []
            match(tree, other, pairs)
            shared: set[str] = set()
            for a, b in pairs:
                there = {item.text for item in b.items if isinstance(item, Text)}
                shared |= {item.text for item in a.items if isinstance(item, Text) and item.text in there}
            if 2 * sum(map(len, shared)) > size:  # a copy of that page: its content would look like template
                break
            votes.update(shared - same)
            same |= shared
        else:
            distinct.append(tree)
    there, linked = Counter(), Counter()
    for tree in distinct:
        for count, some in zip((there, linked), link_lists(list(slots(tree)))):
            count.update(some)
    return json.dumps(
        {
            "constant": sorted(t for t, n in votes.items() if n + 1 >= max(SHARED, (len(distinct) + 1) // 2)),
            "links": sorted(p for p, n in there.items() if linked[p] >= MOST * n),
        }
    )


def extract(html: str, constant: frozenset[str], links: frozenset[str]) -> str:
    """The texts in the page's content slots, one per line."""
    every = list(slots(parse(html)))
    _, linked = link_lists(every)
    linked &= links
    found, headings = [], []
    for path, text, beside, article in every:
        if beside or "/".join(path) in linked:
            headings = []
        elif text.text not in constant:
            found += [*headings, (text.text, article)]
            headings = []
        elif found and path[-1].partition(".")[0] in HEADINGS:  # stays if content follows
            headings.append((text.text, article))
        else:
            headings = []
    only_article = any(article for _, article in found)
    return "\n".join(text for text, article in found if article or not only_article)


def _learner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Learn from rows that come sorted by host, at most ``PAGES`` for each."""
    host, pages = None, []
    for batch in batches:
        out = []
        for now, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            if now != host and pages:
                out.append((host, learn(pages)))
                pages = []
            host = now
            pages.append(page)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["host", "wrapper"])
    if pages:
        yield pa.RecordBatch.from_arrays([pa.array([host]), pa.array([learn(pages)])], ["host", "wrapper"])


def _extractor() -> Callable[[Iterator[tuple[pa.Array, ...]]], Iterator[pa.Array]]:
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known: tuple[str | None, frozenset[str], frozenset[str]] = (None, frozenset(), frozenset())
        for pages, wrappers in batches:
            out = []
            for page, wrapper in zip(pages, wrappers):
                wrapper = wrapper.as_py()
                if wrapper != known[0]:
                    rules = json.loads(wrapper) if wrapper else {"constant": [], "links": []}
                    known = wrapper, frozenset(rules["constant"]), frozenset(rules["links"])
                out.append(extract(page.as_py() or "", *known[1:]))
            yield pa.array(out, pa.string())

    return run


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages(url, html)`` with ``main_text``: the article's blocks in page order, joined by line feeds.

    Character references are decoded and white space within a block becomes one
    space.  Pages without a host, such as those with a null url, are read
    without a wrapper, by the marks of their elements alone.  A null or empty
    page has an empty text.  Repeated rows are kept, and copies of a page count
    once when a wrapper is learned.  Blocks nested more than 150 deep count as
    part of the one above.  A column named ``main_text`` is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    named = pages.withColumn("__host", F.when(host != "", host))
    known = named.where("__host IS NOT NULL AND html IS NOT NULL").select(F.col("__host").alias("host"), "html")
    # Each task passes on at most PAGES pages per host, so a host with very many pages needs no more room than others.
    drawn = Window.partitionBy("host").orderBy(F.xxhash64("html"), "html")
    some = known.withColumn("rank", F.row_number().over(drawn)).where(F.col("rank") <= PAGES).select("host", "html")
    wrappers = some.sortWithinPartitions("host").mapInArrow(_learner, "host string, wrapper string")
    # Every host has a row here, also without a page to learn from, so no page is lost.
    hosts = named.select("__host").distinct().join(wrappers.toDF("__host", "__wrapper"), "__host", "left")
    joined = with_group_facts(named, written(hosts, "wrappers"), "__host", HOSTS)
    text = F.arrow_udf(_extractor(), "string")(F.col("html").cast("string"), F.col("__wrapper"))
    return joined.withColumn("main_text", text).drop("__host", "__wrapper")
