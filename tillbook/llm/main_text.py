"""The main text of web pages, found with wrappers learnt from each site's pages.

Every page of a site adds to its wrapper: tasks learn one from the pages that they
read, and these are united in rounds. The wrapper tells which texts of a page belong
to the site's template and how many of their letters are links. With the meaning of
element and class names, that decides which of its slots hold an article.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import map_batches, whole_groups
from tillbook.llm.page_parts import LEAST_PAGES, TEXT, Part, aligned, fold, parse, pattern, unite
from tillbook.llm.storage import stored

#: Elements that hold no part of an article.
LEFT_OUT = frozenset("aside dialog footer form menu nav".split())
#: The same by words in class names, ids and roles.
LEFT_OUT_WORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo "
    "cookie cookies disclaimer disqus dialog footer login menu modal nav navbar navigation newsletter notice notices notification overlay pager "
    "pagination popup popular promo promotion related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription teaser toolbar widget".split())
HEADERS = frozenset("header masthead".split())
ARTICLE_WORDS = frozenset("article articlebody blog content entry main post story text".split())
#: Pages of one site are united by so many tasks' wrappers at once; sites that a task keeps in memory.
ROUND, SITES = 32, 1000
OUT = -1


@lru_cache(maxsize=100_000)
def area(key: str) -> tuple[int, bool]:
    """How surely an element holds the article (0: says nothing, ``OUT``: it doesn't), and whether it is a header."""
    tag, *names = key.split(" ")
    words = {w for name in names if name[0] != ">" and not name.startswith(("has-", "no-", "with-")) for w in re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower().replace("-", " ").replace("_", " ").split()}
    if tag in LEFT_OUT or words & LEFT_OUT_WORDS:
        return OUT, False
    return 3 if tag == "article" else 2 if tag == "main" else int(bool(words & ARTICLE_WORDS)), tag == "header" or bool(words & HEADERS)


def choose(page: list[Part], site: list[Part] | None, inside: int, chosen: dict[int, list[int]]) -> None:
    """Sort the places of a page's texts by how surely they belong to the article."""
    for known, own in aligned(site, page, fixed=True) if site is not None else ((None, p) for p in page):
        if own is None:
            continue
        part = known or own
        if own.key == TEXT:
            template = part.text is not None and len(part.seen) >= LEAST_PAGES
            links = inside == 0 and 2 * part.linked > part.chars
            if not template and not links:
                chosen[inside] += own.places
            continue
        found, header = area(own.key) if own.key[0] != "(" else (0, False)
        if found != OUT and not (header and inside == 0):
            choose(own.parts, known.parts if known else None, max(found, inside), chosen)


def article(source: str, site: Part | None) -> str:
    """The blocks of a page's main text, parted by empty lines."""
    root, texts = parse(source)
    chosen: dict[int, list[int]] = defaultdict(list)
    choose(fold(root).parts, site.parts if site else None, 0, chosen)
    return "\n\n".join(texts[i] for i in sorted(chosen[max(chosen)])) if chosen else ""


def host(url: str = "url") -> Column:
    """The host name of an address; null if it has none."""
    name = F.lower(F.regexp_extract(url, r"^\s*[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(name != "", name)


def packed(site: Part) -> bytes:
    parts = [site]
    while parts:
        part = parts.pop()
        part.places = []  # those of its first page
        parts += part.parts
    return zlib.compress(pickle.dumps(site, pickle.HIGHEST_PROTOCOL), 1)


@lru_cache(maxsize=1000)
def unpacked(site: bytes) -> Part:
    return pickle.loads(zlib.decompress(site))


def learnt(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` of each site in ``pages`` (``url``, ``html``), as a stored table."""

    def rows(sites: dict[str, Part], task: int) -> pa.RecordBatch:
        columns = [pa.array(list(sites)), pa.array([task] * len(sites), pa.int32()), pa.array([packed(s) for s in sites.values()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["host", "task", "wrapper"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sites: dict[str, Part] = {}
        task = TaskContext.get().partitionId()
        for batch in batches:
            for name, source in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                page = fold(parse(source.as_py())[0])
                if name in sites:
                    unite(sites[name], page, 1)
                else:
                    sites[name] = page
                if len(sites) > SITES:
                    yield rows(sites, task)
                    sites = {}
        yield rows(sites, task)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["host", "task"]):
            sites: dict[tuple[str, int], Part] = {}
            for name, task, site in zip(*(table[c].to_pylist() for c in ("host", "task", "wrapper")), strict=True):
                site = pickle.loads(zlib.decompress(site))
                if (name, task) in sites:
                    unite(sites[name, task], site, site.pages)
                else:
                    sites[name, task] = site
            for (name, task), site in sites.items():
                yield rows({name: site}, task)

    schema = "host string, task int, wrapper binary"
    read = pages.select(host().alias("host"), "html").where("host is not null and html is not null")
    found = stored(map_batches(read, learn, schema))
    while found.agg(F.max("task")).first()[0]:
        dealt = found.withColumn("task", F.floor(F.col("task") / ROUND).cast("int")).repartition("host", "task")
        found = stored(map_batches(dealt.sortWithinPartitions("host", "task"), combine, schema))
    return found.select("host", "wrapper")


def wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` and ``pattern``, the wrapper as a readable expression, of each site in ``pages`` (``url``, ``html``)."""

    def read_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [pattern(pickle.loads(zlib.decompress(site))) for site in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["host", "wrapper", "pattern"])

    return map_batches(learnt(pages), read_out, "host string, wrapper binary, pattern string")


def main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the main text of each page; all other columns are kept.

    The text is the page's article: without menus, headers, footers, sidebars, notices,
    adverts, forms and comments. Character references are decoded, white space within
    a block becomes one space, and blocks are parted by an empty line. ``pages`` needs
    ``url`` and ``html``. A page without a host is judged by itself. Null and empty pages,
    and pages without an article, have an empty text. Repeated rows stay.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]
    sites = learnt(pages).select(F.col("host").alias("_host"), F.col("wrapper").alias("_wrapper"))
    # Spark sends the wrappers to the pages as long as their files are small; otherwise a site with many pages is split by adaptive execution.
    joined = pages.select(*kept, "html").withColumn("_host", host()).join(sites, "_host", "left").select(*kept, "html", "_wrapper")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *own, sources, known = batch.columns
            texts = [article(s.as_py() or "", unpacked(w.as_py()) if w.is_valid else None) for s, w in zip(sources, known, strict=True)]
            yield pa.RecordBatch.from_arrays([*own, pa.array(texts, pa.string())], [*kept, "text"])

    return map_batches(joined, extract, pages.select(*kept).withColumn("text", F.lit("")).schema)


def main_text_at(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each row of ``pages``, and its number of characters."""
    found = main_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
