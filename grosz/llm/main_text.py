"""Main text of web pages, found by a consensus of the pages of each host.

Pages of one host share a template, so one page's odd layout should not decide
what its article is.  Every page scores its containers by the running text in
them, widens the best one to the whole article around it, and names its path
(tags and classes, digits removed).  Spark adds up
the votes per host and path, and every page of the host is then read again
with the host's winning paths.  A page that has none of them falls back on its
own best container.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W

from grosz.llm.common import stored, table
from grosz.llm.html_tree import Block, Element, blocks

MIN_SHARE = 0.1  # of a host's votes
MIN_BODY_GAIN = 0.1  # of the text; what little is outside of an article is seldom part of it
_CONTAINERS = frozenset("article main section div td body blockquote dd li".split())


def _wanted(page: str | None) -> list[Block]:
    """The page's blocks outside of navigation, forms, adverts, comments and the like."""
    return [b for b in blocks(page) if not (b.inside and b.inside[-1].unwanted)]


def _running(block: Block) -> int:
    return max(len(block.text) - 2 * block.linked, 0)


def _container_scores(found: list[Block]) -> dict[str, float]:
    """Running text by container path: a block counts in full for its nearest container and half for the next one out.

    Link text counts against a container, and ``article`` and ``main`` weigh double.
    """
    scores: dict[str, float] = defaultdict(float)
    for block in found:
        weight = _running(block)
        for element in reversed(block.inside):
            if element.tag in _CONTAINERS:
                scores[element.path] += weight * (2 if element.tag in ("article", "main") else 1)
                if weight < len(block.text) / 2 or element.tag in ("article", "main", "body"):
                    break
                weight /= 2
    return scores


def _best(found: list[Block]) -> str | None:
    """The path of the container with the best score, or of the outermost one around it that adds running text.

    Nothing outside of an ``article`` or ``main`` is added, and the whole body only for much text.
    """
    scores = _container_scores(found)
    if not scores:
        return None
    best = min(scores, key=lambda p: (-scores[p], p))
    held: dict[str, int] = defaultdict(int)
    around: tuple[Element, ...] = ()
    for block in found:
        for depth, element in enumerate(block.inside):
            held[element.path] += _running(block)
            if element.path == best and not around:
                around = block.inside[: depth + 1]
    for element in reversed(around):
        gain = held[element.path] - held[best]
        if element.tag in _CONTAINERS and gain > (MIN_BODY_GAIN * held[best] if element.tag == "body" else 0):
            best = element.path
        if element.tag in ("article", "main"):
            break
    return best


@F.pandas_udf(T.StringType())
def _favourite(pages: pd.Series) -> pd.Series:
    """The path of each page's best container."""
    return pd.Series([_best(_wanted(p)) for p in pages], dtype=object)


def _text(page: str | None, paths: list[str] | None) -> str:
    found = _wanted(page)
    present = {e.path for b in found for e in b.inside}
    path = next((p for p in paths or () if p in present), None)
    if path is None:
        path = _best(found)
    return "\n".join(b.text for b in found if path is None or any(e.path == path for e in b.inside))


@F.pandas_udf(T.StringType())
def _main_text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for pages, paths in batches:
        yield pd.Series([_text(p, w) for p, w in zip(pages, paths, strict=True)], dtype=object)


def _host(url: str):
    """The host in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_paths(pages: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """The ``paths`` with at least ``min_share`` of the votes on each ``host``, best first."""
    votes = pages.select(_host("url").alias("host"), _favourite("html").alias("path")).where("path IS NOT NULL")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    winners = counted.withColumn("all", F.sum("votes").over(W.partitionBy("host"))).where(f"votes >= {min_share} * all")
    ranked = winners.groupBy("host").agg(F.array_sort(F.collect_list(F.struct(-F.col("votes"), "path"))).alias("best"))
    return ranked.select("host", F.col("best.path").alias("paths"))


def extract(pages: DataFrame) -> DataFrame:
    """The main text of each page.

    Blocks are joined by line feeds; inside a block, white space is single
    spaces.  A page whose HTML is NULL, empty or without running text has the
    text ``''``.  Pages without a host vote together.  Columns: ``page_id``,
    ``url``, ``text``, ``n_chars``.
    """
    paths = stored(host_paths(pages), "main_text")
    # An extra column of a page must not hide the host's paths.
    named = pages.select("page_id", "url", "html", _host("url").alias("host")).join(paths, "host", "left")
    texts = named.select("page_id", "url", _main_text("html", "paths").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return extract(table(spark, base, "pages"))
