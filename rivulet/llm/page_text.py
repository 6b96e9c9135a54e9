"""The main text of web pages, without the template of their site."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.page_elements import Page, read_page, without_elements
from rivulet.llm.storage import saved

_ELEMENTS = "page long, about long, element long"
_ROWS = 256


def host_of(url: str | Column) -> Column:
    """The host that a URL names, in lower case; null if it names none."""
    found = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(found), F.lit(""))


def main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_articles: int = 5,
    max_broadcast: int = 1 << 22,
) -> DataFrame:
    """The id, the URL and the article ``text`` of every page: its blocks in page order, one a line.

    The subtree of every element is hashed with all its text. What a host repeats word for word around
    ``min_articles`` different articles or more is its template, and is deleted from its pages; then
    what the markup itself names as no part of the article (see :func:`read_page`). Pages count as
    having the same article if their longest blocks are equal, so an article that a host shows on
    many pages isn't taken for template. Running text inside an element marked as the article is
    never template either.

    Up to ``max_broadcast`` template hashes of 8 bytes go to every task. Beyond that, each page is
    joined with the list of its own.

    Null and empty pages have an empty text; pages without a host in their URL have no template.
    Repeated rows and ids are treated one by one, and other columns are ignored.
    """
    source = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).alias("url"),
        host_of(url_column).alias("host"),
        F.coalesce(F.col(html_column), F.lit("")).alias("html"),
    )
    source = source.withColumn("page", F.xxhash64("host", "html"))
    elements = source.filter("host is not null").select("host", "page", "html").mapInArrow(_list_elements, _ELEMENTS)
    around = elements.select("element", "about").distinct().groupBy("element").count()
    templates = saved(around.filter(F.col("count") >= min_articles).select("element"), "templates")
    if templates.count() <= max_broadcast:
        known = np.sort(templates.toArrow().column(0).to_numpy())
        writer = _text_writer(pages.sparkSession.sparkContext.broadcast(known))
    else:
        own = elements.select("page", "element").distinct().join(templates, "element")
        own = saved(own.groupBy("page").agg(F.sort_array(F.collect_list("element")).alias("templates")), "page-templates")
        source, writer = source.join(own, "page", "left"), _text_writer(None)
    kept = ", ".join(f"{name} {source.schema[name].dataType.simpleString()}" for name in ("id", "url"))
    texts = source.drop("page").mapInArrow(writer, f"{kept}, text string")
    return texts.withColumnsRenamed({"id": id_column, "url": url_column})


def _element_hashes(page: Page, host: str | None) -> np.ndarray:
    """The hashes of a page's elements, different for each host."""
    return np.array([e.digest for e in page.elements], np.uint64).view(np.int64) ^ _hashed(host or "")


def _hashed(text: str) -> np.int64:
    return np.uint64(xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))).astype(np.int64)


def _list_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's different elements, with a hash of what the page is about: its longest block."""
    for whole in batches:
        for at in range(0, len(whole), _ROWS):
            batch = whole.slice(at, _ROWS)
            pages = [read_page(html) for html in batch.column("html").to_pylist()]
            about = [_hashed(max(page.blocks, key=len, default="")) for page in pages]
            hosts = batch.column("host").to_pylist()
            elements = [np.unique(_element_hashes(page, host)) for page, host in zip(pages, hosts, strict=True)]
            sizes = [len(own) for own in elements]
            columns = [np.repeat(batch.column("page").to_numpy(), sizes), np.repeat(about, sizes), np.concatenate(elements)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["page", "about", "element"])


def _text_writer(known: Broadcast[np.ndarray] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Extracts texts, given all templates or a column with those of each page, in order."""

    def text(host: str | None, html: str, templates: np.ndarray | None) -> str:
        page = read_page(html)
        hashes = _element_hashes(page, host)
        if host is None or templates is None or not len(templates):
            return "\n".join(without_elements(page, np.zeros(len(hashes), bool)))
        places = np.minimum(np.searchsorted(templates, hashes), len(templates) - 1)
        return "\n".join(without_elements(page, templates[places] == hashes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _ROWS):
                batch = whole.slice(at, _ROWS)
                rows = zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True)
                if known is None:
                    own = (None if t is None else np.array(t, np.int64) for t in batch.column("templates").to_pylist())
                    texts = [text(host, html, templates) for (host, html), templates in zip(rows, own, strict=True)]
                else:
                    texts = [text(host, html, known.value) for host, html in rows]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"]
                )

    return run
