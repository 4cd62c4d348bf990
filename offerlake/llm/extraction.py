"""Main text extraction from web pages using a wrapper (page template) inferred for each host.

Each task pre-aggregates its pages into one wrapper per host, so inference only shuffles wrappers.
They are merged in two stages because a large host has a partial wrapper from every task.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
)

from offerlake.llm.corpus import materialize
from offerlake.llm.html_tree import Node, parse_html
from offerlake.llm.main_text import extract_article_text
from offerlake.llm.texts import to_utf8_bytes
from offerlake.llm.wrappers import Wrapper
from offerlake.operators.joins import fits_broadcast, join_skewed, estimate_row_bytes

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_WRAPPER_SCHEMA = "host string, n_pages bigint, pattern string, wrapper string"
_MERGE_SALTS = 64
# Page alignment slows down as terms accumulate, so prune rare terms periodically.
_PAGES_PER_PRUNING = 16


def infer_wrappers(pages: DataFrame, *, max_terms: int = 1000) -> DataFrame:
    """Infer one wrapper per ``host``, returning ``n_pages``, ``pattern`` and the JSON ``wrapper``.

    All pages with a host and HTML are aligned. A wrapper retains every term that appears on at
    least half of the pages seen since it was added, plus the ``max_terms`` most frequent remaining
    terms. Rarer page sections are still extracted, but are classified from that page alone.
    """

    def build_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sorted(zip(batch["host"].to_pylist(), to_utf8_bytes(batch["html"])))
            yield from _merge_host_wrappers(
                ((host, Wrapper.of(_parse_page(page))) for host, page in rows),
                max_terms,
            )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return _merge_host_wrappers(
            ((row["host"], Wrapper.from_json(row["wrapper"])) for row in rows),
            max_terms,
        )

    wrappers = (
        _with_host(pages)
        .select("host", "html")
        .dropna()
        .mapInArrow(build_partials, _WRAPPER_SCHEMA)
    )
    for partition_keys in (
        ["host", pmod(F.hash("wrapper"), lit(_MERGE_SALTS))],
        ["host"],
    ):
        by_host = wrappers.select("host", "wrapper").repartition(*partition_keys)
        wrappers = by_host.sortWithinPartitions("host", "wrapper").mapInArrow(
            merge_partials, _WRAPPER_SCHEMA
        )
    return materialize(wrappers)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_chars`` for each row of ``pages``.

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms, scripts
    and comments. If ``wrappers`` is not provided, it is inferred from ``pages``.

    Null or empty ``html`` produces empty text. A page with no usable ``url`` or an unknown host
    serves as its own wrapper. Pages are not truncated, duplicate rows are preserved, other columns
    are ignored, and empty input produces empty output.
    """
    wrappers = (infer_wrappers(pages) if wrappers is None else wrappers).select(
        "host", "wrapper"
    )
    pages_with_host = _with_host(pages)
    if fits_broadcast(
        pages.sparkSession,
        wrappers.agg(F.sum(estimate_row_bytes(wrappers))).first()[0] or 0,
    ):
        joined = pages_with_host.join(broadcast(wrappers), "host", "left")
    else:
        joined = join_skewed(
            pages_with_host, wrappers, ["host"], "left", spread_by="page_id"
        )

    @arrow_udf("string")
    def extract_text(html: pa.Array, wrapper_json: pa.Array) -> pa.Array:
        encoded = wrapper_json.dictionary_encode()
        parsed_wrappers = dict(
            enumerate(map(Wrapper.from_json, encoded.dictionary.to_pylist()))
        )
        rows = zip(to_utf8_bytes(html), encoded.indices.to_pylist())
        texts = [
            extract_article_text(_parse_page(page), parsed_wrappers.get(index))
            for page, index in rows
        ]
        return pa.array(texts, pa.string())

    extracted = joined.select(
        "page_id", "url", extract_text("html", "wrapper").alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _with_host(pages: DataFrame) -> DataFrame:
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    return pages.select("page_id", "url", "html", host.alias("host"))


def _parse_page(page: bytes) -> Node:
    return parse_html(page.decode(errors="replace"))


def _merge_host_wrappers(
    host_wrappers: Iterable[tuple[str, Wrapper]], max_terms: int
) -> Iterator[pa.RecordBatch]:
    """Merge each host's wrappers, streaming one host at a time. Input must be grouped by host."""
    for host, rows in groupby(host_wrappers, itemgetter(0)):
        _, merged = next(rows)
        pages_at_last_prune = merged.pages
        for _, wrapper in rows:
            merged.absorb(wrapper)
            if merged.pages >= pages_at_last_prune + _PAGES_PER_PRUNING:
                merged.prune(max_terms)
                pages_at_last_prune = merged.pages
        merged.prune(max_terms)
        row = host, merged.pages, merged.pattern(), merged.to_json()
        yield pa.record_batch(
            [[value] for value in row], ["host", "n_pages", "pattern", "wrapper"]
        )
