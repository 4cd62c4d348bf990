"""Benchmark contamination detection in training documents using an Aho-Corasick automaton.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is an
n-gram of ``window`` words from an item, or the entire item if it is shorter. A document word counts
as a hit if it lies inside any occurrence of a window.

Each word is encoded as one character, and items are added to the automaton in half-window chunks.
This bounds the number of states by the benchmark's word count while guaranteeing that every window
contains a complete chunk. Each document is scanned once; the windows around each matched chunk are
then verified by their 64-bit hashes and mapped back to the original text.
"""

import math
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    greatest,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from offerlake.llm.corpus import materialize
from offerlake.llm.texts import build_fold_table, to_utf8_bytes
from offerlake.operators.joins import join_skewed, estimate_row_bytes

# Maximum benchmark text per automaton. A task needs about ten times this much memory.
AUTOMATON_BYTES = 32 << 20

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_PUNCTUATION_FOLD_TABLE = build_fold_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
_FINDINGS_SCHEMA = """struct<
    n_words: bigint, n_hit: bigint, item_ids: array<string>,
    spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>>"""

# Half-open range of word indices: [start, end).
Span = tuple[int, int]


class BenchmarkMatcher:
    """Matches a text against the windows of benchmark items, given as (id, UTF-8 text) pairs."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int) -> None:
        self._window = window
        self._piece = (window + 1) // 2
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        window_hashes, item_ids = array("Q"), []
        for item_id, text in items:
            if words := normalised_words(text):
                self._add_pieces(words)
                starts = range(max(len(words) - window, 0) + 1)
                item_hashes = {
                    _hash_words(words[start : start + window]) for start in starts
                }
                window_hashes.extend(item_hashes)
                item_ids += [item_id] * len(item_hashes)
        self._automaton.make_automaton()
        order = np.argsort(window_hashes)
        self._windows = np.asarray(window_hashes)[order]
        self._item_ids = np.array(item_ids, object)[order]

    def occurrences(
        self, words: list[bytes]
    ) -> Iterator[tuple[list[Span], set[str | None]]]:
        """Yield the spans of each matched window and the ids of the items that contain it."""
        if not len(self._windows) or not (
            spans := list(set(self._spans_around_pieces(words)))
        ):
            return
        hashes = np.array(
            [_hash_words(words[start:end]) for start, end in spans], np.uint64
        )
        lows, highs = (
            self._windows.searchsorted(hashes, side) for side in ("left", "right")
        )
        spans_by_window = defaultdict(list)
        for match_idx in np.flatnonzero(lows < highs):
            spans_by_window[lows[match_idx], highs[match_idx]].append(spans[match_idx])
        for (low, high), window_spans in spans_by_window.items():
            yield window_spans, set(self._item_ids[low:high])

    def _add_pieces(self, words: list[bytes]) -> None:
        encoded = _encode_words_as_chars(words)
        length = self._piece if len(words) >= self._window else len(words)
        for start in range(0, len(words) - length + 1, length):
            self._automaton.add_word(encoded[start : start + length])

    def _spans_around_pieces(self, words: list[bytes]) -> Iterator[Span]:
        """Yield each match (possibly an entire short item) and the full windows containing it."""
        for last, length in self._automaton.iter(_encode_words_as_chars(words)):
            start, end = last + 1 - length, last + 1
            yield start, end
            if length == self._piece:
                max_start = min(start, len(words) - self._window)
                for window_start in range(max(end - self._window, 0), max_start + 1):
                    yield window_start, window_start + self._window


def normalised_words(text: bytes) -> list[bytes]:
    """Tokenize UTF-8 text into lowercase words without punctuation."""
    return text.translate(_PUNCTUATION_FOLD_TABLE).split()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    words_per_hit: int = 20,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Report the overlap of each row of ``docs`` with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit``, the matched ``item_ids`` sorted as strings, the hit
    ``spans`` as word and code point offsets into the original text, and ``contaminated``, which is
    true if at least one word in ``words_per_hit`` is a hit. Pass questions and answers as separate
    rows.

    Null and empty texts in either input have no words. Every document row produces a result, even
    if it is a duplicate or has a null id. Items with a null id produce hits but are not listed, and
    duplicate items count once. An empty benchmark produces no hits. Other columns are ignored.
    A benchmark larger than ``automaton_bytes`` is partitioned, and the documents are scanned once
    per partition.
    """
    scanned = _scan_documents(
        docs.select("doc_id", "text"), benchmark, window, automaton_bytes
    )
    return scanned.select(
        "doc.doc_id", "found.*", _is_contaminated(words_per_hit).alias("contaminated")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    words_per_hit: int = 20,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would flag, preserving all columns."""
    scanned = _scan_documents(docs, benchmark, window, automaton_bytes)
    return scanned.where(~_is_contaminated(words_per_hit)).select("doc.*")


def _is_contaminated(words_per_hit: int) -> Column:
    return col("found.n_hit") * words_per_hit >= greatest("found.n_words", lit(1))


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, automaton_bytes: int
) -> DataFrame:
    """Return each input row as a ``doc`` struct, with its benchmark matches in ``found``."""
    *prior_partitions, last_partition = _partition_benchmark(benchmark, automaton_bytes)
    empty_findings = F.array().cast(f"array<{_FINDINGS_SCHEMA}>")
    df = docs.select(struct("*").alias("doc"), empty_findings.alias("earlier"))
    if prior_partitions:
        df = _with_earlier_findings(df, prior_partitions, window)
    return df.select(
        "doc", _build_findings_column(last_partition, window).alias("found")
    )


def _partition_benchmark(benchmark: DataFrame, partition_bytes: int) -> list[DataFrame]:
    """Deduplicate and hash-partition the items, up to roughly ``partition_bytes`` per partition."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("binary"))
    items = items.where(col("text").isNotNull())
    total_bytes = items.agg(F.sum(estimate_row_bytes(items))).first()[0] or 1
    num_partitions = math.ceil(total_bytes / partition_bytes)
    partition_id = pmod(xxhash64("item_id", "text"), lit(num_partitions))
    return [items.where(partition_id == i).distinct() for i in range(num_partitions)]


def _with_earlier_findings(
    df: DataFrame, partitions: list[DataFrame], window: int
) -> DataFrame:
    """Join in each partition's findings. Only findings are materialized, once per distinct text."""
    df = df.withColumn("digest", unhex(sha2("doc.text", 256)))
    scans = (
        df.select("digest", _build_findings_column(items, window).alias("found"))
        for items in partitions
    )
    hits = [materialize(scan.where("found.n_hit > 0").distinct()) for scan in scans]
    prior_findings = collect_list("found").alias("earlier")
    findings_by_digest = (
        reduce(DataFrame.union, hits).groupBy("digest").agg(prior_findings)
    )
    return join_skewed(
        df.drop("earlier"),
        findings_by_digest,
        ["digest"],
        "left",
        spread_by="doc.doc_id",
    )


def _build_findings_column(items: DataFrame, window: int) -> Column:
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in items.collect()]
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        matcher = BenchmarkMatcher(broadcast_items.value, window)
        for texts, prior_findings in batches:
            rows = zip(to_utf8_bytes(texts), prior_findings.to_pylist())
            yield pa.array([_scan_text(matcher, *row) for row in rows], arrow_type)

    return scan_batches("doc.text", "earlier")


def _scan_text(
    matcher: BenchmarkMatcher, text: bytes, prior_findings: list[dict] | None
) -> dict:
    """Scan one text and merge its findings with those from earlier benchmark partitions."""
    words = normalised_words(text)
    hits, item_ids = [], set()
    for finding in prior_findings or ():
        hits += ((span["first_word"], span["end_word"]) for span in finding["spans"])
        item_ids.update(finding["item_ids"])
    for spans, matched_ids in matcher.occurrences(words):
        hits += spans
        item_ids |= matched_ids
    merged = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    char_spans = (
        [word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))]
        if hits
        else []
    )
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in merged),
        "item_ids": sorted(item_ids - {None}),
        "spans": [
            (start, end, char_spans[start][0], char_spans[end - 1][1])
            for start, end in merged
        ],
    }


def _encode_words_as_chars(words: list[bytes]) -> str:
    """Hash each word to one of 255 characters. Collisions only cause extra lookups."""
    checksums = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    return (checksums % 255 + 1).astype(np.uint8).tobytes().decode("latin-1")


def _hash_words(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words))
