"""Remove lines that are near-duplicates of earlier lines, using an exact set-similarity join.

One earlier match is enough to remove a line, so each line is first verified against only a few
candidates. Lines that are still unmatched and may have more candidates are retried with a larger
quota. This keeps the work linear for large clusters of similar lines without missing any match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    ltrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from offerlake.llm.arrays import concat_ranges
from offerlake.llm.corpus import select_id_and_text, materialize, deduplicate_by_doc_id
from offerlake.llm.key_filter import KeyFilter
from offerlake.llm.line_join import PrefixIndex, get_distinct_lines
from offerlake.llm.set_filters import JaccardFilters
from offerlake.llm.texts import iter_document_chunks
from offerlake.operators.costly import with_expensive_columns
from offerlake.operators.joins import join_skewed
from offerlake.workspace import self_cleaning

_LINE_KEY = ["doc_id", "line_no"]
_EARLIER_LINE_KEY = ["earlier_doc_id", "earlier_line_no"]
_QUOTA_GROWTH = 64
_WHITESPACE = " \t\v\f\r"


def deduplicate_lines(
    docs: DataFrame, *, threshold: float = 0.8, quota: int = 4, least_slice: int = 1000
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and ``n_removed``.

    Each line is treated as a set of words, split on ASCII whitespace and ASCII-lowercased. A line
    is removed if its Jaccard similarity with any earlier line, removed or not, is at least
    ``threshold``. Lines are ordered by ``doc_id``, then line number. ``quota`` and ``least_slice``
    tune performance and do not affect the result.

    Blank lines are always kept, so null and empty texts are unchanged; null has zero lines. Input
    rows are deduplicated by ``deduplicate_by_doc_id``. Other columns are ignored, and empty input
    gives an empty result.
    """
    docs = deduplicate_by_doc_id(select_id_and_text(docs))
    return _rebuild_texts(
        docs, _find_lines_to_keep(docs, threshold, quota, least_slice)
    ).drop("doc")


def drop_repeated_lines(
    docs: DataFrame, *, threshold: float = 0.8, quota: int = 4, least_slice: int = 1000
) -> DataFrame:
    """Remove near-duplicate lines as in ``deduplicate_lines``, preserving all input columns.

    Documents that become blank as a result are dropped.
    """
    docs = deduplicate_by_doc_id(docs)
    rebuilt = _rebuild_texts(
        docs,
        _find_lines_to_keep(select_id_and_text(docs), threshold, quota, least_slice),
    )
    should_keep = (col("n_removed") == 0) | (
        btrim("text", lit(_WHITESPACE + "\n")) != ""
    )
    updated_doc = col("doc").withField("text", col("text"))
    return rebuilt.filter(should_keep).select(updated_doc.alias("doc")).select("doc.*")


@self_cleaning
def _find_lines_to_keep(
    docs: DataFrame, threshold: float, quota: int, least_slice: int
) -> DataFrame:
    """Return, per document, the line numbers of non-blank lines that match no earlier line."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    filters = JaccardFilters(threshold)
    lines = get_distinct_lines(docs, filters)
    index = PrefixIndex.of(lines, filters, least_slice)
    retained_lines = lines.select(*_LINE_KEY)
    candidates = index.probe_own_slices(quota)
    while True:
        matched = materialize(
            _verify_candidate_pairs(candidates.dropna(), docs, threshold)
        )
        retained_lines = retained_lines.join(matched, _LINE_KEY, "left_anti")
        unresolved = candidates.filter("earlier_doc_id IS NULL").join(
            matched, _LINE_KEY, "left_anti"
        )
        if unresolved.isEmpty():
            return retained_lines.groupBy("doc_id").agg(
                collect_list("line_no").alias("kept")
            )
        quota *= _QUOTA_GROWTH
        candidates = index.probe_all_slices(
            materialize(lines.join(unresolved, _LINE_KEY, "left_semi")), quota
        )


def _verify_candidate_pairs(
    pairs: DataFrame, docs: DataFrame, threshold: float
) -> DataFrame:
    """Return the later line of each pair whose exact Jaccard similarity meets ``threshold``."""
    key_filter = KeyFilter.of(
        pairs.select(*_LINE_KEY).union(pairs.select(*_EARLIER_LINE_KEY))
    )

    def extract_word_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_document_chunks(batches):
            lines, offsets = texts.lines()
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            line_numbers = concat_ranges(0, np.diff(offsets)).astype(np.int32)
            selected = np.flatnonzero(key_filter.may_hold(doc_ids, line_numbers))
            spans = zip(
                lines.offsets[selected].tolist(), lines.offsets[selected + 1].tolist()
            )
            word_sets = (
                b" ".join(set(lines.data[start:end].lower().split()))
                for start, end in spans
            )
            words = pa.array(
                [word_set.decode("latin-1") for word_set in word_sets], pa.string()
            )
            yield pa.record_batch(
                [doc_ids[selected], line_numbers[selected], words],
                [*_LINE_KEY, "words"],
            )

    line_words = materialize(
        docs.mapInArrow(extract_word_sets, "doc_id bigint, line_no int, words string")
    )
    earlier_lines = line_words.toDF(*_EARLIER_LINE_KEY, "earlier_words")
    joined = join_skewed(
        pairs, earlier_lines, _EARLIER_LINE_KEY, "inner", spread_by="doc_id"
    ).join(line_words, _LINE_KEY)
    later_words, earlier_words = (
        split(column, " ") for column in ("words", "earlier_words")
    )
    set_pairs = with_expensive_columns(joined, ours=later_words, theirs=earlier_words)
    size_sum = size("ours") + size("theirs")
    union_size = size(array_union("ours", "theirs"))
    return (
        set_pairs.filter(union_size <= size_sum / (1 + threshold) + 1e-9)
        .select(*_LINE_KEY)
        .distinct()
    )


def _rebuild_texts(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Rebuild each text from its retained and blank lines, keeping the original row as ``doc``."""
    df = docs.select("doc_id", struct("*").alias("doc"))
    df = df.join(retained_lines.hint("shuffle_hash"), "doc_id", "left")
    df = with_expensive_columns(df, lines=split("doc.text", "\n"))
    blank_line_numbers = transform(
        "lines",
        lambda line, line_no: when(ltrim(line, lit(_WHITESPACE)) == "", line_no),
    )
    output_line_numbers = concat(
        coalesce("kept", array()), array_compact(blank_line_numbers)
    )
    df = with_expensive_columns(df, left=sort_array(output_line_numbers))
    text = array_join(transform("left", lambda line_no: col("lines")[line_no]), "\n")
    n_lines = zeroifnull(array_size("lines")).cast("long")
    return with_expensive_columns(df, text=text).select(
        "doc_id",
        "doc",
        "text",
        n_lines.alias("n_lines"),
        (n_lines - zeroifnull(array_size("left"))).alias("n_removed"),
    )
