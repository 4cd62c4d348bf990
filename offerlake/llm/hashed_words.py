"""Fixed-width word hashes for selected documents, which Spark can slice into excerpts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring

from offerlake.llm.arrays import to_binary
from offerlake.llm.key_filter import KeyFilter
from offerlake.llm.texts import iter_document_chunks

WORD_BYTES = 4


def get_word_hashes(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``words`` for the given ids, plus any Bloom filter false positives.

    ``docs`` must have either a ``text`` column or the ``words`` column from a previous call.
    """
    id_filter = KeyFilter.of(doc_ids)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(id_filter.may_hold(batch["doc_id"].to_numpy()))
            for batch in batches
        )

    def filter_and_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_document_chunks(filter_batches(batches)):
            words = texts.words()
            hashes = to_binary(words.hashes.astype("<u4"), words.offsets)
            yield pa.record_batch({"doc_id": rows["doc_id"], "words": hashes})

    map_func = filter_batches if "words" in docs.columns else filter_and_hash
    return docs.mapInArrow(map_func, "doc_id bigint, words binary")


def slice_words(start: Column, size: Column) -> Column:
    """Return up to ``size`` hashes from ``words``, beginning at zero-based word index ``start``."""
    return substring("words", start * WORD_BYTES + 1, size * WORD_BYTES)
