"""Score documents by their code length under a PPM language model pretrained on a corpus.

Texts are split into words, ASCII-lowercased, joined with single spaces and terminated with an
end-of-text token. A unigram model is trained on the same words as a baseline.

Both models sum values over keys: byte n-grams for PPM and word hashes for the unigram model. Counts
cover the full training corpus and are kept in tables. Scoring broadcasts the values of a bounded
number of frequent keys and sums them map-side; occurrences of all other keys are joined with the
count tables. Frequent keys are therefore never shuffled, and the bound does not affect the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from offerlake.llm.arrays import run_starts, segment_sums
from offerlake.llm.corpus import select_id_and_text, materialize
from offerlake.llm.ppm import MAX_ORDER, ShardedTrie, extract_ngrams
from offerlake.llm.texts import Texts, iter_document_chunks, to_utf8_bytes
from offerlake.sources.lake import (
    read_text_file,
    replace_table,
    table_path,
    write_text_file,
)

_END_OF_TEXT = 0
_PSEUDOCOUNT = 0.5
_MAX_KEYS_IN_MEMORY = 2_000_000
_COUNTS_TABLE = "language_model"
# Written to the counts table directory last, so it also serves as a completion marker.
_ORDER_FILE = "_ORDER"
_PARTIAL_SCORES_SCHEMA = """doc_id bigint, n_tokens bigint, n_bytes bigint,
    word_sum double, rare_words array<bigint>, gram_sum double, rare_grams array<bigint>"""


@dataclass(frozen=True)
class LanguageModel:
    """A PPM context trie and unigram counts, with the training token count and vocabulary size."""

    trie: ShardedTrie
    words: DataFrame
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def train(cls, docs: DataFrame, *, order: int = MAX_ORDER) -> "LanguageModel":
        """Train on the full ``text`` of every row, using contexts of up to ``order`` bytes.

        Duplicate rows are counted each time, and null is treated as empty text. Empty input gives
        a uniform distribution over bytes.
        """

        def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counters = _BufferedCounter(is_word=True), _BufferedCounter(is_word=False)
            for batch, texts in iter_document_chunks(batches):
                for counter, (keys, _) in zip(
                    counters, _extract_model_keys(batch, texts, order)
                ):
                    yield from counter.add(keys)
            for counter in counters:
                yield counter.drain()

        partial_counts = docs.select("text").mapInArrow(
            count_keys, "is_word boolean, key bigint, seen bigint"
        )
        counts = partial_counts.groupBy("is_word", "key").agg(
            F.sum("seen").alias("seen")
        )
        return cls._of_counts(materialize(counts), order)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LanguageModel":
        """Load the model saved in ``model_dir``."""
        path = table_path(model_dir, _COUNTS_TABLE)
        if not (order := read_text_file(spark, f"{path}/{_ORDER_FILE}")):
            raise FileNotFoundError(f"No language model was saved in {model_dir}.")
        return cls._of_counts(spark.read.parquet(path), int(order))

    @classmethod
    def _of_counts(cls, counts: DataFrame, order: int) -> "LanguageModel":
        word_counts = counts.where("is_word")
        ngram_counts = counts.where("NOT is_word")
        total_tokens, distinct_tokens = word_counts.agg(
            F.sum("seen"), count("*")
        ).first()
        return cls(
            ShardedTrie.of(ngram_counts, order),
            word_counts,
            total_tokens or 0,
            distinct_tokens,
        )

    def save(self, model_dir: str) -> None:
        """Write all counts to a table so that other corpora can be scored against this one."""
        path = table_path(model_dir, _COUNTS_TABLE)
        replace_table(self.words.unionByName(self.trie.counts), path)
        write_text_file(
            self.words.sparkSession, f"{path}/{_ORDER_FILE}", str(self.trie.order)
        )

    def score(self, docs: DataFrame, *, broadcast_keys: int = 1_000_000) -> DataFrame:
        """Score the full text of every row. All logarithms are base 10.

        Returns ``doc_id``; ``n_tokens``, the word count plus the end-of-text token; ``n_known``,
        the number of those tokens seen in training; ``base_score``, the unigram log probability
        with add-0.5 smoothing; ``score``, the PPM log probability; and ``bits_per_byte``, the PPM
        score expressed as a code length per byte.

        Null or empty text consists of the end-of-text token only. Duplicate rows and rows with a
        null ID are each scored. Other columns are ignored, and empty input gives an empty result.
        """
        order = self.trie.order
        word_values = self.words.withColumn("value", log10(col("seen") + _PSEUDOCOUNT))
        frequent_ngrams = _select_most_frequent(self.trie.counts, broadcast_keys)
        broadcasts = [
            _broadcast_values(_select_most_frequent(word_values, broadcast_keys)),
            _broadcast_values(self.trie.log_probabilities(frequent_ngrams)),
        ]

        def score_frequent_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            word_lookup, ngram_lookup = (
                _LookupTable(*broadcast.value) for broadcast in broadcasts
            )
            for batch, texts in iter_document_chunks(batches):
                words, ngrams = _extract_model_keys(batch, texts, order)
                sizes = np.diff(words[1]), np.diff(ngrams[1])
                columns = (
                    batch["doc_id"],
                    *sizes,
                    *word_lookup.split(*words),
                    *ngram_lookup.split(*ngrams),
                )
                yield pa.record_batch(
                    list(columns), _PARTIAL_SCORES_SCHEMA.split()[::2]
                )

        partial_scores = select_id_and_text(docs).mapInArrow(
            score_frequent_keys, _PARTIAL_SCORES_SCHEMA
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        oov_value = lit(float(np.log10(_PSEUDOCOUNT)))
        rare_word_sums = (
            partial_scores.select("row", explode("rare_words").alias("key"))
            .join(word_values, "key", "left")
            .groupBy("row")
            .agg(
                F.sum(coalesce("value", oov_value)).alias("rare_word_sum"),
                count_if(col("value").isNull()).alias("n_unknown"),
            )
        )
        rare_ngrams = partial_scores.select("row", explode("rare_grams").alias("key"))
        log_probs = self.trie.log_probabilities(rare_ngrams.select("key").distinct())
        rare_ngram_sums = (
            rare_ngrams.join(log_probs, "key")
            .groupBy("row")
            .agg(F.sum("value").alias("rare_gram_sum"))
        )
        sums = partial_scores.join(rare_word_sums, "row", "left").join(
            rare_ngram_sums, "row", "left"
        )
        log_normalizer = float(
            np.log10(self.train_tokens + _PSEUDOCOUNT * (self.distinct_tokens + 1))
        )
        base_score = (
            col("word_sum")
            + zeroifnull("rare_word_sum")
            - col("n_tokens") * log_normalizer
        )
        score = col("gram_sum") + zeroifnull("rare_gram_sum")
        return sums.select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - zeroifnull("n_unknown")).alias("n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
            (-score / log10(lit(2)) / col("n_bytes")).alias("bits_per_byte"),
        )


class _BufferedCounter:
    """Counts keys within a task and flushes partial counts when the in-memory limit is reached."""

    def __init__(self, is_word: bool) -> None:
        self._is_word = is_word
        self._keys = self._seen = np.empty(0, np.int64)
        self._waiting: list[np.ndarray] = []

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        self._waiting.append(keys)
        if sum(map(len, self._waiting)) >= _MAX_KEYS_IN_MEMORY:
            self._merge()
            if len(self._keys) >= _MAX_KEYS_IN_MEMORY:
                yield self.drain()

    def drain(self) -> pa.RecordBatch:
        self._merge()
        is_word = np.full(len(self._keys), self._is_word)
        counts = pa.record_batch(
            {"is_word": is_word, "key": self._keys, "seen": self._seen}
        )
        self._keys = self._seen = np.empty(0, np.int64)
        return counts

    def _merge(self) -> None:
        pending_keys = np.concatenate([self._keys[:0], *self._waiting])
        pending_keys.sort()
        starts = run_starts(pending_keys)
        keys = np.append(self._keys, pending_keys[starts])
        counts = np.append(self._seen, np.diff(starts, append=len(pending_keys)))
        sort_order = np.argsort(keys, kind="stable")
        starts = run_starts(keys := keys[sort_order])
        self._keys, self._seen = keys[starts], np.add.reduceat(
            counts[sort_order], starts
        )
        self._waiting = []


class _LookupTable:
    """A hash table mapping keys to numeric values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._keys = pd.Index(keys)
        self._values = np.append(values, 0.0)

    def split(
        self, keys: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the sum of matched values and the missing keys for each segment of ``keys``."""
        indices = self._keys.get_indexer(keys)
        missing = np.flatnonzero(indices < 0)
        list_offsets = np.searchsorted(missing, offsets).astype(np.int32)
        missing_keys = pa.ListArray.from_arrays(list_offsets, keys[missing])
        return segment_sums(self._values[indices], offsets), missing_keys


def _extract_model_keys(
    batch: pa.RecordBatch, texts: Texts, order: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the unigram keys and the PPM keys, each with per-text offsets."""
    words = texts.words()
    tokens = np.insert(words.hashes.view(np.int64), words.offsets[1:], _END_OF_TEXT)
    normalized = [
        b" ".join(text.lower().split()) for text in to_utf8_bytes(batch["text"])
    ]
    return [
        (tokens, words.offsets + np.arange(len(words.offsets))),
        extract_ngrams(normalized, order),
    ]


def _select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``seen``, using a histogram to avoid a sort."""
    frequency_bin = floor(8 * log2("seen"))
    for bin_id, row_count in sorted(
        counts.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (limit := limit - row_count) < 0:
            return counts.where(frequency_bin > bin_id)
    return counts


def _broadcast_values(df: DataFrame) -> Broadcast:
    columns = [
        column.to_numpy() for column in df.select("key", "value").toArrow().columns
    ]
    return df.sparkSession.sparkContext.broadcast(columns)
