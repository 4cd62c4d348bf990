"""Generate candidate pairs by self-joining lines on their rarest words (prefix filtering)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct

from offerlake.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    from_binary,
    mix64,
    offsets_of,
    get_segment_ids,
    concat_ranges,
    run_starts,
    to_binary,
)
from offerlake.llm.corpus import get_partition_count, materialize
from offerlake.llm.parcels import (
    CELL_BITS,
    RECORD_BLOB_SCHEMA,
    count_cells,
    from_blobs,
    to_blobs,
)
from offerlake.llm.set_filters import (
    NUM_BANDS,
    INDEXED,
    PARTIAL,
    PROBE,
    JaccardFilters,
    entry_dtype,
)
from offerlake.llm.texts import Texts, iter_document_chunks, iter_text_chunks

# Words of many lines are sorted at once, on 64-bit keys packing line, frequency class and word hash.
_LINES_PER_SORT = 1 << 16
_TOKEN_BITS = 48
_HASH_BITS = 40
_BUCKET_BYTES = 16 << 20
_LINE_KEY = ("doc_id", "line_no")
_CANDIDATE_SCHEMA = (
    "doc_id bigint, line_no int, earlier_doc_id bigint, earlier_line_no int"
)


def get_distinct_lines(docs: DataFrame, filters: JaccardFilters) -> DataFrame:
    """Return the first ``doc_id`` and ``line_no`` per distinct word set, with its filter features.

    Words are ranked by corpus frequency, counted in a fixed-size hash table. Collisions
    overestimate a word's frequency, which can slow the join but never causes a missed match.
    """

    def get_word_cells(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            texts.words().hashes >> 64 - CELL_BITS
            for _, texts in iter_text_chunks(batch["text"])
        )

    counts = count_cells(docs.select("text"), get_word_cells)
    frequency_classes = (4 * np.log2(1 + counts - counts.min())).astype(np.uint8)
    frequency_broadcast = docs.sparkSession.sparkContext.broadcast(frequency_classes)

    def extract_line_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_document_chunks(batches):
            lines, offsets = texts.lines()
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            line_numbers = concat_ranges(0, np.diff(offsets)).astype(np.int32)
            for start in range(0, len(lines), _LINES_PER_SORT):
                chunk = lines.part(start, start + _LINES_PER_SORT)
                non_blank, features = _compute_set_features(
                    chunk, frequency_broadcast.value, filters
                )
                line_keys = {
                    "doc_id": doc_ids[start + non_blank],
                    "line_no": line_numbers[start + non_blank],
                }
                yield pa.record_batch(line_keys | features)

    lines = docs.mapInArrow(
        extract_line_features,
        """doc_id bigint, line_no int, size bigint, bitmap binary, prefix binary,
        hash_sum bigint, square_sum bigint""",
    )
    first_line = F.min(struct("doc_id", "line_no", "size", "bitmap", "prefix"))
    by_word_set = lines.groupBy("hash_sum", "square_sum")
    return materialize(by_word_set.agg(first_line.alias("first")).select("first.*"))


@dataclass(frozen=True)
class PrefixIndex:
    """An inverted index from prefix tokens to lines. Long posting lists are split into ``slices``."""

    lines: DataFrame
    filters: JaccardFilters
    buckets: int
    slice_lines: int
    slices: Broadcast

    @classmethod
    def of(
        cls, lines: DataFrame, filters: JaccardFilters, min_slice_lines: int
    ) -> "PrefixIndex":
        """Plan the index, capping slices at the larger of half a bucket and ``min_slice_lines``."""
        token_count = length("prefix") / 4
        size_bytes = token_count * (entry_dtype(0).itemsize + length("bitmap"))
        total_tokens, total_bytes = lines.agg(
            F.sum(token_count), F.sum(size_bytes)
        ).first()
        num_buckets = get_partition_count(
            lines.sparkSession, total_bytes or 0, _BUCKET_BYTES
        )
        slice_lines = max(min_slice_lines, int((total_tokens or 0) / num_buckets / 2))
        return cls(
            lines,
            filters,
            num_buckets,
            slice_lines,
            _count_slices_by_cell(lines, slice_lines),
        )

    def probe_own_slices(self, quota: int) -> DataFrame:
        """Return up to ``quota`` earlier candidates per line and token from the line's own slice.

        A null ``earlier_doc_id`` indicates that the line may have more candidates.
        """
        return self._candidates(self._parcels(self.lines, PROBE | INDEXED, None), quota)

    def probe_all_slices(self, probes: DataFrame, quota: int) -> DataFrame:
        """Return candidates for ``probes`` as in ``probe_own_slices``, but search every slice.

        Each tile pairs one probe slice with one index slice.
        """
        probe_slices = _count_slices_by_cell(probes, self.slice_lines)
        index_blobs = self._parcels(self.lines, INDEXED, probe_slices)
        return self._candidates(
            self._parcels(probes, PROBE, probe_slices).union(index_blobs), quota
        )

    def _parcels(
        self, lines: DataFrame, role: int, probe_slices: Broadcast | None
    ) -> DataFrame:
        filters = self.filters
        num_buckets = self.buckets
        index_slices = self.slices

        def partition_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _limit_batch_size(batches):
                for band, entries in _iter_prefix_entries(batch, filters, role):
                    if probe_slices is None:
                        _salt_by_slice(entries, index_slices.value)
                    else:
                        slice_counts = probe_slices.value, index_slices.value
                        entries = _replicate_to_tiles(entries, role, *slice_counts)
                    yield to_blobs(
                        entries, entries["token"] % num_buckets * NUM_BANDS + band
                    )

        return lines.mapInArrow(partition_entries, RECORD_BLOB_SCHEMA)

    def _candidates(self, blobs: DataFrame, quota: int) -> DataFrame:
        filters = self.filters

        def generate_pairs(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
            entries = from_blobs(bucket, entry_dtype(key[0].as_py() % NUM_BANDS))
            probes, candidates, incomplete = filters.candidates(entries, quota)
            null_mask = np.arange(len(probes) + len(incomplete)) >= len(probes)
            columns = {
                name: np.append(probes[name], incomplete[name]) for name in _LINE_KEY
            }
            for name in _LINE_KEY:
                values = np.append(candidates[name], incomplete[name])
                columns[f"earlier_{name}"] = pa.array(values, mask=null_mask)
            return pa.table(columns)

        # Buckets are evenly sized, so hash partitioning would only introduce skew.
        with_task_ids = blobs.withColumn(
            "task", (col("bucket") / NUM_BANDS).cast("int")
        )
        by_bucket = with_task_ids.repartitionById(self.buckets, "task").groupBy(
            "bucket", "task"
        )
        return materialize(
            by_bucket.applyInArrow(generate_pairs, _CANDIDATE_SCHEMA).distinct()
        )


def _compute_set_features(
    lines: Texts, frequency_classes: np.ndarray, filters: JaccardFilters
) -> tuple[np.ndarray, dict]:
    """Return the indices of non-blank lines and the feature columns of their word sets."""
    words = lines.words()
    keys = get_segment_ids(np.diff(words.offsets)).view(np.uint64) << _TOKEN_BITS
    word_classes = frequency_classes[(words.hashes >> 64 - CELL_BITS).view(np.int64)]
    keys |= word_classes.astype(np.uint64) << _HASH_BITS
    keys |= words.hashes & 2**_HASH_BITS - 1
    keys.sort()
    keys = keys[run_starts(keys)]
    starts = run_starts(keys >> _TOKEN_BITS)
    sizes = np.diff(starts, append=len(keys))
    tokens = mix64(keys & 2**_TOKEN_BITS - 1)
    prefix_sizes = filters.prefix_sizes(sizes)
    prefixes = (tokens[concat_ranges(starts, prefix_sizes)] >> 32).astype("<u4")
    return (keys[starts] >> _TOKEN_BITS).view(np.int64), {
        "size": sizes,
        "bitmap": to_binary(*filters.bitmaps(tokens, sizes)),
        "prefix": to_binary(prefixes, offsets_of(prefix_sizes)),
        "hash_sum": np.add.reduceat(tokens, starts).view(np.int64),
        "square_sum": np.add.reduceat(tokens * tokens, starts).view(np.int64),
    }


def _limit_batch_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so their entries fit in one bucket. Each entry copies its line's bitmap."""
    for batch in batches:
        prefix_bytes, bitmap_bytes = (
            pc.binary_length(batch[name]).to_numpy() for name in ("prefix", "bitmap")
        )
        sizes = (
            prefix_bytes.astype(np.int64)
            // 4
            * (entry_dtype(0).itemsize + bitmap_bytes)
        )
        yield from (
            batch[row_slice] for row_slice in bounded_slices(sizes, _BUCKET_BYTES)
        )


def _iter_prefix_entries(
    lines: pa.RecordBatch, filters: JaccardFilters, role: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each band with one entry per prefix token that can produce a match in that band."""
    tokens, token_offsets = from_binary(lines["prefix"], "<u4")
    bitmap_words, bitmap_offsets = from_binary(lines["bitmap"], "<u8")
    sizes = lines["size"].to_numpy()
    widths = np.diff(bitmap_offsets)
    line_indices = get_segment_ids(np.diff(token_offsets))
    max_match_sizes = filters.reach(
        sizes[line_indices], concat_ranges(0, np.diff(token_offsets))
    )
    min_band = filters.band(sizes)[line_indices]
    max_band = filters.band(max_match_sizes)
    for band in range(np.maximum(min_band, max_band).max(initial=-1) + 1):
        selected = np.flatnonzero(
            (min_band == band) | (min_band < band) & (band <= max_band)
        )
        starts = run_starts(line_indices[selected])
        band_lines = line_indices[selected[starts]]
        line_entries = np.zeros(len(band_lines), entry_dtype(band))
        for name in (*_LINE_KEY, "size"):
            line_entries[name] = lines[name].to_numpy()[band_lines]
        # XOR-folding a wider bitmap is equivalent to building it at the narrower width.
        for width in np.unique(widths[band_lines]):
            width_mask = widths[band_lines] == width
            bitmaps = bitmap_words[
                bitmap_offsets[band_lines[width_mask], None] + np.arange(width)
            ]
            folded = np.bitwise_xor.reduce(
                bitmaps.reshape(len(bitmaps), -1, 1 << band), axis=1
            )
            line_entries["bitmap"][width_mask] = folded
        entries = line_entries.repeat(np.diff(starts, append=len(selected)))
        entries["token"], entries["reach"], entries["role"] = (
            tokens[selected],
            max_match_sizes[selected],
            role,
        )
        yield band, entries


def _count_slices_by_cell(lines: DataFrame, slice_lines: int) -> Broadcast:
    """Broadcast the number of slices needed for each cell of the prefix token range."""

    def get_prefix_cells(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [_cell_indices(from_binary(batch["prefix"], "<u4")[0])]

    slice_counts = -(
        -count_cells(lines.select("prefix"), get_prefix_cells) // slice_lines
    )
    downcast_counts = slice_counts.astype(np.min_scalar_type(slice_counts.max()))
    return lines.sparkSession.sparkContext.broadcast(downcast_counts)


def _salt_by_slice(entries: np.ndarray, slices_by_cell: np.ndarray) -> None:
    slice_counts = slices_by_cell[_cell_indices(entries["token"])]
    skewed = np.flatnonzero(slice_counts > 1)
    entries["role"][skewed] |= PARTIAL
    entries["token"][skewed] += _token_salt_offset(
        _line_salt(entries[skewed]) % slice_counts[skewed]
    )


def _replicate_to_tiles(
    entries: np.ndarray, role: int, probe_slices: np.ndarray, index_slices: np.ndarray
) -> np.ndarray:
    cells = _cell_indices(entries["token"])
    slice_counts, other_slice_counts = (
        (probe_slices, index_slices) if role == PROBE else (index_slices, probe_slices)
    )
    copies = other_slice_counts[cells].astype(np.int64)
    slice_ids = np.repeat(_line_salt(entries) % slice_counts[cells], copies)
    other_slice_ids = concat_ranges(0, copies)
    entries = entries.repeat(copies)
    entries["token"] += _token_salt_offset(
        slice_ids << 32 | other_slice_ids
        if role == PROBE
        else other_slice_ids << 32 | slice_ids
    )
    return entries


def _cell_indices(tokens: np.ndarray) -> np.ndarray:
    return tokens >> 32 - CELL_BITS


def _line_salt(entries: np.ndarray) -> np.ndarray:
    """Return a deterministic, evenly distributed, non-negative salt for each line."""
    line_keys = entries["doc_id"].astype(np.uint64) * GOLDEN_GAMMA + entries[
        "line_no"
    ].astype(np.uint64)
    return (mix64(line_keys) >> 1).view(np.int64)


def _token_salt_offset(salts: np.ndarray) -> np.ndarray:
    """Return the offset to add to a token so that each slice or tile gets its own join key."""
    return mix64(salts.astype(np.uint64)).astype(np.uint32)
