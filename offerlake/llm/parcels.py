"""Serialize small records into one binary blob per bucket and batch to shuffle fewer rows."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerlake.llm.arrays import bounded_slices, from_binary, run_starts, to_binary

RECORD_BLOB_SCHEMA = "bucket bigint, records binary"
CELL_BITS = 21

_CELL_COUNT_DTYPE = np.dtype([("cell", "<u4"), ("count", "<i8")])
_CELLS_PER_BUCKET = 2048
_RECORDS_PER_COMPRESSED_BLOB = 1 << 16
_SIZE_BYTES = 8


def to_blobs(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one binary blob per bucket."""
    sorted_keys = np.sort(buckets.astype(np.int64) << 32 | np.arange(len(buckets)))
    bucket_starts = run_starts(sorted_keys >> 32)
    blobs = to_binary(
        records.take(sorted_keys & 0xFFFFFFFF), np.append(bucket_starts, len(records))
    )
    return pa.record_batch(
        {"bucket": sorted_keys[bucket_starts] >> 32, "records": blobs}
    )


def from_blobs(parcels: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Deserialize blobs into a single array of records."""
    chunks = pa.chunked_array(parcels["records"]).chunks
    buffers = [from_binary(chunk, np.uint8)[0] for chunk in chunks if len(chunk)]
    return np.concatenate([np.empty(0, np.uint8), *buffers]).view(dtype)


def to_compressed_blobs(
    records: np.ndarray, keys: np.ndarray, bucket: pa.Scalar
) -> pa.Table:
    """Compress a bucket's sorted records into blobs, keeping equal ``keys`` in the same blob.

    Records are byte-transposed (all first bytes, then all second bytes, and so on), which
    compresses far better.
    """
    offsets = np.append(run_starts(keys), len(keys))
    blobs = []
    for key_slice in bounded_slices(np.diff(offsets), _RECORDS_PER_COMPRESSED_BLOB):
        chunk = records[offsets[key_slice.start] : offsets[key_slice.stop]]
        byte_planes = chunk.view(np.uint8).reshape(len(chunk), -1).T.flatten()
        blobs.append(
            len(byte_planes).to_bytes(_SIZE_BYTES)
            + pa.compress(byte_planes, "zstd", asbytes=True)
        )
    blobs = pa.array(blobs, pa.binary())
    return pa.table({"bucket": pa.repeat(bucket, len(blobs)), "records": blobs})


def from_compressed_blobs(
    blobs: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> np.ndarray:
    """Decompress and deserialize blobs into a single array of records."""
    buffers = [np.empty(0, np.uint8)]
    for blob in blobs["records"].to_pylist():
        byte_planes = pa.decompress(
            blob[_SIZE_BYTES:], int.from_bytes(blob[:_SIZE_BYTES]), "zstd"
        )
        buffers.append(
            np.frombuffer(byte_planes, np.uint8).reshape(dtype.itemsize, -1).T.flatten()
        )
    return np.concatenate(buffers).view(dtype)


def count_cells(
    df: DataFrame, extract_cells: Callable[[pa.RecordBatch], Iterable[np.ndarray]]
) -> np.ndarray:
    """Build a histogram of the cell indices, below ``2 ** CELL_BITS``, that ``extract_cells`` yields.

    The result has a fixed size, which also bounds each task's memory use and shuffle output.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_cell_counts(
            _sum_cell_counts(
                (cells, 1) for batch in batches for cells in extract_cells(batch)
            )
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_cell_counts(
            _sum_cell_counts(map(_deserialize_cell_counts, batches))
        )

    totals = (
        df.mapInArrow(count_partition, RECORD_BLOB_SCHEMA)
        .repartition("bucket")
        .mapInArrow(merge_counts, RECORD_BLOB_SCHEMA)
    )
    return _sum_cell_counts([_deserialize_cell_counts(totals.toArrow())])


def _sum_cell_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray | int]],
) -> np.ndarray:
    totals = np.zeros(1 << CELL_BITS, np.int64)
    for cells, counts in partial_counts:
        np.add.at(totals, cells.astype(np.int64), counts)
    return totals


def _serialize_cell_counts(totals: np.ndarray) -> pa.RecordBatch:
    cells = np.flatnonzero(totals)
    records = np.empty(len(cells), _CELL_COUNT_DTYPE)
    records["cell"], records["count"] = cells, totals[cells]
    return to_blobs(records, cells // _CELLS_PER_BUCKET)


def _deserialize_cell_counts(
    parcels: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    records = from_blobs(parcels, _CELL_COUNT_DTYPE)
    return records["cell"], records["count"]
