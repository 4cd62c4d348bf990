"""A tokenized corpus stored as a folder of bit-packed files, sorted by ``doc_id``.

Each task writes its range of documents directly to shared storage, with a unique file name per
attempt. Spark then commits a manifest of the files from successful tasks. Readers use only the
manifest, so a lost executor leaves at worst an orphaned file.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from offerlake.llm.arrays import to_binary
from offerlake.llm.corpus import select_id_and_text, materialize, deduplicate_by_doc_id
from offerlake.llm.texts import iter_document_chunks, to_utf8_bytes
from offerlake.llm.token_file import TokenReader, TokenWriter, get_bit_width
from offerlake.llm.tokenizing import ENCODING_CHUNK_BYTES, Vocabulary
from offerlake.schemas import to_ddl
from offerlake.sources.lake import read_parquet, replace_table, table_path, resolve_uri

_FILE_FIELDS = {
    "file": "string",
    "first_doc_id": "bigint",
    "last_doc_id": "bigint",
    "n_tokens": "bigint",
}
_DOCUMENT_FIELDS = {
    "doc_id": "bigint",
    "start": "bigint",
    "n_tokens": "bigint",
    "ids": "binary",
}


@dataclass(frozen=True)
class TokenStore:
    """The token files in ``folder``, which must be accessible to both Spark and PyArrow."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs_df: DataFrame,
        vocabulary: Vocabulary,
        *,
        end_id: int = 0,
        docs_per_file: int = 25_000,
    ) -> None:
        """Tokenize each full text, append ``end_id``, and overwrite the store with the result.

        A null or empty text is stored as just ``end_id``. Rows are deduplicated with
        ``deduplicate_by_doc_id``, extra columns are ignored, and empty input writes no token files.
        """
        docs_df = deduplicate_by_doc_id(select_id_and_text(docs_df))
        folder_uri = resolve_uri(self.spark, self.folder)
        bit_width = get_bit_width(max(vocabulary.size, end_id + 1))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is None:
                return
            encoder = vocabulary.encoder()
            file_system, folder = FileSystem.from_uri(folder_uri)
            file_system.create_dir(folder)
            file_name = f"tokens-{first_batch['doc_id'][0]}-{uuid.uuid4().hex}.bin"
            with file_system.open_output_stream(f"{folder}/{file_name}") as stream:
                writer = TokenWriter(stream, bit_width)
                for chunk, _ in iter_document_chunks(
                    chain([first_batch], batches), ENCODING_CHUNK_BYTES
                ):
                    token_ids, offsets = encoder.encode(to_utf8_bytes(chunk["text"]))
                    with_end_ids = np.insert(
                        token_ids, offsets[1:], end_id
                    ), offsets + np.arange(len(offsets))
                    writer.add_block(chunk["doc_id"].to_pylist(), *with_end_ids)
                writer.finish()
            manifest_row = (
                file_name,
                writer.doc_ids[0],
                writer.doc_ids[-1],
                sum(writer.doc_tokens),
            )
            yield pa.record_batch(
                [[value] for value in manifest_row], list(_FILE_FIELDS)
            )

        num_partitions = max(math.ceil(docs_df.count() / docs_per_file), self._cores())
        sorted_df = docs_df.repartitionByRange(
            num_partitions, "doc_id"
        ).sortWithinPartitions("doc_id")
        manifest_df = materialize(
            sorted_df.mapInArrow(write_partition, to_ddl(_FILE_FIELDS))
        )
        # An unpartitioned window is fine here because there is only one row per file.
        start_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - col(
            "n_tokens"
        )
        replace_table(
            manifest_df.withColumn("start", start_offset),
            table_path(self.folder, "manifest"),
        )

    def manifest(self) -> DataFrame:
        """Return each ``file`` with its document id range, ``n_tokens`` and ``start`` offset."""
        path = table_path(self.folder, "manifest")
        return read_parquet(self.spark, path, _FILE_FIELDS | {"start": "bigint"})

    def read(self) -> DataFrame:
        """Return each ``doc_id`` with its global ``start`` offset, ``n_tokens`` and ``ids``.

        The ids are little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
        """
        folder_uri = resolve_uri(self.spark, self.folder)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for manifest_row in (row for batch in batches for row in batch.to_pylist()):
                with _open(folder_uri, manifest_row["file"]) as stream:
                    for doc_ids, offsets, token_ids in TokenReader(stream).blocks():
                        binary_ids = to_binary(
                            token_ids.astype("<u4", copy=False), offsets - offsets[0]
                        )
                        columns = [
                            doc_ids,
                            manifest_row["start"] + offsets[:-1],
                            np.diff(offsets),
                            binary_ids,
                        ]
                        yield pa.record_batch(columns, list(_DOCUMENT_FIELDS))

        manifest_df = self.manifest()
        return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
            read_partition, to_ddl(_DOCUMENT_FIELDS)
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of one document without scanning other documents."""
        contains_doc = lit(doc_id).between(col("first_doc_id"), col("last_doc_id"))
        manifest_row = self.manifest().filter(contains_doc).first()
        if manifest_row is None:
            raise KeyError(doc_id)
        with _open(
            resolve_uri(self.spark, self.folder), manifest_row["file"]
        ) as stream:
            return TokenReader(stream).document(doc_id)

    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism


def _open(folder_uri: str, file_name: str) -> pa.NativeFile:
    file_system, folder = FileSystem.from_uri(folder_uri)
    return file_system.open_input_file(f"{folder}/{file_name}")
