"""Binary token files with Elias-Fano encoded document offsets.

A dataset is a directory of ``.tokens`` files sorted by document ID, plus a Parquet ``manifest`` that
lists them and is written last. Each file has the following little-endian layout:

* the token IDs of all documents as a memory-mappable array (uint16 if the vocabulary fits, else uint32);
* the start offset of each document and the end offset of the last one, Elias-Fano encoded;
* the non-null document IDs relative to the first ID, Elias-Fano encoded;
* a trailer with the sizes of both encoded sections, the first document ID, the token width in bytes and ``MAGIC``.

Each offset takes about 2 + log2(mean document length) bits instead of 64.
Executors access the directory through ``pyarrow.fs``.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import elias_fano
from claimloom.llm.arrays import lengths_to_offsets, slices_by_weight
from claimloom.llm.frames import doc_id_column, get_shuffle_partitions, text_column
from claimloom.llm.texts import TextBatch
from claimloom.llm.tokenizing import TextEncoder
from claimloom.operators.ordering import with_running_totals
from claimloom.sources.files import FileSystem, escape_glob
from claimloom.sources.scratch import materialize, scratch_scope

MAGIC = b"TOKENS01"
_TRAILER_FORMAT = "<2QqQ8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)

# Larger batches have a higher share of duplicate words, which are only encoded once.
_ENCODE_BATCH_BYTES = 1 << 25
_READ_BATCH_TOKENS = 1 << 20
_READ_BATCH_DOCUMENTS = 1 << 14


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    tokenizer_dir: str | None = None,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token IDs to a new directory, sorted by ``doc_id``.

    ``tokenizer`` names a ``tokenizers`` JSON file in ``tokenizer_dir``, which defaults to the
    ``TOKENIZER_DIR`` environment variable. Each shuffle partition is written atomically as one file.

    Null or empty texts produce only ``end_id``, and texts are never truncated. Duplicate rows are kept. Ties
    on ``doc_id`` are broken by text hash, and null IDs sort last. Empty input produces no token files.
    """
    spark = documents.sparkSession
    hadoop_fs = FileSystem(spark, folder)
    if hadoop_fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    root = hadoop_fs.qualified(folder)
    tokenizer_json = Path(
        tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer
    ).read_text(encoding="utf-8")

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(record_batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        filename = f"part-{partition_id:07d}.tokens"
        filesystem, path = _resolve_filesystem(root)
        filesystem.create_dir(path)
        temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            n_documents, n_tokens = _write_file(
                stream,
                chain([first_batch], record_batches),
                TextEncoder(tokenizer_json),
                end_id,
            )
        filesystem.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch(
            {
                "part": [partition_id],
                "file": [filename],
                "n_documents": [n_documents],
                "n_tokens": [n_tokens],
            }
        )

    texts_df = documents.select(
        doc_id_column(documents),
        F.make_valid_utf8(text_column(documents)).alias("text"),
    )
    # Including the hash lets range partitioning split rows that share a doc_id.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with scratch_scope(spark):
        files_df = sorted_df.mapInArrow(
            write_partition, "part long, file string, n_documents long, n_tokens long"
        )
        totals_df = with_running_totals(
            materialize(files_df, "token-files"),
            {"stop": "n_tokens"},
            ["part"],
            block_bits=(),
        )
        totals_df.withColumn("start", F.col("stop") - F.col("n_tokens")).drop(
            "stop"
        ).write.parquet(_manifest(root))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values, regardless of the token width on disk.
    """
    root = FileSystem(spark, folder).qualified(folder)

    def read_files(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(root)
        for entry in chain.from_iterable(batch.to_pylist() for batch in record_batches):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as source:
                yield from TokenFile(source).record_batches(entry["start"])

    manifest_df = spark.read.parquet(escape_glob(_manifest(root)))
    # Each manifest row expands to a whole file, so these small partitions must not be coalesced.
    partitioned_df = manifest_df.repartitionById(
        max(min(manifest_df.count(), get_shuffle_partitions(manifest_df)), 1),
        F.col("part").cast("int"),
    )
    return partitioned_df.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader: ``TokenFile(pyarrow.memory_map(path))[i]`` returns the token IDs of document ``i``."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        trailer_offset = source.size() - _TRAILER_BYTES
        if trailer_offset < 0 or not (
            trailer := source.read_at(_TRAILER_BYTES, trailer_offset)
        ).endswith(MAGIC):
            raise ValueError("This is not a complete token file.")
        offsets_size, doc_ids_size, self._first_id, token_width, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._type = np.dtype(f"<u{token_width}")
        self._bounds = elias_fano.EliasFano(
            source.read_at(offsets_size, trailer_offset - doc_ids_size - offsets_size)
        )
        self._doc_ids = elias_fano.EliasFano(
            source.read_at(doc_ids_size, trailer_offset - doc_ids_size)
        )

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def __getitem__(self, doc_index: int) -> np.ndarray:
        return self._tokens(*self._bounds.select(np.array([doc_index, doc_index + 1])))

    def record_batches(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in the ``read_tokens`` schema. ``base_offset`` is the file's global token offset."""
        for batch_start in range(0, len(self), _READ_BATCH_DOCUMENTS):
            doc_indices = np.arange(
                batch_start, min(batch_start + _READ_BATCH_DOCUMENTS, len(self)) + 1
            )
            offsets = self._bounds.select(doc_indices).astype(np.int64)
            for chunk in slices_by_weight(np.diff(offsets), _READ_BATCH_TOKENS):
                chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                token_ids = TextBatch(
                    self._tokens(chunk_offsets[0], chunk_offsets[-1])
                    .astype("<u4")
                    .view(np.uint8),
                    4 * (chunk_offsets - chunk_offsets[0]),
                )
                yield pa.record_batch(
                    {
                        "doc_id": self._ids_of(doc_indices[chunk]),
                        "start": base_offset + chunk_offsets[:-1],
                        "n_tokens": np.diff(chunk_offsets),
                        "ids": token_ids.column().cast(pa.binary()),
                    }
                )

    def _tokens(self, start: int, stop: int) -> np.ndarray:
        token_width = self._type.itemsize
        return np.frombuffer(
            self._source.read_at(
                int(stop - start) * token_width, int(start) * token_width
            ),
            self._type,
        )

    def _ids_of(self, doc_indices: np.ndarray) -> pa.Array:
        non_null_ids = (
            self._doc_ids.select(doc_indices[doc_indices < len(self._doc_ids)]).view(
                np.int64
            )
            + self._first_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(doc_indices) - len(non_null_ids), pa.int64()),
            ]
        )


def _write_file(
    stream: pa.NativeFile,
    record_batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
) -> tuple[int, int]:
    """Write sorted rows as a token file and return its document and token counts."""
    token_width = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
    doc_ids, lengths = [], []
    for batch in record_batches:
        doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
        for _, texts in TextBatch.of(batch["text"]).chunks(_ENCODE_BATCH_BYTES):
            for token_ids, token_counts in encoder.encode(texts):
                stream.write(
                    np.insert(
                        token_ids.astype(f"<u{token_width}"),
                        np.cumsum(token_counts),
                        end_id,
                    )
                )
                lengths.append(token_counts + 1)

    doc_ids = np.concatenate(doc_ids)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    first_doc_id = doc_ids[0] if len(doc_ids) else 0
    encoded_offsets = elias_fano.encode(offsets)
    encoded_doc_ids = elias_fano.encode(doc_ids - first_doc_id)
    stream.write(encoded_offsets + encoded_doc_ids)
    stream.write(
        struct.pack(
            _TRAILER_FORMAT,
            len(encoded_offsets),
            len(encoded_doc_ids),
            first_doc_id,
            token_width,
            MAGIC,
        )
    )
    return len(offsets) - 1, int(offsets[-1])


def _manifest(folder: str) -> str:
    return f"{folder.rstrip('/')}/manifest"


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URI, which is unescaped and uses ``s3a://`` for S3."""
    return fs.FileSystem.from_uri(quote(root.replace("s3a://", "s3://", 1), safe="/:@"))
