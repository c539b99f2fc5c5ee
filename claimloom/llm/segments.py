"""A compressed copy of a corpus that later passes can join against without shuffling any text.

Documents are packed into segments of a few megabytes, one per row of a scratch table that is bucketed
by ``segment``. A join on that key shuffles only the results of a pass, never the text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from claimloom.llm.arrays import to_list_array, lengths_to_offsets, slices_by_weight
from claimloom.llm.frames import get_shuffle_partitions
from claimloom.llm.texts import TextBatch
from claimloom.sources.scratch import new_scratch_path

SEGMENT_BYTES = 1 << 22

# A document address is its segment id followed by ROW_BITS bits of row index. A segment id is its partition
# id followed by ROW_BITS bits of sequence number. With up to 2 ** 24 partitions, the top byte stays unused.
ROW_BITS = 16
ADDRESS_BITS = 56

_MAX_BUCKETS = 100_000

# Rows are large and already compressed.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}


class Segment:
    """One decompressed row of a segment table, including any joined columns."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self._row = row
        self.number = row["segment"][0].as_py()
        data = zstandard.decompress(row["text"][0].as_buffer())
        self.texts = TextBatch(
            np.frombuffer(data, np.uint8),
            lengths_to_offsets(self["lengths"].to_numpy()),
        )

    def __getitem__(self, name: str) -> pa.Array:
        """Return the elements of an array column, or an empty array if it is null."""
        return self._row[name].flatten()


def pack_segments(df: DataFrame, num_batches: int = 1) -> DataFrame:
    """Store the rows as ``segment``, ``batch``, ``n_bytes``, ``text``, and arrays of ``lengths`` and all other columns.

    Rows are distributed round-robin across ``num_batches`` batches, and each segment belongs to a single batch.
    """
    spark = df.sparkSession
    metadata_schema = df.drop("text").schema

    def pack_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segment_ids = _generate_segment_ids(TaskContext.get().partitionId())
        for records in record_batches:
            weights = TextBatch.of(records["text"]).lengths + (
                SEGMENT_BYTES >> ROW_BITS
            )
            for chunk in slices_by_weight(weights, num_batches * SEGMENT_BYTES):
                for batch_id in range(min(num_batches, chunk.stop - chunk.start)):
                    documents = records.take(
                        np.arange(chunk.start + batch_id, chunk.stop, num_batches)
                    )
                    yield _build_segment_row(next(segment_ids), batch_id, documents)

    metadata_ddl = "".join(
        f", {field.name} array<{field.dataType.simpleString()}>"
        for field in metadata_schema
    )
    packed_df = df.mapInArrow(
        pack_partition,
        f"segment long, batch long, n_bytes long, text binary, lengths array<long>{metadata_ddl}",
    )
    # Bucketing requires a catalog table. The catalog entry is dropped immediately; the scan retains the bucketing.
    table_name = f"segments_{uuid.uuid4().hex}"
    writer = packed_df.write.bucketBy(
        min(get_shuffle_partitions(df), _MAX_BUCKETS), "segment"
    )
    writer.saveAsTable(
        table_name,
        "parquet",
        path=new_scratch_path(spark, "segments"),
        **_WRITE_OPTIONS,
    )
    segments = spark.table(table_name).select("*")
    spark.sql(f"DROP TABLE {table_name}")
    return segments


def total_bytes(segments: DataFrame) -> int:
    return segments.selectExpr("coalesce(sum(n_bytes), 0)").first()[0]


def map_segments(
    segments: DataFrame,
    func: Callable[[Segment], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each segment and return the rows it yields. Each task decompresses one segment at a time."""

    def map_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in record_batches:
            for row_index in range(len(records)):
                yield from func(Segment(records.slice(row_index, 1)))

    return segments.mapInArrow(map_partition, schema)


def _generate_segment_ids(partition_id: int) -> Iterator[int]:
    yield from range(partition_id << ROW_BITS, partition_id + 1 << ROW_BITS)
    raise ValueError(
        "A partition of the documents is too large to be packed. Give them more partitions."
    )


def _build_segment_row(
    segment_id: int, batch_id: int, documents: pa.RecordBatch
) -> pa.RecordBatch:
    texts = TextBatch.of(documents["text"])
    arrays = {"lengths": texts.lengths} | {
        name: documents[name] for name in documents.schema.names if name != "text"
    }
    return pa.record_batch(
        {
            "segment": [segment_id],
            "batch": [batch_id],
            "n_bytes": [len(texts.data)],
            "text": [zstandard.compress(texts.data)],
        }
        | {
            name: to_list_array(values, np.array([0, len(documents)]))
            for name, values in arrays.items()
        }
    )
