"""Remove long substrings that already occur in an earlier document, using an LSM-style index of suffix arrays.

Level ``j`` of the index is one suffix array over ``2 ** j`` batches. Each new batch gets its own suffix
array, which is merged with every level and scanned for long matches. Levels of equal size are then
compacted, like carries in a binary counter, so ``n`` batches occupy at most ``log2(n) + 1`` levels and
each entry is rewritten at most that many times. All arrays use the same sharding, and a task merges one
shard at a time.

A single passage may occur in a third of all documents. To limit skew, its duplicates are dropped within each
segment before the shuffle and again as a shard streams in, and windows around a hot seed are spread over all shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimloom.llm.arrays import to_list_array, mix64, lengths_to_offsets, find_runs
from claimloom.llm.census import HashCounts, get_log2_counts
from claimloom.llm.frames import doc_id_column, get_shuffle_partitions, text_column
from claimloom.llm.segments import Segment, map_segments, pack_segments, total_bytes
from claimloom.llm.suffix_arrays import (
    NEW,
    SuffixFormat,
    build_span_mask,
    pack_spans,
    split_hot_anchors,
)
from claimloom.llm.texts import TextBatch
from claimloom.sources.scratch import (
    materialize_result,
    new_scratch_path,
    scratch_scope,
)
from claimloom.sources.versioned import VersionedFolder

ENTRIES_PER_SHARD = 1 << 19
_ENTRIES_PER_ROW = 1 << 15

# A seed is hot once its log2 count reaches this value, i.e. it occurs in more than 4,096 documents.
CROWDED_FREQUENCY = 13

_NO_SEGMENT = -1
_LAST_ID = np.iinfo(np.int64).max

# A row holds either a sorted run of entries or the spans that were found in one segment.
_ARROW_ROW = pa.schema(
    {
        "shard": pa.int32(),
        "text": pa.binary(),
        "numbers": pa.binary(),
        "segment": pa.int64(),
        "spans": pa.binary(),
    }
)
_ROW = from_arrow_schema(_ARROW_ROW)
_RESULT = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"


def remove_repeats(
    documents: DataFrame, min_bytes: int = 50, batches: int = 3
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the remaining bytes (``kept``) and the maximal ``removed`` spans for each
    row. Texts are processed as UTF-8 bytes, so a span boundary may split a character. Matches never cross
    documents and are computed on the original input; the result does not depend on ``batches``.

    Since the whole corpus is available, a counting pass first prunes suffixes whose leading bytes occur in
    only one document. Use ``SuffixIndex.deduplicate`` to deduplicate a growing corpus incrementally.

    A null text is treated as empty. Rows with equal ids, including duplicate rows, are not deduplicated against
    each other. Null ids sort last. Texts are never truncated, and empty input yields empty output.
    """
    spark = documents.sparkSession
    layout = SuffixFormat(min_bytes)
    if batches < 1:
        raise ValueError("There must be at least one batch.")
    segments = pack_segments(
        documents.select(doc_id_column(documents), text_column(documents)), batches
    )

    def find_spans() -> DataFrame:
        seed_counts = _count_seeds(segments, layout)

        def get_shared_anchors(segment: Segment) -> np.ndarray:
            anchors = layout.anchors(segment.texts)
            log2_counts = get_log2_counts(segment, anchors["hash"])
            return split_hot_anchors(
                anchors[log2_counts > 0],
                log2_counts[log2_counts > 0] >= CROWDED_FREQUENCY,
            )

        index = SuffixIndex(spark, new_scratch_path(spark, "suffix-index"), min_bytes)
        segment_batches = (
            seed_counts.answered(segments.where(F.col("batch") == batch))
            for batch in range(batches)
        )
        return reduce(
            DataFrame.union,
            [index.add(batch, get_shared_anchors) for batch in segment_batches],
        )

    return _remove_spans(
        segments, materialize_result(spark, find_spans, "repeated-spans")
    )


class SuffixIndex:
    """Multi-level suffix index stored under ``root``. Batches commit atomically, so an interrupted job can be rerun."""

    def __init__(self, spark: SparkSession, root: str, min_bytes: int = 50) -> None:
        self._folder = VersionedFolder(
            spark, root, f"suffix index of {min_bytes}-byte matches"
        )
        self._layout = SuffixFormat(min_bytes)

    def levels(self) -> list[int]:
        """Return the levels in use, which correspond to the set bits of the batch count."""
        return sorted(map(int, self._folder.current().tables))

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Index a batch and return its rows as ``remove_repeats`` would compute them over all documents so far.

        Hot seeds are detected in the first batch and reused for later ones, which affects only speed and memory.
        """
        layout = self._layout
        segments = pack_segments(
            documents.select(doc_id_column(documents), text_column(documents))
        )
        hot_seeds = self._folder.current().notes.get("crowded")
        if hot_seeds is None:
            with scratch_scope(documents.sparkSession):
                hot_seeds = _count_seeds(segments, layout).crowded()

        def get_all_anchors(segment: Segment) -> np.ndarray:
            anchors = layout.anchors(segment.texts)
            return split_hot_anchors(
                anchors, np.isin(anchors["hash"] >> 32, np.array(hot_seeds, np.uint64))
            )

        return _remove_spans(
            segments,
            self.add(segments, get_all_anchors, only_own_spans=True, crowded=hot_seeds),
        )

    def add(
        self,
        segments: DataFrame,
        get_anchors: Callable[[Segment], np.ndarray],
        only_own_spans: bool = False,
        **notes,
    ) -> DataFrame:
        """Index the given anchors of a batch and return the duplicate ``spans`` found, packed by ``segment``.

        Unless ``only_own_spans`` is set, this includes spans in documents from earlier batches that have larger ids.
        """
        spark = self._folder.spark
        layout = self._layout
        snapshot = self._folder.current()
        n_bytes = snapshot.notes.get("bytes", 0) + total_bytes(segments)
        min_shards = max(
            n_bytes // (layout.bytes_per_anchor * ENTRIES_PER_SHARD) + 1,
            get_shuffle_partitions(segments),
        )
        shards = 1 << (min_shards - 1).bit_length()
        target_level = min(
            set(range(len(snapshot.tables) + 1)) - set(map(int, snapshot.tables))
        )

        def build_runs(segment: Segment) -> Iterator[pa.RecordBatch]:
            doc_ids = segment["doc_id"].fill_null(_LAST_ID).to_numpy()
            anchors = get_anchors(segment)
            for chunk in np.array_split(anchors, len(anchors) // ENTRIES_PER_SHARD + 1):
                yield from _build_shards(
                    layout,
                    layout.entries(segment.texts, chunk, doc_ids, segment.number),
                    shards,
                )

        def merge_shard(
            key: tuple[pa.Scalar, ...], shard: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return _merge_scan(
                layout, key[0].as_py(), shard, target_level, only_own_spans
            )

        runs = map_segments(segments, build_runs, _ROW).withColumn("level", F.lit(NEW))
        for level, table in snapshot.tables.items():
            stored_runs = table.read(spark).where("text IS NOT NULL")
            if snapshot.notes["shards"][level] != shards:
                stored_runs = stored_runs.mapInArrow(
                    partial(_reshard, layout, shards), _ROW
                )
            runs = runs.union(stored_runs.withColumn("level", F.lit(int(level))))
        by_shard = runs.repartitionById(shards, "shard").groupBy("shard")
        merged_table = self._folder.write(
            f"level-{target_level}", by_shard.applyInArrow(merge_shard, _ROW)
        )

        higher_levels = {
            level: table
            for level, table in snapshot.tables.items()
            if int(level) > target_level
        }
        notes |= {
            "bytes": n_bytes,
            "shards": snapshot.notes.get("shards", {}) | {str(target_level): shards},
        }
        self._folder.commit(
            snapshot, higher_levels | {str(target_level): merged_table}, **notes
        )
        return (
            merged_table.read(spark)
            .where("segment IS NOT NULL")
            .select("segment", "spans")
        )


def _count_seeds(segments: DataFrame, layout: SuffixFormat) -> HashCounts:
    """Count the documents in which each seed occurs as an anchor."""

    def get_distinct_seeds_per_document(segment: Segment) -> np.ndarray:
        anchors = layout.anchors(segment.texts)
        order = np.argsort(anchors["hash"], kind="stable")
        hashes = anchors["hash"][order]
        return hashes[find_runs(hashes, anchors["row"][order])[0]]

    return HashCounts(
        segments,
        get_distinct_seeds_per_document,
        total_bytes(segments) // layout.bytes_per_anchor,
    )


def _build_shards(
    layout: SuffixFormat, entries: np.ndarray, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the suffix array of ``entries`` partitioned by shard, then the duplicate spans found among them."""
    entries, spans = layout.merge([entries])
    shard_ids = layout.shards(entries, shards)
    order = np.argsort(shard_ids, kind="stable")
    yield _build_run_batch(layout, entries[order], shard_ids[order])
    yield _build_span_batch(spans, shards)


def _reshard(
    layout: SuffixFormat, shards: int, record_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in record_batches:
        for text, numbers in zip(batch["text"], batch["numbers"], strict=True):
            yield from _build_shards(
                layout, layout.unpack(text.as_py(), numbers.as_py(), NEW), shards
            )


def _merge_scan(
    layout: SuffixFormat,
    shard: int,
    record_batches: Iterator[pa.RecordBatch],
    target_level: int,
    only_own_spans: bool,
) -> Iterator[pa.RecordBatch]:
    """Merge a shard's runs. Yield its duplicate spans and its part of ``target_level``, compacting all lower levels."""
    runs, remaining_capacity = [], ENTRIES_PER_SHARD
    for batch in record_batches:
        yield batch.filter(batch["spans"].is_valid()).drop_columns("level")
        packed_runs = batch.filter(batch["text"].is_valid()).select(
            ["text", "numbers", "level"]
        )
        for row in zip(*packed_runs.columns, strict=True):
            runs.append(layout.unpack(*(value.as_py() for value in row)))
            if only_own_spans:
                runs[-1]["segment"][runs[-1]["level"] != NEW] = _NO_SEGMENT
            if (remaining_capacity := remaining_capacity - len(runs[-1])) < 0:
                entries, spans = layout.merge(runs)
                runs = [entries]
                remaining_capacity = max(ENTRIES_PER_SHARD, len(entries))
                yield _build_span_batch(spans)

    entries, spans = layout.merge(runs)
    yield _build_span_batch(np.concatenate([spans, layout.scan(entries)]))
    compacted = entries[entries["level"] < target_level]
    yield _build_run_batch(layout, compacted, np.full(len(compacted), shard))


def _build_run_batch(
    layout: SuffixFormat, entries: np.ndarray, shard_ids: np.ndarray
) -> pa.RecordBatch:
    starts, sizes = find_runs(shard_ids, np.arange(len(shard_ids)) // _ENTRIES_PER_ROW)
    packed = (
        layout.pack(entries[start : start + size])
        for start, size in zip(starts, sizes, strict=True)
    )
    return _rows(
        [
            (shard, *run, None, None)
            for shard, run in zip(shard_ids[starts].tolist(), packed, strict=True)
        ]
    )


def _build_span_batch(spans: np.ndarray, shards: int = 1) -> pa.RecordBatch:
    """Pack spans by segment. Spans found before the shuffle can be routed through any of the ``shards``."""
    segments, packed = pack_spans(spans[spans[:, 0] != _NO_SEGMENT])
    shard_ids = (mix64(segments.astype(np.uint64)) % shards).tolist()
    return _rows(
        [
            (shard, None, None, *rest)
            for shard, *rest in zip(shard_ids, segments.tolist(), packed, strict=True)
        ]
    )


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_ARROW_ROW)))


def _remove_spans(segments: DataFrame, spans: DataFrame) -> DataFrame:
    by_segment = spans.groupBy("segment").agg(F.collect_list("spans").alias("spans"))
    return map_segments(
        segments.join(by_segment, "segment", "left"), _remove_segment_spans, _RESULT
    )


def _remove_segment_spans(segment: Segment) -> Iterator[pa.RecordBatch]:
    texts = segment.texts
    span_mask = build_span_mask(segment["spans"].to_pylist(), len(texts.data))
    starts, ends, offsets = texts.runs(span_mask)
    doc_starts = np.repeat(texts.offsets[:-1], np.diff(offsets))
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    deduplicated_texts = TextBatch(
        texts.data[~span_mask],
        texts.offsets - lengths_to_offsets(ends - starts)[offsets],
    )
    yield pa.record_batch(
        {
            "doc_id": segment["doc_id"],
            "n_bytes": texts.lengths,
            "kept": deduplicated_texts.column().cast(pa.binary()),
            "removed": to_list_array(removed_spans, offsets),
        }
    )
