"""Count hashes across a corpus and join the global frequencies back to each segment.

Most passage or signature hashes occur only once and so cannot match anything. Identifying them costs two or
three shuffled bytes each: a segment emits its distinct hashes sorted, delta-encoded and compressed, and
receives one byte for each. A segment emits each hash once, regardless of its frequency.

Hashes are truncated to a bit width based on the corpus size. Colliding hashes are counted together, so a
frequency may be overestimated but is never underestimated, and is the same wherever the hash occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_integers,
    find_runs,
    unpack_integers,
)
from claimloom.llm.frames import get_shuffle_partitions
from claimloom.llm.segments import Segment, map_segments
from claimloom.sources.scratch import materialize

# Hashes are range-partitioned into cells, and a task counts one cell at a time.
HASHES_PER_CELL = 1 << 20

# Collisions cause about one in 2 ** SPARE_BITS unique hashes to be reported as a duplicate.
SPARE_BITS = 8

# A hash is a heavy hitter ("crowded") if it accounts for more than 1 / CROWDED_ONE_IN of the expected
# occurrences, so there are fewer than CROWDED_ONE_IN heavy hitters.
CROWDED_ONE_IN = 1 << 14
LEAST_CROWD = 1 << 12


class HashCounts:
    """Corpus-wide counts of the hashes that ``hash_fn`` returns per segment, about ``expected_count`` in total."""

    def __init__(
        self,
        segments: DataFrame,
        hash_fn: Callable[[Segment], np.ndarray],
        expected_count: int,
    ) -> None:
        self._shift = shift = min(
            max(64 - expected_count.bit_length() - SPARE_BITS, 2), 32
        )
        cell_width = (1 << 64 - shift) // max(
            expected_count // HASHES_PER_CELL + 1, get_shuffle_partitions(segments)
        ) + 1

        def emit_partial_counts(segment: Segment) -> Iterator[pa.RecordBatch]:
            keys, counts = np.unique(hash_fn(segment) >> shift, return_counts=True)
            cells = (keys // cell_width).astype(np.int64)
            starts, lengths = find_runs(cells)
            deltas = np.diff(keys, prepend=keys[:1])
            deltas[starts] = keys[starts]
            runs = [
                pack_integers(deltas[span], counts[span])
                for span in map(slice, starts, starts + lengths)
            ]
            if runs:
                yield pa.record_batch(
                    {
                        "cell": cells[starts],
                        "segment": [segment.number] * len(runs),
                        "run": runs,
                    }
                )

        def aggregate_cell(cell: pa.Table) -> pa.Table:
            return _answers(
                cell, shift, max(expected_count // CROWDED_ONE_IN, LEAST_CROWD)
            )

        partial_counts = map_segments(
            segments, emit_partial_counts, "cell long, segment long, run binary"
        ).groupBy("cell")
        global_counts = partial_counts.applyInArrow(
            aggregate_cell,
            "cell long, segment long, answer binary, crowded array<long>",
        )
        self._answers = materialize(global_counts, "census")

    def answered(self, segments: DataFrame) -> DataFrame:
        """Add the columns that ``get_log2_counts`` reads to any subset of the counted segments."""
        sorted_counts = F.sort_array(F.collect_list(F.struct("cell", "answer")))[
            "answer"
        ]
        counts_by_segment = self._answers.groupBy("segment").agg(
            sorted_counts.alias("answers")
        )
        return segments.join(counts_by_segment, "segment", "left").withColumn(
            "shift", F.lit([self._shift])
        )

    def crowded(self) -> list[int]:
        """Return the upper 32 bits of the heavy-hitter hashes."""
        return sorted(
            {
                prefix
                for (prefix,) in self._answers.select(F.explode("crowded")).collect()
            }
        )


def get_log2_counts(segment: Segment, hashes: np.ndarray) -> np.ndarray:
    """Return ``ceil(log2(count))`` of the global count for each hash the segment emitted; 0 means unique."""
    log2_counts = b"".join(
        zstandard.decompress(compressed)
        for compressed in segment["answers"].to_pylist()
    )
    _, inverse_indices = np.unique(
        hashes >> segment["shift"][0].as_py(), return_inverse=True
    )
    return np.frombuffer(log2_counts, np.uint8)[inverse_indices]


def _answers(cell: pa.Table, shift: int, heavy_hitter_threshold: int) -> pa.Table:
    runs = [unpack_integers(run, 2) for run in cell["run"].to_pylist()]
    keys, inverse_indices = np.unique(
        np.concatenate([np.cumsum(deltas) for deltas, _ in runs]), return_inverse=True
    )
    totals = np.bincount(
        inverse_indices, np.concatenate([counts for _, counts in runs])
    )
    log2_counts = np.ceil(np.log2(totals)).astype(np.uint8)[inverse_indices]
    counts_by_segment = np.split(
        log2_counts, lengths_to_offsets([len(deltas) for deltas, _ in runs])[1:-1]
    )
    heavy_hitters = keys[totals > heavy_hitter_threshold] >> 32 - shift
    heavy_hitter_column = to_list_array(
        heavy_hitters, np.array([0] + [len(heavy_hitters)] * len(runs))
    )
    columns = {
        "answer": [zstandard.compress(counts) for counts in counts_by_segment],
        "crowded": heavy_hitter_column,
    }
    return pa.table({"cell": cell["cell"], "segment": cell["segment"]} | columns)
