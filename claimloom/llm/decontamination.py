"""Detect benchmark questions in a corpus, even when their numbers, names or units have been changed.

Benchmark items and documents are split into token windows (n-grams), both verbatim and as templates with
typed placeholders, and the windows are joined on their hashes. A template match counts only if the item's
slot values map one-to-one to the document's across the whole passage. For example,
"Ann gives Bob what Ann has" matches "Tom gives Eve what Tom has", but not "Tom gives Eve what Eve has".

Each item is evaluated independently. Items guaranteed to match identically form a match group (``family``)
that is joined once, so common phrases and questions sharing a template do not cause join fan-out.

A fixed-size Bloom filter prunes nearly all corpus windows before the join. A larger benchmark raises the
false positive rate, which increases runtime but does not affect results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from claimloom.llm.frames import (
    salted_join,
    row_key,
    text_column,
    with_group_aggregates,
)
from claimloom.llm.templates import WORD, Canonicalizer, Tokens, hash_slot_patterns
from claimloom.llm.texts import TextBatch, hash_windows
from claimloom.sources.scratch import materialize, materialize_result

# A template with fewer plain words than this would match arbitrary lists and tables.
MIN_PLAIN_WORDS = 3

# The Bloom filter has 2 ** 19 64-bit words (4 MB). Each window sets three bits in a single word.
_BLOOM_INDEX_BITS = 19
_BLOOM_BIT_SHIFTS = (0, 6, 12)

_WINDOW_SCHEMA = "position long, place long, width long, window long, pattern long, slots array<long>"

# Takes the window hashes, window width and source tokens, and returns the start indices of the windows to keep.
_WindowSelector = Callable[[np.ndarray, int, Tokens], np.ndarray]


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_tokens: int = 8
) -> DataFrame:
    """Flag each row that contains a passage from ``benchmark``, a table of ``item_id`` and ``text``.

    A passage is ``window`` consecutive tokens of an item, or an entire shorter item of at least ``min_tokens``.
    A template window must be at least half plain words. An item with no such window is matched on its
    full template, provided it has at least ``MIN_PLAIN_WORDS``. Returns ``doc_id``, ``contaminated``,
    ``reparameterized`` (some item appears only with different values), ``n_windows`` (matched window count),
    and the sorted ``item_ids`` of all matched items. Windows starting at the same word of a text count once.

    Null and empty texts never match, on either side, and text is never truncated. Null ids and duplicate
    rows are evaluated like any other row, and ``item_ids`` is deduplicated. Empty input produces empty
    output, and an empty benchmark flags nothing.
    """
    contaminated = _find_contaminated_rows(documents, benchmark, window, min_tokens)
    joined = documents.select(row_key(documents).alias("key")).join(
        contaminated, "key", "left"
    )
    return joined.selectExpr(
        "key.doc_id",
        "n_windows IS NOT NULL AS contaminated",
        "coalesce(reparameterized, false) AS reparameterized",
        "coalesce(n_windows, 0) AS n_windows",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_tokens: int = 8
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    contaminated = _find_contaminated_rows(
        documents, benchmark, window, min_tokens
    ).select("key")
    return documents.join(
        contaminated, row_key(documents) == contaminated["key"], "left_anti"
    )


def _find_contaminated_rows(
    documents: DataFrame, benchmark: DataFrame, window: int, min_tokens: int
) -> DataFrame:
    spark = documents.sparkSession
    if not 1 <= min_tokens <= window:
        raise ValueError("min_tokens must be from 1 to the length of a window.")

    def build() -> DataFrame:
        item_windows = materialize(
            _build_benchmark_windows(benchmark, window, min_tokens), "benchmark-windows"
        )
        widths = [
            width for (width,) in item_windows.select("width").distinct().collect()
        ]
        bloom = spark.sparkContext.broadcast(_build_bloom_filter(item_windows))

        texts = documents.select(
            row_key(documents).alias("key"), text_column(documents)
        )
        candidates = _extract_windows(
            texts, widths, lambda hashes, *_: _probe_bloom_filter(bloom.value, hashes)
        )
        candidates = materialize(candidates, "corpus-windows")
        hits = item_windows.join(
            candidates.select("window", "pattern").distinct(),
            ["window", "pattern"],
            "left_semi",
        )
        groups = materialize(_assign_match_groups(hits), "families")
        matches = salted_join(
            candidates, groups.drop("item_id").distinct(), "window", "key"
        )
        return _evaluate_matches(
            matches.where("pattern = item_pattern"),
            groups.select("family", "item_id").distinct(),
        )

    return materialize_result(spark, build, "contamination")


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, min_tokens: int
) -> DataFrame:
    """Extract the windows of each distinct item. Slots are numbered, since only equality between them matters.

    ``needed`` is the number of windows a passage must match: one, or all of them for a full-template match.
    """

    def select_windows(_hashes: np.ndarray, width: int, tokens: Tokens) -> np.ndarray:
        lengths = np.diff(tokens.offsets)
        plain_cumsum = lengths_to_offsets(tokens.kinds == WORD)
        counts = np.where(np.minimum(lengths, window) == width, lengths - width + 1, 0)
        rows = lengths_to_parent_indices(counts)
        starts = concat_ranges(tokens.offsets[:-1], counts)
        has_enough_words = (
            2 * (plain_cumsum[starts + width] - plain_cumsum[starts]) >= width
        )
        needs_full_match = np.diff(plain_cumsum[tokens.offsets]) >= MIN_PLAIN_WORDS
        needs_full_match[rows[has_enough_words]] = False
        return starts[has_enough_words | needs_full_match[rows]]

    key = F.struct("item_id", F.xxhash64(text_column(benchmark)).alias("text_hash"))
    items = benchmark.select(key.alias("key"), text_column(benchmark)).distinct()
    windows = _extract_windows(
        items, list(range(min_tokens, window + 1)), select_windows, numbered=True
    )
    mostly_slots = "2 * size(array_remove(slots, 0L)) > width"
    return windows.withColumn(
        "needed",
        F.expr(
            f"if({mostly_slots}, count_if({mostly_slots}) OVER (PARTITION BY key), 1)"
        ),
    )


def _assign_match_groups(windows: DataFrame) -> DataFrame:
    """Assign each benchmark window the match group (``family``) that its matches are attributed to.

    Verbatim windows are grouped by the set of items containing them, regardless of position. Templates share
    a group if they have the same windows at the same positions, with the same slot equality pattern.
    """
    content_cols = ("window", "pattern", "slots", "needed")
    window_items = (
        windows.where("size(slots) = 0").select(*content_cols, "key.item_id").distinct()
    )
    verbatim = with_group_aggregates(
        window_items, "window", "item_id", family=F.bit_xor(F.xxhash64("item_id"))
    )

    template_cols = (*content_cols, "position")
    templates = windows.where("size(slots) > 0")
    templates = with_group_aggregates(
        templates, "key", "position", family=F.bit_xor(F.xxhash64(*template_cols))
    )
    combined = templates.select(*template_cols, "key.item_id", "family").unionByName(
        verbatim, allowMissingColumns=True
    )
    return combined.withColumnsRenamed(
        {name: f"item_{name}" for name in ("pattern", "slots", "position")}
    )


def _extract_windows(
    texts: DataFrame,
    widths: list[int],
    selector: _WindowSelector,
    numbered: bool = False,
) -> DataFrame:
    """Extract the selected windows for each ``key`` and ``text``. Verbatim windows have no slots."""

    def process_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        canonicalizer = Canonicalizer()
        for batch in record_batches:
            for rows, chunk in TextBatch.of(batch["text"]).chunks():
                plain, slotted = canonicalizer.tokens(chunk)
                for is_template, tokens in (
                    (False, plain),
                    (True, slotted.numbered() if numbered else slotted),
                ):
                    sequence = tokens.template()
                    for width in widths:
                        hashes = hash_windows(sequence, width)
                        starts = selector(hashes, width, tokens)
                        if len(starts):
                            yield _build_window_batch(
                                batch["key"][rows],
                                tokens,
                                hashes,
                                starts,
                                width,
                                is_template,
                            )

    return texts.mapInArrow(
        process_batches,
        f"key {texts.schema['key'].dataType.simpleString()}, {_WINDOW_SCHEMA}",
    )


def _build_window_batch(
    keys: pa.Array,
    tokens: Tokens,
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
    is_template: bool,
) -> pa.RecordBatch:
    rows = np.searchsorted(tokens.offsets, starts, "right") - 1
    token_indices = starts[:, None] + np.arange(width if is_template else 0)
    is_slot = tokens.kinds[token_indices] != WORD
    is_valid = starts + width <= tokens.offsets[rows + 1]
    if is_template:
        # A template window with no slots is redundant with the verbatim window.
        is_valid &= is_slot.any(axis=1)
    rows = rows[is_valid]
    starts = starts[is_valid]
    slots = (tokens.values[token_indices] * is_slot)[is_valid]
    patterns = (
        hash_slot_patterns(slots) if is_template else np.zeros(len(starts), np.uint64)
    )
    return pa.record_batch(
        {
            "key": keys.take(rows),
            "position": starts - tokens.offsets[rows],
            "place": tokens.places[starts],
            "width": np.full(len(starts), width),
            "window": hashes[starts].view(np.int64),
            "pattern": patterns.view(np.int64),
            "slots": to_list_array(
                slots.ravel().view(np.int64),
                slots.shape[1] * np.arange(len(starts) + 1),
            ),
        }
    )


def _evaluate_matches(matches: DataFrame, group_items: DataFrame) -> DataFrame:
    """Group matches into passages, validate them, and aggregate the results per document.

    Template windows at the same offset from their match group form a passage, which is never longer than an item.
    """
    offset = F.expr("position - item_position AS offset")
    verbatim = F.expr("size(slots) = 0 AS verbatim")
    passages = matches.groupBy("key", "family", offset, verbatim).agg(
        F.collect_set("place").alias("places"),
        F.max("needed").alias("needed"),
        F.array_distinct(
            F.flatten(F.collect_list(F.arrays_zip("item_slots", "slots")))
        ).alias("mapping"),
    )
    slot_fields = ("item_slots", "slots")
    one_to_one = " AND ".join(
        f"size(array_distinct(mapping.{field})) = size(mapping)"
        for field in slot_fields
    )
    valid_passages = passages.where(one_to_one).where("size(places) >= needed")
    valid_passages = materialize(
        valid_passages.select("key", "family", "verbatim", "places"), "passages"
    )

    window_starts = valid_passages.select("key", F.explode("places").alias("place"))
    counts = window_starts.groupBy("key").agg(
        F.count_distinct("place").alias("n_windows")
    )
    item_matches = salted_join(
        valid_passages.drop("places").distinct(), group_items, "family", "key"
    )
    items = item_matches.groupBy("key", "item_id").agg(
        F.expr("NOT any(verbatim) AS reparameterized")
    )
    contaminated = items.groupBy("key").agg(
        F.expr("any(reparameterized) AS reparameterized"),
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
    )
    return contaminated.join(counts, "key")


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    word_idx = F.shiftrightunsigned("window", 64 - _BLOOM_INDEX_BITS).alias("word")
    nonzero_words = (
        windows.groupBy(word_idx).agg(F.expr(f"bit_or({bitmask}) AS bits")).toArrow()
    )
    words = np.zeros(1 << _BLOOM_INDEX_BITS, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = bloom[(hashes >> 64 - _BLOOM_INDEX_BITS).view(np.int64)]
    candidates = np.flatnonzero(words)
    for shift in _BLOOM_BIT_SHIFTS:
        candidates = candidates[
            words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates
