"""Toxicity scoring with a k-nearest-neighbour (kNN) classifier over labelled examples.

A few insults are diluted by the rest of a long text, so the features are limited to discriminative terms
selected from the labels, plus a total word count. The count separates an incidental match in a long text
from the same match in a short one. Texts are TF-IDF vectors over that vocabulary, with document frequencies
from the whole corpus, and a block-max index finds the exact nearest neighbours by cosine similarity. Their
votes are weighted by inverse distance and converted to a probability by Platt scaling fitted on a holdout set.

Examples and texts without a discriminative term are excluded from the search. Such examples would be close to
every long text on word count alone, and would outvote the examples that match its insults.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    lengths_to_offsets,
    find_runs,
)
from claimloom.llm.block_max import BlockMaxIndex
from claimloom.llm.frames import doc_id_column, text_column
from claimloom.llm.terms import (
    ANY_WORD,
    count_terms,
    distinct_terms,
    build_prefix_free_vocabulary,
)
from claimloom.llm.texts import TextBatch, build_shingle_sets
from claimloom.sources.scratch import materialize, scratch_scope

# Feature selection thresholds. A term must pass a G-test at p = 1e-6, since about a million terms are tested,
# and its relative frequency must be at least MIN_LIFT times as high in toxic examples as in clean ones.
MIN_G_STATISTIC = 24.0
MIN_LIFT = 16

# Keep any single example from dominating the test: counts in longer examples are scaled down to
# EXAMPLE_WORDS words, then each term's weight per example is capped at MAX_TERM_WEIGHT.
EXAMPLE_WORDS = 400
MAX_TERM_WEIGHT = 3

# Weights are quantized to this step so that sums are exact regardless of aggregation order.
_WEIGHT_STEP = 2.0**-20

_CALIBRATION_MODULUS = 5
_SKETCH_BANDS = 4
_COUNT_BATCH_BYTES = 1 << 21

# Smoothing added to the total vote weight, so a few distant neighbours cannot produce a vote share of 1.
_ABSTENTION = 0.02

# The cosine distance at which a vote has half the weight of an exact match.
_HALF_WEIGHT_DISTANCE = 0.01

# Mean (intercept, slope) and precision of the Gaussian prior on the calibration coefficients.
_PRIOR_COEFFICIENTS = np.array([-3.0, 6.0])
_PRIOR_STRENGTH = 0.25

_PREDICTION_SCHEMA = "struct<score: double, evidence: array<struct<example_id: long, toxic: boolean, cosine: double>>>"
_TERM_COUNTS_SCHEMA = "array<struct<term: long, count: long>>"


class TermCounts(NamedTuple):
    """A sparse document-term count matrix in coordinate (COO) format, sorted by row and term."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> TermCounts:
        return TermCounts(*(column[mask] for column in self))

    def telling(self) -> TermCounts:
        """Return the rows that contain a discriminative term, i.e. any term other than ``ANY_WORD``."""
        return self.where(np.isin(self.rows, self.rows[self.terms > 0]))

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        """Return TF-IDF weights with sublinear term frequency, L2-normalized per row."""
        weights = (1 + np.log(self.counts)) * idf[self.terms]
        return weights / np.sqrt(np.bincount(self.rows, weights**2))[self.rows]


class NeighbourIndex:
    """A block-max kNN index over the examples that contain a discriminative term."""

    def __init__(
        self, examples: TermCounts, toxic: np.ndarray, idf: np.ndarray, neighbours: int
    ) -> None:
        self.toxic = toxic
        self._idf = idf
        self._neighbours = neighbours
        examples = examples.telling()
        weights = examples.unit_weights(idf)
        starts, sizes = find_runs(examples.rows)
        # Cluster examples by their highest-weighted discriminative term to keep the block upper bounds tight.
        top_terms = examples.terms[
            np.lexsort((-weights, examples.terms == 0, examples.rows))[starts]
        ]
        order = np.argsort(top_terms, kind="stable")
        self._examples = examples.rows[starts][order]
        self._index = BlockMaxIndex(
            np.repeat(np.argsort(order), sizes), examples.terms, weights, len(idf)
        )

    def poll(
        self, queries: TermCounts, n_queries: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's toxic vote share, and the query row, example row and cosine similarity of every vote."""
        queries = queries.telling()
        weights = queries.unit_weights(self._idf)
        votes = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for start, length in zip(*find_runs(queries.rows), strict=True):
            row_slice = slice(start, start + length)
            nearest, similarities = self._index.nearest(
                queries.terms[row_slice], weights[row_slice], self._neighbours
            )
            votes.append(
                (
                    np.full(len(nearest), queries.rows[start]),
                    self._examples[nearest],
                    similarities,
                )
            )
        query_rows, example_rows, similarities = (
            np.concatenate(arrays) for arrays in zip(*votes, strict=True)
        )
        vote_weights = _HALF_WEIGHT_DISTANCE / (
            _HALF_WEIGHT_DISTANCE + 1 - similarities
        )
        vote_shares = np.bincount(
            query_rows, vote_weights * self.toxic[example_rows], n_queries
        ) / (np.bincount(query_rows, vote_weights, n_queries) + _ABSTENTION)
        return vote_shares, query_rows, example_rows, similarities


class ToxicityModel(NamedTuple):
    """The fitted model returned by ``fit_toxicity``. Its size is bounded by ``max_examples`` and ``max_terms``."""

    vocabulary: np.ndarray
    voters: NeighbourIndex
    example_ids: np.ndarray
    curve: np.ndarray

    def verdict(self, text: Column) -> Column:
        """Return a struct column of ``score`` (0 to 1) and ``evidence`` (the nearest examples), without a shuffle."""

        def predict_batch(column: pa.Array) -> pa.Array:
            counts = TermCounts(*count_terms(TextBatch.of(column), self.vocabulary))
            vote_shares, query_rows, example_rows, similarities = self.voters.poll(
                counts, len(column)
            )
            votes = [
                self.example_ids[example_rows],
                self.voters.toxic[example_rows],
                similarities,
            ]
            evidence = pa.StructArray.from_arrays(
                votes, ["example_id", "toxic", "cosine"]
            )
            evidence = to_list_array(
                evidence, np.searchsorted(query_rows, np.arange(len(column) + 1))
            )
            return pa.StructArray.from_arrays(
                [_probability(self.curve, vote_shares), evidence], ["score", "evidence"]
            )

        return F.arrow_udf(predict_batch, _PREDICTION_SCHEMA)(text)

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each row independently on its full text, returning ``doc_id``, ``score`` and ``evidence``.

        Texts with no discriminative term, including null or empty ones, get no evidence and the score for a
        toxic vote share of zero. Null IDs and duplicate rows are scored normally; empty input gives empty output.
        """
        predictions_df = documents.select(
            doc_id_column(documents),
            self.verdict(text_column(documents)).alias("verdict"),
        )
        return predictions_df.select("doc_id", "verdict.*")

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return documents.where(
            self.verdict(text_column(documents))["score"] < threshold
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
    neighbours: int = 15,
) -> ToxicityModel:
    """Fit a toxicity model on ``documents`` using ``labels``, a table of ``doc_id`` and ``toxic`` (0 or 1).

    Up to ``max_examples`` labelled documents are sampled by hash, and near-duplicates are removed from the
    sample. The ``max_terms`` most significant terms are selected. A fifth of the examples are held out from
    both the vocabulary and the index to calibrate the score, then included in the final model.

    Labels with a null ID, a null value or no matching document are ignored; conflicting labels resolve to
    toxic. Ties between equidistant examples are broken deterministically by their text. If either class
    has no examples, no terms are selected and all texts get the same score.
    """
    if min(max_examples, max_terms, neighbours) < 1:
        raise ValueError(
            "The numbers of examples, terms and neighbours must be positive."
        )
    with scratch_scope(documents.sparkSession):
        examples_df = _examples(documents, labels, max_examples)
        train_terms, final_terms = _select_toxic_terms(examples_df, max_terms)
        vocabulary = np.union1d(train_terms, final_terms)
        idf = _compute_idf(documents, vocabulary)
        counts_df = examples_df.withColumn(
            "text", _term_counts(F.col("text"), vocabulary)
        )
        table = (
            counts_df.withColumnRenamed("text", "counts").toArrow().sort_by("text_hash")
        )

    toxic = table["toxic"].to_numpy()
    is_holdout = table["aside"].to_numpy()
    count_lists = table["counts"].combine_chunks()
    coo_arrays = [pc.list_parent_indices(count_lists), *count_lists.flatten().flatten()]
    counts = TermCounts(*(column.to_numpy() for column in coo_arrays))

    calibration_counts = counts.where(np.isin(vocabulary, train_terms)[counts.terms])
    train_index = NeighbourIndex(
        calibration_counts.where(~is_holdout[calibration_counts.rows]),
        toxic,
        idf,
        neighbours,
    )
    vote_shares, *_ = train_index.poll(
        calibration_counts.where(is_holdout[calibration_counts.rows]), len(table)
    )

    is_final_term = np.isin(vocabulary, final_terms)
    final_counts = counts.where(is_final_term[counts.terms])
    final_index = NeighbourIndex(
        final_counts._replace(
            terms=lengths_to_offsets(is_final_term)[final_counts.terms]
        ),
        toxic,
        idf[is_final_term],
        neighbours,
    )
    return ToxicityModel(
        final_terms,
        final_index,
        table["doc_id"].to_numpy(),
        _fit_platt_scaling(vote_shares[is_holdout], toxic[is_holdout]),
    )


def _examples(documents: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    texts_df = documents.select(doc_id_column(documents), text_column(documents))
    valid_labels_df = (
        labels.groupBy(doc_id_column(labels))
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    sampled_labels_df = (
        valid_labels_df.join(texts_df, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sample_df = texts_df.join(F.broadcast(sampled_labels_df), "doc_id").withColumn(
        "text_hash", F.xxhash64("text")
    )
    sample_df = materialize(
        sample_df.withColumn(
            "bands", F.arrow_udf(_minhash_bands, "array<long>")("text")
        ),
        "labelled-sample",
    )

    # Remove near-duplicates, or every rare word in a heavily duplicated text would look predictive of its label.
    example_key = F.struct("text_hash", "doc_id")
    bands_df = sample_df.select(
        example_key.alias("example"), "toxic", F.explode("bands").alias("band")
    ).distinct()
    is_first_in_bucket = F.col("example") == F.min("example").over(
        Window.partitionBy("toxic", "band")
    )
    deduped_keys_df = (
        bands_df.withColumn("leads", is_first_in_bucket)
        .groupBy("example")
        .agg(F.every("leads").alias("leads"))
        .where("leads")
    )
    deduped_keys_df = (
        deduped_keys_df.select("example.*")
        .orderBy("text_hash", "doc_id")
        .limit(max_examples)
    )
    examples_df = (
        sample_df.drop("bands")
        .join(F.broadcast(deduped_keys_df), ["text_hash", "doc_id"])
        .distinct()
    )
    return materialize(
        examples_df.withColumn("aside", F.col("text_hash") % _CALIBRATION_MODULUS == 0),
        "examples",
    )


def _minhash_bands(column: pa.Array) -> pa.Array:
    """Compute LSH bands of two MinHash values each. Near-duplicates share at least one band with high probability."""
    sketches = np.zeros((len(column), _SKETCH_BANDS), np.uint64)
    for rows, texts in TextBatch.of(column).chunks():
        shingles, sizes = build_shingle_sets(texts, 5)
        non_empty_rows = np.flatnonzero(sizes)
        for band in 2 * list(range(_SKETCH_BANDS)):
            shingles = mix64(shingles + GOLDEN_GAMMA)
            sketches[rows.start + non_empty_rows, band] += np.minimum.reduceat(
                shingles, lengths_to_offsets(sizes)[non_empty_rows]
            )
    return to_list_array(
        sketches.ravel().view(np.int64), _SKETCH_BANDS * np.arange(len(column) + 1)
    )


def _select_toxic_terms(
    examples_df: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two vocabularies of terms that predict toxicity: one from the training split, one from all examples."""

    def sum_term_weights(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            toxic, is_holdout = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("toxic", "aside")
            )
            masks = {
                "toxic": toxic,
                "clean": ~toxic,
                "trial_toxic": toxic & ~is_holdout,
                "trial_clean": ~toxic & ~is_holdout,
            }
            for chunk_rows, texts in TextBatch.of(batch["text"]).chunks(
                _COUNT_BATCH_BYTES
            ):
                rows, codes, prefixes, weights = _term_weights(texts)
                codes, inverse_indices = np.unique(codes, return_inverse=True)
                code_prefixes = np.empty_like(codes)
                code_prefixes[inverse_indices] = prefixes
                partial_sums = (
                    np.bincount(inverse_indices, weights * mask[chunk_rows][rows])
                    for mask in masks.values()
                )
                yield pa.record_batch(
                    [codes.view(np.int64), code_prefixes.view(np.int64), *partial_sums],
                    [*key_columns, *masks],
                )

    key_columns = ("code", "head")
    count_columns = ("toxic", "clean", "trial_toxic", "trial_clean")
    partial_sums_df = examples_df.mapInArrow(
        sum_term_weights,
        "code long, head long, "
        + ", ".join(f"{name} double" for name in count_columns),
    )
    is_total = F.col("code") == int(ANY_WORD)
    term_counts_df = (
        partial_sums_df.groupBy(*key_columns)
        .sum(*count_columns)
        .toDF(*key_columns, *count_columns)
    )
    candidates_df = materialize(
        term_counts_df.where(is_total | (F.col("toxic") > MAX_TERM_WEIGHT)),
        "term-counts",
    )
    totals = candidates_df.where(is_total).select(*count_columns).first() or (
        0.0,
    ) * len(count_columns)

    def select_top_terms(
        toxic: Column, clean: Column, total_toxic: float, total_clean: float
    ) -> np.ndarray:
        high_lift_df = candidates_df.where(
            (toxic > MAX_TERM_WEIGHT)
            & (toxic * total_clean >= MIN_LIFT * clean * total_toxic)
        )
        high_lift_df = high_lift_df.withColumn(
            "g", _g_statistic(toxic, clean, total_toxic, total_clean)
        )
        top_terms_df = (
            high_lift_df.where(F.col("g") >= MIN_G_STATISTIC)
            .orderBy(F.desc("g"), "code")
            .limit(max_terms)
        )
        return build_prefix_free_vocabulary(
            *np.array(top_terms_df.select(*key_columns).collect(), np.int64)
            .reshape(-1, 2)
            .view(np.uint64)
            .T
        )

    counts = [F.col(name) for name in count_columns]
    return select_top_terms(*counts[2:], *totals[2:]), select_top_terms(
        *counts[:2], *totals[:2]
    )


def _term_weights(
    texts: TextBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each term's row, code, byte prefix and weight, plus an ``ANY_WORD`` entry for each text's word count."""
    (rows, codes, prefixes, counts), word_counts = distinct_terms(texts)
    scale = EXAMPLE_WORDS / np.maximum(word_counts, EXAMPLE_WORDS)
    weights = np.concatenate(
        [np.minimum(counts * scale[rows], MAX_TERM_WEIGHT), word_counts * scale]
    )
    codes, prefixes = (
        np.pad(column, (0, len(texts)), constant_values=ANY_WORD)
        for column in (codes, prefixes)
    )
    return (
        np.concatenate([rows, np.arange(len(texts))]),
        codes,
        prefixes,
        np.round(weights / _WEIGHT_STEP) * _WEIGHT_STEP,
    )


def _g_statistic(
    toxic: Column, clean: Column, total_toxic: float, total_clean: float
) -> Column:
    """Return a term's G-statistic: twice the log-likelihood ratio of separate toxic and clean rates to a pooled rate."""

    def log_likelihood_ratio(count: Column, total_words: float) -> Column:
        observed_to_expected = F.try_divide(
            count * (total_toxic + total_clean), (toxic + clean) * total_words
        )
        return F.when(count > 0, count * F.ln(observed_to_expected)).otherwise(0.0)

    return 2 * (
        log_likelihood_ratio(toxic, total_toxic)
        + log_likelihood_ratio(clean, total_clean)
    )


def _compute_idf(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute smoothed IDF over all documents."""
    terms_df = documents.select(
        F.explode(_term_counts(text_column(documents), vocabulary)["term"]).alias(
            "term"
        )
    )
    doc_frequencies = np.zeros(len(vocabulary))
    for term, frequency in terms_df.groupBy("term").count().collect():
        doc_frequencies[term] = frequency
    return 1 + np.log((1 + documents.count()) / (1 + doc_frequencies))


def _term_counts(text: Column, vocabulary: np.ndarray) -> Column:
    def count_batch_terms(column: pa.Array) -> pa.Array:
        rows, terms, counts = count_terms(TextBatch.of(column), vocabulary)
        entries = pa.StructArray.from_arrays([terms, counts], ["term", "count"])
        return to_list_array(entries, np.searchsorted(rows, np.arange(len(column) + 1)))

    return F.arrow_udf(count_batch_terms, _TERM_COUNTS_SCHEMA)(text)


def _fit_platt_scaling(vote_shares: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit Platt scaling with a Gaussian prior. Updates use an upper bound on the Hessian, so they never overshoot."""
    design_matrix = np.stack([np.ones(len(vote_shares)), vote_shares], axis=1)
    inv_hessian_bound = np.linalg.inv(
        design_matrix.T @ design_matrix / 4 + _PRIOR_STRENGTH * np.eye(2)
    )
    coefficients, delta = _PRIOR_COEFFICIENTS, np.inf
    while np.abs(delta).max() > 1e-6:
        delta = inv_hessian_bound @ (
            design_matrix.T @ (toxic - _probability(coefficients, vote_shares))
            - _PRIOR_STRENGTH * (coefficients - _PRIOR_COEFFICIENTS)
        )
        coefficients = coefficients + delta
    return coefficients


def _probability(coefficients: np.ndarray, vote_shares: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-coefficients[0] - coefficients[1] * vote_shares))
