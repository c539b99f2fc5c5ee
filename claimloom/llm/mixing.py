"""Mix sources to target weights using balanced sampling (the cube method).

A source whose target is 1.3 times its size includes every document once, and a second time with
probability 0.3. Independent draws would miss the target through sampling variance. The cube method samples
documents jointly, so that the source's token and document totals both match their expected values.

Each source is split into blocks that run the flight phase independently, each leaving a few documents
undecided. Those are regrouped into new blocks until a single block remains, which also runs the landing
phase. No task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm import cube
from claimloom.llm.frames import doc_id_column, salted_join, text_column
from claimloom.sources.literals import create_literal_df
from claimloom.sources.scratch import materialize, materialize_result

BLOCK_UNITS = 4096

# A DataFrame with ``source`` and ``weight`` columns, or an equivalent mapping.
Weights = DataFrame | Mapping[str | None, float]


def word_count(text: Column) -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    A budget of ``share`` times the corpus size is allocated to the values of the ``source`` column by weight.
    Each target is capped at ``max_repeats`` times its source's size; the excess is redistributed by weight.
    ``size`` defaults to the word count. Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``
    and ``copies`` for each row. The result depends on the rows and the seed, but not on partitioning.

    Null is treated as its own source, and a source without a positive weight or size is not sampled. A null
    text has size 0, and texts are never truncated. Ids may be null. Duplicate rows each count, and all get
    the same number of copies. Empty input yields empty output.
    """
    units = _sample_mix(documents, weights, share, max_repeats, size, seed)
    rows = units.select("*", F.explode(F.sequence(F.lit(1), "rows")))
    return rows.select(
        "unit.doc_id", "unit.source", "unit.size", "source_size", "target", "copies"
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each input row repeated as many times as ``plan_mix`` specifies."""
    plan = (
        _sample_mix(documents, weights, share, max_repeats, size, seed)
        .where("copies > 0")
        .select("unit", "copies")
    )
    rows = documents.select(
        _sampling_unit(documents, size), F.struct("*").alias("row")
    ).join(plan, "unit")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def _sampling_unit(documents: DataFrame, size: Column | None) -> Column:
    text = text_column(documents)
    size = F.greatest(
        (word_count(text) if size is None else size).cast("long"), F.lit(0)
    ).alias("size")
    source = documents["source"].cast("string").alias("source")
    return F.struct(
        doc_id_column(documents), source, size, F.xxhash64(text).alias("text_hash")
    ).alias("unit")


def _sample_mix(
    documents: DataFrame,
    weights: Weights,
    share: float,
    max_repeats: int,
    size: Column | None,
    seed: int,
) -> DataFrame:
    spark = documents.sparkSession
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "The share cannot be negative, and a document must be allowed at least once."
        )
    if isinstance(weights, Mapping):
        weights = create_literal_df(
            spark, weights.items(), "source string, weight double"
        )

    def build_sample() -> DataFrame:
        units = documents.groupBy(_sampling_unit(documents, size)).agg(
            F.count("*").alias("rows")
        )
        units = materialize(units, "mix-units").selectExpr(
            "*",
            "struct(unit.source) AS stratum",
            "unit.size * rows AS tokens",
            f"xxhash64(unit, {seed}L) AS ticket",
        )
        targets = materialize(
            _compute_source_targets(units, weights, share, max_repeats), "mix-targets"
        )
        pending = salted_join(units, targets, "stratum", "ticket").withColumn(
            "chance", F.col("rate") % 1
        )

        decided = None
        for level in count():
            # Each level regroups the units that the previous level left undecided.
            n_blocks = F.ceil(
                F.col("units")
                / BLOCK_UNITS
                * (cube.LANDING_UNITS / BLOCK_UNITS) ** level
            )
            pending = pending.withColumns(
                {"block": F.pmod("ticket", n_blocks), "is_last": n_blocks == 1}
            )
            updated = materialize(
                _run_flight_phase_by_block(pending, level), "mix-flight"
            )
            newly_decided = updated.where("chance IN (0, 1)")
            pending = updated.where("chance NOT IN (0, 1)")
            decided = newly_decided if decided is None else decided.union(newly_decided)
            if pending.isEmpty():
                break
        return decided.selectExpr(
            "unit",
            "rows",
            "source_size",
            "target",
            "floor(rate) + int(chance) AS copies",
        )

    return materialize_result(spark, build_sample, "mix")


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``target`` size and sampling ``rate`` by weighted water-filling.

    Sources reach their caps in order of cap / weight. Assuming that all sources before a given one are capped
    yields a lower bound on the allocation per unit of weight. The bound is exact for one source, so take the maximum.
    """
    sources = units.groupBy("stratum").agg(
        F.sum("tokens").alias("source_size"), F.count("*").alias("units")
    )
    stratum = F.struct(F.col("source").cast("string").alias("source")).alias("stratum")
    weighted_sources = sources.join(
        weights.groupBy(stratum).agg(F.sum("weight").alias("weight")), "stratum", "left"
    )

    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_repeats)
    window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "stratum")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    capped_size = F.sum(cap).over(running_window) - cap
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    level = F.when(
        weight > 0,
        (share * F.sum("source_size").over(full_window) - capped_size)
        / remaining_weight,
    )
    target = F.least(
        cap, weight * F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    )
    targets = weighted_sources.withColumn("level", level).withColumn("target", target)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return targets.select(
        "stratum", "units", "source_size", "target", rate.alias("rate")
    )


def _run_flight_phase_by_block(units: DataFrame, level: int) -> DataFrame:
    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("ticket")
        token_counts = block["tokens"].to_numpy()
        row_counts = block["rows"].to_numpy()
        rng = np.random.default_rng([level, block["ticket"][0].as_py() % (1 << 64)])
        probabilities = cube.run_flight_phase(
            block["chance"].to_numpy(), token_counts, row_counts, rng
        )
        if block["is_last"][0].as_py():
            probabilities = cube.run_landing_phase(
                probabilities, token_counts, row_counts, rng
            )
        return block.set_column(
            block.schema.get_field_index("chance"),
            "chance",
            pa.array(np.abs(probabilities)),
        )

    return units.groupBy("stratum", "block").applyInArrow(
        sample_block, units.schema.toNullable()
    )
