"""Poll a landing directory and load each new delivery exactly once.

A delivery is a file, or a directory of part files that is complete once it contains a ``_SUCCESS`` marker.
Each micro-batch processes the newly completed deliveries, in name order, as a single ``Load``.

Spark's file source ignores markers, empty files and overwritten files, and emits each part file only once,
even if its directory is incomplete. The stream therefore acts only as a polling trigger: each micro-batch
compares the directory against the run log, where every run records a checksum of its input.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.joins import shuffled
from claimloom.jobs.load import Load, Steps, make_up_last_load
from claimloom.jobs.run_log import IS_SETTLED, Run
from claimloom.jobs.staging import Delivery, stage
from claimloom.model import CLAIM_HISTORY, FACT_CLAIMS, RUN_EVENTS
from claimloom.sources.claim_csv import line_checksums, read_claim_parts
from claimloom.sources.files import FileStatus, FileSystem
from claimloom.sources.scratch import new_scratch_path
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming import runtime

logger = logging.getLogger(__name__)

COMPLETION_MARKER = "_SUCCESS"

# Maps the name of each complete delivery to its part files.
DeliveryFiles = Mapping[str, Sequence[FileStatus]]


def start(
    warehouse: Warehouse,
    landing_dir: str,
    interval: str | None = None,
    steps: Steps = Steps.ALL,
) -> StreamingQuery:
    """Load deliveries as they arrive. A rejected file is logged as FAILED and does not stop the stream."""
    fs = FileSystem(warehouse.spark, landing_dir)
    if not fs.exists(landing_dir):
        raise FileNotFoundError(f"No landing folder at {landing_dir}")
    landing_dir, processed = fs.qualified(landing_dir), None

    def poll_landing_dir(_trigger_df: DataFrame, _batch_id: int) -> None:
        nonlocal processed
        if processed is None:
            make_up_last_load(warehouse, steps)
            processed = {}
        deliveries = _list_complete_deliveries(fs, landing_dir)
        if pending := {
            name: parts
            for name, parts in deliveries.items()
            if processed.get(name) != parts
        }:
            load_pending_deliveries(warehouse, landing_dir, pending, steps)
        processed = deliveries

    trigger_df = warehouse.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return runtime.start(
        trigger_df.writeStream.foreachBatch(poll_landing_dir),
        new_scratch_path(warehouse.spark, "clock"),
        interval,
    )


def load_pending_deliveries(
    warehouse: Warehouse,
    landing_dir: str,
    deliveries: DeliveryFiles,
    steps: Steps = Steps.ALL,
) -> None:
    """Process each delivery whose current fingerprint is not logged as loaded or rejected.

    A rejected delivery is retried after any change. A loaded delivery is never reloaded, so an old file
    cannot overwrite newer data; if any of its lines have changed, a FAILED run is logged.
    """

    def get_part_paths(names: list[str]) -> list[str]:
        return [part.path for name in names for part in deliveries[name]]

    fingerprints = {
        name: _fingerprint_delivery(landing_dir, parts)
        for name, parts in deliveries.items()
    }
    loaded_checksums, processed_fingerprints = _get_processed_deliveries(
        warehouse, list(deliveries)
    )
    pending_names = [
        name
        for name in deliveries
        if (name, fingerprints[name]) not in processed_fingerprints
    ]
    checksums = line_checksums(
        warehouse.spark, landing_dir, get_part_paths(pending_names)
    )
    metadata = {
        name: {"parts": checksums.get(name, "0"), "version": fingerprints[name]}
        for name in pending_names
    }

    changed_names = [
        name
        for name in pending_names
        if loaded_checksums.get(name) not in (None, metadata[name]["parts"])
    ]
    for name in changed_names:
        reason = f"{name} has changed since it was loaded. Send the new rows under another name."
        logger.error("Refused: %s", reason)
        run = Run(name, marks=metadata[name])
        warehouse.log([run.started(), run.refused(reason)])

    new_names = [name for name in pending_names if name not in loaded_checksums]

    def stage_new_deliveries() -> dict[str, Delivery]:
        return stage(
            warehouse.core,
            read_claim_parts(warehouse.spark, landing_dir, get_part_paths(new_names)),
            new_names,
        )

    if new_names:
        Load(
            warehouse, new_names, stage_new_deliveries, steps=steps, marks=metadata
        ).run()


def get_delivered_claims(warehouse: Warehouse) -> DataFrame:
    """Return claim facts loaded from files, each with its first and last source file and update count."""
    tables = warehouse.tables()
    history_by_claim = tables[CLAIM_HISTORY].groupBy("claim_key")
    delivery_stats_df = history_by_claim.agg(
        F.expr("min(source_file) AS first_file"),
        F.expr("max(source_file) AS last_file"),
        F.expr("count_if(load_action = 'updated') AS times_updated"),
    )
    facts_df = tables[FACT_CLAIMS].select(
        *FACT_CLAIMS.identifiers,
        "policy_number",
        "total_claim_amount",
        "fraud_reported_flag",
    )
    return facts_df.join(shuffled(delivery_stats_df), "claim_key")


def _list_complete_deliveries(fs: FileSystem, landing_dir: str) -> DeliveryFiles:
    deliveries = {}
    for name in fs.names(landing_dir):
        path = f"{landing_dir}/{name}"
        if fs.is_file(path) or fs.exists(f"{path}/{COMPLETION_MARKER}"):
            deliveries[name] = fs.walk(path)
        else:
            logger.warning("%s waits for its %s", name, COMPLETION_MARKER)
    return deliveries


def _fingerprint_delivery(landing_dir: str, parts: Sequence[FileStatus]) -> str:
    """Hash part file names, sizes and modification times, so unchanged deliveries need not be read."""
    file_metadata = [
        [(part.path.removeprefix(landing_dir), part.size) for part in parts],
        [part.modified for part in parts],
    ]
    return hashlib.sha256(json.dumps(file_metadata).encode()).hexdigest()


def _get_processed_deliveries(
    warehouse: Warehouse, names: list[str]
) -> tuple[dict[str, str | None], set[tuple[str, str]]]:
    """Return checksums of loaded deliveries (None for manual loads) and loaded or rejected (name, fingerprint) pairs."""
    events_df = (
        warehouse.tables()[RUN_EVENTS]
        .where(F.col("source_file").isin(names))
        .where(IS_SETTLED)
    )
    json_fields = ("refused", "parts", "version")
    runs = (
        events_df.select("source_file", F.json_tuple("details", *json_fields))
        .toDF("name", *json_fields)
        .distinct()
        .collect()
    )
    loaded_checksums = {run.name: run.parts for run in runs if not run.refused}
    return loaded_checksums, {(run.name, run.version) for run in runs}
