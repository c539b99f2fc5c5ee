"""Incremental secret scanning of every version of every file, backed by a ledger of previous scans.

A text is identified by its SHA-256, and a rule by a digest of its definition. The ledger records which
rule versions each text has been scanned with, and the match offsets; it never stores a secret. A run scans
only the (text, rule) pairs missing from the ledger, deduplicated across paths and versions, and then
joins the findings back to all input rows. Changing a rule triggers a rescan with that rule only.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.llm.frames import salted_join, text_column
from claimloom.sources.scratch import materialize, scratch_scope
from claimloom.sources.versioned import VersionedFolder

_OFFSET_FIELDS = ("start", "end", "secret_start", "secret_end")
_FINDING_TYPE = pa.struct(
    [("rule", pa.string()), *((field, pa.int64()) for field in _OFFSET_FIELDS)]
)
_SCAN_SCHEMA = (
    "blob binary, rules array<string>, "
    "findings array<struct<rule: string, start: long, end: long, secret_start: long, secret_end: long>>"
)


class Rule(NamedTuple):
    """A detection rule: reports each leftmost, non-overlapping ``pattern`` match with a long enough secret ``group``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A digest of the rule and the recorded offset fields, so that changing either invalidates stored findings."""
        return hashlib.sha256(json.dumps([self, _OFFSET_FIELDS]).encode()).hexdigest()[
            :16
        ]

    def spans(self, text: str) -> list[tuple[int, int, int, int]]:
        """Return ``(start, end, secret_start, secret_end)`` for each match."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        valid_matches = (
            match
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )
        return [(*match.span(), *match.span(self.group)) for match in valid_matches]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus PEM private keys, JSON web tokens, bearer tokens, and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", 1),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)@", 1),
)


class SecretLedger:
    """The scan ledger stored under ``root``. Each run commits atomically, so an interrupted run is safe to retry."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, root, "secret ledger")

    def scans(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the versions of the ``rules`` applied and their ``findings``."""
        return (
            self._folder.current()
            .table_or_empty("scans", _SCAN_SCHEMA)
            .read(self._spark)
        )

    def scan(
        self,
        file_versions: DataFrame,
        id_columns: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Return each row's ``id_columns``, such as a path and a commit, and the ``findings`` in its text.

        A finding has a ``kind``, the ``start`` and ``end`` of the full match in code points, and the
        ``secret_start`` and ``secret_end`` of the part to redact, such as an assigned value. Findings are
        sorted by start, then by rule order. Null text is treated as empty and has no findings; long text
        is never truncated. Ids may be null or duplicated, and empty input produces empty output.
        """
        if not rules:
            raise ValueError("There must be at least one rule.")
        rules_by_version = {rule.version: rule for rule in rules}
        text = text_column(file_versions)
        row_key = F.struct(*id_columns)
        blob_hash = F.unhex(F.sha2(text, 256)).alias("blob")
        hashed_df = file_versions.select(
            row_key.alias("place"),
            F.xxhash64(row_key).alias("place_hash"),
            blob_hash,
            text,
        )
        blob_refs = materialize(hashed_df.drop("text"), "blob-addresses")
        with scratch_scope(self._spark):
            self._record_unseen(hashed_df, blob_refs, rules_by_version)

        active_findings = F.filter(
            F.flatten(F.collect_list("findings")),
            lambda x: x["rule"].isin(*rules_by_version),
        )
        findings_by_blob = (
            self.scans()
            .groupBy("blob")
            .agg(
                _label_findings_by_kind(active_findings, rules_by_version).alias(
                    "findings"
                )
            )
        )
        return salted_join(blob_refs, findings_by_blob, "blob", "place_hash").select(
            "place.*", "findings"
        )

    def _record_unseen(
        self,
        hashed_df: DataFrame,
        blob_refs: DataFrame,
        rules_by_version: dict[str, Rule],
    ) -> None:
        snapshot = self._folder.current()
        scans_table = snapshot.table_or_empty("scans", _SCAN_SCHEMA)
        applied_rules = (
            scans_table.read(self._spark)
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        blobs = (
            blob_refs.groupBy("blob")
            .agg(F.min("place_hash").alias("place_hash"))
            .join(applied_rules, "blob", "left")
        )
        pending_rules = F.array_except(
            F.lit(list(rules_by_version)), F.coalesce("seen", F.array())
        ).alias("rules")
        pending_df = materialize(
            blobs.select("blob", "place_hash", pending_rules).where("size(rules) > 0"),
            "unseen-blobs",
        )
        if pending_df.isEmpty():
            return

        def scan_blobs(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in record_batches:
                texts = (text.as_py() for text in records["text"])
                findings = [
                    [
                        (version, *span)
                        for version in rule_versions
                        for span in rules_by_version[version].spans(text)
                    ]
                    for text, rule_versions in zip(
                        texts, records["rules"].to_pylist(), strict=True
                    )
                ]
                yield records.drop_columns("text").append_column(
                    "findings", pa.array(findings, pa.list_(_FINDING_TYPE))
                )

        # Fetch each blob's text from a single row key, so that heavily duplicated blobs do not skew one task.
        with_text_df = hashed_df.join(pending_df, ["blob", "place_hash"])
        row_number = F.row_number().over(
            Window.partitionBy("blob", "place_hash").orderBy("blob")
        )
        deduplicated_df = with_text_df.withColumn("copy", row_number).where("copy = 1")
        scanned_df = deduplicated_df.select(
            "blob", "rules", F.make_valid_utf8("text").alias("text")
        ).mapInArrow(scan_blobs, _SCAN_SCHEMA)
        self._folder.commit(
            snapshot, {"scans": self._folder.append("scans", scans_table, scanned_df)}
        )


def _label_findings_by_kind(
    findings: Column, rules_by_version: dict[str, Rule]
) -> Column:
    """Sort findings by start and rule order, and replace each rule version with the rule's kind."""
    versions = F.lit(list(rules_by_version))
    kinds = F.lit([rule.kind for rule in rules_by_version.values()])

    def add_sort_key(finding: Column) -> Column:
        rank = F.array_position(versions, finding["rule"]).cast("int")
        return F.struct(
            finding["start"].alias("start"), rank.alias("rank"), finding.alias("found")
        )

    def label_with_kind(entry: Column) -> Column:
        kind = F.element_at(kinds, entry["rank"])
        return F.struct(
            kind.alias("kind"),
            *(entry["found"][field].alias(field) for field in _OFFSET_FIELDS),
        )

    return F.transform(
        F.sort_array(F.transform(findings, add_sort_key)), label_with_kind
    )
