"""Queries that run the operators with production settings on the full ``<table>.parquet`` tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.llm.decontamination import find_contamination
from claimloom.llm.exact_dedup import find_exact_duplicates, lower_ascii
from claimloom.llm.frames import doc_id_column, text_column
from claimloom.llm.jaccard_join import similarity_groups
from claimloom.llm.mixing import plan_mix
from claimloom.llm.repeats import remove_repeats
from claimloom.llm.secret_scan import BASE_RULES, SecretLedger
from claimloom.llm.sharding import assign_shards
from claimloom.llm.token_files import read_tokens, write_tokens
from claimloom.llm.toxicity import ToxicityModel, fit_toxicity
from claimloom.sources.files import escape_glob
from claimloom.sources.scratch import materialize, new_scratch_path

# Weights are assigned to sources round-robin. The mix is 1.5x the corpus size, with at most two copies per document.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

SHARDS = 24
RECORD_HEADER_BYTES = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder.rstrip('/')}/{name}.parquet"))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout split, whose labels are reserved for evaluation."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    train_labels = read_table(spark, folder, "labels").where(
        ~is_held_out(F.col("doc_id"))
    )
    return fit_toxicity(read_table(spark, folder, "documents"), train_labels)


def assign_source_weights(documents: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, in code point order with nulls last."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHTS)
    return (
        documents.select("source")
        .distinct()
        .withColumn("weight", F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index))
    )


def encode_documents(documents: DataFrame, output: str | None = None) -> DataFrame:
    """Write token files to ``output`` (scratch space by default), then read them back and summarize each document."""
    spark = documents.sparkSession
    folder = output or new_scratch_path(spark, "tokens")
    write_tokens(documents, folder, TOKENIZER, END_ID)
    return read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples that contributed to it."""
    scored = train_toxicity_model(spark, folder).score(
        read_table(spark, folder, "documents")
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        predicted,
        "evidence",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates 50+ bytes of an earlier one, with a digest of the remaining text."""
    return remove_repeats(
        read_table(spark, folder, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, either verbatim or with different values."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, folder, "documents"), lower_ascii, keep="largest"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that each document contributes to the mix, along with its source's target."""
    documents = read_table(spark, folder, "documents")
    plan = plan_mix(documents, assign_source_weights(documents), MIX_SHARE, MAX_REPEATS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_offsets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each document's offset and length in the token files, with a checksum of its token ids."""
    return encode_documents(read_table(spark, folder, "documents"), output)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a 90% Jaccard similarity threshold on three-word shingles."""
    return similarity_groups(
        read_table(spark, folder, "documents"), words=3, threshold=0.9
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    documents = read_table(spark, folder, "documents")
    text = text_column(documents)
    size = F.octet_length(text).cast("long") + RECORD_HEADER_BYTES
    records = documents.select(
        doc_id_column(documents), size, F.crc32(text), F.xxhash64(text)
    )
    records = materialize(
        records.toDF("doc_id", "size", "text_crc32", "text_hash"), "records"
    )
    return assign_shards(records, SHARDS, F.col("text_hash"), F.col("size")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def secret_findings(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Return each document's matches as ``kind:start:end``, with counts and a digest of the base-rule matches.

    ``secret_spans`` narrows each of the ``spans`` to the secret itself.
    """
    documents = read_table(spark, folder, "documents")
    scanned = SecretLedger(spark, ledger or new_scratch_path(spark, "ledger")).scan(
        documents
    )
    kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*selected_kinds: str) -> Column:
        return F.filter(
            "findings", lambda finding: finding["kind"].isin(*selected_kinds)
        )

    def format_spans(
        findings: Column, start: str = "start", end: str = "end"
    ) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding[start], finding[end]
            ),
        )
        return F.array_join(spans, ",")

    counts = (
        F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    )
    digest = F.sha2(format_spans(filter_findings(*kinds)), 256).alias("base_sha256")
    secret_spans = format_spans(F.col("findings"), "secret_start", "secret_end").alias(
        "secret_spans"
    )
    return scanned.select(
        "doc_id",
        *counts,
        digest,
        format_spans(F.col("findings")).alias("spans"),
        secret_spans,
    )
