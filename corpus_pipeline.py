"""From raw documents to token files: drop what is toxic, copied or leaked, mix the sources, and encode.

Each stage consumes the previous stage's output. ``sf_dir`` is a directory containing ``documents.parquet``,
``labels.parquet`` and ``benchmark.parquet``.

All stages except the last preserve their input columns, regardless of name. Null text is treated as empty: it is
never flagged as toxic, duplicate or contaminated, and encodes to just the end token ID. IDs and sources may be null.
The second stage keeps one row per set of duplicates. Text is never truncated, and empty input yields empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimloom.llm import queries
from claimloom.llm.decontamination import drop_contaminated
from claimloom.llm.jaccard_join import drop_near_duplicates
from claimloom.llm.mixing import mix_sources
from claimloom.session import build_session
from claimloom.sources.scratch import (
    materialize_result,
    new_scratch_path,
    scratch_scope,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability above 0.5."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their ID."""
    return mix_sources(
        docs,
        queries.assign_source_weights(docs),
        queries.MIX_SHARE,
        queries.MAX_REPEATS,
    )


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Encode all documents into token files and return each document's location and checksum."""
    return queries.encode_documents(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents, materializing each intermediate result as Parquet.

    Token files go to the new directory ``output``, or to scratch space by default. Intermediate tables are cleaned up.
    """
    output = output or new_scratch_path(spark, "tokens")
    *preprocessing_stages, (_, encode) = STAGES
    with scratch_scope(spark):
        docs = queries.read_table(spark, sf_dir, "documents")
        for name, stage in preprocessing_stages:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
        return encode(spark, docs, sf_dir, output)


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the token files")
    args = parser.parse_args()
    encoded_df = run(build_session("corpus-pipeline"), args.source, args.output)
    encoded_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
