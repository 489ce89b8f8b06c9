"""Build a training mix from raw documents: quality filtering, line and fuzzy dedup, decontamination, source mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``documents``, ``labels`` and
``benchmark`` tables, and consumes the previous stage's output. Columns pass through; empty input gives empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from quayside.llm.decontamination import drop_contaminated, find_contamination
from quayside.llm.frames import pack_columns, read_corpus_table, stored, unpack_columns
from quayside.llm.lines import LineIndex
from quayside.llm.mixing import mix_sources
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.quality import fit_log_ratios, get_trusted_ids, with_quality_metrics
from quayside.llm.queries import MAX_EPOCHS, MIX_BUDGET, SOURCE_WEIGHTS
from quayside.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or dissimilar to the trusted set, or use words rare in that set.

    Documents with null or empty text are dropped.
    """
    log_ratios = fit_log_ratios(
        docs, get_trusted_ids(read_corpus_table(spark, sf_dir, "labels"))
    )
    return unpack_columns(
        with_quality_metrics(pack_columns(docs), log_ratios).filter("kept"), docs
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them in the last one only, and update ``n_chars``.

    Documents left with no words are dropped. Unmodified documents are kept, even if their text is null or empty.
    """
    deduped_df = LineIndex.build(docs).deduplicate(pack_columns(docs))
    is_modified = size("removed") > 0
    filtered_df = deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return unpack_columns(filtered_df, docs)
    n_chars = when(is_modified, length("text")).otherwise(col("others.n_chars"))
    return unpack_columns(filtered_df.withColumn("n_chars", n_chars), docs, "n_chars")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Texts with no words are never treated as near duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a full benchmark item or any word 10-gram from one. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source, including null, to its word budget. A document appears up to twice, numbered by ``epoch``."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_EPOCHS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
