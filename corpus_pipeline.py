"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenisation.

Each stage takes a SparkSession, the previous stage's output and the input directory. Every stage handles texts of any
length without truncation and returns no rows for empty input. All but the last preserve arbitrary extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.decontamination import drop_contaminated
from gridframe.llm.encoding import encode, load_model
from gridframe.llm.jaccard import drop_near_duplicates
from gridframe.llm.jobs import read_benchmark, read_corpus
from gridframe.llm.quality_rules import fit_line_labeller, filter_by_quality
from gridframe.llm.substrings import remove_repeats
from gridframe.session import release_staged, staging


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or mostly boilerplate. Each row is evaluated independently."""
    return filter_by_quality(docs, fit_line_labeller(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null ids are dropped and duplicate ids are deduplicated. Null and empty texts never match and are kept.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages, update ``n_chars``, and drop documents that lose all their words.

    Null ids are dropped and duplicate ids are deduplicated. Texts that were already null or empty are kept.
    """
    deduped = remove_repeats(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    is_modified = F.col("removed_words") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return (
        deduped.filter(~is_modified | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table.

    Null ids are dropped and duplicate ids are deduplicated. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row with SentencePiece, even if its id is null or duplicated. Null or empty text has no tokens."""
    encoded = encode(docs.select("doc_id", "text"), load_model())
    return encoded.selectExpr("doc_id", "ids", "bigint(size(ids)) AS n_tokens")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materialising each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = staging(stage_fn)(spark, docs, sf_dir)
        release_staged(previous_docs)
    return docs
