"""Jobs that run the text operators with default settings on the tables in an input directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.decontamination import find_leaks
from gridframe.llm.encoding import encode, load_model
from gridframe.llm.jaccard import jaccard_join
from gridframe.llm.language import fit_languages, identify_languages
from gridframe.llm.lines import remove_common_lines
from gridframe.llm.perplexity import fit_class_model, score_texts
from gridframe.llm.quality_model import fit_quality, score_quality
from gridframe.llm.quality_rules import fit_line_labeller, evaluate_quality
from gridframe.llm.substrings import remove_repeats
from gridframe.llm.urls import ALLOW, BLOCK, extract_aliases, apply_url_rules
from gridframe.operators.sets import create_literal_df
from gridframe.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
# Default URL rules as (action, host, path) tuples.
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_corpus(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet using its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


def read_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the benchmark items, splitting each text into a question and an optional answer at ``Answer:``."""
    parts = F.split("text", r"\bAnswer:", 2)
    items = read_corpus(spark, input_dir, "benchmark")
    return items.select(
        "item_id", parts[0].alias("question"), F.get(parts, 1).alias("answer")
    )


def held_out(num_folds: int, fold: int) -> Column:
    """Flag documents in the held-out fold. Uses the CRC32 of ``doc_id`` so other systems can reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions. Trains on two thirds of the corpus."""
    documents = read_corpus(spark, input_dir)
    is_held_out = held_out(3, 1)
    predictions = identify_languages(
        documents.select("doc_id", "text", is_held_out),
        fit_languages(documents.filter(~is_held_out)),
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "nearest_lang AS lang_pred", "cosine AS score", "rejected"
    )


def similar_documents(
    spark: SparkSession, input_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_corpus(spark, input_dir), shingle_words, threshold)


def documents_without_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove previously seen paragraphs and substrings from each document and report what was removed."""
    return remove_repeats(read_corpus(spark, input_dir).select("doc_id", "text"))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. Trains on two thirds of the labels."""
    documents = read_corpus(spark, input_dir).select("doc_id", "text", "n_chars")
    is_held_out = held_out(3, 1)
    labels = (
        read_corpus(spark, input_dir, "labels")
        .filter(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scored = score_quality(
        documents, fit_quality(documents, labels, metadata=["floor(log2(n_chars))"])
    )
    return scored.select(
        "doc_id", is_held_out, "score", F.expr("int(score >= 0.5) AS predicted")
    )


def url_verdicts(
    spark: SparkSession,
    input_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
    redirects: DataFrame | None = None,
) -> DataFrame:
    """Allow or block each page based on ``rules``, page-declared aliases and an optional ``redirects`` log."""
    pages = read_corpus(spark, input_dir, "pages")
    rule_rows = (
        {"action": action, "host": host, "path": path} for action, host, path in rules
    )
    rules_df = create_literal_df(
        spark, "action string, host string, path string", rule_rows
    )
    aliases = (
        extract_aliases(pages).unionByName(redirects)
        if redirects
        else extract_aliases(pages)
    )
    verdicts = apply_url_rules(pages.select("page_id", "url"), rules_df, aliases)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, boilerplate lines and keep/drop decision."""
    documents = read_corpus(spark, input_dir).select("doc_id", "text")
    return evaluate_quality(documents, fit_line_labeller(documents)).drop("text")


def encoded_documents(
    spark: SparkSession, input_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as token IDs and check that they decode back to the original text."""
    encoded = encode(
        read_corpus(spark, input_dir).select("doc_id", "text"),
        load_model(model_path),
        verify=True,
    )
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "round_trip"
    )


def document_perplexities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log10 probability under class bigram and unigram models trained on 6/7 of the corpus."""
    documents = read_corpus(spark, input_dir)
    is_held_out = held_out(7, 2)
    model = fit_class_model(documents.filter(~is_held_out))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    scored = score_texts(documents, model)
    return scored.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item IDs and maximum overlap."""
    documents = read_corpus(spark, input_dir)
    leaks = find_leaks(documents, read_benchmark(spark, input_dir)).groupBy("doc_id")
    leaks = leaks.agg(
        F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        F.expr("max(greatest(question_overlap, answer_overlap)) AS overlap"),
    )
    return documents.join(leaks, "doc_id", "left").selectExpr(
        "doc_id",
        "overlap IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(overlap, 0) AS overlap",
    )


def documents_without_common_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of common lines removed from each document and the SHA-256 of its remaining text."""
    cleaned = remove_common_lines(
        read_corpus(spark, input_dir).select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped_lines)) AS n_dropped",
        "sha2(coalesce(text, ''), 256) AS kept_sha256",
    )
