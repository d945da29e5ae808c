"""The corpus operations over the tables of a source folder.

Each function takes the session and the folder that holds ``documents``, ``pages``,
``benchmark`` and ``labels`` as Parquet, and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import decontaminate, html_text, line_dedup, line_quality, mixing, passages, personal_data, quality_rules, ranked_search, secret_scan, simhash, url_trust


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(_table(spark, source_dir, "pages"))


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts of every document, and whether proven cutoffs keep it."""
    return quality_rules.quality_report(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontaminate.contamination_report(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its host's links."""
    return url_trust.judge_pages(_table(spark, source_dir, "pages"))


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.secret_report(_table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.group_report(_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages that stand in several documents, or several times in one."""
    return passages.repeated_passages(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learnt quality score of every document."""
    return line_quality.quality_scores(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    return line_dedup.line_report(_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mix_report(_table(spark, source_dir, "documents"))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return ranked_search.search_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(_table(spark, source_dir, "documents"))
