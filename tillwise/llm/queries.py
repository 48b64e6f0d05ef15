"""Queries that run the corpus operators with standard settings on the tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import pieces, warc
from tillwise.llm.extraction import extract_main_text
from tillwise.llm.jaccard import cluster_near_duplicates
from tillwise.llm.line_dedup import MinRunLength, delete_repeated_runs
from tillwise.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from tillwise.llm.quality import LINE_RULES, evaluate_quality
from tillwise.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from tillwise.llm.urls import apply_url_rules
from tillwise.runtime.scratch import create_scratch_folder
from tillwise.sources.readers import FolderSource

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return build_standard_mix(
        _table(spark, folder, "documents", "doc_id", "source", "text")
    ).usage()


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    verdicts_df = apply_url_rules(
        _table(spark, folder, "pages", "page_id", "url"), spark.sql(URL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def piece_ids(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs_df = _table(spark, folder, "documents", "doc_id", "text")
    return pieces.encode(docs_df, pieces.read_model(model_path), verify=True).drop(
        "text"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read the records back."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    pages_df = _table(spark, folder, "pages", "page_id", "url", "html")
    warc.write_archives(warc.pages_to_captures(pages_df), archive_dir)
    return warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, content=False)
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(
        _table(spark, folder, "pages", "page_id", "url", "html")
    ).drop("html")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the runs of lines that appear earlier in the corpus.

    Winnowing finds duplicate passages of three or more lines, then a sweep removes shorter ones.
    """
    docs_df = _table(spark, folder, "documents", "doc_id", "text")
    return delete_repeated_runs(docs_df, MinRunLength(lines=3), sweep=True)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, flagging held-out rows for model evaluation."""
    docs_df = _table(spark, folder, "documents", "doc_id", "text")
    scored_df = train_toxicity_model(spark, folder).score(docs_df)
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality statistics, line removal counts and ``kept`` flag."""
    return evaluate_quality(
        _table(spark, folder, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "lost_chars",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of directly linked documents."""
    clusters_df = cluster_near_duplicates(
        _table(spark, folder, "documents", "doc_id", "text")
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")


def build_standard_mix(docs_df: DataFrame) -> MixPlan:
    """Build a mix the same size as the corpus, with source weights cycling through 1, 2, 3."""
    return mix_sources(docs_df, assign_cyclic_weights(docs_df, SOURCE_WEIGHTS))


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the folder's labels, holding out a third of the ids."""
    labels_df = _table(spark, folder, "labels", "doc_id", "toxic").filter(
        ~_is_held_out()
    )
    return fit_toxicity(_table(spark, folder, "documents", "doc_id", "text"), labels_df)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return FolderSource(spark, folder).read(name).select(*columns)
