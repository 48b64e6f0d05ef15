"""From raw documents to the token ids of a training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
result is written to Parquet before the next stage reads it, so losing an executor only reruns that
executor's tasks. Every stage except the last preserves its input columns, and all stages return an
empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import pieces
from tillwise.llm.jaccard import drop_near_duplicates
from tillwise.llm.line_dedup import drop_repeated_text
from tillwise.llm.queries import build_standard_mix, train_toxicity_model
from tillwise.runtime.scratch import scratch_scope
from tillwise.runtime.session import build_session
from tillwise.sinks.folder import FolderSink
from tillwise.sources.readers import FolderSource


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train on the labels in ``folder`` and drop toxic documents. Null text is treated as empty."""
    return train_toxicity_model(spark, folder).harmless(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove duplicate line runs, drop documents emptied as a result, and recompute ``n_chars``."""
    return drop_repeated_text(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Upsample, downsample and interleave whole documents to meet each source's word share."""
    return build_standard_mix(docs).whole_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace ``text`` with SentencePiece ``ids`` and ``n_tokens``. Null text yields no tokens."""
    return pieces.encode(docs, pieces.read_model()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is written to a table named after its stage, in ``output`` or a scratch directory.
    Stages whose output already exists are skipped, so an interrupted job resumes where it stopped.
    """
    sink = FolderSink(spark, output) if output else FolderSink.temporary(spark)
    docs = FolderSource(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        if name not in sink.table_names():
            with scratch_scope():
                sink.replace_tables({name: stage(spark, docs, sf_dir)})
        docs = sink.read(name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder for the result of every stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
