"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py TABLES OUTPUT

Each stage reads the full output of the previous stage and writes Parquet, which also serves as a checkpoint
for reruns with the same output path. Every stage except the last returns the ``documents`` schema. Stages
ignore extra columns, treat null text as empty, and return no rows for empty input. Stages that send full
texts to Python set a small Arrow batch size, unless the session already has one configured.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, size, when

from tallyflow.llm.decontamination import Decontaminator
from tallyflow.llm.memory import configure_arrow_batch_size
from tallyflow.llm.queries import TOXIC_FROM, fit_corpus_toxicity_model, pack_documents
from tallyflow.llm.simhash import drop_near_duplicates
from tallyflow.llm.substring_dedup import SubstringDeduplicator
from tallyflow.llm.tables import read_corpus_table
from tallyflow.session import build_session
from tallyflow.sources.files import Folder
from tallyflow.workspace import fresh_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled corpus. Scores depend only on the row's text."""
    configure_arrow_batch_size(spark)
    score = fit_corpus_toxicity_model(spark, sf_dir).judge()["score"]
    return docs.select(*DOCUMENT_COLUMNS).filter(score < TOXIC_FROM)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id (nulls last) in each group.

    Exact duplicate rows collapse to one row, and all texts without words form a single group.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in a document with a smaller id.

    Removed spans are aligned to character boundaries. Every row is kept, even if its text becomes empty.
    """
    configure_arrow_batch_size(spark)
    deduped_df = SubstringDeduplicator(whole_characters=True).apply(
        docs.select(*DOCUMENT_COLUMNS, isnotnull("text").alias("has_text")),
        ["lang", "source", "n_chars", "has_text"],
    )
    text = when(col("carried.has_text"), col("kept").cast("string"))
    n_chars = when(size("spans") > 0, length(text)).otherwise(col("carried.n_chars"))
    return deduped_df.select(
        "doc_id",
        text.alias("text"),
        "carried.lang",
        "carried.source",
        n_chars.alias("n_chars"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where benchmark passages cover at least 5% of the words, regardless of id."""
    return Decontaminator().clean(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk's sequence, offset and token ids."""
    configure_arrow_batch_size(spark)
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, skipping stages that are already complete in ``output``."""
    folder = Folder(spark, output or fresh_folder(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not folder.exists(name):
            with folder.staging() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/{staging_dir}")
                folder.put_in_place(staging_dir, name)
        docs = spark.read.parquet(f"{folder.path}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder that gets one table per stage")
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
