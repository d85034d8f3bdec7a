"""Corpus report queries. Each applies one operator to a full table with the production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    sha2,
    size,
    sort_array,
)

from tallyflow.llm.decontamination import Decontaminator
from tallyflow.llm.license_rules import BASE_RULES, RULES
from tallyflow.llm.licenses import scan_licenses
from tallyflow.llm.packing import (
    pack_pieces,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tallyflow.llm.pivot_search import PivotIndex, quantize
from tallyflow.llm.quality import fit_quality_model
from tallyflow.llm.simhash import near_duplicate_groups
from tallyflow.llm.substring_dedup import SubstringDeduplicator
from tallyflow.llm.tables import read_corpus_table
from tallyflow.llm.toxicity import ToxicityModel, fit_toxicity_model
from tallyflow.llm.warc import extract_page_id, read_archives, write_archives
from tallyflow.workspace import fresh_folder

TOXIC_FROM, GOOD_FROM = 0.5, 0.7
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
VECTOR_SCALE = 256
ONE_QUERY_IN = 50
NEIGHBOURS = 5


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``pages`` as WARC files to the new directory ``output`` and read back each page's record metadata."""
    output = output or fresh_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), output)
    return read_archives(spark, output, strict=True).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        col("payload_sha1").alias("payload_digest"),
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passage count, holding out 20% of the labels."""
    prediction = fit_corpus_toxicity_model(spark, data_dir).judge()
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", prediction.alias("verdict")
    )
    score_columns = _score_columns(
        col("verdict.score"), _is_toxicity_holdout(), TOXIC_FROM
    )
    return scored.select(*score_columns, size("verdict.passages").alias("n_passages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out 25% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, 4)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.select(*_score_columns(col("score"), is_holdout, GOOD_FROM))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram, and hash the ids of the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return (
        Decontaminator()
        .overlap(docs, benchmark)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            size("items").cast("bigint").alias("n_items"),
            sha2(_join_sorted_distinct(col("items").cast("array<string>")), 256).alias(
                "items_sha256"
            ),
            "contaminated",
        )
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and a summary of all its mentions of the three base licenses."""
    base_rule_ids = [RULES.index(rule) for rule in BASE_RULES]
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    with_base = scanned.withColumn(
        "base", F.filter("detections", lambda match: match["rule"].isin(base_rule_ids))
    )
    return with_base.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _join_sorted_distinct(col("base.label")).alias("base_labels"),
        _join_sorted_distinct(concat("base.label", "labels")).alias("labels"),
        "score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by quantized inner product for one in 50 embeddings, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return PivotIndex(vectors).search(
        vectors.filter(col("vec_id") % ONE_QUERY_IN == 0), NEIGHBOURS
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in spans of 50+ bytes duplicated from an earlier document, and hash the rest."""
    return (
        SubstringDeduplicator()
        .apply(read_corpus_table(spark, data_dir, "documents"))
        .selectExpr(
            "doc_id",
            "n_bytes",
            "n_bytes - length(kept) AS n_removed",
            "bigint(size(spans)) AS n_spans",
            "sha2(kept, 256) AS kept_sha256",
        )
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset assigned to each document piece."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), with_ids=False
    )


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return fit_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def pack_documents(docs: DataFrame, with_ids: bool) -> DataFrame:
    """Tokenize and pack ``docs`` with the production tokenizer and sequence length."""
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        with_ids,
    )
    packed = pack_pieces(pieces, SEQUENCE_TOKENS)
    return packed.select(*sorted(packed.columns, key=lambda name: name == "ids"))


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, 5)


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _score_columns(score: Column, is_holdout: Column, threshold: float) -> list[Column]:
    predicted = (score >= threshold).cast("int")
    return [
        col("doc_id"),
        is_holdout.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    ]


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
