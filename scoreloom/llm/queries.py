"""Queries that run each corpus operator on a full table in a folder, using the standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, get, lower, lpad, signum, size

from scoreloom.llm import warc
from scoreloom.llm.decontamination import find_leaks
from scoreloom.llm.embedding_dedup import cluster_embeddings
from scoreloom.llm.labelled import is_held_out
from scoreloom.llm.mixing import MixPlan, round_robin_weights, plan_mix, prose_quality
from scoreloom.llm.pii import HIGH_CONFIDENCE_KINDS, find_pii, train_pii
from scoreloom.llm.quality import train_quality
from scoreloom.llm.secret_scan import PLAIN_KINDS, scan_secrets
from scoreloom.llm.simhash import cluster_by_simhash
from scoreloom.llm.spans import span_report
from scoreloom.llm.token_counts import Vocabulary, count_tokens, encoder_count
from scoreloom.llm.toxicity import train_toxicity
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.tables import table_path

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a folder without enforcing a schema."""
    return spark.read.parquet(table_path(folder, name))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels for the training split, excluding held-out documents."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix favouring prose, with round-robin weights 1, 2, 3 and at most 3 epochs per source."""
    return plan_mix(
        docs,
        round_robin_weights(docs, SOURCE_WEIGHTS),
        quality=prose_quality(),
        share=1.0,
        max_epochs=3,
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edge count, cluster and `kept` flag, using cosine similarity >= 0.93 within its label."""
    clusters = cluster_embeddings(
        read_table(spark, folder, "embeddings"), min_cosine=0.93, within="label"
    )
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a digest of plaintext spans, plus all spans including encoded ones."""
    scanned = scan_secrets(read_table(spark, folder, "documents"))
    return scanned.select("doc_id", *span_report(col("secrets"), PLAIN_KINDS))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words `standard_mix` takes from each document, along with its source's size and target."""
    return standard_mix(read_table(spark, folder, "documents")).report()


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash over three-word shingles, and its cluster at Hamming distance <= 3."""
    clusters = cluster_by_simhash(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, excluding held-out labels from training."""
    docs = read_table(spark, folder, "documents")
    return _predictions(
        docs,
        train_toxicity(docs, training_labels(spark, folder)).score(),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, excluding held-out labels from training."""
    docs = read_table(spark, folder, "documents")
    return _predictions(
        docs,
        train_quality(docs, training_labels(spark, folder)).score(),
        QUALITY_THRESHOLD,
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of high-confidence spans, plus the list of all spans."""
    docs = read_table(spark, folder, "documents")
    return find_pii(docs, train_pii(docs)).select(
        "doc_id", *span_report(col("pii"), HIGH_CONFIDENCE_KINDS)
    )


def token_counts(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Count SentencePiece tokens per document, using both unigram segmentation and the model's own encoder."""
    docs = read_table(spark, folder, "documents")
    vocabulary = Vocabulary.from_sentencepiece(model_path)
    return count_tokens(docs, vocabulary, n_encoded=encoder_count).select(
        "doc_id", "n_tokens", "n_encoded"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and describe each page read back through the index."""
    with Scratch(spark) as scratch:
        raw_path = scratch.new_path()
        seekable_path = scratch.new_path()
        warc.write_archives(
            read_table(spark, folder, "pages"), raw_path, min_revisit_bytes=0
        )
        warc.normalise_archives(warc.list_archives(spark, raw_path), seekable_path)
        return warc.describe_pages(
            warc.read_records(warc.read_index(spark, seekable_path))
        )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's `contaminated` flag, number of leaked benchmark items, and highest-overlap item."""
    scanned = find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    num_leaks = size("leaks").cast("bigint")
    top_leak = get(
        array_sort(
            "leaks",
            lambda left, right: signum(right.overlap - left.overlap).cast("int"),
        ),
        0,
    )
    detail_cols = (
        top_leak[name].alias(name)
        for name in ("item_id", "kind", "overlap", "answer_overlap")
    )
    return scanned.select(
        "doc_id",
        (num_leaks > 0).alias("contaminated"),
        num_leaks.alias("n_items"),
        *detail_cols
    )


def _predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
