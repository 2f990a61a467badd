"""Queries that apply each operator to a folder of corpus tables, as ``query(spark, folder) -> DataFrame``.

The folder contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each as ``<name>.parquet``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from taktline.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    licenses,
    mixing,
    quality,
    simhash,
    toxicity,
)
from taktline.llm.license_rules import FAMILY_NAME_SIGNATURES, SIGNATURES
from taktline.llm.token_files import (
    read_documents,
    get_tokenizer_path,
    write_token_files,
)
from taktline.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, rank_hosts
from taktline.sources.parquet import table_path
from taktline.sources.scratch import new_scratch_path

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
WINDOW_WORDS = 10
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.93
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

log = logging.getLogger(__name__)


def read_corpus(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(folder, table_name))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its host's rank."""
    pages = read_corpus(spark, folder, "pages")
    return classify_urls(
        pages.select("page_id", "url"), URL_RULES, rank_hosts(pages, URL_RULES)
    ).drop("url")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a model trained with 20% of the labels held out."""
    docs = read_corpus(spark, folder)
    held_out = _is_held_out(5, 0)
    model = toxicity.fit_toxicity(
        docs, read_corpus(spark, folder, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        held_out,
        col("toxicity").alias("score"),
        expr("int(toxic) AS predicted"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    benchmark = read_corpus(spark, folder, "benchmark")
    return decontamination.find_contamination(
        read_corpus(spark, folder), benchmark, WINDOW_WORDS
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained with 25% of the documents held out."""
    docs = read_corpus(spark, folder)
    held_out = _is_held_out(4, 2)
    predictions = language_id.identify_languages(
        docs, language_id.fit_languages(docs.filter(~held_out))
    )
    prediction_cols = col("language").alias("lang_pred"), col("confidence").alias(
        "score"
    )
    return predictions.select("doc_id", held_out, *prediction_cols, "rejected")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the mixture."""
    docs = read_corpus(spark, folder)
    assigned = mixing.assign_copies(docs, build_mixture_plan(docs))
    return assigned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files and read back each document's position in them."""
    return tokenize_to_dataset(read_corpus(spark, folder))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licenses each document mentions. The ``base`` columns cover family-name matches, even suppressed ones."""
    family_rule_ids = ", ".join(
        str(SIGNATURES.index(signature)) for signature in FAMILY_NAME_SIGNATURES
    )
    scanned = licenses.scan_licenses(
        read_corpus(spark, folder).select("doc_id", "text")
    )
    return scanned.withColumn(
        "base", expr(f"filter(matches, m -> m.rule IN ({family_rule_ids}))")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, licenses)), ',') AS labels",
        "license_score AS score",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model trained with 20% of the labels held out."""
    docs = read_corpus(spark, folder)
    held_out = _is_held_out(5, 0)
    model = quality.fit_quality(
        docs, read_corpus(spark, folder, "labels").filter(~held_out)
    )
    prediction_cols = col("quality_score").alias("score"), expr(
        "int(accepted) AS predicted"
    )
    return quality.score_quality(docs, model).select(
        "doc_id", held_out, *prediction_cols, "content_score", "metadata_score"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings within each label."""
    return embedding_dedup.embedding_groups(
        read_corpus(spark, folder, "embeddings"), MIN_COSINE
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.simhash_groups(
        read_corpus(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def build_mixture_plan(docs: DataFrame) -> DataFrame:
    """Build a mixture plan that preserves the corpus size and assigns ``SOURCE_WEIGHTS`` to sources round-robin."""
    return mixing.plan_mixture(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        max_repeats=MAX_REPEATS,
    )


def tokenize_to_dataset(docs: DataFrame, dataset: str | None = None) -> DataFrame:
    """Write token files to ``dataset`` (by default a new shared scratch folder) and list the documents written."""
    dataset = dataset or new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, dataset, get_tokenizer_path(TOKENIZER), END_ID)
    log.info("token files are in %s", dataset)
    return read_documents(docs.sparkSession, dataset, with_ids=False)


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds == fold).alias("held_out")
