"""Predefined queries that run each operator on a full table in a data directory; see ``tables.SCHEMAS``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tilewise.llm import (
    byte_bpe,
    decontamination,
    licenses,
    pii,
    quality,
    search,
    simhash,
    toxicity,
    warc,
)
from tilewise.llm.tables import read_table, get_tokenizer_path
from tilewise.llm.token_counts import with_token_counts
from tilewise.llm.vector_duplicates import near_duplicate_vectors
from tilewise.runtime import checkpoint, create_scratch_folder

logger = logging.getLogger(__name__)

# Tokenizer files for token counting and for encoding, located in TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4096

# Predicates that select the documents each classifier holds out from training for evaluation.
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5

# The Spark config that holds the pseudonymization key. If unset, a publicly known key is used, which is only
# suitable for demos.
PSEUDONYM_KEY_SETTING = "spark.tilewise.pseudonymSecret"
_DEMO_KEY = "tilewise trial key"


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and connected component, linking those within Hamming distance 2."""
    components = simhash.near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=2
    )
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "component_size",
    )


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 other vectors by integer inner product for each vector whose id is a multiple of 50."""
    vectors = search.quantize(read_table(spark, sf_dir, "embeddings"), scale=256)
    return search.top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's canonical digest, full-text licence match, and line- and paragraph-level matches."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = with_token_counts(
        _read_texts(spark, sf_dir), get_tokenizer_path(PIECE_MODEL)
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back via the index, and return record metadata, payload size and digest."""
    archive_dir = create_scratch_folder(spark)
    index = warc.write_archives(
        read_table(spark, sf_dir, "pages"), archive_dir, min_revisit_bytes=100
    )
    pages = warc.read_pages(
        index,
        archive_dir,
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each document with the benchmark items for which it contains at least 80% of the 5-word shingles."""
    return decontamination.find_contamination(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and the digests of both results."""
    return encode_and_digest(_read_texts(spark, sf_dir)).drop("token_ids")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and contributing terms, holding out 20% of the labels."""
    docs = _read_texts(spark, sf_dir)
    model = toxicity.fit_toxicity(
        docs, read_training_labels(spark, sf_dir, TOXICITY_HELD_OUT)
    )
    return _select_predictions(
        model.score(docs),
        TOXICITY_HELD_OUT,
        TOXICITY_THRESHOLD,
        "array_join(terms, ' ') AS terms",
    )


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, plus the count and types of the replaced values."""
    return pii.pseudonymize(
        _read_texts(spark, sf_dir), get_pseudonym_key(spark)
    ).selectExpr(
        "doc_id",
        "text",
        "size(pii) AS n_replaced",
        "array_join(sort_array(array_distinct(pii.kind)), ',') AS kinds",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out 25% of the labels."""
    features_df = checkpoint(
        quality.with_features(_read_texts(spark, sf_dir)).drop("text")
    )
    model = quality.fit_quality(
        features_df, read_training_labels(spark, sf_dir, QUALITY_HELD_OUT)
    )
    return _select_predictions(
        model.score(features_df), QUALITY_HELD_OUT, QUALITY_THRESHOLD
    )


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link vectors with the same label and cosine similarity of at least 0.98, and group them into components."""
    return near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), threshold=0.98, within="label"
    )


def encode_and_digest(docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, token count, and SHA-256 digests of the ids and the decoded bytes."""
    ranks = byte_bpe.read_ranks(get_tokenizer_path(BYTE_RANKS))
    return byte_bpe.round_trip(docs.select("doc_id", "text"), ranks).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(token_ids, ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def read_training_labels(
    spark: SparkSession, sf_dir: str, holdout_predicate: str
) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, sf_dir, "labels").filter(f"NOT ({holdout_predicate})")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, falling back to the demo key with a warning."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_KEY_SETTING,
        )
    return (key or _DEMO_KEY).encode()


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _select_predictions(
    scored: DataFrame, holdout_predicate: str, threshold: float, *extra_exprs: str
) -> DataFrame:
    return scored.selectExpr(
        "doc_id",
        f"{holdout_predicate} AS held_out",
        "score",
        f"int(score >= {threshold}D) AS predicted",
        *extra_exprs,
    )
