"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, pseudonymise and encode.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a folder containing ``documents``, ``labels`` and ``benchmark``. Each stage writes Parquet to its own
folder under ``OUTPUT``, which the next stage reads. The folder name is a digest of the stage's dependencies, so an
interrupted run resumes after its last completed stage, and changing the input files, settings or key reruns the
pipeline from the first affected stage.

Every stage except the last preserves its input columns, whatever their names, and no stage truncates long texts.
See the individual stages and their operators for how they handle null and empty texts, null ids, duplicate rows
and empty tables.
"""

from __future__ import annotations

import argparse
import hashlib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tilewise.llm import decontamination, pii, quality, queries, simhash
from tilewise.llm.tables import read_table, table_version, get_tokenizer_path
from tilewise.runtime import create_scratch_folder, start_session
from tilewise.sources import files

SIMHASH_SETTINGS = {"shingle_words": 3, "max_distance": 2}
LEAK_SETTINGS = {"shingle_words": 5, "threshold": 0.8}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier and drop low-quality documents. Null and blank texts are always dropped."""
    labels = queries.read_training_labels(spark, sf_dir, queries.QUALITY_HELD_OUT)
    return quality.filter_by_quality(
        docs,
        quality.fit_quality_from_documents(docs, labels),
        queries.QUALITY_THRESHOLD,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates by SimHash fingerprint, keeping the row with the smallest id in each group.

    Fingerprints match only if they differ by at most two bits, so heavily edited copies are usually kept.
    """
    return simhash.drop_near_duplicates(docs, **SIMHASH_SETTINGS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), **LEAK_SETTINGS
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in every row and adjust ``n_chars`` by the change in text length. Nulls stay null."""
    packed = docs.selectExpr("struct(*) AS original", "text")
    document = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length_delta = "coalesce(length(text) - length(original.text), 0)"
        document = document.withField(
            "n_chars", expr(f"original.n_chars + {length_delta}")
        )
    return (
        pii.pseudonymize(packed, queries.get_pseudonym_key(spark))
        .select(document.alias("new"))
        .select("new.*")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and a digest of the decoded text. Null and empty texts produce no tokens."""
    return queries.encode_and_digest(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", pseudonymize),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the final stage's output.

    Stages already completed in ``output`` with the same inputs and settings are skipped. By default, output is
    written to a new scratch folder on shared storage that exists for the lifetime of the application.
    """
    versions = _compute_stage_versions(spark, sf_dir) if output else {}
    output = output or create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        # Write each attempt to its own folder so that output from earlier runs is never overwritten.
        stage_dir = f"{output}/{name}/{versions.get(name, 'scratch')}"
        num_attempts = len(files.list_folder(spark, stage_dir))
        attempt_dir = f"{stage_dir}/attempt-{num_attempts}"
        if not files.is_complete(spark, attempt_dir):
            attempt_dir = f"{stage_dir}/attempt-{num_attempts + 1}"
            stage(spark, docs, sf_dir).write.parquet(attempt_dir)
        docs = spark.read.parquet(files.escape_glob(attempt_dir))
    return docs


def _compute_stage_versions(spark: SparkSession, sf_dir: str) -> dict[str, str]:
    """Return a digest for each stage, covering its own dependencies and those of all upstream stages."""
    documents, labels, benchmark = (
        table_version(spark, sf_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    dependencies = {
        "quality": (
            documents,
            labels,
            queries.QUALITY_HELD_OUT,
            queries.QUALITY_THRESHOLD,
        ),
        "near_duplicates": SIMHASH_SETTINGS,
        "decontamination": (benchmark, LEAK_SETTINGS),
        # Use a slow hash to make it hard to brute-force the key from the folder name.
        "pii": hashlib.pbkdf2_hmac(
            "sha256", queries.get_pseudonym_key(spark), b"stage version", 200_000
        ),
        "byte_bpe": hashlib.sha256(
            Path(get_tokenizer_path(queries.BYTE_RANKS)).read_bytes()
        ).digest(),
    }
    running_hash, versions = hashlib.sha256(), {}
    for name, _ in STAGES:
        running_hash.update(repr(dependencies[name]).encode())
        versions[name] = running_hash.hexdigest()[:20]
    return versions


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument(
        "--trial-key",
        action="store_true",
        help="allow pseudonyms that anyone can reverse",
    )
    options = parser.parse_args(arguments)
    spark = spark or start_session()
    if (
        not spark.conf.get(queries.PSEUDONYM_KEY_SETTING, None)
        and not options.trial_key
    ):
        parser.error(
            f"set {queries.PSEUDONYM_KEY_SETTING} to your key for pseudonyms, or give --trial-key"
        )
    result = run(spark, options.tables, options.output)
    folder_expr = "min(regexp_replace(_metadata.file_path, '/[^/]*$', '')) AS folder"
    result.selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens", folder_expr
    ).show(truncate=False)


if __name__ == "__main__":
    main()
