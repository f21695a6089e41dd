"""Test the built-in queries and the pipeline on tables with edge-case rows and on empty tables."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_multiset, tasks_per_stage
from tilewise.llm import byte_bpe, queries, queries_sql
from tilewise.llm.tables import SCHEMAS, read_table, get_tokenizer_path
from tilewise.runtime import parallel_tasks

QUERIES_WITH_SQL = {
    queries.top_inner_products: queries_sql.TOP_INNER_PRODUCTS,
    queries.warc_round_trip: queries_sql.WARC_ROUND_TRIP,
    queries.benchmark_leaks: queries_sql.BENCHMARK_CONTAMINATION,
}
PER_DOCUMENT_QUERIES = [
    queries.simhash_near_duplicates,
    queries.token_counts,
    queries.byte_bpe_round_trip,
    queries.toxicity_scores,
    queries.pseudonymized_documents,
    queries.quality_scores,
]
OTHER_QUERIES = [
    queries.license_scan,
    queries.embedding_near_duplicates,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def odd_corpus(spark, small_tables, tmp_path_factory) -> str:
    rows = {name: read_table_rows(small_tables, name) for name in SCHEMAS}
    for name in ("documents", "labels", "benchmark", "pages"):
        sample_rows = rows[name][:20]
        rows[name] += [
            *sample_rows,
            *((None, *row[1:]) for row in sample_rows),
            (None,) * len(sample_rows[0]),
        ]
    rows["documents"] += [
        (5000 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows["benchmark"] += [(5000, "text twice")]
    rows["pages"] += [
        (5000 + n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    edge_case_vectors = [
        None,
        [None] * 64,
        [float("nan")] * 64,
        rows["embeddings"][0][1],
        [0.0] * 64,
    ]
    rows["embeddings"] += [
        (5000 + 50 * n, vector, None) for n, vector in enumerate(edge_case_vectors)
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("odd_corpus"), **rows)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, odd_corpus, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{odd_corpus}/{name}.parquet'")
        expected = connection.sql(QUERIES_WITH_SQL[query]).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(query(spark, odd_corpus).toArrow(), expected)


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_result_per_input_row(spark, odd_corpus, query):
    ids = query(spark, odd_corpus).toArrow()["doc_id"].to_pylist()
    assert Counter(ids) == Counter(
        row[0] for row in read_table_rows(odd_corpus, "documents")
    )


@pytest.mark.parametrize(
    "query", [*QUERIES_WITH_SQL, *PER_DOCUMENT_QUERIES, *OTHER_QUERIES]
)
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query, modulus, fold",
    [(queries.quality_scores, 4, 2), (queries.toxicity_scores, 5, 0)],
)
def test_scores_depend_only_on_texts_and_training_labels(
    spark, small_tables, tmp_path, query, modulus, fold
):
    def is_held_out(id_: int) -> bool:
        return zlib.crc32(str(id_).encode()) % modulus == fold

    labels = [
        (id_, *(label ^ is_held_out(id_) for label in doc_labels))
        for id_, *doc_labels in read_table_rows(small_tables, "labels")
    ]
    docs = [
        (id_, text, "xx", "elsewhere", 0)
        for id_, text, *_ in read_table_rows(small_tables, "documents")
    ]
    perturbed_df = query(
        spark, write_corpus(spark, tmp_path, documents=docs, labels=labels)
    )
    assert collect_by_doc_id(perturbed_df, "score") == pytest.approx(
        collect_by_doc_id(query(spark, small_tables), "score")
    )
    assert collect_by_doc_id(perturbed_df, "held_out") == {
        row[0]: is_held_out(row[0]) for row in docs
    }


def test_pipeline_applies_each_stage_and_resumes(spark, small_tables, tmp_path):
    rows = {
        name: read_table_rows(small_tables, name)
        for name in ("documents", "labels", "benchmark")
    }
    high_quality_ids = {id_ for id_, quality, _ in rows["labels"] if quality}
    # Build new documents by reversing the word order of high-quality ones. The last gets a fake card number and date.
    a, b, c = [
        " ".join(row[1].split()[::-1])
        for row in rows["documents"]
        if row[0] in high_quality_ids and row[4] > 1000
    ][:3]
    texts = [
        a,
        a,
        "$$$ ".join(b.split()),
        f"{b} {rows['benchmark'][0][1]}",
        f"{c} 4111111111111111 1 May 2001",
    ]
    rows["documents"] += [
        (9000 + n, text, "en", "made up", len(text)) for n, text in enumerate(texts)
    ]
    tables = write_corpus(spark, tmp_path, **rows)
    output = tmp_path / "output"

    result = corpus_pipeline.run(spark, tables, str(output))
    stages = [
        spark.read.parquet(f"{output}/{name}/*/attempt-1")
        for name, _ in corpus_pipeline.STAGES
    ]
    retained_ids = [
        sorted(row.doc_id - 9000 for row in stage.filter("doc_id >= 9000").collect())
        for stage in stages
    ]
    assert retained_ids == [[0, 1, 3, 4], [0, 3, 4], [0, 4], [0, 4], [0, 4]]
    final_texts = collect_by_doc_id(stages[3], "text")
    assert (
        final_texts[9000] == a
        and "4111111111111111" not in final_texts[9004]
        and "1 May 2001" not in final_texts[9004]
    )
    assert stages[3].filter("n_chars != length(text)").isEmpty()
    decoded = byte_bpe.decode(
        result, byte_bpe.read_ranks(get_tokenizer_path(queries.BYTE_RANKS))
    )
    assert (
        collect_by_doc_id(
            decoded.selectExpr("doc_id", "string(decoded) AS text"), "text"
        )
        == final_texts
    )

    (next((output / "byte_bpe").iterdir()) / "attempt-2").mkdir()
    assert collect_multiset(
        corpus_pipeline.run(spark, tables, str(output)), "ids_sha256"
    ) == collect_multiset(result, "ids_sha256")
    assert len(list(output.glob("*/*/attempt-*"))) == len(stages) + 2


def test_changed_input_or_key_reruns_only_dependent_stages(
    spark, monkeypatch, tmp_path
):
    names = [name for name, _ in corpus_pipeline.STAGES]
    called = []
    session = spark.newSession()
    stubs = [
        (name, lambda _, docs, __, name=name: called.append(name) or docs)
        for name in names
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stubs)
    rows = {
        "documents": [(1, "a", "en", "web", 1)],
        "labels": [(1, 1, 0)],
        "benchmark": [(1, "b")],
    }
    tables = write_corpus(spark, tmp_path, **rows)

    def rerun() -> list[str]:
        called.clear()
        corpus_pipeline.run(session, tables, str(tmp_path / "output"))
        return called

    assert rerun() == names and rerun() == []
    session.conf.set(queries.PSEUDONYM_KEY_SETTING, "a made-up key")
    assert rerun() == names[3:]
    for table, first_affected in (("benchmark", 2), ("labels", 0), ("documents", 0)):
        os.utime(f"{tables}/{table}.parquet", (0, 0))
        assert rerun() == names[first_affected:]


def test_cli_requires_flag_to_use_trial_key(spark, empty_corpus, tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([empty_corpus, str(tmp_path)], spark)
    assert not any(tmp_path.iterdir())
    corpus_pipeline.main([empty_corpus, str(tmp_path), "--trial-key"], spark)
    assert "tokens" in capsys.readouterr().out


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_extra_columns(spark, odd_corpus, name, stage):
    docs = with_conflicting_columns(
        read_table(spark, odd_corpus, "documents"),
        "score",
        "fingerprint",
        "pii",
        "token_ids",
    )
    result = stage(spark, docs, odd_corpus)
    result_table = result.toArrow()
    assert (
        result_table.num_rows == docs.count()
        if name in ("pii", "byte_bpe")
        else 0 < result_table.num_rows < docs.count()
    )
    if name != "byte_bpe":
        assert result.dtypes == docs.dtypes
        assert {
            value
            for column in docs.columns[5:]
            for value in result_table[column].to_pylist()
        } == {"mine"}


def test_deduplicating_small_input_uses_few_tasks(spark, no_broadcast, tmp_path):
    docs = make_docs_df(spark, [prose(n % 20) for n in range(60)])
    with tasks_per_stage(spark) as task_counts:
        retained_ids = collect_multiset(
            corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)), "doc_id"
        )
    assert retained_ids == Counter((n,) for n in range(20))
    assert max(task_counts) <= 2 * parallel_tasks(spark)
