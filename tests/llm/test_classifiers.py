"""Test the quality and toxicity classifiers against NumPy and held-out labels. Toxic and junk texts are synthetic."""

from __future__ import annotations

import pickle
from collections import Counter

import numpy as np
import pytest
import regex

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    make_docs_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset
from tilewise.llm import queries
from tilewise.llm.block_max import BlockMaxIndex
from tilewise.llm.quality import (
    FEATURES,
    fit_quality_from_documents,
    fit_quality,
    filter_by_quality,
    with_features,
)
from tilewise.llm.tables import SCHEMAS, read_table
from tilewise.llm.toxicity import fit_toxicity
from tilewise.runtime import create_small_dataframe

INSULTS = ["blorg", "snarfle", "grumpus"]


def make_labels_df(spark, labels, ids=None):
    rows = [
        (id_, label, label)
        for id_, label in (enumerate(labels) if ids is None else zip(ids, labels))
    ]
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMAS["labels"]), "text"
    )


def junk(seed: int) -> str:
    words = prose(seed, 40 + seed).split()
    return ["!! ".join(words).upper(), "### ".join(words), " ".join(words[:2] * 30)][
        seed % 3
    ]


def rude(seed: int) -> str:
    return " ".join(
        [
            prose(seed),
            *[INSULTS[seed % 3]] * (1 + seed % 4),
            *INSULTS[: seed % 5 // 3],
            f"zonk{seed}",
        ]
    )


@pytest.fixture(scope="module")
def graded(spark):
    texts = [*(prose(seed, 40 + seed) for seed in range(90)), *map(junk, range(30))]
    features_df = with_features(make_docs_df(spark, texts))
    labels = [1] * 90 + [0] * 30
    return (
        features_df,
        np.array(labels),
        fit_quality(
            features_df, make_labels_df(spark, labels), pooling=0.3, shrinkage=0.1
        ),
    )


@pytest.fixture(scope="module")
def flagged(spark):
    texts = [
        *map(rude, range(60)),
        *map(prose, range(60, 300)),
        "blorg, but not labelled",
    ]
    labels = [1] * 60 + [0] * 240
    return texts, fit_toxicity(
        with_conflicting_columns(make_docs_df(spark, texts)),
        make_labels_df(spark, labels),
        neighbors=5,
    )


def test_features_match_hand_computed_values(spark):
    features = collect_by_doc_id(
        with_features(make_docs_df(spark, ["ÉTÉ a a\nword ##", None])), "features"
    )
    ratios = [3 / 9, 2 / 15, 3 / 5, 4 / 5, 1 / 5]
    assert features[0] == pytest.approx(
        [np.log(6), np.log(4), *np.arcsin(np.sqrt(ratios))]
    )
    assert features[1] == [0] * len(FEATURES)


def test_discriminant_matches_numpy(spark, graded):
    features_df, labels, model = graded
    x_train = np.array(
        [
            features
            for _, features in sorted(
                collect_by_doc_id(features_df, "features").items()
            )
        ]
    )
    x_test = np.linspace(
        x_train[labels == 0].mean(axis=0), x_train[labels == 1].mean(axis=0), 50
    )
    class_covs = [np.cov(x_train[labels == label].T, bias=True) for label in (0, 1)]
    log_densities = []
    for label in (0, 1):
        blended_cov = 0.7 * class_covs[label] + 0.3 * (
            0.25 * class_covs[0] + 0.75 * class_covs[1]
        )
        covariance = 0.9 * blended_cov + np.diag(0.1 * np.diag(blended_cov) + 1e-4)
        offsets = x_test - x_train[labels == label].mean(axis=0)
        distances = (offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1)
        log_densities.append(
            np.log(np.mean(labels == label))
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
    test_df = create_small_dataframe(
        spark, list(enumerate(x_test.tolist())), "doc_id bigint, features array<double>"
    )
    expected = np.exp(log_densities[1] - np.logaddexp(*log_densities))
    assert collect_by_doc_id(model.score(test_df), "score") == pytest.approx(
        dict(enumerate(expected)), rel=1e-6
    )


def test_fitting_raw_documents_gives_the_same_model(spark, graded, each_join):
    features_df, labels, expected = graded
    docs = features_df.drop("features").union(
        make_docs_df(spark, ["NOT LABELLED!!"], [999])
    )
    model = fit_quality_from_documents(
        docs, make_labels_df(spark, labels.tolist()), pooling=0.3, shrinkage=0.1
    )
    np.testing.assert_allclose(model.bad.cholesky, expected.bad.cholesky, atol=1e-12)
    np.testing.assert_allclose(model.good.cholesky, expected.good.cholesky, atol=1e-12)


def test_quality_model_handles_edge_case_texts(spark, graded):
    scored = graded[2].score(
        with_features(
            with_conflicting_columns(
                make_docs_df(spark, EDGE_CASE_TEXTS), "score", "features"
            )
        )
    )
    scores = [score for _, score in sorted(collect_by_doc_id(scored, "score").items())]
    assert (
        scores[:4] == [0] * 4
        and all(0 <= score <= 1 for score in scores)
        and scores[-2] == scores[-3]
    )
    assert_conflicting_columns_preserved(scored)


def test_quality_filter_preserves_passing_rows_and_schema(spark, graded):
    docs = make_docs_df(
        spark, [prose(500), prose(500), junk(50), None, prose(501)], [1, 1, 1, 2, None]
    )
    docs = with_conflicting_columns(docs, "score", "features")
    filtered_df = filter_by_quality(docs, graded[2], 0.7)
    assert collect_multiset(filtered_df, "doc_id", "score") == Counter(
        [(1, "mine"), (1, "mine"), (None, "mine")]
    )
    assert filtered_df.dtypes == docs.dtypes


@pytest.mark.parametrize(
    "ids, labels, quality, toxic",
    [
        ([], [], 1, False),
        ([0, 1], [1, 1], 1, True),
        ([0, 0], [0, 0], 0, False),
        ([0, 0, 1, None, 9], [0, 1, None, 0, 0], 1, False),
    ],
)
def test_fitting_handles_single_class_or_empty_labels(
    spark, ids, labels, quality, toxic
):
    docs = make_docs_df(spark, ["some words", "more words", "no id"], [0, 1, None])
    features_df = with_features(docs)
    labels = make_labels_df(spark, labels, ids)
    assert collect_multiset(
        fit_quality(features_df, labels).score(features_df), "score"
    ) == {(quality,): 3}
    assert collect_multiset(
        fit_toxicity(docs, labels).score(docs).selectExpr("score >= 0.5")
    ) == {(toxic,): 3}


@pytest.mark.parametrize("k", [1, 10, 2000])
def test_block_max_index_matches_dense_product(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (1500, 30)) * (rng.random((1500, 30)) < 0.1) / 4
    matrix[500:1000] = matrix[1200]
    index = BlockMaxIndex.build(*matrix.nonzero(), matrix[matrix > 0])
    for query in matrix[::25]:
        products = matrix @ query
        expected = np.argsort(-products, kind="stable")[
            : min(k, np.count_nonzero(products))
        ]
        actual, scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert (
            actual.tolist() == expected.tolist()
            and scores.tolist() == products[expected].tolist()
        )


def dense_cosine_similarities(texts: list[str], examples: dict[str, int]) -> np.ndarray:
    """Compute each text's cosine similarity to each labelled example, using term counts and a dense matrix product."""
    base_rate = np.mean(list(examples.values()))

    def tokenize(text: str) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())

    def get_variants(word: str) -> list[str]:
        return [word, *(f"{word[:size]}*" for size in range(min(len(word), 7), 2, -1))]

    def compute_lifts(get_terms) -> Counter:
        label_counts = Counter(
            (term, label)
            for text, label in examples.items()
            for term in set(get_terms(text))
        )
        lifts = Counter()
        for term in {term for term, label in label_counts if label}:
            n = label_counts[term, 0] + label_counts[term, 1]
            rate = label_counts[term, 1] / n
            wilson_lower = (
                rate + 4.5 / n - 3 * np.sqrt(rate * (1 - rate) / n + 2.25 / n**2)
            ) / (1 + 9 / n)
            lifts[term] = max(wilson_lower - base_rate, 0) / (1 - base_rate)
        return lifts

    variant_lifts = compute_lifts(
        lambda text: (
            variant for word in tokenize(text) for variant in get_variants(word)
        )
    )
    best_variant = {
        word: max(get_variants(word), key=variant_lifts.__getitem__)
        for word in set(tokenize(" ".join(texts)))
    }
    counts = {
        text: Counter(
            best_variant[w] if variant_lifts[best_variant[w]] >= 0.25 else w
            for w in tokenize(text)
        )
        for text in texts
    }
    term_lifts = compute_lifts(counts.get)
    doc_freq = Counter(term for text in texts for term in counts[text])
    vocabulary = {
        term: index
        for index, term in enumerate(
            {term for text in examples for term in counts[text]}
        )
    }

    def vectorize(text: str) -> np.ndarray:
        weights, dense = [], np.zeros(len(vocabulary) + 1)
        for term, count in counts[text].items():
            idf = 1 + np.log(
                (1 + len(texts)) / (1 + (doc_freq[term] if term in vocabulary else 1))
            )
            weights.append(
                (1 + np.log(count)) * idf * (1 + 1000 * term_lifts[term] ** 3)
            )
            dense[vocabulary.get(term, -1)] = weights[-1]
        return dense[:-1] / (np.linalg.norm(weights) or 1)

    return (
        np.array(list(map(vectorize, texts)))
        @ np.array(list(map(vectorize, examples))).T
    )


def test_toxicity_neighbors_and_scores_match_dense_reference(spark, medium_tables):
    texts = {id_: text for id_, text, *_ in read_table_rows(medium_tables, "documents")}
    examples = {
        texts[id_]: toxic for id_, _, toxic in read_table_rows(medium_tables, "labels")
    }
    labels = np.array(list(examples.values()))
    index_by_text = {text: index for index, text in enumerate(examples)}
    cosines_by_id = dict(
        zip(texts, dense_cosine_similarities(list(texts.values()), examples))
    )

    docs = read_table(spark, medium_tables, "documents")
    model = fit_toxicity(docs, read_table(spark, medium_tables, "labels"))
    assert sorted(model.tables["label"]) == sorted(labels)
    for row in model.score(docs).collect():
        cosines = cosines_by_id[row.doc_id]
        nearest = np.argsort(-cosines)[: min(10, np.count_nonzero(cosines))]
        assert [example.cosine for example in row.evidence] == pytest.approx(
            cosines[nearest]
        )
        assert [
            cosines[index_by_text[texts[example.doc_id]]] for example in row.evidence
        ] == pytest.approx(cosines[nearest])
        vote = (
            cosines[nearest] ** 2
            @ labels[nearest]
            / (cosines[nearest] @ cosines[nearest] + 1)
        )
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-model.slope * vote - model.intercept))
        )


def test_returns_evidence_for_toxic_and_non_toxic_texts(spark, flagged):
    docs = make_docs_df(
        spark, ["SNARFLE! Snarfle, you blorg of a zonkhead", prose(999)]
    )
    toxic, non_toxic = flagged[1].score(docs).orderBy("doc_id").collect()
    assert sorted(toxic.terms) == ["blorg", "snarfle", "zonk*"] and toxic.score > 0.9
    assert non_toxic.terms == [] and non_toxic.score < 0.02
    assert [
        [example.label for example in row.evidence] for row in (toxic, non_toxic)
    ] == [[1] * 5, [0] * 5]


def test_toxicity_model_handles_edge_case_texts(spark, flagged):
    texts = [*EDGE_CASE_TEXTS, f"{prose(1, 50_000)} grumpus zonked"]
    model = pickle.loads(pickle.dumps(flagged[1]))
    scored = model.score(
        with_conflicting_columns(make_docs_df(spark, texts), "score", "terms", "vote")
    )
    *non_toxic_scores, toxic_score = (
        row.score for row in scored.orderBy("doc_id").select("score").collect()
    )
    assert all(0 < score < 0.02 for score in non_toxic_scores) and toxic_score > 0.9
    assert_conflicting_columns_preserved(scored)


def test_toxicity_model_respects_size_limits_and_deduplicates_examples(spark, flagged):
    texts = [*flagged[0][:300], *["a copied text"] * 100]
    labels = make_labels_df(spark, [1] * 60 + [0] * 240 + [1] * 100)
    example_capped = fit_toxicity(
        make_docs_df(spark, texts), labels, max_labelled=300, max_examples=20
    ).tables
    assert (
        sorted(example_capped["label"]) == [0] * 10 + [1] * 10
        and "copied" not in example_capped["names"].values()
    )
    posting_capped = fit_toxicity(
        make_docs_df(spark, texts), labels, max_postings=300
    ).tables
    assert 200 < len(BlockMaxIndex(*posting_capped["index"]).examples) <= 300 and set(
        posting_capped["label"]
    ) == {0, 1}


@pytest.mark.parametrize(
    "query, column, least",
    [(queries.quality_scores, 1, 0.97), (queries.toxicity_scores, 2, 0.8)],
)
def test_balanced_accuracy_on_held_out_labels(
    spark, medium_tables, query, column, least
):
    predicted = collect_by_doc_id(
        query(spark, medium_tables).filter("held_out"), "predicted"
    )
    pairs = [
        (row[column], predicted[row[0]])
        for row in read_table_rows(medium_tables, "labels")
        if row[0] in predicted
    ]
    recalls = [
        np.mean([prediction == value for label, prediction in pairs if label == value])
        for value in (0, 1)
    ]
    assert np.mean(recalls) >= least
