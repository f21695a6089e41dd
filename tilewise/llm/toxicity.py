"""k-nearest-neighbour toxicity classifier using exact TF-IDF cosine similarity, with the neighbours as evidence.

Toxic and harmless examples are indexed over all their words. A few words can make a long text toxic, so plain TF-IDF
would match neighbours on topic rather than tone. Each term's IDF is therefore multiplied by a boost that grows with
its association with the toxic label (supervised term weighting; Debole and Sebastiani, 2003). A word is replaced by
one of its stems when the stem is the stronger predictor. There is no built-in word list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64
from xxhash import xxh64_intdigest

from tilewise.functions.geometry import double
from tilewise.llm.batches import (
    SLICE_BYTES,
    TEXT_SQL,
    count_pairs,
    release_memory,
    apply_sliced_udf,
    iter_slices,
    split_words,
)
from tilewise.llm.block_max import BlockMaxIndex
from tilewise.llm.rows import DOCUMENT_STRUCT, get_consistent_labels, unpack_document
from tilewise.operators.ordering import top_rows
from tilewise.runtime import (
    repartition_across_cores,
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    register_pickle_by_value,
    spread,
)

# Stems are word prefixes of these lengths, marked with a trailing "*".
STEM_LENGTHS = (3, 4, 5, 6, 7)

# A term's lift, from 0 to 1, is (toxic rate of texts with the term - base rate) / (1 - base rate).
# The term's rate is the Wilson (1927) lower bound at this z-score, so rare terms get almost no lift.
CONFIDENCE_Z_SCORE = 3

# A term's boost is 1 + MAX_TERM_BOOST * lift**3, so one highly predictive term can dominate a book-length text.
MAX_TERM_BOOST = 1000

# Minimum lift for a word or stem to be informative: it can replace other words and is reported in the evidence.
MIN_INFORMATIVE_LIFT = 0.25

# Weight of a harmless pseudo-neighbour added to every vote, so a few distant examples cannot decide the result.
PRIOR_WEIGHT = 1.0

_PREDICTION_SCHEMA = "struct<vote: double, terms: array<string>, ids: array<bigint>, labels: array<int>, cosines: array<double>>"

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted term weights, example index and logistic calibration that maps votes to scores.

    The model holds only plain data of bounded size, so it can be pickled and used in another session.
    """

    tables: dict
    neighbors: int
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of being toxic), ``terms`` (the text's informative terms) and ``evidence``.

        ``evidence`` lists the nearest examples as ``(doc_id, label, cosine)``, nearest first, with ties broken by
        their fixed order in the index. Each neighbour's vote is weighted by its squared cosine similarity.
        Out-of-vocabulary words get a document frequency of 1. A text that shares no word with any example, such as a
        null or empty one, has no neighbours and scores as if all its neighbours were harmless.

        Long texts are not truncated. All rows, including duplicates, and all other columns are preserved; existing
        columns with these three names are overwritten. Empty input gives empty output.
        """
        tables = docs.sparkSession.sparkContext.broadcast(self.tables)
        prediction = apply_sliced_udf(
            partial(_score_texts, tables=tables, k=self.neighbors), _PREDICTION_SCHEMA
        )
        return unpack_document(
            spread(docs)
            .select(expr(DOCUMENT_STRUCT), prediction.alias("verdict"))
            .select("document", "verdict.*"),
            score=f"1 / (1 + exp(-{double(self.slope)} * vote - {double(self.intercept)}))",
            terms="terms",
            evidence="transform(ids, (id, i) -> struct(id AS doc_id, labels[i] AS label, cosines[i] AS cosine))",
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    neighbors: int = 10,
    max_labelled: int = 40_000,
    max_examples: int = 3_000,
    max_postings: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model on the documents that have a value in the ``label`` column of ``labels``, where 1 means toxic.

    Only the number of labelled rows is capped. Lifts are estimated from at most ``max_labelled`` of them, sampled by
    hash. Up to ``max_examples`` of those, half from each class, are indexed in full, subject to a total of
    ``max_postings`` postings; scoring time grows with the index size. Document frequencies are computed over all of
    ``docs``. Scores are calibrated on the examples' leave-one-out votes, reweighted to the true class proportions.

    Duplicate texts are merged into one example, which is toxic if the majority of them are. Documents with a null id
    or with null or conflicting labels are not used as examples. If only one class is present, the model predicts it
    for every text. With no examples, it predicts harmless.
    """
    sc = docs.sparkSession.sparkContext
    labelled = _sample_labelled_docs(docs, labels, label, max_labelled)
    labelled, metrics = checkpoint_with_metrics(
        labelled, toxic_rate="coalesce(avg(label), 0)"
    )
    tables = {"forms": _select_informative_forms(labelled, metrics.toxic_rate)}
    examples = _sample_examples(
        labelled, sc.broadcast(tables), max_examples, max_postings
    )
    # Sort by class and most frequent term (a proxy for language) so that similar examples share index blocks.
    top_term = expr(
        "array_max(transform(counts, entry -> struct(entry.count, entry.term))).term"
    )
    example_table = examples.withColumn("commonest", top_term).toArrow()
    example_table = example_table.sort_by(
        [(name, "ascending") for name in ("label", "commonest", "lot")]
    )
    rows, hashes, counts = _unpack_term_counts(example_table["counts"].combine_chunks())

    tables = tables | {"vocabulary": np.unique(hashes)}
    tables = tables | _compute_term_weights(
        spread(docs.selectExpr(f"{TEXT_SQL} AS text")),
        labelled,
        metrics.toxic_rate,
        tables,
    )
    tables |= {
        "index": tuple(
            BlockMaxIndex.build(*_build_unit_vectors(rows, hashes, counts, tables))
        ),
        **{name: example_table[name].to_numpy() for name in ("doc_id", "label", "lot")},
    }
    compute_votes = partial(
        _leave_one_out_votes, tables=sc.broadcast(tables), k=neighbors
    )
    votes = repartition_across_cores(examples, "lot").mapInArrow(
        compute_votes, "vote double, label int"
    )
    votes = votes.toArrow().sort_by([("vote", "ascending"), ("label", "ascending")])
    slope, intercept = _fit_platt_scaling(
        *(column.to_numpy() for column in votes.columns), metrics.toxic_rate
    )
    return ToxicityModel(tables, neighbors, slope, intercept)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, most: int
) -> DataFrame:
    """Sample up to ``most`` labelled ids and return ``(doc_id, label, text, lot)``, deduplicated by text.

    ``lot`` is the hash of the text. Ids are sampled before the join, so only the sampled texts are shuffled.
    """
    sampled_labels = (
        get_consistent_labels(labels, label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    texts = docs.selectExpr("doc_id", f"{TEXT_SQL} AS text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = aggregate(
        texts.groupBy("text"),
        "bigint(min(doc_id)) AS doc_id",
        "int(avg(label) > 0.5) AS label",
    )
    return deduplicated.selectExpr("*", "xxhash64(text) AS lot")


def _sample_examples(
    labelled: DataFrame, tables: Broadcast, max_examples: int, max_postings: int
) -> DataFrame:
    """Sample from both classes alternately and return ``(doc_id, label, lot, counts)`` with full term counts."""
    counts = apply_sliced_udf(
        partial(_count_terms, tables=tables),
        "array<struct<term: bigint, count: bigint>>",
    )
    # Sample each class separately. A window partitioned by label would send all harmless texts to one task.
    sample_keys = labelled.select("label", "lot")
    harmless, toxic = (
        top_rows(sample_keys.filter(f"label = {label}"), max_examples // 2, ["lot"])
        for label in (0, 1)
    )
    sampled = repartition_across_cores(
        labelled.join(broadcast(harmless.union(toxic)), sample_keys.columns), "lot"
    )
    with_counts = checkpoint(sampled.withColumn("counts", counts).drop("text"))
    with_postings = with_counts.selectExpr(
        "*", "sum(size(counts)) OVER (ORDER BY position, label) AS postings"
    )
    return with_postings.filter(f"postings <= {max_postings}").drop(
        "position", "postings"
    )


def _lift(toxic_rate: float) -> str:
    """Return SQL that computes a term's lift from its ``toxic`` and ``harmless`` document counts."""
    margin = f"{CONFIDENCE_Z_SCORE} * sqrt(toxic / (toxic + harmless) * harmless + {double(CONFIDENCE_Z_SCORE**2 / 4)})"
    lower_bound = f"(toxic + {double(CONFIDENCE_Z_SCORE**2 / 2)} - {margin}) / (toxic + harmless + {CONFIDENCE_Z_SCORE**2})"
    return f"greatest(try_divide({lower_bound} - {double(toxic_rate)}, {double(1 - toxic_rate)}), 0)"


def _sum_term_counts(partial_counts: DataFrame) -> DataFrame:
    return aggregate(
        partial_counts.groupBy("term"),
        "sum(toxic) AS toxic",
        "sum(harmless) AS harmless",
    )


def _select_informative_forms(labelled: DataFrame, toxic_rate: float) -> pa.Array:
    """Return the informative words and stems by descending lift, with the most specific form first on ties."""
    partial_counts = labelled.select("text", "label").mapInArrow(
        _count_forms_by_label, "term string, toxic int, harmless int"
    )
    informative = (
        _sum_term_counts(partial_counts)
        .selectExpr("term", f"{_lift(toxic_rate)} AS lift")
        .filter(f"lift >= {MIN_INFORMATIVE_LIFT}")
    )
    table = informative.selectExpr(
        "-lift", "endswith(term, '*')", "-length(term)", "term"
    ).toArrow()
    return table.sort_by([(name, "ascending") for name in table.column_names])[
        "term"
    ].combine_chunks()


def _compute_term_weights(
    texts: DataFrame, labelled: DataFrame, toxic_rate: float, tables: dict
) -> dict:
    """Return the vocabulary ``weights``, ending with the out-of-vocabulary weight, and the informative terms' ``names``.

    A stem can appear informative because of a single word, so lifts are recomputed after mapping each word to one term.
    """
    vocabulary = tables["vocabulary"]
    forms = tables["forms"]
    count_by_label = partial(
        _count_terms_by_label, tables=texts.sparkSession.sparkContext.broadcast(tables)
    )

    def aggregate_by_term(rows: DataFrame, value_sql: str) -> np.ndarray:
        doc_counts = _sum_term_counts(
            rows.mapInArrow(
                count_by_label, "term bigint, toxic bigint, harmless bigint"
            )
        )
        terms, values = (
            doc_counts.selectExpr("term", f"double({value_sql}) AS value")
            .filter("value > 0")
            .toArrow()
            .columns
        )
        return np.bincount(terms.to_numpy(), values.to_numpy(), len(vocabulary) + 1)

    doc_freqs = aggregate_by_term(texts.selectExpr("text", "0 AS label"), "harmless")
    lifts = np.append(
        aggregate_by_term(labelled.select("text", "label"), _lift(toxic_rate))[:-1], 0
    )
    idf = 1 + np.log((1 + max(doc_freqs[-1], 1)) / (1 + np.append(doc_freqs[:-1], 1)))
    term_names = zip(
        _look_up(_hash_terms(forms), vocabulary).tolist(), forms.to_pylist()
    )
    return {
        "weights": idf * (1 + MAX_TERM_BOOST * lifts**3),
        "names": {
            term: name
            for term, name in term_names
            if lifts[term] >= MIN_INFORMATIVE_LIFT
        },
    }


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, toxic_rate: float
) -> tuple[float, float]:
    """Fit a logistic slope and intercept by Newton's method, using the smoothed targets of Platt (1999)."""
    if not len(votes):
        votes, labels = np.zeros(1), np.zeros(1, int)
    n_harmless, n_toxic = class_sizes = len(labels) * np.array(
        [1 - toxic_rate, toxic_rate]
    )
    sample_weights = class_sizes[labels] / np.bincount(labels)[labels]
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_harmless + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    ridge = 1e-6
    coefficients = np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge * candidate @ candidate / 2
        )

    while True:
        scores = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = features.T * (
            sample_weights * scores * (1 - scores)
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (targets - scores)) - ridge * coefficients,
        )
        while np.abs(step).max() > 1e-9 and loss(coefficients + step) >= loss(
            coefficients
        ):
            step /= 2
        if np.abs(step).max() <= 1e-9:
            return float(coefficients[0]), float(coefficients[1])
        coefficients += step


def _tokenize_and_stem(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Run :func:`split_words` on lowercased alphanumeric text, returning the distinct words followed by their stems."""
    rows, word_indices, words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    words, lengths = words.cast(pa.string()), pc.utf8_length(words)
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, size),
            pc.if_else(pc.greater_equal(lengths, size), "*", None),
            "",
        )
        for size in STEM_LENGTHS
    ]
    return rows, word_indices, [words, *stems]


def _iter_labelled_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in iter_slices(batch["text"], SLICE_BYTES):
            yield texts, labels[: len(texts)]
            labels = labels[len(texts) :]
    release_memory()


def _count_forms_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and harmless document counts of each word and stem, one batch per slice."""
    for texts, labels in _iter_labelled_slices(batches):
        rows, word_indices, forms = _tokenize_and_stem(texts)
        rows, word_indices, _ = count_pairs(rows, word_indices)
        encoded = pa.concat_arrays(forms).dictionary_encode()
        terms = (
            encoded.indices.fill_null(-1)
            .to_numpy()
            .reshape(len(forms), -1)[:, word_indices]
        )
        rows, terms, _ = count_pairs(
            np.broadcast_to(rows, terms.shape)[terms >= 0], terms[terms >= 0]
        )
        toxic_counts, harmless_counts = (
            np.bincount(
                terms[labels[rows] == label], minlength=len(encoded.dictionary)
            ).astype(np.int32)
            for label in (1, 0)
        )
        yield pa.record_batch(
            {
                "term": encoded.dictionary,
                "toxic": toxic_counts,
                "harmless": harmless_counts,
            }
        )


def _count_terms_by_label(
    batches: Iterator[pa.RecordBatch], tables: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and harmless document counts of each vocabulary term, one batch per partition.

    The extra term index ``len(vocabulary)`` holds the total document counts.
    """
    vocabulary = tables.value["vocabulary"]
    doc_counts = np.zeros((2, len(vocabulary) + 1), np.int64)
    for texts, labels in _iter_labelled_slices(batches):
        rows, hash_indices, _, hashes = _sparse_term_counts(
            texts, tables.value["forms"]
        )
        terms = _look_up(hashes, vocabulary)[hash_indices]
        np.add.at(
            doc_counts.ravel(),
            labels[rows] * doc_counts.shape[1] + terms,
            (terms < len(vocabulary)).astype(np.int64),
        )
        doc_counts[:, -1] += np.bincount(labels, minlength=2)
    seen_terms = np.flatnonzero(doc_counts.any(axis=0))
    yield pa.record_batch(
        {
            "term": seen_terms,
            "toxic": doc_counts[1, seen_terms],
            "harmless": doc_counts[0, seen_terms],
        }
    )


def _sparse_term_counts(
    texts: pa.Array, informative_forms: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return sparse ``(row, hash index, count)`` term counts and the sorted term hashes they index into."""
    rows, word_indices, forms = _tokenize_and_stem(texts)
    ranks = (
        pc.index_in(pa.concat_arrays(forms), informative_forms)
        .fill_null(len(informative_forms))
        .to_numpy()
    )
    best_ranks = ranks.reshape(len(forms), -1).min(axis=0)
    terms = pc.coalesce(
        informative_forms.take(
            pa.array(best_ranks, mask=best_ranks == len(informative_forms))
        ),
        forms[0],
    )
    hashes, hash_indices = np.unique(_hash_terms(terms), return_inverse=True)
    return *count_pairs(rows, hash_indices[word_indices]), hashes


def _hash_terms(terms: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, terms.cast(pa.binary()).to_numpy(False)), np.uint64
    ).view(np.int64)


def _look_up(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return each hash's index in the vocabulary, or ``len(vocabulary)`` if it is missing."""
    indices = vocabulary.searchsorted(hashes)
    return np.where(
        vocabulary.searchsorted(hashes, "right") > indices, indices, len(vocabulary)
    )


def _count_terms(
    slices_of_texts: Iterator[pa.Array], tables: Broadcast
) -> Iterator[pa.Array]:
    for texts in slices_of_texts:
        rows, hash_indices, counts, hashes = _sparse_term_counts(
            texts, tables.value["forms"]
        )
        entries = pa.StructArray.from_arrays(
            [hashes[hash_indices], counts], ["term", "count"]
        )
        yield pa.ListArray.from_arrays(
            rows.searchsorted(np.arange(len(texts) + 1)), entries
        )


def _unpack_term_counts(counts: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten the output of :func:`_count_terms` into ``(row, hash, count)`` arrays."""
    return tuple(
        column.to_numpy()
        for column in (pc.list_parent_indices(counts), *counts.flatten().flatten())
    )


def _build_unit_vectors(
    rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, tables: dict
) -> tuple[np.ndarray, ...]:
    return _weight_and_normalize(
        rows, _look_up(hashes, tables["vocabulary"]), counts, tables
    )


def _weight_and_normalize(
    rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, tables: dict
) -> tuple[np.ndarray, ...]:
    """Return L2-normalised TF-IDF vectors as sparse ``(row, term, weight)`` arrays."""
    weights = (1 + np.log(counts)) * tables["weights"][terms]
    return rows, terms, weights / np.sqrt(np.bincount(rows, weights * weights))[rows]


def _find_nearest_neighbors(
    vectors: tuple[np.ndarray, ...], n_rows: int, tables: dict, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the terms, nearest examples and cosine similarities for each of the ``n_rows`` sparse rows."""
    index = BlockMaxIndex(*tables["index"])
    rows, terms, weights = vectors
    boundaries = rows.searchsorted(np.arange(1, n_rows))
    for row_terms, row_weights in zip(
        np.split(terms, boundaries), np.split(weights, boundaries)
    ):
        yield row_terms, *index.nearest(row_terms, row_weights, k)


def _weighted_vote(labels: np.ndarray, cosines: np.ndarray) -> float:
    weights = cosines * cosines
    return weights @ labels / (weights.sum() + PRIOR_WEIGHT)


def _score_texts(
    slices_of_texts: Iterator[pa.Array], tables: Broadcast, k: int
) -> Iterator[pa.Array]:
    term_names, ids, labels = (
        tables.value[name] for name in ("names", "doc_id", "label")
    )
    is_informative = np.isin(np.arange(len(tables.value["weights"])), list(term_names))
    list_fields = {
        "terms": pa.string(),
        "ids": pa.int64(),
        "labels": pa.int32(),
        "cosines": pa.float64(),
    }
    prediction_type = pa.struct(
        [
            ("vote", pa.float64()),
            *((name, pa.list_(dtype)) for name, dtype in list_fields.items()),
        ]
    )
    for texts in slices_of_texts:
        rows, hash_indices, counts, hashes = _sparse_term_counts(
            texts, tables.value["forms"]
        )
        vectors = _weight_and_normalize(
            rows,
            _look_up(hashes, tables.value["vocabulary"])[hash_indices],
            counts,
            tables.value,
        )
        predictions = [
            (
                _weighted_vote(labels[neighbors], cosines),
                list(map(term_names.get, terms[is_informative[terms]])),
                ids[neighbors],
                labels[neighbors],
                cosines,
            )
            for terms, neighbors, cosines in _find_nearest_neighbors(
                vectors, len(texts), tables.value, k
            )
        ]
        yield pa.array(predictions, prediction_type)


def _leave_one_out_votes(
    batches: Iterator[pa.RecordBatch], tables: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    """Compute each example's vote from its nearest neighbours, excluding the example itself."""
    labels = tables.value["label"]
    text_hashes = tables.value["lot"]
    for batch in batches:
        matches = _find_nearest_neighbors(
            _build_unit_vectors(*_unpack_term_counts(batch["counts"]), tables.value),
            len(batch),
            tables.value,
            k + 1,
        )
        votes = []
        for text_hash, (_, neighbors, cosines) in zip(
            batch["lot"].to_pylist(), matches
        ):
            other_indices = np.flatnonzero(text_hashes[neighbors] != text_hash)[:k]
            votes.append(
                _weighted_vote(labels[neighbors[other_indices]], cosines[other_indices])
            )
        yield pa.record_batch(
            {"vote": pa.array(votes, pa.float64()), "label": batch["label"]}
        )
