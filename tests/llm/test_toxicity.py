"""Tests that block-max search is exact and that the toxicity model generalizes to unseen text."""

import random
import zlib

import numpy as np
import pytest

from tallyhouse.llm import term_selection
from tallyhouse.llm.block_max import NO_EXAMPLE, BlockMaxIndex, SparseRows
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tallyhouse.runtime import create_literal_df
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows

# These insults are synthetic test data.
INSULTS = ("grobnak", "zwörf", "plurg", "ШМЯК")


def make_toxic_text(seed):
    return f"{make_random_text(seed, 60)} {'—'.join(random.Random(seed).choices(INSULTS, k=3))}!"


def labels(spark, rows):
    return create_literal_df(spark, "doc_id bigint, toxic int", list(rows))


def to_sparse_rows(matrix):
    return SparseRows(len(matrix), *np.nonzero(matrix), matrix[np.nonzero(matrix)])


def random_unit_rows(seed, n_rows):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, 4, (n_rows, 40)) * (rng.random((n_rows, 40)) < 0.06)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_toxic_text(seed) if seed % 5 == 0 else make_random_text(seed, 60))
        for seed in range(600)
    ]
    near_duplicates = [
        (1000 + i, f"{make_toxic_text(0)} bystander {i}") for i in range(300)
    ]
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 1000))
        for doc_id, _ in rows + near_duplicates
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, *near_duplicates, *rows[:9], (None, "x"), (601, None)])
    )
    edge_case_labels = [*label_rows[:9], (None, 1), (1, None), (601, 0), (9999, 1)]
    return fit_toxicity(
        docs_df,
        with_clashing_columns(labels(spark, label_rows + edge_case_labels)),
        max_examples=800,
    )


@pytest.mark.parametrize("n_examples", [0, 20, 3000])
def test_index_returns_exact_nearest_neighbors(n_examples):
    examples = random_unit_rows(0, n_examples)
    queries = random_unit_rows(1, 200)
    neighbors, cosines = BlockMaxIndex.of(to_sparse_rows(examples), 40).nearest(
        to_sparse_rows(queries), k=7
    )
    for indices, scores, exact_scores in zip(
        neighbors, cosines, (queries @ examples.T).round(10)
    ):
        expected_indices = [
            i
            for i in np.argsort(-exact_scores, kind="stable")[:7]
            if exact_scores[i] > 0
        ]
        assert indices.tolist() == expected_indices + [NO_EXAMPLE] * (
            7 - len(expected_indices)
        )
        assert scores[: len(expected_indices)] == pytest.approx(
            exact_scores[expected_indices]
        )


def test_search_prunes_most_blocks(monkeypatch):
    index = BlockMaxIndex.of(to_sparse_rows(random_unit_rows(0, 20_000)), 40)
    visit_counts = []
    original_score_blocks = BlockMaxIndex._score_blocks

    def spy_score_blocks(self, queries, blocks):
        visit_counts.append(len(np.unique(queries.rows)))
        return original_score_blocks(self, queries, blocks)

    monkeypatch.setattr(BlockMaxIndex, "_score_blocks", spy_score_blocks)
    index.nearest(to_sparse_rows(np.eye(40)), k=7)
    assert sum(visit_counts) < 0.1 * 40 * len(index.examples)


def test_classifies_unseen_texts_with_evidence(spark, model):
    assert len(model.doc_ids) <= 800
    texts = [
        make_toxic_text(7001).upper(),
        f"{make_random_text(7002, 60)} bystander",
        f"{make_random_text(1, 300)} {make_toxic_text(7003)}",
    ]
    predictions = [
        row.toxicity
        for row in score_toxicity(documents(spark, enumerate(texts)), model).collect()
    ]
    assert [round(prediction.score, 1) for prediction in predictions] == [1, 0, 1]
    assert all(
        example.toxic and (example.doc_id % 5 == 0 or example.doc_id >= 1000)
        for example in predictions[0].evidence
    )
    cosines = [example.cosine for example in predictions[0].evidence]
    assert len(cosines) == model.k and cosines == sorted(cosines, reverse=True)


def test_selects_all_significant_terms_as_features(spark):
    n_toxic_terms = 17_000
    examples_df = spark.range(60).selectExpr(
        "id AS doc_id",
        "id < 30 AS toxic",
        "id % 5 AS fold",
        f"if(id < 30, sequence(1L, {n_toxic_terms}), sequence(-1L, -{n_toxic_terms})) AS term",
        f"array_repeat(1, {n_toxic_terms}) AS count",
    )
    assert [len(terms) for terms in term_selection.select_terms(examples_df)] == [
        n_toxic_terms
    ] * 6


def test_detects_toxicity_with_large_insult_vocabulary(spark):
    # These insults are synthetic test data.
    def make_insults(group_id):
        return " ".join(f"q{100 * group_id + i}" for i in range(100))

    toxic_rows = [
        (seed, f"{make_random_text(seed, 60)} {make_insults(seed % 30)}")
        for seed in range(600)
        if seed < 300 or seed % 30 < 15
    ]
    rows = [
        *toxic_rows,
        *((seed, make_random_text(seed, 160)) for seed in range(-2500, -1000)),
    ]
    fitted_model = fit_toxicity(
        documents(spark, rows),
        labels(spark, [(doc_id, int(doc_id >= 0)) for doc_id, _ in rows]),
    )
    assert drop_toxic(documents(spark, toxic_rows[:30]), fitted_model).count() == 0


def get_sampled_ids(spark, texts):
    labels_df = labels(spark, [(doc_id, 1) for doc_id in range(len(texts))])
    examples_df = term_selection.sample_examples(
        documents(spark, enumerate(texts)), labels_df, len(texts)
    )
    return sorted(row.doc_id for row in examples_df.collect())


def test_sampling_keeps_partial_overlaps_and_removes_duplicates(spark):
    texts = [
        f"{make_random_text(0, 40)} {make_random_text(seed, 15)}"
        for seed in range(1, 301)
    ]
    sampled_ids = get_sampled_ids(
        spark, [*texts, *texts, *(f"{text} too" for text in texts)]
    )
    assert len(sampled_ids) == 300 and sampled_ids == list(range(300))


def test_sampling_drops_only_near_duplicates_of_retained_examples(spark):
    # Each text has a similarity of 0.82 to the next, and of 0.67 to the one after that.
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 104))
        for start in range(0, 50, 10)
    ]
    assert get_sampled_ids(spark, texts) == [0, 2, 4]


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    docs_df = with_clashing_columns(
        documents(spark, [*make_edge_case_rows(), (99, make_toxic_text(99))])
    ).selectExpr("*", "1 AS toxicity")
    assert_rows(drop_toxic(docs_df, model), docs_df.where("doc_id IS DISTINCT FROM 99"))


def test_empty_training_set_produces_neutral_score(spark):
    empty_df = documents(spark, [])
    empty_model = fit_toxicity(empty_df, labels(spark, []))
    assert score_toxicity(empty_df, empty_model).collect() == []
    assert_rows(
        score_toxicity(documents(spark, [(1, "a")]), empty_model).select("toxicity.*"),
        [(0.5, [])],
    )
