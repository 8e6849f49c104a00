"""Tests that sketches estimate Jaccard similarity and duplicate groups match a brute-force all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tallyhouse.llm.overlaps import compute_overlap_matrix, build_shingle_postings
from tallyhouse.llm.sketches import compute_fast_sketches, hash_shingles
from tallyhouse.llm.slabs import TextChunk
from tallyhouse.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    make_random_text,
    find_component_min_ids,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicates(rows):
    sets = [shingles(text) for _, text in rows]
    postings = defaultdict(list)
    for i, shingle_set in enumerate(sets):
        for shingle in shingle_set if rows[i][0] is not None else ():
            postings[shingle].append(i)
    overlaps = Counter(
        pair for indices in postings.values() for pair in combinations(indices, 2)
    )
    edges = [
        (rows[a][0], rows[b][0])
        for (a, b), n in overlaps.items()
        if 4 * n >= 3 * len(sets[a] | sets[b])
    ]
    min_ids = find_component_min_ids(edges)
    return [
        (row[0], len(shingle_set), min_ids.get(row[0], row[0]), row[0] not in min_ids)
        for row, shingle_set in zip(rows, sets)
    ]


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def assign_random_ids(texts):
    return list(zip(random.Random(1).sample(range(-500, 5000), len(texts)), texts))


@pytest.fixture
def verified_texts(monkeypatch):
    """Record the number of texts passed to each ``_verify`` call."""
    row_counts, verify = [], near_duplicates._verify

    def spy_verify(rows, *args):
        row_counts.append(rows.count())
        return verify(rows, *args)

    monkeypatch.setattr(near_duplicates, "_verify", spy_verify)
    return row_counts


def test_hashed_shingles_and_exact_overlaps_match_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A  b c d e",
        "a b c d e a b c d e f",
        "b c d e a",
        "X",
        "a b c d",
    ]
    texts += [
        apply_random_edits(make_random_text(0, 1500), seed % 20, 5)
        for seed in range(30)
    ]
    sets = list(map(shingles, texts))
    chunk = TextChunk.of(pa.array(texts))
    expected = np.array([[len(a & b) for a in sets] for b in sets])
    hashes, offsets = hash_shingles(chunk, 5)
    hash_sets = [set(hashes[start:end]) for start, end in pairwise(offsets)]
    np.testing.assert_equal(
        [[len(a & b) for a in hash_sets] for b in hash_sets], expected
    )
    np.testing.assert_equal(
        np.triu(
            compute_overlap_matrix(*build_shingle_postings(chunk, 5), len(texts)), 1
        ),
        np.triu(expected, 1),
    )


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_sketches_estimate_jaccard_within_minhash_variance(union):
    elements = np.random.default_rng(union).integers(
        0, 1 << 63, (300, union), np.uint64
    )
    full_sketches, subset_sketches = (
        compute_fast_sketches(elements[:, :size].ravel(), np.arange(301) * size, 160)
        for size in (union, union * 3 // 4)
    )
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.var() < 1.25 * 0.75 * 0.25 / 160


def test_single_shingle_fills_every_bin():
    sketches = compute_fast_sketches(np.arange(50, dtype=np.uint64), np.arange(51), 160)
    assert (sketches[1:] == sketches[:-1]).mean() < 0.001


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    words = make_random_text(1, 400).split()
    texts = [
        " ".join(words[:34]),
        " ".join(words[:44]),
        " ".join(words[50:83]),
        " ".join(words[50:93]),
    ]
    rows = assign_random_ids(
        [
            *texts,
            *(" ".join(words[start : start + 100]) for start in range(100, 300, 10)),
        ]
    )
    expected = brute_force_duplicates(rows)
    assert len({component for _, _, component, _ in expected}) == 4
    assert_rows(find_near_duplicates(documents(spark, rows)), expected)


def test_sparse_cluster_is_resolved_across_tiles_without_broadcast_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 4000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    texts = [make_random_text(2, 150)]
    for seed in range(120):
        texts.append(
            apply_random_edits(
                random.Random(seed).choice(texts[:12]), seed, 3 + seed % 4
            )
        )
    rows = assign_random_ids(texts[1:])
    assert_rows(
        find_near_duplicates(documents(spark, rows)), brute_force_duplicates(rows)
    )


def test_verification_is_linear_for_large_clusters_and_shared_passages(
    spark, monkeypatch, verified_texts
):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 8000)
    passage = make_random_text(3, 60)
    prefixed_texts = [
        f"{passage} {make_random_text(seed, 6 + seed % 20)}" for seed in range(100, 350)
    ]
    rows = assign_random_ids(
        [
            *prefixed_texts,
            *(
                apply_random_edits(make_random_text(4, 80), seed, 1)
                for seed in range(200)
            ),
            *["same"] * 200,
        ]
    )
    assert_rows(
        find_near_duplicates(documents(spark, rows)), brute_force_duplicates(rows)
    )
    assert sum(verified_texts) < 2 * len(rows)


def test_exact_duplicate_rows_are_verified_once(spark, verified_texts):
    actual = find_near_duplicates(
        documents(
            spark,
            [(1, make_random_text(5, 50)), *[(2, make_random_text(5, 51))] * 5000],
        )
    )
    assert_rows(actual, [(1, 46, 1, True), *[(2, 47, 1, False)] * 5000])
    assert verified_texts == [2]


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (30, "X"),
        (31, None),
        (32, "OTHER"),
        (33, "no id"),
        (None, "no id"),
        (34, make_random_text(0, 240_000)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert_rows(find_near_duplicates(docs), brute_force_duplicates(rows))
    deduplicated = drop_near_duplicates(docs)
    rows.remove((21, "twice"))
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [row for row in rows if row[0] not in (30, 32, 34)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.9])
def test_lsh_band_count_is_minimal_for_target_false_negative_rate(threshold):
    band_miss_rate = 1 - threshold**4
    assert (
        1e-6 * band_miss_rate
        < band_miss_rate ** SimilarityConfig(threshold).n_bands
        <= 1e-6
    )
