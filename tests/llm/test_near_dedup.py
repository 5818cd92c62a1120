"""Tests for near-duplicate detection against a brute-force reference, and for SuperMinHash signature statistics."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from duskwatt.llm import near_dedup
from duskwatt.llm.near_dedup import drop_near_duplicates, near_duplicates
from duskwatt.llm.superminhash import SLOTS, Similarity, compute_signatures
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_input_columns_preserved,
    random_words,
    prose,
    projected_row_counts,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_dedup(rows, shingle_size, threshold_pct):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    labels = list(range(len(rows)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if labels[a] != labels[b] and 0 < threshold_pct * max(
            len(left), len(right)
        ) <= 100 * min(len(left), len(right)):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_pct * (
                len(left) + len(right) - intersection_size
            ):
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    min_id_by_label = {}
    for doc_id, label in sorted(
        (row[0], label)
        for row, label in zip(rows, labels, strict=True)
        if row[0] is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    return Counter(
        (
            doc_id,
            len(shingles),
            min_id_by_label.get(label),
            doc_id == min_id_by_label.get(label),
        )
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels, strict=True)
    )


def edited(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return words


def near_threshold_corpus():
    """Build a corpus with similarities close to the threshold.

    It contains variants of one text, a chain of edits with dissimilar endpoints, and texts that share a passage.
    """
    rng = Random(3)
    base_words, chain_words, passage = (
        random_words(rng, count) for count in (120, 100, 70)
    )
    texts = [edited(rng, base_words, rng.randrange(1, 6)) for _ in range(150)]
    for _ in range(80):
        texts.append(chain_words := edited(rng, chain_words, 2))
    texts += [passage + random_words(rng, rng.randrange(4, 30)) for _ in range(70)]
    rng.shuffle(texts)
    return [(n, " ".join(words)) for n, words in enumerate(texts)]


@pytest.mark.parametrize("block_shingles", [12_000, 10**9])
def test_components_match_brute_force_regardless_of_block_size(docs_of, block_shingles):
    rows = near_threshold_corpus()
    result_df = near_duplicates(docs_of(rows), Similarity(3, 85), block_shingles)
    assert projected_row_counts(result_df, *COLUMNS) == brute_force_near_dedup(
        rows, 3, 85
    )


def templated_corpus(n_docs):
    """Build texts that are 80% template (below the similarity threshold), plus a near duplicate of every fifth one."""
    rng = Random(5)
    template = random_words(rng, 160)
    texts = [template + random_words(rng, 40) for _ in range(n_docs)]
    texts += [edited(rng, words, 2) for words in texts[::5]]
    return [(n, " ".join(words)) for n, words in enumerate(texts)]


def test_shared_template_does_not_trigger_all_pairs_comparison(docs_of, monkeypatch):
    original_verify = near_dedup._verified
    tile_row_counts = []

    def verify_spy(tiles_df, similarity):
        tile_row_counts.append(tiles_df.count())
        return original_verify(tiles_df, similarity)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    rows = templated_corpus(500)
    result_df = near_duplicates(docs_of(rows), Similarity(3, 85), block_shingles=12_000)
    assert projected_row_counts(result_df, *COLUMNS) == brute_force_near_dedup(
        rows, 3, 85
    )
    # The corpus spans 60 blocks, and each document shares a bucket with nearly every block.
    assert sum(tile_row_counts) < 4 * len(rows)


def test_finds_pair_at_exact_threshold_among_many_candidates(docs_of):
    template = [f"t{n}" for n in range(170)]
    suffixes = [[f"e{n}x{i}" for i in range(16)] for n in range(150)]
    suffixes += [[f"a{i}" for i in range(15)], [f"b{i}" for i in range(15)]]
    rows = [(n, " ".join(template + suffix)) for n, suffix in enumerate(suffixes)]
    result_df = near_duplicates(docs_of(rows), Similarity(1, 85), block_shingles=5_000)
    assert projected_row_counts(
        result_df.filter("NOT kept"), "doc_id", "component_id"
    ) == Counter([(151, 150)])


def test_applies_exact_threshold_and_handles_edge_cases(docs_of):
    words = [f"w{n}" for n in range(22)]
    long_text = prose(1, 150_000)
    rows = [(1, " ".join(words)), (2, " ".join(words[:19])), (3, " ".join(words[4:]))]
    rows += [
        (4, "Two  WORDS"),
        (5, "two\nwords "),
        (6, "two"),
        (7, "É"),
        (8, "é"),
        (9, long_text),
        (10, long_text + " more"),
    ]
    rows += [(None, "two words"), *EDGE_CASE_DOCS]
    actual = projected_row_counts(
        near_duplicates(docs_of(rows), Similarity(3, 85)), *COLUMNS
    )
    assert actual == brute_force_near_dedup(rows, 3, 85)
    assert {
        (2, 17, 1, False),
        (3, 16, 3, True),
        (5, 1, 4, False),
        (8, 1, 8, True),
        (9002, 0, 9002, True),
    } < set(actual)


def test_keeps_one_document_per_component(docs_of):
    text = prose(1, 300)
    docs_df = docs_of(
        [
            (4, text),
            (2, text + " Extra."),
            (3, text),
            (3, prose(2)),
            (None, text),
            (5, None),
            (6, None),
        ]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert_input_columns_preserved(deduped_df, docs_df)
    assert projected_row_counts(deduped_df, "doc_id", "text") == Counter(
        [(2, text + " Extra."), (3, prose(2)), (5, None), (6, None)]
    )


def test_early_termination_matches_minimum_of_singleton_signatures():
    elements = np.arange(1, 301, dtype=np.uint64)
    singleton_signatures = compute_signatures(elements, np.ones(300, int))
    assert (np.sort(singleton_signatures >> 32) == np.arange(SLOTS)).all()
    assert (
        compute_signatures(elements, np.array([300]))
        == singleton_signatures.min(axis=0)
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(2**63, size=(600, 40), dtype=np.uint64)
    left, right = (
        compute_signatures(subset.ravel(), np.full(600, 30))
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / SLOTS
