"""Tests for quality signals against a reference implementation, and the label model on synthetic and labelled data."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from duskwatt.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from duskwatt.llm.quality import drop_low_quality, score_quality
from duskwatt.llm.queries import quality_verdicts
from duskwatt.sources.tables import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_input_columns_preserved,
    prose,
    projected_row_counts,
    split_words,
)

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_signals_match_reference(docs_of):
    rng = Random(1)
    fragments = ["a", "b", "ab", "😀", "#", " ", " ", " ", "\n", "\r", "\t", "\u00a0"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(200)))) for n in range(200)
    ]
    # Include enough trigrams to cause collisions in the partial hash used as the sort key.
    rows += [(500, prose(0, 300_000)), (501, "spam " * 50_000), *EDGE_CASE_DOCS]
    scored_df, _ = score_quality(docs_of(rows))
    assert projected_row_counts(scored_df, "doc_id", *SIGNALS) == Counter(
        (doc_id, *reference_signals(text)) for doc_id, text in rows
    )


def test_base_filter_requires_fifty_words_with_at_most_half_repeated(docs_of):
    words = [f"w{n}" for n in range(50)]
    texts = [words[:49], words, words[:25] + ["x"] * 25, words[:24] + ["x"] * 26]
    scored_df, _ = score_quality(
        docs_of([(n, " ".join(text)) for n, text in enumerate(texts)])
    )
    assert set(projected_row_counts(scored_df, "doc_id", "base_failed")) == {
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    }


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = rng.random(20_000) < 0.7
    is_correct = rng.random((len(true_labels), 5)) < accuracies
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == true_labels[:, None], GOOD, BAD),
    )
    model = fit_label_model(
        create_local_dataframe(
            spark, [(row,) for row in votes.tolist()], "votes array<int>"
        ),
        5,
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.04)
    assert model.shares[GOOD] == pytest.approx(0.7, abs=0.04)


def test_drops_low_quality_documents_but_tolerates_single_bad_vote(docs_of):
    # Generate low-quality documents by corrupting clean prose in three different ways.
    corruptions = (
        lambda word: word.upper() + "!!",
        lambda word: word + "###",
        lambda word: word.strip(".") + "ix |",
    )
    low_quality_rows = [
        (100 + n, " ".join(map(corruptions[n % 3], prose(n).split()))) for n in range(9)
    ]
    flagged_row = (99, prose(99) + "\nBack to the top." * 3)
    docs_df = docs_of(
        [(n, prose(n)) for n in range(60)]
        + [flagged_row]
        + low_quality_rows
        + EDGE_CASE_DOCS
    )
    assert BAD in score_quality(docs_df)[0].filter("doc_id = 99").first()["votes"]
    filtered_df = drop_low_quality(docs_df)
    assert_input_columns_preserved(filtered_df, docs_df)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [*range(60), 99]


def test_keeps_all_documents_in_clean_corpus(docs_of):
    assert (
        drop_low_quality(
            docs_of([(n, prose(n, 60 + 7 * n)) for n in range(200)])
        ).count()
        == 200
    )


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    confusion_matrix = projected_row_counts(
        verdicts_df.join(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"),
        "quality",
        "kept",
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
