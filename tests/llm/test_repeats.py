"""Tests for repeated substring removal and maximal repeat detection against brute-force references."""

from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from duskwatt.llm.repeats import remove_repeats, find_repeat_groups
from duskwatt.llm.suffix_array import find_maximal_repeats
from tests.llm.texts import EDGE_CASE_DOCS, prose


def reference_remove_repeats(rows, min_length):
    """Remove repeats by brute force and return a Counter of `(doc_id, byte length, removed spans, retained bytes)`."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts, strict=True):
        spans, retained_bytes = [], bytearray(text)
        for i in range(len(text) - min_length + 1):
            if window_counts[text[i : i + min_length]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and i <= spans[-1][1] else i,
                        i + min_length,
                    )
                )
        for start, end in reversed(spans):
            del retained_bytes[start:end]
        results[doc_id, len(text), tuple(spans), bytes(retained_bytes)] += 1
    return results


def removed(docs_df, *args):
    rows = remove_repeats(docs_df, *args).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in rows
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.lists(st.sampled_from(b"\0a\xff"), min_size=3).map(bytes),
        st.integers(1, 2),
        min_size=1,
    )
)
def test_finds_only_maximal_repeats_with_all_occurrences(text_counts):
    occurrences_by_substring = defaultdict(list)
    for i, text in enumerate(Counter(text_counts).elements()):
        with_sentinels = [("start", i), *text, ("end", i)]
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                occurrences_by_substring[text[start:end]].append(
                    (text, start, with_sentinels[start], with_sentinels[end + 1])
                )
    expected = {
        (text, start, len(substring))
        for substring, occurrences in occurrences_by_substring.items()
        if len({occurrence[2] for occurrence in occurrences}) > 1
        and len({occurrence[3] for occurrence in occurrences}) > 1
        for text, start, _, _ in occurrences
    }
    table = pa.table(
        {
            "key": list(text_counts),
            "bytes": list(text_counts),
            "copies": list(text_counts.values()),
        }
    )
    rows = find_maximal_repeats(table, 3, nested=True).to_pylist()
    assert Counter(
        (row["key"], row["start"], row["length"]) for row in rows
    ) == Counter(expected)


def test_remove_repeats_matches_reference(docs_of):
    passage = prose(1)
    other_passage = prose(2)
    long_text = prose(3, 40_000)
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"<{other_passage[:199]}>"),
        (4, f"[{other_passage[:199]}]"),
        (5, other_passage[300:400]),
        (6, other_passage[400:500]),
        (7, other_passage[300:500]),
        (8, "a" * 200),
        (9, "b" * 201),
        (10, "é😀" * 20_000),
        (11, f"{prose(4)} and again {prose(4)} the end"),
        (12, long_text),
        (13, f"{long_text[32_700:33_000]}|{long_text[-250:]}"),
        (14, prose(5)),
        (14, prose(5)),
        (None, f"é{prose(6)}"),
        (15, f"©{prose(6)}"),
        *EDGE_CASE_DOCS,
    ]
    assert removed(docs_of(rows)) == reference_remove_repeats(rows, 200)


def test_repartitions_skewed_anchors_without_missing_repeats(docs_of):
    rng = Random(4)

    def random_padding():
        return "".join(rng.choices("abc", k=rng.randrange(30)))

    rows = [
        (n, f"{random_padding()} common line {random_padding()}") for n in range(400)
    ]
    assert removed(docs_of(rows), 20, 5) == reference_remove_repeats(rows, 20)


def test_repeat_group_lists_every_occurrence_of_its_substring(docs_of):
    passage = prose(1)
    texts = {
        n: f"{prose(10 + n, 20)}{passage[7 * n : 600 - 5 * n]}{prose(30 + n, 20)}"
        for n in range(8)
    }
    groups = defaultdict(set)
    for row in find_repeat_groups(docs_of(texts.items())).collect():
        groups[row.group, texts[row.doc_id][row.start : row.start + row.length]].add(
            (row.doc_id, row.start)
        )
    assert len({group for group, _ in groups}) == len(groups)
    assert max(map(len, groups.values())) == 8
    for (_, substring), occurrences in groups.items():
        assert len(substring) >= 200 and len(occurrences) > 1
        assert occurrences == {
            (n, text.index(substring)) for n, text in texts.items() if substring in text
        }


def test_long_repeat_forms_single_full_length_group(docs_of):
    passage = prose(1, 900)
    short_passage = prose(2, 60)
    duplicate_text = prose(3)
    rows = [
        (1, f"a{passage}b{short_passage}"),
        (2, f"cc{passage}d{passage}"),
        (3, f"{passage}e{short_passage}f"),
        (4, duplicate_text),
        (5, duplicate_text),
    ]
    groups = defaultdict(set)
    for row in find_repeat_groups(docs_of(rows)).collect():
        groups[row.group, row.length].add((row.doc_id, row.start))
    passage_length = len(passage)
    assert sorted(
        (length, sorted(occurrences)) for (_, length), occurrences in groups.items()
    ) == [
        (len(short_passage), [(1, passage_length + 2), (3, passage_length + 1)]),
        (len(duplicate_text), [(4, 0), (5, 0)]),
        (passage_length, [(1, 1), (2, 2), (2, passage_length + 3), (3, 0)]),
    ]
