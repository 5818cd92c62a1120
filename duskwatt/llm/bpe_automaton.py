"""Byte-pair merges compiled into a deterministic automaton over tokens (Berglund, Martens and van der Merwe, 2024).

The automaton accepts only the token sequences that the merges can produce, so each word has exactly one path.
It starts as a single state with a self-loop per symbol. Each merge `left + right -> merged` is then applied in order:

1. every state with an outgoing `left` arc gains a `merged` arc to the target state of `right`;
2. all `left` arcs are redirected to a new copy of their target state that has no `right` arc.

All arcs with the same label share a target, so the transition table stores only that target and each state's excluded
labels. Labels are numbered so that a token and the tokens that later inherit its arcs are consecutive. Each merge then
excludes one contiguous range, and the table is a single sorted list of range bounds.
"""

from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

START = 0

# A symbol is a byte value. This offset is added to a word's last byte if the vocabulary marks word ends.
WORD_END = 256

_FEW_WORDS = 32

Merge = tuple[int, int, int]


class _TokenTrie:
    """A trie of the tokens' symbols. Edges are stored in a bitmap, and an edge's rank is its child node's index."""

    def __init__(self, spellings: Mapping[int, tuple[int, ...]], no_token: int):
        token_by_spelling = {spelling: token for token, spelling in spellings.items()}
        prefixes = {
            spelling[:length]
            for spelling in token_by_spelling
            for length in range(len(spelling) + 1)
        }
        node_by_prefix = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        edges = np.array(
            [
                node_by_prefix[prefix[:-1]] * 2 * WORD_END + prefix[-1]
                for prefix in node_by_prefix
                if prefix
            ]
        )
        self._edges = np.zeros(len(node_by_prefix) * 2 * WORD_END // 64, np.uint64)
        np.bitwise_or.at(
            self._edges, edges >> 6, np.uint64(1) << (edges & 63).astype(np.uint64)
        )
        counts = np.bitwise_count(self._edges)
        self._edges_before = np.cumsum(counts, dtype=np.int32) - counts

        longest_match = [no_token]
        self.shorter = np.full(no_token + 1, no_token, np.int32)
        for prefix in list(node_by_prefix)[1:]:
            parent_match = longest_match[node_by_prefix[prefix[:-1]]]
            longest_match.append(token_by_spelling.get(prefix, parent_match))
            if prefix in token_by_spelling:
                self.shorter[token_by_spelling[prefix]] = parent_match
        self._longest = np.array(longest_match, np.int32)

    def longest_from(self, symbols: np.ndarray, is_word_end: np.ndarray) -> np.ndarray:
        """Return the longest token matching at each position, within its word. `shorter` gives the next longest."""
        nodes = np.zeros(len(symbols), np.int64)
        starts = np.arange(len(symbols))
        depth = 0
        while len(starts):
            edges = nodes[starts] * (2 * WORD_END) + symbols[starts + depth]
            bits_up_to_edge = self._edges[edges >> 6] << (63 - (edges & 63)).view(
                np.uint64
            )
            matched = np.flatnonzero(bits_up_to_edge >> 63)
            starts = starts[matched]
            nodes[starts] = self._edges_before[edges[matched] >> 6] + np.bitwise_count(
                bits_up_to_edge[matched]
            )
            starts = starts[~is_word_end[starts + depth]]
            depth = depth + 1
        return self._longest[nodes]


@dataclass(frozen=True)
class TokenAutomaton:
    """The automaton's lookup tables. Tables indexed by token have an extra entry for the `no_token` sentinel.

    Attributes:
        size, target, number: Each token's length in symbols, the target state of its arcs, and its label number.
        gaps: State `s` excludes label number `n` if an odd number of these bounds are <= `s * len(number) + n`.
    """

    spellings: _TokenTrie
    marks_word_ends: bool
    size: np.ndarray
    target: np.ndarray
    number: np.ndarray
    gaps: np.ndarray

    @property
    def no_token(self) -> int:
        return len(self.size) - 1

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        flat_indices = (states * len(self.number) + self.number[tokens]).astype(
            self.gaps.dtype
        )
        return (np.searchsorted(self.gaps, flat_indices, "right") & 1 == 0) & (
            self.size[tokens] > 0
        )

    def encode(
        self, word_bytes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, returning a flat array of token ids and each word's offset into it.

        All words advance in lockstep. Each tries its longest matching token first and backtracks at a dead end. Every
        prefix also has a unique path, so no position is reached twice and the running time is linear.
        """
        is_word_end = np.zeros(len(word_bytes), bool)
        is_word_end[offsets[1:] - 1] = True
        longest_match = self.spellings.longest_from(
            word_bytes + is_word_end * (WORD_END * self.marks_word_ends), is_word_end
        )
        longest_match = np.append(longest_match, self.no_token)
        is_word_start = np.r_[True, is_word_end]

        # Each selected token is recorded at the position of its last symbol.
        selected = np.full(len(word_bytes), self.no_token)
        positions = offsets[:-1]
        tokens = longest_match[positions]
        while len(positions) > _FEW_WORDS:
            prev_tokens = selected[positions - 1]
            advance = self.has_arc(
                np.where(is_word_start[positions], START, self.target[prev_tokens]),
                tokens,
            )
            backtrack = tokens == self.no_token
            selected[positions[backtrack] - 1] = self.no_token
            positions = (
                positions
                + self.size[tokens] * advance
                - self.size[prev_tokens] * backtrack
            )
            selected[positions[advance] - 1] = tokens[advance]
            tokens = np.where(
                advance,
                longest_match[positions],
                self.spellings.shorter[np.where(backtrack, prev_tokens, tokens)],
            )
            is_active = ~(advance & is_word_start[positions])
            positions = positions[is_active]
            tokens = tokens[is_active]
        for position, token in zip(positions.tolist(), tokens.tolist(), strict=True):
            self._finish(
                position,
                token,
                *map(memoryview, (longest_match, is_word_start, selected))
            )

        token_ends = np.flatnonzero(selected != self.no_token)
        return selected[token_ends], np.searchsorted(token_ends, offsets)

    def _finish(
        self,
        position: int,
        token: int,
        longest_match: memoryview,
        is_word_start: memoryview,
        selected: memoryview,
    ) -> None:
        """Finish encoding one word in a scalar loop, avoiding array overhead for the few long words that remain."""
        tables = (
            self.size,
            self.target,
            self.number,
            self.gaps,
            self.spellings.shorter,
        )
        (size, target, number, gaps, shorter), no_token = (
            map(memoryview, tables),
            self.no_token,
        )
        while True:
            prev_token = selected[position - 1]
            state = START if is_word_start[position] else target[prev_token]
            if token == no_token:
                selected[position - 1] = no_token
                position = position - size[prev_token]
                token = shorter[prev_token]
            elif bisect_right(gaps, state * len(number) + number[token]) & 1:
                token = shorter[token]
            else:
                position += size[token]
                selected[position - 1], token = token, longest_match[position]
                if is_word_start[position]:
                    return


class _MergeStates:
    """The n-th merge creates state `n`: a copy of state `original[n]` excluding label numbers `low[n]:high[n]`."""

    def __init__(self, num_tokens: int, merges: Sequence[Merge]):
        subtree_sizes = [1] * num_tokens
        for left, _, merged in reversed(merges):
            subtree_sizes[left] += subtree_sizes[merged]
        root_sizes = np.array(subtree_sizes)
        root_sizes[[merged for _, _, merged in merges]] = 0
        ends = np.cumsum(root_sizes)

        # `number[t]:range_end[t]` covers token t and the tokens that have yet to inherit its arcs.
        self.number = (ends - root_sizes).tolist()
        range_end = ends.tolist()
        self.target = [START] * num_tokens
        states = [(START, 0, 0)]
        for left, right, merged in merges:
            states.append((self.target[left], self.number[right], range_end[right]))
            self.target[merged] = self.target[right]
            self.target[left] = len(states) - 1
            range_end[merged] = range_end[left]
            self.number[merged] = range_end[left] = (
                range_end[left] - subtree_sizes[merged]
            )
        self.original, self.low, self.high = np.array(states).T

    def _ancestry(self, states: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (input indices, states) for `states`, then for each level of their ancestors back to `START`."""
        indices = np.arange(len(states))
        while len(states):
            yield indices, states
            indices = indices[states != START]
            states = self.original[states[states != START]]

    def lacks(self, states: np.ndarray, tokens: Sequence[int]) -> np.ndarray:
        numbers = np.array(self.number)[tokens]
        is_excluded = np.zeros(len(states), bool)
        for indices, ancestors in self._ancestry(states):
            is_excluded[indices] |= (self.low[ancestors] <= numbers[indices]) & (
                numbers[indices] < self.high[ancestors]
            )
        return is_excluded

    def gaps(self, states: np.ndarray) -> np.ndarray:
        """Return the flattened bounds of the label ranges that `states` exclude, merging any that touch or overlap."""
        num_labels = len(self.number)
        levels = list(self._ancestry(states))
        low, high = (
            np.sort(
                np.concatenate(
                    [
                        indices * num_labels + bound[ancestors]
                        for indices, ancestors in levels
                    ]
                )
            )
            for bound in (self.low, self.high)
        )
        starts_new_range = low[1:] > high[:-1]
        bounds = np.column_stack(
            [low[np.r_[True, starts_new_range]], high[np.r_[starts_new_range, True]]]
        ).ravel()
        return bounds.astype(np.min_scalar_type(len(states) * num_labels))


def compile_merges(
    symbols: Mapping[int, int], merges: Sequence[Merge]
) -> TokenAutomaton:
    """Compile an automaton from `symbols` (base token id to symbol) and ranked `(left, right, merged)` merges.

    As in a trained tokenizer, each merge must create a new token from base tokens or the results of earlier merges.
    """
    known_tokens = set(symbols)
    for left, right, merged in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError(
                "Each merge must make a new token from symbols and the tokens of earlier merges"
            )
        known_tokens.add(merged)
    no_token = max(known_tokens) + 1
    merge_states = _MergeStates(no_token + 1, merges)

    # A merge whose tokens can never be adjacent gets no arcs, and neither do merges that depend on it.
    spellings = {token: (symbol,) for token, symbol in symbols.items()}
    unreachable_mask = merge_states.lacks(
        merge_states.original[1:], [right for _, right, _ in merges]
    )
    for (left, right, merged), is_unreachable in zip(
        merges, unreachable_mask, strict=True
    ):
        if not is_unreachable and left in spellings and right in spellings:
            spellings[merged] = spellings[left] + spellings[right]

    reachable_states, target = np.unique(merge_states.target, return_inverse=True)
    return TokenAutomaton(
        spellings=_TokenTrie(spellings, no_token),
        marks_word_ends=max(symbols.values()) >= WORD_END,
        size=np.array([len(spellings.get(token, ())) for token in range(no_token + 1)]),
        target=target,
        number=np.array(merge_states.number),
        gaps=merge_states.gaps(reachable_states),
    )
