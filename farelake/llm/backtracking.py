"""Linear-time byte-pair encoding (BPE) of a word, without replaying its merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text
(van Antwerpen and Neubeck, 2024). The encoder therefore greedily picks the longest token compatible with the previous
one, and backtracks if there is none. Positions it has backtracked from are never revisited.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache

import ahocorasick

# LRU cache size for compatibility checks. Precomputing all token pairs would take billions of entries.
_MAX_TABLE_ENTRIES = 1 << 17


class BacktrackingEncoder:
    """BPE encoder for strings in which every symbol is a base token.

    `vocab` maps each token ID to its symbols, and `merges` lists (left, right, merged) token IDs in rank order.
    """

    def __init__(
        self, vocab: Mapping[int, str], merges: Sequence[tuple[int, int, int]]
    ):
        self._width = max(vocab) + 1
        self._lengths = [len(vocab.get(token, "")) for token in range(self._width)]
        # The merge rank of each pair, and the (rank, left, right) merge that produced each token.
        self._pair_ranks = {
            left * self._width + right: rank
            for rank, (left, right, _) in enumerate(merges)
        }
        self._origins = [(-1, -1, -1)] * self._width
        reachable = {
            token for token, token_text in vocab.items() if len(token_text) == 1
        }
        for rank, (left, right, merged) in enumerate(merges):
            if {left, right} <= reachable and self.compatible(left, right, until=rank):
                self._origins[merged] = rank, left, right
                reachable.add(merged)

        # Every automaton state outputs its longest prefix token, which anchors matches at the start of the input.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._next_shorter = [-1] * self._width
        for token in sorted(reachable, key=self._lengths.__getitem__):
            token_text, prefix_token = vocab[token], -1
            for length in range(1, len(token_text)):
                prefix_token = self._automaton.get(token_text[:length], prefix_token)
                self._automaton.add_word(token_text[:length], prefix_token)
            self._automaton.add_word(token_text, token)
            self._next_shorter[token] = prefix_token
        self._automaton.make_automaton()
        self._longest = max(self._lengths)
        self._compatibility_table = lru_cache(_MAX_TABLE_ENTRIES)(self.compatible)

    def compatible(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge with a rank below `until` crosses the boundary between two tokens.

        The tokens' merges are undone in reverse order. No pair exposed at the boundary may take priority over
        the merge that consumed one of its tokens. Ties in rank go to the leftmost merge.
        """
        pair_ranks = self._pair_ranks
        origins = self._origins
        width = self._width
        while pair_ranks.get(left * width + right, until) >= until:
            left_rank, _, left_inner = origins[left]
            right_rank, right_inner, _ = origins[right]
            if left_rank > right_rank:
                left, until = left_inner, left_rank
            elif right_rank >= 0:
                right, until = right_inner, right_rank + 1
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        lengths = self._lengths
        next_shorter = self._next_shorter
        iter_matches = self._automaton.iter_long
        tokens = []
        failed_positions = set()
        position = 0
        is_compatible = self._compatibility_table
        while position < len(word):
            _, token = next(iter_matches(word[position : position + self._longest]))
            while position + lengths[token] in failed_positions or (
                tokens and not is_compatible(tokens[-1], token)
            ):
                while next_shorter[token] < 0:
                    failed_positions.add(position)
                    token = tokens.pop()
                    position -= lengths[token]
                token = next_shorter[token]
            tokens.append(token)
            position += lengths[token]
        return tokens
