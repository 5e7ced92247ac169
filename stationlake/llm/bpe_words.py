"""Vectorized byte-pair encoding of words using speculative tokenization and verification.

A token sequence is the correct encoding of a word if and only if each adjacent pair is the correct encoding of its
own bytes (Berglund and van der Merwe, 2023). A cheap greedy longest-match candidate can therefore be verified pair
by pair, and only the words that fail fall back to applying the merges sequentially.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd

from stationlake.llm.batches import lengths_to_offsets, concat_ranges

NO_MERGE = np.iinfo(np.int32).max

# Words are processed in lockstep, so a very long word would stall the batch. Such words are merged individually.
LONG_WORD_BYTES = 1000


@dataclass(frozen=True)
class MergeRules:
    """The BPE merge rules of a vocabulary. Input words are slices of ``data`` defined by ``starts`` and ``lengths``.
    The output is two parallel arrays: each token's word index, and the tokens, ordered within each word.
    """

    byte_tokens: np.ndarray
    pairs: pd.Index
    results: np.ndarray
    made_by: np.ndarray

    @classmethod
    def of(
        cls, byte_tokens: list[int], merges: list[tuple[int, int, int]], vocab_size: int
    ) -> "MergeRules":
        """Build the rules from each byte's token id and the ``(left, right, result)`` merges in rank order."""
        left, right, results = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(results))
        token_ranks = np.full(vocab_size, -1)
        token_ranks[results] = ranks
        if (token_ranks[results] != ranks).any() or (
            np.maximum(token_ranks[left], token_ranks[right]) >= ranks
        ).any():
            raise ValueError(
                "Each token must be made by one merge, which comes before all merges that use it."
            )
        return cls(
            np.array(byte_tokens), pd.Index(left << 32 | right), results, token_ranks
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE`` if it has no merge rule."""
        ranks = self.pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, NO_MERGE, ranks)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether encoding the bytes of each token pair reproduces that pair.

        The merges that produced the two tokens are undone in reverse order. A pair is compatible unless, at some
        step, the subtokens on either side of the boundary would have merged earlier. Rank ties go to the leftmost.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = self.pairs.to_numpy()
        pair_idx = np.arange(len(left))
        rank_limit = NO_MERGE
        while len(pair_idx):
            crosses_boundary = self.rank(left, right) < rank_limit
            is_compatible[pair_idx[crosses_boundary]] = False
            last_rank = np.maximum(self.made_by[left], self.made_by[right])
            active = np.flatnonzero(~crosses_boundary & (last_rank >= 0))
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            last_rank = last_rank[active]
            split_right = self.made_by[right] == last_rank
            left = np.where(split_right, left, pairs[last_rank] & 0xFFFFFFFF)
            right = np.where(split_right, pairs[last_rank] >> 32, right)
            rank_limit = last_rank + split_right
        return is_compatible

    def merge(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words exactly. Each iteration applies every unfinished word's lowest-rank merge wherever it occurs."""
        word_ids = np.repeat(np.arange(len(starts)), lengths)
        tokens = self.byte_tokens[data[concat_ranges(starts, lengths)]]
        finished = [(word_ids[:0], tokens[:0])]
        while len(tokens):
            word_starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            ranks = np.append(self.rank(tokens[:-1], tokens[1:]), NO_MERGE)
            ranks[word_starts - 1] = NO_MERGE
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(word_ids)),
            )
            is_active = min_ranks < NO_MERGE
            finished.append((word_ids[~is_active], tokens[~is_active]))
            merge_positions = _drop_overlapping_positions(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            tokens[merge_positions], is_active[merge_positions + 1] = (
                self.results[ranks[merge_positions]],
                False,
            )
            word_ids = word_ids[is_active]
            tokens = tokens[is_active]
        return _concat_parts(finished)

    def merge_long(self, word: np.ndarray) -> np.ndarray:
        """Encode a single ``word`` of any length exactly, using a min-heap of candidate merges."""
        tokens = self.byte_tokens[word]
        ranks, tokens = [
            *self.rank(tokens[:-1], tokens[1:]).tolist(),
            NO_MERGE,
        ], tokens.tolist()
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        heap = sorted(zip(ranks, range(len(word))))
        while heap[0][0] < NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos], ranks[pos], ranks[removed_pos] = (
                int(self.results[rank]),
                None,
                NO_MERGE,
                NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (
                    left >= 0
                    and right < len(word)
                    and (pair := tokens[left] << 32 | tokens[right]) in self.pairs
                ):
                    ranks[left] = self.pairs.get_loc(pair)
                    heapq.heappush(heap, (ranks[left], left))
                else:
                    ranks[left] = NO_MERGE
        return np.array([token for token in tokens if token is not None])


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of consecutive ``positions``, starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _concat_parts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    word_ids, tokens = zip(*parts)
    return np.concatenate(word_ids), np.concatenate(tokens)


@dataclass(frozen=True)
class WordEncoder:
    """Encodes words with merge ``rules`` and a token trie. ``edges[i]`` is ``parent << 8 | byte`` for node ``i + 1``."""

    rules: MergeRules
    edges: pd.Index
    token_at: np.ndarray

    @classmethod
    def of(cls, rules: MergeRules, token_bytes: list[bytes]) -> "WordEncoder":
        """Build the trie from each token's bytes. Tokens unreachable by merging are omitted, so are never proposed."""
        lengths = np.array([len(value) for value in token_bytes])
        word_ids, tokens = rules.merge(
            np.frombuffer(b"".join(token_bytes), np.uint8),
            lengths_to_offsets(lengths)[:-1],
            lengths,
        )
        edge_to_node, node_to_token = {}, {}
        for token in tokens[word_ids == tokens].tolist():
            node = 0
            for byte in token_bytes[token]:
                node = edge_to_node.setdefault(node << 8 | byte, len(edge_to_node) + 1)
            node_to_token[node] = token
        return cls(
            rules,
            pd.Index(list(edge_to_node)),
            np.array(
                [node_to_token.get(node, -1) for node in range(len(edge_to_node) + 1)]
            ),
        )

    def propose(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest match, skipping long words. Return the word indices and the tokens, in order."""
        token_by_start = np.full(len(data), -1)
        is_short = np.diff(offsets) < LONG_WORD_BYTES
        starts = offsets[:-1][is_short]
        ends = offsets[1:][is_short]
        while (unfinished := starts < ends).any():
            starts = starts[unfinished]
            ends = ends[unfinished]
            token_by_start[starts], starts = self._longest(data, starts, ends)
        starts = np.flatnonzero(token_by_start >= 0)
        return np.searchsorted(offsets, starts, "right") - 1, token_by_start[starts]

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words in ``data`` delimited by ``offsets``. Return the tokens and each word's token offsets."""
        word_ids, tokens = self.propose(data, offsets)
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed_ids = np.unique(
            word_ids[
                pair_starts[
                    ~self.rules.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        )
        is_verified = ~np.isin(word_ids, failed_ids)
        fallback_idx, fallback_tokens = self.rules.merge(
            data, offsets[failed_ids], np.diff(offsets)[failed_ids]
        )
        parts = [
            (word_ids[is_verified], tokens[is_verified]),
            (failed_ids[fallback_idx], fallback_tokens),
        ]
        for word_id in np.flatnonzero(np.diff(offsets) >= LONG_WORD_BYTES):
            merged = self.rules.merge_long(
                data[offsets[word_id] : offsets[word_id + 1]]
            )
            parts.append((np.full(len(merged), word_id), merged))
        word_ids, tokens = _concat_parts(parts)
        return tokens[np.argsort(word_ids, kind="stable")], lengths_to_offsets(
            np.bincount(word_ids, minlength=len(offsets) - 1)
        )

    def _longest(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest matching token at each of ``starts``, and its end offset."""
        tokens = np.empty_like(starts)
        match_ends = np.empty_like(starts)
        word_idx = np.arange(len(starts))
        node = np.zeros_like(starts)
        pos = starts
        while len(word_idx):
            node = self.edges.get_indexer(node << 8 | data[pos]) + 1
            pos = pos + 1
            matched = np.flatnonzero(self.token_at[node] >= 0)
            tokens[word_idx[matched]], match_ends[word_idx[matched]] = (
                self.token_at[node[matched]],
                pos[matched],
            )
            active = np.flatnonzero((node > 0) & (pos < ends[word_idx]))
            word_idx = word_idx[active]
            node = node[active]
            pos = pos[active]
        return tokens, match_ends
