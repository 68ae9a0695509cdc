"""Re-Pair grammar compression of token IDs, where each rule replaces a frequent pair (Larsson and Moffat, 1999)."""

from dataclasses import dataclass

import numpy as np

from contrail.llm.arrays import mix64, group_offsets
from contrail.llm.tokens import TOKEN_DTYPE

# A rule takes as much space as four symbols, so it must be used at least five times to save space.
MIN_USES = 5

# Each round replaces all pairs whose count is at least this fraction of the highest count.
ROUND_BAND = 1 / 8

# Once the count threshold reaches its minimum, stop when a round removes less than this fraction of the symbols.
MIN_SAVING = 0.01


@dataclass(frozen=True)
class Grammar:
    """A compressed token sequence. Symbols are numbered from 0: first ``terminals``, then the rows of ``rules``."""

    terminals: np.ndarray
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token IDs in ``[start, stop)``, expanding only the symbols that overlap that range."""
        first_rule = len(self.terminals)
        lengths = np.concatenate(
            [np.ones(first_rule, np.int64), self.expansion_lengths]
        )
        left_children, right_children = self.rules.T.astype(np.int64, order="C")
        offsets = group_offsets(lengths.take(self.sequence))
        span = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, stop)
        )
        symbols = self.sequence[span].astype(np.int64)
        positions = offsets[span] - offsets[span.start]
        leaves = np.empty(offsets[span.stop] - offsets[span.start], np.int64)
        while len(symbols):
            # A rule shares its position with its left child, which overwrites it at the next level.
            leaves[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= first_rule)
            rules = symbols.take(nonterminal_indices) - first_rule
            positions = positions.take(nonterminal_indices)
            left = left_children.take(rules)
            symbols = np.concatenate([left, right_children.take(rules)])
            positions = np.concatenate([positions, positions + lengths.take(left)])
        return self.terminals.take(
            leaves[start - offsets[span.start] : stop - offsets[span.start]]
        )


def compress(token_ids: np.ndarray, min_uses: int = MIN_USES) -> Grammar:
    """Build a grammar by repeatedly replacing frequent adjacent pairs with new symbols, most frequent first.

    Each round counts all pairs and replaces the top frequency band in one batch, so the total cost is a few sorts.
    """
    is_present = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_present).astype(TOKEN_DTYPE)
    sequence = (np.cumsum(is_present) - 1).astype(np.uint32).take(token_ids)
    rules = np.zeros((0, 2), np.uint32)
    lengths = np.ones(len(terminals), np.int64)
    count_threshold = len(token_ids)
    while len(sequence) > min_uses:
        key_type = np.promote_types(np.uint32, np.min_scalar_type(len(lengths) ** 2))
        keys = sequence[:-1].astype(key_type) * len(lengths) + sequence[1:]
        pairs, counts = _frequent_keys(keys, min_uses)
        if not len(pairs):
            break
        count_threshold = max(min_uses, min(count_threshold, counts[-1]) * ROUND_BAND)
        pairs = pairs[counts >= count_threshold]
        positions, pair_indices = _non_overlapping_matches(keys, pairs)
        has_min_uses = np.bincount(pair_indices, minlength=len(pairs)) >= min_uses
        positions = positions[has_min_uses[pair_indices]]
        pair_indices = pair_indices[has_min_uses[pair_indices]]
        sequence[positions] = (len(lengths) + np.cumsum(has_min_uses) - 1)[pair_indices]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        new_rules = np.stack(
            np.divmod(pairs[has_min_uses], len(lengths)), axis=1
        ).astype(np.uint32)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
        if count_threshold == min_uses and len(positions) < MIN_SAVING * len(sequence):
            break
    return Grammar(terminals, rules, lengths[len(terminals) :], sequence)


def _frequent_keys(keys: np.ndarray, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys that occur at least ``min_count`` times and their counts, sorted by ascending count."""
    ordered = np.sort(keys)
    shifted = ordered[min_count - 1 :]
    is_frequent = shifted == ordered[: len(shifted)]
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(is_frequent & is_boundary[: len(shifted)])
    ends = np.flatnonzero(is_frequent & is_boundary[min_count:])
    pairs = ordered[starts]
    counts = ends - starts + min_count
    # Break ties by hash. Otherwise, a repeated run of ascending symbols would have only one pair replaced per round.
    order = np.lexsort([mix64(pairs.astype(np.uint64)), counts])
    return pairs[order], counts[order]


def _non_overlapping_matches(
    keys: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions to replace and their indices in ``pairs``. On overlap, the higher index takes priority.

    Hash table collisions are resolved the same way, deferring the other pair to the next round.
    """
    bits = (16 * len(pairs)).bit_length()

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (values.astype(np.uint32, copy=False) * np.uint32(0x9E3779B1)) >> (
            32 - bits
        )

    table = np.zeros(1 << bits, np.int32)
    table[hash_to_slots(pairs)] = np.arange(len(pairs))
    ranks = table.take(hash_to_slots(keys))
    # All ranks are equal within a run of one symbol, so break ties in favour of even positions.
    priority = 2 * ranks + 2
    priority[::2] += 1
    priority *= pairs.take(ranks) == keys
    is_selected = priority > 0
    is_selected[1:] &= priority[1:] > priority[:-1]
    is_selected[:-1] &= priority[:-1] > priority[1:]
    positions = np.flatnonzero(is_selected)
    return positions, ranks.take(positions)
