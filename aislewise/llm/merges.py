"""Apply byte-pair encoding (BPE) merges to each word: lowest rank first, leftmost on a tie."""

import heapq

import numpy as np
import pyarrow as pa

from aislewise.llm.batches import to_list_array, lengths_to_offsets, concat_ranges

# Words up to this length use vectorised merging, one pair per word per iteration. That is quadratic
# in the word length, so longer words use a priority queue.
_MAX_VECTORISED_SYMBOLS = 64


class MergeRules:
    """A vocabulary's BPE merge rules, given in rank order as (left id, right id, merged id)."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        self._rules = np.array(rules, np.int64).reshape(-1, 3)
        # The last key is a sentinel for pairs without a rule, and has the largest rank.
        keys = np.append(
            self._rules[:, 0] << 32 | self._rules[:, 1], np.iinfo(np.int64).max
        )
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return token ids per word, given the concatenated initial `symbols` of non-empty words."""
        merged = symbols.copy()
        starts = lengths_to_offsets(lengths)[:-1]
        lengths = lengths.copy()
        is_long = lengths > _MAX_VECTORISED_SYMBOLS
        self._in_lockstep(merged, starts, lengths, np.flatnonzero(~is_long))
        if is_long.any():
            rules = {
                (a, b): (rank, merged_id)
                for rank, (a, b, merged_id) in enumerate(self._rules.tolist())
            }
            for word, start in zip(np.flatnonzero(is_long), starts[is_long]):
                ids = _merge_by_priority(
                    merged[start : start + lengths[word]].tolist(), rules
                )
                merged[start : start + len(ids)], lengths[word] = ids, len(ids)
        return to_list_array(
            lengths_to_offsets(lengths),
            merged[concat_ranges(starts, lengths)].astype(np.int32),
        )

    def _in_lockstep(
        self,
        merged: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        words: np.ndarray,
    ) -> None:
        """Merge the given words in place, writing their ids at `starts` and updating `lengths`."""
        symbols = merged[concat_ranges(starts[words], lengths[words])]
        sentinel_rank = len(self._rules)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(words):
            sizes = lengths[words]
            offsets = lengths_to_offsets(sizes)
            ranks[offsets[1:] - 1] = sentinel_rank
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != sentinel_rank
            is_active = np.repeat(can_merge, sizes)
            merged[concat_ranges(starts[words[~can_merge]], sizes[~can_merge])] = (
                symbols[~is_active]
            )

            words = words[can_merge]
            positions = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[positions] = self._rules[ranks[positions], 2]
            ranks[positions - 1] = self._rank(
                symbols[positions - 1], symbols[positions]
            )
            ranks[positions] = self._rank(
                symbols[positions], symbols.take(positions + 2, mode="clip")
            )
            is_active[positions + 1] = False
            symbols = symbols[is_active]
            ranks = ranks[is_active]
            lengths[words] -= 1

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return self._ranks[np.where(self._keys[indices] == keys, indices, -1)]


def _merge_by_priority(
    word: list[int], rules: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    symbols = [*word, None]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    queue = [
        (rules[pair], pos)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in rules
    ]
    heapq.heapify(queue)
    while queue:
        rule, pos = heapq.heappop(queue)
        right = next_pos[pos]
        if rules.get((symbols[pos], symbols[right])) != rule:
            continue
        symbols[pos], symbols[right] = rule[1], None
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for left in (prev_pos[pos], pos):
            if left >= 0 and (
                rule := rules.get((symbols[left], symbols[next_pos[left]]))
            ):
                heapq.heappush(queue, (rule, left))
    return [symbol for symbol in symbols if symbol is not None]
