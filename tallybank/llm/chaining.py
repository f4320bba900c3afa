"""Build aligned passages from the seeds two texts share, using collinear chaining and alignment.

An *anchor* ``(pos, source_pos, length)`` is a run of seeds on one diagonal, that is, with the
same offset between the two texts. Positions and lengths are measured in words.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np

Anchor = tuple[int, int, int]

# Chain penalty for each word skipped in either text. Each anchor word scores 1.
GAP_COST = 0.1
# Seeds on a diagonal belong to one anchor unless they are further apart than this.
MAX_SEED_DISTANCE = 32
# X-drop threshold: stop extending once the score falls this many edits below the best.
X_DROP_EDITS = 8
# With this edit penalty, an alignment keeps extending as long as most words match.
BREAK_EVEN_PENALTY = 2
# After this many failed starts, prune infeasible starts in bulk with a dynamic programming (DP)
# table, provided it fits within the cell limit.
FRUITLESS_STARTS, MAX_TABLE_CELLS = 3, 1_000_000
# Cost of a DP pass over all position pairs, in alignment steps. Once failed starts have cost
# as much, one pass is run to compute an early termination bound.
STEPS_PER_ROW, STEPS_PER_CELL = 10, 0.015
# The DP table uses fixed-point edit costs because integer arithmetic is faster.
EDIT_COST_SCALE = 1000


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int


class _Extension(NamedTuple):
    """An extension's endpoints, step count, and the number of positions that can affect it."""

    ends: list[tuple[int, int, int]]
    steps: int
    reach: int


class MaxFenwickTree:
    """Fenwick tree for prefix maximum queries in logarithmic time."""

    def __init__(self, size: int, min_entry: tuple):
        self.least = min_entry
        self.tree = [min_entry] * (size + 1)

    def offer(self, slot: int, entry: tuple) -> None:
        """Update a 1-based slot with ``entry``, keeping the maximum."""
        while slot < len(self.tree):
            self.tree[slot] = max(self.tree[slot], entry)
            slot += slot & -slot

    def best(self, slots: int) -> tuple:
        prefix_max = self.least
        while slots:
            prefix_max = max(prefix_max, self.tree[slots])
            slots &= slots - 1
        return prefix_max


def build_anchors(at: np.ndarray, source_at: np.ndarray) -> list[Anchor]:
    """Merge matching seeds into anchors that span the start positions of their seeds."""
    order = np.lexsort((at, at - source_at))
    at, source_at = at[order], source_at[order]
    breaks = np.flatnonzero(
        (np.diff(at - source_at) != 0) | (np.diff(at) > MAX_SEED_DISTANCE)
    )
    first = np.append(0, breaks + 1)
    last = np.append(breaks, len(at) - 1)
    lengths = at[last] - at[first] + 1
    return sorted(zip(at[first].tolist(), source_at[first].tolist(), lengths.tolist()))


def score_chains(anchors: Sequence[Anchor], k: int) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each sorted anchor, and its predecessor (-1 if none).

    The gap cost separates into one term per anchor. A sweep along the text that indexes completed
    anchors by their source end can therefore find the best predecessor with a prefix maximum
    query (Abouelhoda and Ohlebusch, "Chaining Algorithms for Multiple Genome Comparison", 2005).
    """
    source_ends = sorted(source_pos + length for _, source_pos, length in anchors)
    pending = sorted(
        ((pos + n, source_pos + n, i) for i, (pos, source_pos, n) in enumerate(anchors))
    )
    pending.reverse()
    tree = MaxFenwickTree(len(anchors), (-np.inf, -1))
    scores = []
    predecessors = []
    for pos, source_pos, length in anchors:
        while pending and pending[-1][0] <= pos:
            end, source_end, i = pending.pop()
            entry = scores[i] + GAP_COST * (end + source_end), i
            tree.offer(bisect_right(source_ends, source_end), entry)
        value, i = tree.best(bisect_right(source_ends, source_pos))
        prefix_score = value - GAP_COST * (pos + source_pos)
        scores.append(length + k - 1 + max(prefix_score, 0))
        predecessors.append(i if prefix_score > 0 else -1)
    return scores, predecessors


def extract_chains(anchors: Sequence[Anchor], k: int) -> Iterator[list[Anchor]]:
    """Split sorted anchors into collinear chains, highest score first."""
    scores, predecessors = score_chains(anchors, k)
    visited = {-1}
    for i, _ in sorted(enumerate(scores), key=itemgetter(1), reverse=True):
        chain = []
        while i not in visited:
            visited.add(i)
            chain.append(anchors[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def extend(
    words: Sequence[int],
    source: Sequence[int],
    places: range,
    source_places: range,
    penalty: float,
) -> tuple[int, int, int]:
    """Return the best alignment's lengths along ``places`` and ``source_places``, and edit count.

    Each word scores 1 and each edit costs ``penalty``. Iteration ``e`` keeps, per diagonal,
    the furthest point within ``e`` edits (Zhang et al., "A Greedy Algorithm for Aligning DNA
    Sequences", 2000), so matching runs cost one comparison per word.
    """
    ends = _extensions(words, source, places, source_places, penalty, X_DROP_EDITS).ends
    return max(ends, key=lambda end: (end[0] + end[1]) / 2 - penalty * end[2])


def _extensions(
    words: Sequence[int],
    source: Sequence[int],
    places: range,
    source_places: range,
    penalty: float,
    patience: float,
    allowed: float = 1,
    max_debt: float = np.inf,
) -> _Extension:
    """Run the X-drop search for ``extend``, recording each endpoint that ties or beats the best.

    The search terminates early once all alignments exceed their budget of ``allowed`` edits per
    word by more than ``max_debt`` edits.
    """
    n, m = len(places), len(source_places)
    start = places.start
    source_start = source_places.start
    step = places.step
    best_score = 0.0
    best_ends = [(0, 0, 0)]
    frontier = {0: 0}
    edits = 0
    x_drop, steps = penalty * patience, 0
    while frontier:
        next_frontier: dict[int, int] = {}
        cost = penalty * edits
        get_furthest = next_frontier.get
        steps = steps + len(frontier)
        for diagonal, i in frontier.items():
            j = i + diagonal
            while (
                i < n
                and j < m
                and words[start + step * i] == source[source_start + step * j]
            ):
                i, j = i + 1, j + 1
            score = (i + j) / 2 - cost
            if score >= best_score:
                best_score = score
                best_ends.append((i, j, edits))
            elif score < best_score - x_drop:
                continue
            remaining = n - i if n - i < m - j else m - j
            if score + remaining >= best_score:
                if remaining and i >= get_furthest(diagonal, -1):
                    next_frontier[diagonal] = i + 1
                if i < n and i >= get_furthest(diagonal - 1, -1):
                    next_frontier[diagonal - 1] = i + 1
                if j < m and i > get_furthest(diagonal + 1, -1):
                    next_frontier[diagonal + 1] = i
        over_budget = edits - allowed * (best_score + cost) > max_debt
        frontier = {} if over_budget else next_frontier
        edits = edits + 1
    # No alignment exceeds the best score, and its diagonal offset is bounded by its edit count.
    return _Extension(
        best_ends, steps, int(best_score + (penalty + 0.5) * edits + x_drop) + 1
    )


def align_chain(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    min_identity: float,
) -> list[Passage]:
    """Return the passages along a chain, each with at most ``1 - min_identity`` edits per word.

    Each alignment extends in both directions from the first uncovered word of the chain. If one
    stops at a long gap, it is merged with the next as long as the result meets ``min_identity``.
    """
    penalty = 1 / (1 - min_identity)
    passages = []
    end = 0
    for pos, source_pos, length in chain:
        for i in range(max(pos, end), pos + length):
            j = source_pos + i - pos
            if i < end or words[i] != source[j]:
                continue
            left = extend(
                words, source, range(i - 1, end - 1, -1), range(j - 1, -1, -1), penalty
            )
            right = extend(
                words, source, range(i, len(words)), range(j, len(source)), penalty
            )
            end = i + right[0]
            passage = Passage(
                i - left[0], end, j - left[1], j + right[1], left[2] + right[2]
            )
            if passages and (
                merged := _bridge_passages(
                    words, source, passages[-1], passage, penalty
                )
            ):
                passages[-1] = merged
            else:
                passages.append(passage)
    return passages


def _bridge_passages(
    words: Sequence[int],
    source: Sequence[int],
    first: Passage,
    second: Passage,
    penalty: float,
) -> Passage | None:
    gaps = second.start - first.end, second.source_start - first.source_end
    if min(gaps) < 0 or max(gaps) > MAX_SEED_DISTANCE:
        return None
    gap_words = (
        words[first.end : second.start],
        source[first.source_end : second.source_start],
    )
    edits = first.n_edits + _edit_distance(*gap_words) + second.n_edits
    length = (second.end - first.start + second.source_end - first.source_start) / 2
    if penalty * edits > length:
        return None
    return Passage(
        first.start, second.end, first.source_start, second.source_end, edits
    )


def _edit_distance(words: Sequence[int], source: Sequence[int]) -> int:
    row = list(range(len(source) + 1))
    for i, word in enumerate(words, 1):
        prev_row, row = row, [i]
        for j, source_word in enumerate(source):
            row.append(
                min(
                    prev_row[j] + (word != source_word), prev_row[j + 1] + 1, row[j] + 1
                )
            )
    return row[-1]


def max_allowed_edits(
    length: float | np.ndarray, min_identity: float
) -> float | np.ndarray:
    """Return the edit budget for ``length`` words, tolerating rounding in ``min_identity``."""
    return length * (1 - min_identity + 1e-12)


def alignable_word_mask(
    words: np.ndarray, source: np.ndarray, min_words: int, min_identity: float
) -> np.ndarray:
    """Return a mask that is false for words that cannot be part of any passage.

    Each word missing from the source costs one edit and cannot start or end a passage.
    """
    sorted_source = np.sort(source)
    missing = (
        sorted_source.take(np.searchsorted(sorted_source, words), mode="clip") != words
    )
    if len(words) - np.count_nonzero(missing) < min_words - max_allowed_edits(
        min_words, min_identity
    ):
        return np.zeros(len(words), bool)
    positions = np.arange(len(words))
    slack = max_allowed_edits(np.arange(len(words) + 1), min_identity) - np.append(
        0, missing.cumsum()
    )
    suffix_max = np.maximum.accumulate(np.where(missing, -np.inf, slack[1:])[::-1])
    ends = len(words) - np.searchsorted(suffix_max, slack[:-1])
    return positions < np.maximum.accumulate(
        np.where(missing | (ends - positions < min_words), 0, ends)
    )


def align_uncovered(
    words: Sequence[int],
    source: Sequence[int],
    covered: Sequence[bool],
    k: int,
    min_words: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Yield the longest passage through each shared ``k``-gram that is not yet covered.

    Unlike in ``align_chain``, edits may cluster as long as the whole passage meets
    ``min_identity``. An end is trimmed only if most of its words differ.
    """
    kgram_index: dict[tuple, list[int]] = {}
    for j in range(len(source) - k + 1):
        kgram_index.setdefault(tuple(source[j : j + k]), []).append(j)
    scoring = (
        BREAK_EVEN_PENALTY,
        2 * max_allowed_edits(min_words, min_identity),
        max_allowed_edits(1, min_identity),
    )
    bounds = _extension_bounds(words, set(source))
    source_bounds = _extension_bounds(source, set(words))
    failed_starts = _FailedStartCache((words, bounds), (source, source_bounds))
    covered = list(covered)
    tried = set()
    n_failed = 0
    max_debt = np.inf
    candidate_mask = None
    step_budget = len(words) * (STEPS_PER_ROW + STEPS_PER_CELL * len(source))
    table_fits = len(words) * len(source) <= MAX_TABLE_CELLS
    for i in range(len(words) - k + 1):
        start, end = bounds[i]
        is_eligible = end - start >= min_words and not any(covered[i : i + k])
        starts = kgram_index.get(tuple(words[i : i + k]), []) if is_eligible else []
        prev_tried, tried = tried, set(starts)
        for j in starts:
            source_start, source_end = source_bounds[j]
            if (
                j - 1 in prev_tried
                or source_end - source_start < min_words * min_identity
            ):
                continue
            if (candidate_mask is not None and not candidate_mask[i, j]) or (
                i,
                j,
            ) in failed_starts:
                continue
            left_ranges = range(i - 1, start - 1, -1), range(
                j - 1, source_start - 1, -1
            )
            right_ranges = range(i, end), range(j, source_end)
            left = _extensions(words, source, *left_ranges, *scoring, max_debt)
            right = _extensions(words, source, *right_ranges, *scoring, max_debt)
            if passage := _find_longest_passage(
                i, j, left.ends, right.ends[1:], min_words, min_identity
            ):
                covered[i : passage.end], tried = [True] * (passage.end - i), set()
                yield passage
                break
            failed_starts.add((i, j), max(left.reach, right.reach))
            n_failed = n_failed + 1
            step_budget = step_budget - left.steps - right.steps
            if step_budget < 0 and max_debt == np.inf:
                # Excess edits can be offset by slack both further ahead and in the other direction.
                max_debt = 2 * _max_edit_slack(words, source, min_identity) + 1e-6
                failed_starts.forget()
            if n_failed == FRUITLESS_STARTS and table_fits:
                candidate_mask = _candidate_pair_mask(
                    np.array(words), np.array(source), min_words, min_identity
                )
                if not candidate_mask[i:].any():
                    return


class _FailedStartCache:
    """Cache of starts that produced no passage, keyed by the words within ``reach`` in both texts.

    Repetitive texts have a start for each pair of repeats, but few distinct contexts.
    """

    def __init__(self, *texts_with_bounds: tuple[Sequence[int], list[tuple[int, int]]]):
        self.sides = texts_with_bounds
        self.forget()

    def forget(self, reach: int = 0) -> None:
        self.reach, self.starts, self.first_places, self.alike = reach, set(), {}, {}

    def add(self, start: tuple[int, int], reach: int) -> None:
        if reach > self.reach:
            self.forget(max(reach, self.reach * 5 // 4))
        self.starts.add(self._first_alike(start))

    def __contains__(self, start: tuple[int, int]) -> bool:
        return bool(self.starts) and self._first_alike(start) in self.starts

    def _first_alike(self, start: tuple[int, int]) -> tuple[int, int]:
        for side, pos in enumerate(start):
            if (side, pos) not in self.alike:
                text, bounds = self.sides[side]
                context_start = max(pos - self.reach, bounds[pos][0])
                context_key = (
                    side,
                    pos - context_start,
                    *text[context_start : min(pos + self.reach, bounds[pos][1])],
                )
                self.alike[side, pos] = self.first_places.setdefault(context_key, pos)
        return self.alike[0, start[0]], self.alike[1, start[1]]


def _max_edit_slack(
    words: Sequence[int], source: Sequence[int], min_identity: float
) -> float:
    """Return the maximum unused edit budget over all local alignments."""
    shorter, longer = map(np.array, sorted((words, source), key=len))
    budget_per_word = max_allowed_edits(1, min_identity) / 2
    gap_costs = (1 - budget_per_word) * np.arange(len(longer) + 1)
    row = np.zeros_like(gap_costs)
    best = np.zeros_like(gap_costs)
    for word in shorter:
        from_above = row + (budget_per_word - 1)
        row = np.maximum(from_above, 0)
        np.maximum(
            row[1:], from_above[:-1] + ((longer == word) + budget_per_word), out=row[1:]
        )
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        np.maximum(best, row, out=best)
    return float(best.max())


def _candidate_pair_mask(
    words: np.ndarray, source: np.ndarray, min_words: int, min_identity: float
) -> np.ndarray:
    """Return a mask that is false for position pairs that no passage can pass through.

    A passage stays within its edit budget and has at least ``min_words`` words. For any per-word
    bonus, it therefore scores at least ``min_words * bonus``, as must the best alignment through
    any of its positions.
    """
    n = len(words)
    m = len(source)
    edit_cost = EDIT_COST_SCALE
    bonus = (edit_cost * min_identity * np.array([[0.3], [0.7], [1.0]])).astype(
        np.int32
    )
    gap_cost = edit_cost - math.ceil(
        max_allowed_edits(edit_cost / 2, min_identity) - 1e-6
    )
    # Offset each cell by its cumulative gap cost, so a gap leaves the stored value unchanged.
    # Axes: word position, direction (forward or reverse), bonus, source position.
    table = np.empty((n + 1, 2, len(bonus), m + 1), np.int32)
    row_offsets = np.arange(n + 1, dtype=np.int32).reshape(-1, 1, 1, 1) * (
        gap_cost - bonus
    )
    np.add(row_offsets, gap_cost * np.arange(m + 1, dtype=np.int32), out=table)
    gains = np.where(
        words[:, None] == source, np.int32(2 * edit_cost), np.int32(edit_cost)
    )
    gains = np.stack([gains, gains[::-1, ::-1]], axis=1)[:, :, None]
    for prev_row, diagonal, gain, row, row_tail in zip(
        table, table[..., :-1], gains, table[1:], table[1:, ..., 1:]
    ):
        np.maximum(row, prev_row, out=row)
        np.maximum(row_tail, diagonal + gain, out=row_tail)
        np.maximum.accumulate(row, axis=-1, out=row)
    min_score = min_words * bonus - 1 + n * (gap_cost - bonus) + m * gap_cost
    return (table[:, 0] + table[::-1, 1, :, ::-1] >= min_score).all(axis=1)


def _extension_bounds(
    words: Sequence[int], vocabulary: set[int]
) -> list[tuple[int, int]]:
    """Return each position's extension bounds, assuming all words in ``vocabulary`` match."""
    in_vocabulary = np.fromiter(map(vocabulary.__contains__, words), bool, len(words))
    scores = np.append(0, (2 * in_vocabulary - 1).cumsum())
    positions = np.arange(len(words) + 1)

    def prefix_argmin(values: np.ndarray) -> np.ndarray:
        is_new_min = np.append(True, values[1:] < np.minimum.accumulate(values)[:-1])
        return np.maximum.accumulate(positions * is_new_min)

    ends = len(words) - prefix_argmin(-scores[::-1])[::-1]
    return list(zip(prefix_argmin(scores).tolist(), ends.tolist()))


def _find_longest_passage(
    i: int,
    j: int,
    left_ends: list,
    right_ends: list,
    min_words: int,
    min_identity: float,
) -> Passage | None:
    """Return the longest valid passage, if any, from left and right extensions of ``(i, j)``."""
    longest = None
    max_right_length = max(right_ends)[0]
    right_array = np.array(right_ends)
    for left in reversed(left_ends):
        if left[0] + max_right_length < min_words:
            continue
        n, m, edits = (right_array + left).T
        lengths = np.where(edits <= max_allowed_edits((n + m) / 2, min_identity), n, -1)
        if lengths[best_idx := lengths.argmax()] >= min_words:
            (n, m, edits), min_words = right_ends[best_idx], lengths[best_idx]
            longest = Passage(i - left[0], i + n, j - left[1], j + m, left[2] + edits)
    return longest
