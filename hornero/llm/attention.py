"""A small causal self-attention model in numpy: training, and scoring by overlapping windows.

The vocabulary's ids share about a thousand slots: frequent ids have their own, the others are grouped
by frequency. The model predicts the next slot in two steps, first its group and then the member of that
group; an id's share of its slot makes that a probability of the id itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

GROUPS, MEMBERS = 16, 64
SLOTS, OWN, WIDTH = GROUPS * MEMBERS, 900, 32
#: Tokens of a window, and how many of them only give context if an earlier window scored them.
WINDOW, CONTEXT = 32, 8
#: Windows computed at a time; so few that they stay in a core's cache.
BATCH = 128
#: Windows of a training step.
STEP = 128
#: Largest exponent; a sum over all slots stays finite.
HIGHEST = np.float32(80)
_MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)

SHAPES = {
    "token": (SLOTS, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
    "value": (WIDTH, WIDTH), "group": (WIDTH, GROUPS), "group_bias": (GROUPS,),
    "member": (GROUPS, WIDTH, MEMBERS), "member_bias": (GROUPS, MEMBERS),
}

Weights = dict[str, np.ndarray]


def start_weights(seed: int = 0, counts: np.ndarray | None = None) -> Weights:
    """Random weights; with ``counts`` of all slots, chances start at the slots' frequencies."""
    rng = np.random.default_rng(seed)
    scale = {"group_bias": 0.0, "member_bias": 0.0, "place": 0.02, "group": 0.05, "member": 0.05}
    weights = {name: (rng.normal(size=s) * scale.get(name, 0.3)).astype(np.float32) for name, s in SHAPES.items()}
    if counts is not None:
        members = counts.reshape(GROUPS, MEMBERS) + 0.5
        for name, often in (("group_bias", members.sum(axis=1)), ("member_bias", members)):
            weights[name] = np.log(often / often.max(axis=-1, keepdims=True)).astype(np.float32)
    return weights


def join_weights(weights: Weights) -> np.ndarray:
    return np.concatenate([part.ravel() for part in weights.values()])


def _cut(joined: np.ndarray) -> Weights:
    """The weights as views of ``joined``."""
    weights, first = {}, 0
    for name, shape in SHAPES.items():
        size = math.prod(shape)
        weights[name] = joined[first : first + size].reshape(shape)
        first += size
    return weights


def split_weights(joined: np.ndarray) -> Weights:
    return _cut(joined.astype(np.float32))


def _attend(weights: Weights, x: np.ndarray) -> tuple[np.ndarray, ...]:
    """How places match, their attention and what it mixes, for windows of inputs ``x``."""
    match = weights["query"] @ weights["key"].T / np.float32(WIDTH**0.5)
    asked = (x.reshape(-1, WIDTH) @ match).reshape(x.shape)
    turned = np.ascontiguousarray(x.transpose(0, 2, 1))
    seen = asked @ turned
    np.minimum(seen, HIGHEST, out=seen)
    seen += _MASK
    np.exp(seen, out=seen)
    seen /= seen @ np.ones((WINDOW, 1), seen.dtype)
    return match, asked, turned, seen, seen @ x


def _sort_chosen(counted: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, ...]:
    """The counted places with the groups and members that follow them. Places of one group lie side by
    side, so that each group is a slice."""
    chosen = np.flatnonzero(counted)
    groups, members = np.divmod(following.ravel().take(chosen).astype(np.int16), np.int16(MEMBERS))
    order = np.argsort(groups, kind="stable")
    return chosen[order], groups[order], members[order]


def _slices(groups: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each group that occurs in sorted ``groups``, with its places."""
    stops = np.cumsum(np.bincount(groups, minlength=GROUPS)).tolist()
    for group, (start, stop) in enumerate(zip([0, *stops], stops)):
        if start < stop:
            yield group, slice(start, stop)


def slopes(weights: Weights, slots: np.ndarray, following: np.ndarray, counted: np.ndarray) -> tuple[float, Weights]:
    """Mean loss over the counted places, in nats, and its gradient."""
    x = weights["token"].take(slots, axis=0) + weights["place"]
    match, asked, turned, seen, mixed = _attend(weights, x)
    flat, mixed = x.reshape(-1, WIDTH), mixed.reshape(-1, WIDTH)
    result = {name: np.zeros_like(part) for name, part in weights.items()}
    chosen, groups, members = _sort_chosen(counted, following)
    total = np.float32(max(1, len(chosen)))
    mixed = mixed.take(chosen, axis=0)
    ends = flat.take(chosen, axis=0) + mixed @ weights["value"]

    def miss(logits: np.ndarray, right: np.ndarray) -> tuple[float, np.ndarray]:
        """Loss of the right choices, and how far each chance is off."""
        chance, places = np.exp(np.minimum(logits, HIGHEST, out=logits), out=logits), np.arange(len(right))
        chance /= chance @ np.ones((chance.shape[1], 1), chance.dtype)
        lost = -float(np.log(chance[places, right] + 1e-30).sum() / total)
        chance[places, right] -= 1
        chance /= total
        return lost, chance

    loss, wrong = miss(ends @ weights["group"] + weights["group_bias"], groups)
    result["group"], result["group_bias"] = ends.T @ wrong, wrong.sum(axis=0)
    d_ends = wrong @ weights["group"].T
    for group, rows in _slices(groups):
        lost, wrong = miss(ends[rows] @ weights["member"][group] + weights["member_bias"][group], members[rows])
        loss += lost
        result["member"][group], result["member_bias"][group] = ends[rows].T @ wrong, wrong.sum(axis=0)
        d_ends[rows] += wrong @ weights["member"][group].T
    d_x = np.zeros_like(flat)
    d_x[chosen] = d_ends
    result["value"] = mixed.T @ d_ends
    d_mixed = (d_x @ weights["value"].T).reshape(x.shape)
    d_seen = d_mixed @ turned
    d_seen -= (d_seen * seen) @ np.ones((WINDOW, 1), seen.dtype)
    d_seen *= seen
    d_asked = (d_seen @ x).reshape(-1, WIDTH)
    d_match = flat.T @ d_asked / np.float32(WIDTH**0.5)
    result["query"], result["key"] = d_match @ weights["key"], d_match.T @ weights["query"]
    d_x += d_asked @ match.T
    d_x += (seen.transpose(0, 2, 1) @ d_mixed + d_seen.transpose(0, 2, 1) @ asked).reshape(-1, WIDTH)
    result["place"] = d_x.reshape(x.shape).sum(axis=0)
    order = np.argsort(slots.ravel().astype(np.int16), kind="stable")
    found, firsts = np.unique(slots.ravel()[order], return_index=True)
    result["token"][found] = np.add.reduceat(d_x[order], firsts, axis=0)
    return loss, result


def cut_windows(texts: list[np.ndarray], end: int, context: int = CONTEXT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts, each an array of places that ends with ``end``.

    Returns for every window what comes before each place, the place itself (-1 beyond the text),
    and where the window scores. Each place of each text is scored in exactly one window.
    """
    step, before, following, scored = WINDOW - context, [], [], []
    for text in texts:
        count = 1 + max(0, -(-(len(text) - WINDOW) // step))
        padded = np.full((count - 1) * step + WINDOW + 1, -1, np.int64)
        padded[0], padded[1 : len(text) + 1] = end, text
        places = np.arange(count)[:, None] * step + np.arange(WINDOW)
        before.append(np.maximum(padded[places], 0))
        following.append(padded[places + 1])
        counts = following[-1] >= 0
        counts[1:, :context] = False
        scored.append(counts)
    return np.concatenate(before), np.concatenate(following), np.concatenate(scored)


def train(weights: Weights, texts: list[np.ndarray], end: int, seed: int, rate: float, passes: int = 1) -> Weights:
    """Adam over windows in random order. They don't overlap, so that each is learned from as a whole."""
    before, following, scored = cut_windows(texts, end, 0)
    rng = np.random.default_rng(seed)
    joined = join_weights(weights).astype(np.float32)
    # Small weights keep exponents away from overflow, so that no sum needs a shift.
    least = join_weights({name: np.full_like(part, -30 if name.endswith("bias") else -2) for name, part in weights.items()})
    first, second, step = np.zeros_like(joined), np.zeros_like(joined), 0
    for _ in range(passes):
        order = rng.permutation(len(before))
        for start in range(0, len(order), STEP):
            rows, step = order[start : start + STEP], step + 1
            _, slope = slopes(_cut(joined), before[rows], np.maximum(following[rows], 0), scored[rows])
            part = join_weights(slope)
            first += np.float32(0.1) * (part - first)
            second += np.float32(0.02) * (part * part - second)
            size = np.sqrt(second)
            size += np.float32(1e-8)
            joined -= np.float32(rate * (1 - 0.98**step) ** 0.5 / (1 - 0.9**step)) * first / size
            np.clip(joined, least, 2, out=joined)
    return _cut(joined)


def _log_chance(logits: np.ndarray, right: np.ndarray) -> np.ndarray:
    np.minimum(logits, HIGHEST, out=logits)
    picked = logits[np.arange(len(right)), right]
    return picked - np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype))


@dataclass(frozen=True)
class LanguageModel:
    """Weights, and each id's slot and natural log share of it."""

    weights: Weights
    slots: np.ndarray
    shares: np.ndarray
    end: int

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each text, given as ids that end with ``end``."""
        if not texts:
            return np.empty(0)
        lengths = np.array([len(text) for text in texts])
        starts = np.cumsum(lengths) - lengths
        total = np.add.reduceat(self.shares[np.concatenate(texts)].astype(float), starts)
        before, following, scored = cut_windows([self.slots[text] for text in texts], int(self.slots[self.end]))
        owner = np.repeat(np.arange(len(texts)), 1 + np.maximum(0, -(-(lengths - WINDOW) // (WINDOW - CONTEXT))))
        # Slots and groups without ids have no chance.
        filled = np.bincount(self.slots, minlength=SLOTS).reshape(GROUPS, MEMBERS) > 0
        group_bias = np.where(filled.any(axis=1), self.weights["group_bias"], np.float32(-1e9))
        member_bias = np.where(filled, self.weights["member_bias"], np.float32(-1e9))
        for first in range(0, len(before), BATCH):
            rows = slice(first, first + BATCH)
            x = self.weights["token"].take(before[rows], axis=0) + self.weights["place"]
            mixed = _attend(self.weights, x)[-1].reshape(-1, WIDTH)
            chosen, groups, members = _sort_chosen(scored[rows], following[rows])
            hidden = x.reshape(-1, WIDTH).take(chosen, axis=0) + mixed.take(chosen, axis=0) @ self.weights["value"]
            chance = _log_chance(hidden @ self.weights["group"] + group_bias, groups)
            for group, own in _slices(groups):
                chance[own] += _log_chance(hidden[own] @ self.weights["member"][group] + member_bias[group], members[own])
            total += np.bincount(owner[first + chosen // WINDOW], chance, len(texts))
        return total / np.log(10)


def group_ids(counts: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every id and the natural log of its share of it.

    The most frequent ids have slots of their own. The others share slots of about equal weight with
    ids of their kind and frequency.
    """
    order = np.argsort(-counts, kind="stable")
    slots = np.empty(len(counts), np.int64)
    slots[order[:OWN]] = np.arange(len(order[:OWN]))
    rest = order[OWN:][np.argsort(kinds[order[OWN:]], kind="stable")]
    weight = (counts[rest] + 0.5).cumsum()
    slots[rest] = OWN + np.minimum((weight / weight[-1:] * (SLOTS - OWN)).astype(int), SLOTS - OWN - 1)
    totals = np.bincount(slots, counts + 0.5, SLOTS)
    return slots, np.log((counts + 0.5) / totals[slots]).astype(np.float32)
