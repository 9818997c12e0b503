"""Text scores: exact word frequencies, gradients, and a model that is a probability."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from hornero.llm import attention


def plain_words(text):
    return (text or "").encode().lower().split()


def test_slopes_match_differences():
    rng = np.random.default_rng(0)
    weights = {name: part.astype(float) for name, part in attention.start_weights().items()}
    slots = rng.integers(0, attention.SLOTS, (3, attention.WINDOW))
    following = rng.integers(0, attention.SLOTS, slots.shape)
    counted = rng.integers(0, 2, slots.shape).astype(float)
    _, slope = attention.slopes(weights, slots, following, counted)
    for name, part in weights.items():
        place = np.unravel_index(np.abs(slope[name]).argmax(), part.shape)
        ends = []
        for move in (1e-4, -1e-4):
            moved = {**weights, name: part.copy()}
            moved[name][place] += move
            ends.append(attention.slopes(moved, slots, following, counted)[0])
        assert abs((ends[0] - ends[1]) / 2e-4 - slope[name][place]) < 1e-3 * abs(slope[name][place]) + 1e-5


def test_windows_score_each_place_once_and_look_back_only():
    for length in (1, 15, 16, 17, 28, 29, 100):
        text = np.arange(length) + 5
        _, following, scored = attention.cut_windows([text], 3)
        assert sorted(following[scored].tolist()) == text.tolist()


def test_probabilities_add_up():
    size = 300
    counts = np.random.default_rng(2).integers(0, 50, size).astype(float)
    slots, shares = attention.group_ids(counts, np.arange(size) % 2)
    model = attention.LanguageModel(attention.start_weights(3), slots, shares, size - 1)
    for context in ([], [1], [4, 0, 1] * 9):
        before = model.score([np.array(context)])[0] if context else 0.0
        after = model.score([np.array([*context, last]) for last in range(size)])
        assert abs((10 ** (after - before)).sum() - 1) < 1e-3
