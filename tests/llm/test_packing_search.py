"""The search for the fewest sequences, against trying every packing of a few pieces."""

from __future__ import annotations

import random

import numpy as np

from lumenfold.llm.bin_packing import best_fit, fewest_sequences, pack_lengths
from lumenfold.llm.toxicity import _near


def fewest(lengths, capacity):
    best = len(lengths)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for i, room in enumerate(rooms):
            if room >= lengths[at] and room not in rooms[:i]:
                place(at + 1, [*rooms[:i], room - lengths[at], *rooms[i + 1 :]])
        place(at + 1, [*rooms, capacity - lengths[at]])

    place(0, [])
    return best


def test_small_packings_are_optimal():
    draw, improved = random.Random(4), 0
    for _ in range(600):
        capacity = draw.choice([20, 50, 97])
        lengths = sorted((draw.randrange(capacity // 6, draw.choice([capacity // 2, capacity]) + 1) for _ in range(draw.randrange(1, 11))), reverse=True)
        left = np.bincount(lengths, minlength=capacity + 1)
        found = fewest_sequences(left, capacity)
        assert sorted(n for filling in found for n in filling) == sorted(lengths)
        assert max(map(sum, found)) <= capacity
        assert len(found) == fewest(lengths, capacity)
        improved += len(best_fit(left, capacity)) > len(found)
    assert improved > 5


def test_a_full_group_needs_no_more_than_its_tokens():
    lengths = np.clip(np.random.default_rng(0).lognormal(5.5, 1, 8192).astype(int), 1, 2048)
    sequence, offset = pack_lengths(lengths)
    assert sequence.max() + 1 == -(-lengths.sum() // 2048)
    order = np.lexsort((offset, sequence))
    same = np.diff(sequence[order]) == 0
    assert (offset[order][1:][same] == (offset + lengths)[order][:-1][same]).all()


def test_insults_near_second_person_words():
    # Two texts of six words each: the second-person word of the first is no neighbour of the second's insult.
    insults, addressed = np.zeros((2, 12), bool)
    insults[[0, 5, 6]] = addressed[4] = True
    assert np.flatnonzero(_near(insults, addressed, np.array([0, 6, 12]))).tolist() == [0, 5]
