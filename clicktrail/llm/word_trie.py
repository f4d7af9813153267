"""A double-array trie of short word sequences, and its walk over all positions of a text at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: A word's number in the trie is read as so many digits of eight bits.
DIGITS = 3


class Trie(NamedTuple):
    """Node ``s`` has a child by digit ``c`` at ``base[s] + c`` if ``check`` names ``s`` there.

    ``words`` are the sorted keys whose places are the words' numbers, and
    ``accepts`` the phrase that ends at a node, or -1, of ``phrases`` in all.
    """
    phrases: int
    words: np.ndarray
    base: np.ndarray
    check: np.ndarray
    accepts: np.ndarray


def _digits(numbers: np.ndarray) -> list[np.ndarray]:
    return [(numbers >> (8 * place)) & 255 for place in reversed(range(DIGITS))]


def _placed(parent: np.ndarray, digit: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Slot and base of every node, and the number of slots; siblings follow each other, the root comes first.

    Nodes with many children are placed first, wherever a drawn base has all
    their slots free; single children fill what is left.
    """
    draw = np.random.default_rng(0)
    nodes = len(parent)
    children = np.bincount(parent[1:], minlength=nodes)
    first = np.cumsum(children) - children + 1
    slot, base = np.zeros(nodes, np.int32), np.zeros(nodes, np.int32)
    taken = np.zeros(1024, bool)
    taken[0] = True
    for most in (256, 128, 64, 32, 16, 8, 4, 2):
        waiting, start = np.flatnonzero((children <= most) & (children > most // 2) & (children > 1)), 1
        while len(waiting):
            sizes = children[waiting]
            begins = np.cumsum(sizes) - sizes
            row = np.repeat(np.arange(len(waiting)), sizes)
            child = np.arange(len(row)) - begins[row] + first[waiting][row]
            tried = draw.integers(start, len(taken) - 255, len(waiting))
            wanted = tried[row] + digit[child]
            owner = np.zeros(len(taken), np.int32)
            owner[wanted] = row
            fits = np.logical_and.reduceat(~taken[wanted] & (owner[wanted] == row), begins)
            taken[wanted[fits[row]]] = True
            slot[child[fits[row]]] = wanted[fits[row]]
            base[waiting[fits]] = tried[fits]
            waiting = waiting[~fits]
            if fits.mean() < 0.1:
                start = len(taken)
                taken = np.append(taken, np.zeros(max(1024, 2 * most * len(waiting)), bool))
    single = np.flatnonzero(children == 1)
    free = np.flatnonzero(~taken[256:]) + 256
    lacking = max(0, len(single) - len(free))
    free = np.append(free, np.arange(len(taken), len(taken) + lacking))[:len(single)]
    slot[first[single]] = free
    base[single] = free - digit[first[single]]
    return slot, base, len(taken) + lacking + 256


def build(phrases: np.ndarray) -> Trie:
    """The trie of ``phrases``, different rows of two or more word keys (uint64); rows end in zeros where they are shorter."""
    words = np.unique(phrases[phrases > 0])
    if len(words) > 256 ** DIGITS:
        raise ValueError("too many words for one trie")
    numbers = np.searchsorted(words, phrases)
    parents, digits, ends = [np.array([-1])], [np.array([0])], np.zeros(len(phrases), np.int64)
    nodes = 1
    for place in range(phrases.shape[1]):
        rows = np.flatnonzero(phrases[:, place] > 0)
        for digit in _digits(numbers[rows, place]):
            step, ends[rows] = np.unique(ends[rows] * 256 + digit, return_inverse=True)
            ends[rows] += nodes
            nodes += len(step)
            parents.append(step // 256)
            digits.append(step % 256)
    parent, digit = np.concatenate(parents), np.concatenate(digits)
    slot, own, slots = _placed(parent, digit)
    base, check, accepts = np.zeros(slots, np.int32), np.full(slots, -1, np.int32), np.full(slots, -1, np.int32)
    base[slot] = own
    check[slot[1:]] = slot[parent[1:]]
    accepts[slot[ends]] = np.arange(len(phrases))
    return Trie(len(phrases), words, base, check, accepts)


def count(trie: Trie, keys: np.ndarray, joined: np.ndarray, most: int) -> np.ndarray:
    """How often each phrase of ``trie`` occurs in the words ``keys``, overlaps included.

    A phrase may go on from word i to the next where ``joined[i]``.  All
    positions advance together, digit by digit; those that leave the trie drop out.
    """
    numbers = np.minimum(np.searchsorted(trie.words, keys), len(trie.words) - 1)
    known = trie.words[numbers] == keys
    digits = _digits(numbers.astype(np.int32))
    found = np.zeros(trie.phrases, np.int64)
    at = np.flatnonzero(known)
    state = np.zeros(len(at), np.int32)
    for word in range(most):
        if word:
            onward = at + word < len(keys)
            at, state = at[onward], state[onward]
            onward = joined[at + word - 1] & known[at + word]
            at, state = at[onward], state[onward]
        for digit in digits:
            further = trie.base[state] + digit[at + word]
            follows = trie.check[further] == state
            at, state = at[follows], further[follows]
        ended = trie.accepts[state]
        found += np.bincount(ended[ended >= 0], minlength=len(found))
    return found
