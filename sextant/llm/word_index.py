"""A bidirectional FM-index over a sorted vocabulary, searched for many words at once in NumPy.

The words are joined in a ring, each after an end mark that sorts before every
letter. An interval of sorted turns of the ring stands for all places of a pattern;
the same interval of the reversed ring is kept beside it, so that a pattern can grow
at either end. The turns that begin with an end mark are the words in order: a word
matched between two marks is found as its number in the vocabulary.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STEP = 32  # rows between stored counts


class Places(NamedTuple):
    """Intervals: first row in the ring read on, first row in the other one, rows, and the searching word."""

    row: np.ndarray
    other: np.ndarray
    size: np.ndarray
    word: np.ndarray

    def at(self, chosen: np.ndarray) -> Places:
        return Places(*(column[chosen] for column in self))


def joined(*places: Places) -> Places:
    return Places(*map(np.concatenate, zip(*places)))


def sorted_turns(ring: np.ndarray) -> np.ndarray:
    """Starts of all turns of a ring in sorted order; by ranks of ever longer stretches."""
    bits = int(ring.max()).bit_length()
    reach = max(1, 62 // bits)
    key = np.zeros(len(ring), np.int64)
    for ahead in range(reach):
        key = key << bits | np.roll(ring, -ahead)
    while True:
        order = np.argsort(key, kind="stable")
        fresh = np.append(False, np.diff(key[order]) != 0)
        rank = np.empty(len(ring), np.int64)
        rank[order] = np.cumsum(fresh)
        if rank[order[-1]] == len(ring) - 1:
            return order
        key = rank << 32 | np.roll(rank, -reach)
        reach *= 2


class Ring:
    """Counts of the letters before the turns of a ring."""

    def __init__(self, ring: np.ndarray, letters: int):
        before = ring[sorted_turns(ring) - 1]
        blocks = len(ring) // STEP + 1
        self.letters = letters
        self.before = np.append(before, np.zeros(blocks * STEP - len(ring), np.int64))
        per_block = np.bincount(np.arange(len(ring)) // STEP * letters + before, minlength=blocks * letters)
        self.upto = np.vstack([np.zeros(letters, np.int64), np.cumsum(per_block.reshape(blocks, letters), axis=0)])
        self.first = np.append(0, np.cumsum(self.upto[-1])[:-1])

    def count(self, rows: np.ndarray) -> np.ndarray:
        """How often each letter stands before the turns above each row."""
        block = rows // STEP
        near = self.before[(block * STEP)[:, None] + np.arange(STEP)]
        near[np.arange(STEP) >= (rows % STEP)[:, None]] = self.letters
        near += np.arange(len(rows))[:, None] * (self.letters + 1)
        width = self.letters + 1
        found = np.bincount(near.ravel(), minlength=len(rows) * width).reshape(len(rows), width)
        return found[:, :-1] + self.upto[block]

    def grown(self, places: Places) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The three columns of intervals after one more letter, for every letter."""
        above = self.count(places.row)
        size = self.count(places.row + places.size) - above
        return self.first + above, places.other[:, None] + np.cumsum(size, axis=1) - size, size

    def step(self, places: Places, letter: np.ndarray) -> Places:
        """Intervals after one given letter each; those that match nothing are left out."""
        return taken(self.grown(places), places.word, np.arange(len(letter)), letter)


def taken(grown: tuple[np.ndarray, ...], word: np.ndarray, place: np.ndarray, letter: np.ndarray) -> Places:
    row, other, size = (column[place, letter] for column in grown)
    return Places(row, other, size, word[place]).at(size > 0)


class WordIndex:
    """The index of distinct words, given in order of their code points."""

    def __init__(self, words: list[str]):
        self.size = len(words)
        codes = [np.frombuffer(word.encode("utf-32-le"), np.uint32) for word in words]
        self.alphabet = np.unique(np.concatenate(codes)) if codes else np.zeros(0, np.uint32)
        ring = np.concatenate([part for code in codes for part in ([0], np.searchsorted(self.alphabet, code) + 1)])
        ring = ring.astype(np.int64)
        letters = len(self.alphabet) + 1
        self.leftward, self.rightward = Ring(ring, letters), Ring(ring[::-1].copy(), letters)

    def coded(self, words: list[str]) -> np.ndarray:
        """Words of one length as rows of letters; a letter that the index lacks becomes -1."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        found = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[found] == codes, found + 1, -1)

    def near(self, words: list[str], left_exact: bool, at_once: int = 4096) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, number in the vocabulary) that differ by exactly one letter.

        One half, the left one of floor(n / 2) letters or the rest, is matched exactly
        first; the error lies in the other. A letter is inserted, deleted or replaced.
        """
        found = [(np.zeros(0, np.int64),) * 2]
        by_length: dict[int, list[int]] = {}
        for place, word in enumerate(words):
            by_length.setdefault(len(word), []).append(place)
        for length, places in by_length.items():
            for start in range(0, len(places), at_once):
                some = np.array(places[start:start + at_once])
                letters = self.coded([words[place] for place in some])
                half = length // 2
                if left_exact:
                    end = self._one_error(self.rightward, letters, half)
                    found.append((some[end.word], end.other))
                else:
                    end = self._one_error(self.leftward, letters[:, ::-1], length - half)
                    found.append((some[end.word], end.row))
        return tuple(map(np.concatenate, zip(*found)))

    def _one_error(self, ring: Ring, letters: np.ndarray, exact: int) -> Places:
        """Words between two end marks, after ``exact`` equal letters and then one error.

        An inserted letter differs from the next one and a deleted one is the last of
        equal letters, so each word is found once.
        """
        count, length = letters.shape
        start = np.zeros(count, np.int64)
        sound = Places(start, start, start + self.size, np.arange(count))
        for place in range(exact):
            sound = self._match(ring, sound, letters[:, place])
        wrong = sound.at(np.zeros(0, np.int64))
        for place in range(exact, length + 1):
            grown = ring.grown(sound)
            last = place == length
            here = letters[sound.word, place] if not last else np.full(len(sound.word), -1)
            branch, letter = np.nonzero(grown[2])
            changed = (letter > 0) & (letter != here[branch])
            other = taken(grown, sound.word, branch[changed], letter[changed])
            wrong = joined(wrong, other)  # inserted: this letter is still to come
            if last:
                break
            wrong = self._match(ring, wrong, letters[:, place])
            ends_run = here != (letters[sound.word, place + 1] if place + 1 < length else -2)
            wrong = joined(wrong, other, sound.at(ends_run))  # replaced, deleted
            known = np.flatnonzero(here > 0)
            sound = taken(grown, sound.word, known, here[known])
        return ring.step(wrong, np.zeros(len(wrong.word), np.int64))

    @staticmethod
    def _match(ring: Ring, places: Places, letters: np.ndarray) -> Places:
        """One more equal letter; words with a letter that the index lacks end here."""
        places = places.at(letters[places.word] > 0)
        return ring.step(places, letters[places.word])
