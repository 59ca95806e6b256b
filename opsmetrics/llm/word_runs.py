"""Sort the words of many texts at once, where they lie in Arrow's buffers.

A word is a pointer: its start and length in one long byte array. Sorting the
pointers brings equal words together, so counts are lengths of equal runs, and no
string is made for a word that occurs again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text sorted together, which bounds a task's memory; one text is never divided.
SHARD_BYTES = 12_000_000
#: Bytes compared in one round of the sort.
_STEP = 7
#: Rounds before the few words that are still equal are compared as whole strings.
_ROUNDS = 4

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in ``ranges``, both ends included."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


@dataclass
class Words:
    """The words of a shard: ``data[start : start + length]``, in text order, with the row each is from."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    row: np.ndarray

    def strings(self, which: np.ndarray) -> pa.Array:
        """The words numbered ``which`` as an Arrow array, copied without a loop."""
        length = self.length[which].astype(np.int64)
        ends = np.cumsum(length)
        offsets = np.concatenate(([0], ends)).astype(np.int64)
        place = np.repeat(self.start[which] - offsets[:-1], length) + np.arange(offsets[-1])
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(self.data[place]))).cast(pa.string())


def shards(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SHARD_BYTES`` of text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + SHARD_BYTES, side="right")))
            yield batch.slice(at, end - at)
            at = end


def find_words(texts: pa.Array, is_word: np.ndarray) -> Words:
    """Runs of ``is_word`` bytes in each text, A-Z in lower case; NULL texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    ends = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data_buffer or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    data = np.concatenate((LOWER[raw], np.zeros(_STEP + 1, np.uint8)))  # room to read past the last word
    inside = np.concatenate(([False], is_word[raw], [False]))
    # A text's first byte starts a word even where the text before it ends in one.
    new_text = np.zeros(len(raw) + 1, bool)
    new_text[ends] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
    row = np.searchsorted(ends, start, side="right") - 1
    return Words(data, start, (end - start).astype(np.int32), row.astype(np.int32))


def _step_keys(words: Words, which: np.ndarray | slice, skip: int) -> np.ndarray:
    """Seven bytes of each word after ``skip`` as one number that orders like them.

    Its last byte says how many of the seven belong to the word, or 8 if more follow.
    """
    start, left = words.start[which] + skip, words.length[which] - skip
    window = np.ndarray(len(words.data) - 7, ">u8", words.data, strides=(1,))
    used = np.minimum(left, _STEP).astype(np.uint64)
    keys = window[start].astype(np.uint64)
    shift = np.uint64(64) - used * np.uint64(8)
    return (keys >> shift << shift) | np.where(left > _STEP, np.uint64(8), used)


def equal_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """``(first, rank)``: one occurrence of each distinct word in byte order, and each word's place in that order.

    A quicksort whose characters are seven bytes long: all pointers are sorted by
    their first characters, and only runs that are still equal by the next ones.
    """
    rank = np.unique(_step_keys(words, slice(None), 0), return_inverse=True)[1].astype(np.int64) if len(words.start) else np.zeros(0, np.int64)
    for step in range(1, _ROUNDS + 1):
        more = np.flatnonzero(words.length > step * _STEP)
        if not len(more):
            break
        if step < _ROUNDS:
            order = np.unique(_step_keys(words, more, step * _STEP), return_inverse=True)[1]
        else:
            rest = [words.data[a + step * _STEP : a + n].tobytes() for a, n in zip(words.start[more].tolist(), words.length[more].tolist(), strict=True)]
            places = {word: i for i, word in enumerate(sorted(set(rest)))}
            order = np.fromiter(map(places.__getitem__, rest), np.int64, len(rest))
        # Runs of longer words are disjoint from those of words that have ended.
        runs, place = np.unique(rank[more] * (int(order.max()) + 1) + order, return_inverse=True)
        parent = runs // (int(order.max()) + 1)
        later = np.arange(len(parent)) - np.searchsorted(parent, parent)
        extra = np.zeros(int(rank.max()) + 2, np.int64)
        np.maximum.at(extra, parent + 1, later)
        rank = rank + np.cumsum(extra)[rank]
        rank[more] += later[place]
    first = np.zeros(int(rank.max()) + 1 if len(rank) else 0, np.int64)
    first[rank] = np.arange(len(rank))
    return first, rank
