"""Best-fit-decreasing packing of token pieces into windows of a fixed capacity."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from typing import NamedTuple

import numpy as np


class Piece(NamedTuple):
    """Part of a document: its ids from position `start` on, and the document's total length."""

    key: Hashable
    start: int
    ids: np.ndarray
    total: int


class CapacityTree:
    """Open windows in a segment tree indexed by the room they have left."""

    def __init__(self, capacity: int) -> None:
        self._size = 1 << capacity.bit_length()
        self._open = [0] * (2 * self._size)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, room: int, window: int) -> None:
        self._windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the fullest window with at least `need` left."""
        node = need + self._size
        if not self._open[node]:
            while node > 1 and (node & 1 or not self._open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._size:
                node *= 2
                if not self._open[node]:
                    node += 1
        room = node - self._size
        self._count(room, -1)
        return room, self._windows[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = room + self._size
        while node:
            self._open[node] += change
            node >>= 1


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of `lengths` by window: longest first, each into the tightest window that holds it."""
    tree, windows = CapacityTree(capacity), []
    for index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take_tightest(lengths[index])
        if found is None:
            found = capacity, len(windows)
            windows.append([])
        room, window = found
        windows[window].append(index)
        if room > lengths[index]:
            tree.put(room - lengths[index], window)
    return windows


def _laid_end_to_end(pieces: Iterable[Piece], sizes: Iterator[int]) -> Iterator[list[Piece]]:
    """Windows of the given sizes filled without gaps; pieces are cut where a window ends."""
    window, room = [], next(sizes, 0)
    for piece in pieces:
        while len(piece.ids) >= room > 0:
            window.append(piece._replace(ids=piece.ids[:room]))
            yield window
            piece = piece._replace(start=piece.start + room, ids=piece.ids[room:])
            window, room = [], next(sizes, 0)
        if len(piece.ids):
            window.append(piece)
            room -= len(piece.ids)
    if window:
        yield window


def pack_documents(
    documents: Iterable[tuple[Hashable, np.ndarray]],
    capacity: int,
    pool_tokens: int = 4_000_000,
    min_fill: float = 0.995,
    binary_tail: bool = False,
) -> Iterator[list[Piece]]:
    """Pack documents into windows; memory is bounded by one pool plus one document.

    Overlong documents are first cut into full windows.  What remains gathers in a pool that is packed
    by best fit decreasing.  Windows left emptier than `min_fill` are laid end to end instead, cutting
    pieces at window borders.  At most one window of the stream stays partly empty; with `binary_tail`
    it is divided into windows whose lengths are powers of two.  Every id lands in exactly one piece.
    """
    pool: list[Piece] = []
    held = 0

    def flush(last: bool) -> Iterator[list[Piece]]:
        nonlocal pool, held
        loose: list[Piece] = []
        for window in best_fit_decreasing([len(p.ids) for p in pool], capacity):
            pieces = [pool[i] for i in window]
            if sum(len(p.ids) for p in pieces) >= min_fill * capacity:
                yield pieces
            else:
                loose += pieces
        count = sum(len(p.ids) for p in loose)
        sizes = [capacity] * (count // capacity)
        if binary_tail:
            tail = count % capacity
            sizes += [1 << bit for bit in reversed(range(tail.bit_length())) if last and tail >> bit & 1]
        pool, held = [], 0
        for window in _laid_end_to_end(loose, iter([*sizes, capacity])):
            if last or sum(len(p.ids) for p in window) == capacity:
                yield window
            else:
                pool, held = window, sum(len(p.ids) for p in window)

    for key, ids in documents:
        total = len(ids)
        whole = total - total % capacity
        for start in range(0, whole, capacity):
            yield [Piece(key, start, ids[start : start + capacity], total)]
        if whole < total:
            pool.append(Piece(key, whole, ids[whole:], total))
            held += total - whole
        if held >= pool_tokens:
            yield from flush(last=False)
    yield from flush(last=True)
