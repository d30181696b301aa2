"""Suffix sorting by induction, with the queues and the large arrays on disk.

The text is cut at its locally smallest suffixes (those that rise after a fall). The stretches between
them are named by their rank, and the shorter text of names is sorted in the same way. From these
suffixes the rest is induced in two passes: taking suffixes in order from a priority queue, each hands
the suffix that begins one character before it back to the queue. A queue entry carries the prefix
that it shares with the entry before it, so shared prefixes come out with the order.

Queue keys never fall below what was taken last. That allows taking many entries at once: all those that
no entry they bring can precede.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np

RANGES = 512
QUEUE_ENTRIES = 1 << 21
#: Texts of names this short fit in memory many times over and are sorted by doubling prefixes.
SHORT = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


class DiskQueue:
    """A priority queue of (key, suffix, shared prefix) rows, first in, first out among equal keys.

    Keys fall into ranges, each with a list of rows in memory that moves to a file of its own when the
    queue holds more than `limit` rows. Ranges are taken in order.
    """

    def __init__(self, folder: str, largest: int, limit: int = QUEUE_ENTRIES):
        self.width = largest // RANGES + 1
        self._rows: list[list[np.ndarray]] = [[] for _ in range(RANGES + 1)]
        self._folder, self._limit, self._held = tempfile.mkdtemp(dir=folder), limit, 0

    def _path(self, number: int) -> str:
        return os.path.join(self._folder, str(number))

    def push(self, rows: np.ndarray) -> None:
        """Add rows (3 x n) that are sorted by key."""
        if not rows.shape[1]:
            return
        numbers = rows[0] // self.width
        cuts = np.flatnonzero(numbers[1:] != numbers[:-1]) + 1
        for number, part in zip(numbers[np.concatenate([[0], cuts])].tolist(), np.split(rows, cuts, axis=1), strict=True):
            self._rows[number].append(part)
        self._held += rows.shape[1]
        if self._held > self._limit:
            for number, parts in enumerate(self._rows):
                if parts:
                    with open(self._path(number), "ab") as file:
                        np.ascontiguousarray(np.concatenate(parts, axis=1).T).tofile(file)
                    self._rows[number] = []
            self._held = 0

    def take(self, number: int) -> np.ndarray:
        """Remove and return the rows of one range, sorted by key."""
        parts, self._rows[number] = self._rows[number], []
        self._held -= sum(p.shape[1] for p in parts)
        if os.path.exists(self._path(number)):
            parts.insert(0, np.fromfile(self._path(number), np.int32).reshape(-1, 3).T)
            os.remove(self._path(number))
        rows = np.concatenate([np.empty((3, 0), np.int32), *parts], axis=1)
        return rows if self.width == 1 else rows[:, np.argsort(rows[0], kind="stable")]


def stretch_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and inverse powers from which `same_stretch` compares any two stretches of `text`."""
    powers, inverse = np.full(len(text) + 1, _BASE), np.full(len(text) + 1, np.uint64(pow(int(_BASE), -1, 1 << 64)))
    powers[0] = inverse[0] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(inverse, out=inverse)
    values = np.random.default_rng(11).integers(0, 1 << 64, int(text.max()) + 1, np.uint64)[text]
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return sums, inverse


def shared_prefix(hashes: tuple[np.ndarray, np.ndarray], a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix, `depth` at most, of the suffixes that begin at `a` and `b`; by halves, with 64-bit hashes."""
    sums, inverse = hashes
    room = np.minimum(len(sums) - 1 - np.maximum(a, b), depth)
    shared = np.zeros(len(a), np.int64)
    for bit in range(depth.bit_length() - 1, -1, -1):
        more = shared + (1 << bit)
        fits = np.flatnonzero(more <= room)
        x, y, to = a[fits], b[fits], more[fits]
        fits = fits[(sums[x + to] - sums[x]) * inverse[x] == (sums[y + to] - sums[y]) * inverse[y]]
        shared[fits] = more[fits]
    return shared.astype(np.int32)


def _induce(hashes: tuple[np.ndarray, np.ndarray] | None, keys: np.ndarray, wanted: np.ndarray, seeds: np.ndarray, seed_shared: np.ndarray | None,
            depth: int, largest: int, folder: str) -> tuple[np.ndarray, np.ndarray | None]:
    """All suffixes of the `wanted` kind merged with the sorted `seeds`, in order, and what neighbours share.

    `keys` are the characters, or for descending order `largest` minus them. Among suffixes that begin
    with the same character, the wanted ones precede the seeds.
    """
    total = int(np.count_nonzero(wanted)) + len(seeds)
    order = np.lib.format.open_memmap(os.path.join(tempfile.mkdtemp(dir=folder), "order"), "w+", np.int32, (total,))
    shares = np.zeros(total, np.int32) if depth else None
    queue, done = DiskQueue(folder, largest), 0
    since = np.full(largest + 1, depth, np.int32)  # least shared prefix since a key was last handed back
    seed_keys = keys[seeds]
    cuts = np.searchsorted(seed_keys, np.arange(RANGES + 2) * queue.width)
    last_key, last_suffix, last_seed = -1, -1, False
    for number in range(largest // queue.width + 1):
        rows = queue.take(number)
        at, end = cuts[number], cuts[number + 1]
        new = np.stack([seed_keys[at:end], seeds[at:end], seed_shared[at:end] if depth else seeds[at:end]]).astype(np.int32)
        place = np.concatenate([2 * rows[0].astype(np.int64), 2 * new[0].astype(np.int64) + 1])
        rows = np.concatenate([rows, new], axis=1)
        if new.shape[1] and rows.shape[1] > new.shape[1] and queue.width > 1:
            by = np.argsort(place, kind="stable")
            rows, place = rows[:, by], place[by]
        while rows.shape[1]:
            suffix = rows[1]
            before = np.maximum(suffix - 1, 0)
            brings = (suffix > 0) & wanted[before]
            brought = np.where(brings, keys[before], largest + 1).astype(np.int64)
            unsafe = 2 * np.minimum.accumulate(brought) < place
            count = int(unsafe.argmax()) if unsafe.any() else len(place)
            taken, is_seed = rows[:, :count], (place[:count] & 1).astype(bool)
            order[done:done + count] = taken[1]
            picked = np.flatnonzero(brings[:count])
            to = brought[picked]
            by = np.argsort(to.astype(np.uint16) if largest < 1 << 16 else to, kind="stable")
            picked, to = picked[by], to[by]
            carried = np.zeros(len(to), np.int32)
            if depth:
                shared = taken[2].copy()
                earlier_key = np.concatenate([[last_key], taken[0][:-1]])
                seam = (earlier_key == taken[0]) & (np.concatenate([[last_seed], is_seed[:-1]]) != is_seed)
                shared[earlier_key != taken[0]] = 0
                where = np.flatnonzero(seam)
                shared[where] = shared_prefix(hashes, np.concatenate([[last_suffix], taken[1][:-1]])[where].astype(np.int64), taken[1][where].astype(np.int64), depth)
                shares[done:done + count] = shared
                if len(to):
                    first = np.concatenate([[True], to[1:] != to[:-1]])
                    carried[first] = np.minimum(since[to[first]], np.minimum.accumulate(shared)[picked[first]])
                    again = np.flatnonzero(~first)
                    if len(again):
                        spans = np.stack([picked[again - 1] + 1, picked[again] + 1], 1).ravel()
                        carried[again] = np.minimum.reduceat(np.append(shared, depth), spans)[::2]
                    carried = np.minimum(carried + 1, depth)
                np.minimum(since, shared.min(), out=since)
                if len(to):
                    final = np.concatenate([to[1:] != to[:-1], [True]])
                    after = np.append(np.minimum.accumulate(shared[::-1])[::-1], depth)
                    since[to[final]] = after[picked[final] + 1]
                last_key, last_suffix, last_seed = int(taken[0, -1]), int(taken[1, -1]), bool(is_seed[-1])
            done += count
            fresh = np.stack([to.astype(np.int32), taken[1][picked] - 1, carried])
            here = int(np.searchsorted(to, (number + 1) * queue.width))
            queue.push(fresh[:, here:])
            rows, place = rows[:, count:], place[count:]
            if here:
                slots = np.searchsorted(place, 2 * to[:here], "right")
                rows, place = np.insert(rows, slots, fresh[:, :here], axis=1), np.insert(place, slots, 2 * to[:here])
    return order, shares


def _names(text: np.ndarray, starts: np.ndarray, largest: int) -> np.ndarray:
    """Ranks of the stretches from each start to the next one (both characters included), equal for equal stretches."""
    bits = (largest + 1).bit_length()
    length = np.append(np.diff(starts) + 1, 1)
    names, active, at = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while len(active):
        per = max(1, (62 if at == 0 else 62 - len(starts).bit_length()) // bits)
        key = np.zeros(len(active), np.int64)
        for i in range(at, at + per):
            # Behind its end a stretch counts as larger than any that goes on: there, those fall and it rises.
            inside = length[active] > i
            key = key << bits | np.where(inside, text[np.minimum(starts[active] + i, len(text) - 1)], largest + 1)
        by = np.argsort(key, kind="stable") if at == 0 else np.lexsort((key, names[active]))
        group, key, rows = names[active][by], key[by], active[by]
        new_group = np.concatenate([[True], group[1:] != group[:-1]])
        new_name = new_group | np.concatenate([[True], key[1:] != key[:-1]])
        place = np.arange(len(rows))
        begin = np.maximum.accumulate(np.where(new_group, place, 0))
        names[rows] = group + np.maximum.accumulate(np.where(new_name, place, 0)) - begin
        at += per
        active = active[length[active] > at]
    return names


def sort_suffixes(text: np.ndarray, depth: int = 0, folder: str | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """The starts of the suffixes of `text` in order and, up to `depth`, how much each shares with the one before.

    `text` holds numbers from 1 and ends with its only 0. Scratch files lie in a folder of their own
    beneath `folder` (by default the task's temporary folder) and go when the sort ends.
    """
    with tempfile.TemporaryDirectory(dir=folder) as scratch:
        order, shares = _sorted(text, depth, scratch)
        return np.array(order), shares


def _sorted(text: np.ndarray, depth: int, folder: str) -> tuple[np.ndarray, np.ndarray | None]:
    n, largest = len(text), int(text.max())
    if n == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.int32) if depth else None
    change = np.append(np.where(text[:-1] != text[1:], np.arange(n - 1, dtype=np.int32), n - 1), np.int32(n - 1))
    change = np.minimum.accumulate(change[::-1])[::-1]
    rises = text[change] < text[np.minimum(change + 1, n - 1)]
    rises[-1] = True
    starts = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    del change
    names = _names(text, starts, largest)
    by_name = np.argsort(names, kind="stable")
    if len(starts) > 1 and (names[by_name][1:] == names[by_name][:-1]).any():
        ranks = np.unique(names, return_inverse=True)[1].astype(np.int32)
        by_name = _doubled(ranks) if len(ranks) <= SHORT else _sorted(ranks, 0, folder)[0]  # the last name is the least and the only one of its kind
    seeds = starts[by_name].astype(np.int32)
    hashes = stretch_hashes(text) if depth else None
    shared = np.append(np.int32(0), shared_prefix(hashes, seeds[:-1].astype(np.int64), seeds[1:].astype(np.int64), depth)) if depth else None
    order, shares = _induce(hashes, text, ~rises, seeds, shared, depth, largest, folder)
    falls = ~rises[order]
    order, shares = order[falls][::-1], shares[falls] if depth else None
    # Backwards, each suffix needs what it shares with the one after it.
    shares = np.append(np.int32(0), shares[1:][::-1]) if depth else None
    order, shares = _induce(hashes, largest - text.astype(np.int32), rises, order, shares, depth, largest, folder)
    order[-1] = n - 1  # nothing follows the end of the text that could hand it back
    return order[::-1], np.append(np.int32(0), shares[1:][::-1]) if depth else None


def _doubled(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of `names`, from ranks of prefixes that double in length until all differ."""
    ranks, length, n = names.astype(np.int64), 1, len(names)
    while True:
        behind = np.zeros(n, np.int64)
        behind[:n - length] = ranks[length:] + 1
        key = ranks << 32 | behind
        order = np.argsort(key)
        new = np.concatenate([[False], key[order][1:] != key[order][:-1]])
        ranks[order] = np.cumsum(new)
        length = min(2 * length, n)
        if new[1:].all():
            return order
