"""Stretches of text that repeat themselves: periodic runs of words.

A run is a stretch of words with a smallest period q, at least two periods
long, that cannot be extended on either side. Words q apart agree throughout a
run, so one of the pairs (i, i + q) on a grid of steps of q lies in it. Each
pair of equal words on these grids, one for each period, is extended to both
sides as far as its two places agree.

Extensions come from a grammar. Recompression shortens the words in turns:
blocks of one symbol become one symbol, then chosen pairs do. Equal stretches get equal
symbols but for their ends, so comparing two places climbs while symbols agree
and then descends to the first difference.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.llm import flat_text

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_PAIR, _POWER = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


class Grammar:
    """Run-length grammar of a row of symbols (64-bit hashes).

    ``symbols[t]`` is the row after t turns, ``parent[t]`` gives the place in the
    next row of each symbol, and ``child[t]`` the first symbol of each one there.
    """

    def __init__(self, symbols: np.ndarray, least: int = 64):
        self.symbols, self.parent, self.child = [symbols], [], []
        idle = 0
        while len(self.symbols[-1]) > least and idle < 6:
            now, turn = self.symbols[-1], len(self.parent)
            begins = np.ones(len(now), bool)
            if turn % 2 == 0:
                begins[1:] = now[1:] != now[:-1]
            else:
                # pairs of a symbol of one half of the alphabet and one of the other
                left = flat_text.mix(now + np.uint64(turn)) & np.uint64(1) == 0
                begins[1:] = ~(left[:-1] & ~left[1:])
            child = np.flatnonzero(begins)
            size = np.diff(np.append(child, len(now)))
            new, many = now[child], np.flatnonzero(size > 1)
            if turn % 2 == 0:
                new[many] = flat_text.mix(new[many] * _POWER + size[many].astype(np.uint64))
            else:
                new[many] = flat_text.mix(new[many] * _PAIR + flat_text.mix(now[child[many] + 1]))
            idle = 0 if len(many) else idle + 1
            self.symbols.append(new)
            self.parent.append(np.cumsum(begins, dtype=np.int32) - np.int32(1))
            self.child.append(np.append(child, len(now)).astype(np.int32))

    def _advance(self, turn: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from places ``a`` and ``b`` on, up to where one
        of the symbols above ends: none, one, or what both have left of a block."""
        symbols, end = self.symbols[turn], len(self.symbols[turn])
        same = np.flatnonzero((a < end) & (b < end))
        same = same[symbols[a[same]] == symbols[b[same]]]
        steps = np.zeros(len(a), np.int64)
        steps[same] = 1
        if turn % 2 == 0:
            parent, child = self.parent[turn], self.child[turn]
            x, y = a[same], b[same]
            steps[same] = np.minimum(child[parent[x] + 1] - x, child[parent[y] + 1] - y)
        return steps

    def _begins(self, turn: int, a: np.ndarray) -> np.ndarray:
        """Whether places begin a symbol of the row above."""
        parent, child = self.parent[turn], self.child[turn]
        inside = a < len(parent)
        at = np.where(inside, a, 0)
        return inside & (child[parent[at]] == at)

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For how many symbols the row agrees from places ``a`` and ``b`` on."""
        first, a, b = a, a.copy(), b.copy()
        height = np.zeros(len(a), np.int64)
        climbing, top = np.arange(len(a)), len(self.parent)
        for turn in range(top):
            x, y = a[climbing], b[climbing]
            steps = self._advance(turn, x, y)
            climbing, x, y, steps = (v[steps > 0] for v in (climbing, x, y, steps))
            steps[self._begins(turn, x) & self._begins(turn, y)] = 0
            x, y = x + steps, y + steps
            a[climbing], b[climbing] = x, y
            up = self._begins(turn, x) & self._begins(turn, y)
            climbing, x, y = climbing[up], x[up], y[up]
            a[climbing], b[climbing] = self.parent[turn][x], self.parent[turn][y]
            height[climbing] = turn + 1
        # the topmost row is short, but the places may agree for many symbols
        symbols = self.symbols[top]
        while len(climbing):
            x, y = a[climbing], b[climbing]
            same = (x < len(symbols)) & (y < len(symbols))
            same[same] = symbols[x[same]] == symbols[y[same]]
            climbing = climbing[same]
            a[climbing] += 1
            b[climbing] += 1
        for turn in range(top - 1, -1, -1):
            lower = np.flatnonzero(height > turn)
            a[lower], b[lower] = self.child[turn][a[lower]], self.child[turn][b[lower]]
            steps = self._advance(turn, a[lower], b[lower])
            a[lower] += steps
            b[lower] += steps
        return a - first


def _with_repeats(words: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Rows in which some stretch of ``size`` words occurs twice."""
    stretches, begin = flat_text.shingles(words, first, size)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(begin))
    keys = stretches ^ flat_text.mix(rows.astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return np.unique(rows[twice[place] == keys])


def find_runs(words: np.ndarray, first: np.ndarray, least: int, most_pairs: int = 1 << 20) -> np.ndarray:
    """(row, start, length, period) of every run of ``least`` words or more, in
    order. Row r has the words ``words[first[r]:first[r + 1]]``, as hashes."""
    # a run agrees with itself a period further for half its length or more
    rows = _with_repeats(words, first, (least + 1) // 2)
    if not len(rows):
        return np.zeros((0, 4), np.int64)
    count = np.diff(first)[rows]
    # a symbol of its own ends each row, so that no extension leaves it
    begin = np.concatenate([[0], np.cumsum(count + 1)])
    end = begin[1:] - 1
    line = np.empty(begin[-1], np.uint64)
    inside = np.ones(len(line), bool)
    inside[end] = False
    line[inside] = words[np.arange(inside.sum()) + np.repeat(first[rows] - np.concatenate([[0], np.cumsum(count)[:-1]]), count)]
    line[end] = flat_text.mix(np.arange(len(rows), dtype=np.uint64) + np.uint64(0x5EED))
    onward, back = Grammar(line), Grammar(line[::-1].copy())

    # one grid for each row and period, in slices of about most_pairs places
    periods = count // 2
    owner = np.repeat(np.arange(len(rows)), periods)
    period = np.arange(len(owner)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = np.maximum(least - period, period)
    places = (count[owner] - period - 1) // step + 1
    total = np.concatenate([[0], np.cumsum(places)])
    found, at = [], 0
    while at < len(owner):
        to = max(int(np.searchsorted(total, total[at] + most_pairs, "right")) - 1, at + 1)
        grid = np.repeat(np.arange(at, to), places[at:to])
        a = begin[owner[grid]] + (np.arange(len(grid)) - (total[grid] - total[at])) * step[grid]
        equal = line[a] == line[a + period[grid]]
        grid, a = grid[equal], a[equal]
        q = period[grid]
        after = onward.agreement(a, a + q)
        before = back.agreement(len(line) - a, len(line) - a - q)
        length = before + after + q
        long = length >= np.maximum(least, 2 * q)
        found.append(np.unique(np.stack([owner[grid], a - before - begin[owner[grid]], length, q], 1)[long], axis=0))
        at = to
    found = np.unique(np.concatenate(found), axis=0)
    # a run also has the multiples of its period
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :3] != found[:-1, :3]).any(1)
    found = found[new]
    found[:, 0] = rows[found[:, 0]]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _collapsed(part: flat_text.Slice, words: flat_text.Words, runs: np.ndarray) -> pa.Array:
    """The texts without the words that follow the first period of a run, and
    with one space between words."""
    change = np.zeros(len(words.start) + 1, np.int64)
    start = words.first[runs[:, 0]] + runs[:, 1]
    np.add.at(change, start + runs[:, 3], 1)
    np.add.at(change, start + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    row = np.searchsorted(words.first, kept, "right") - 1
    spaced = np.append(row[1:] == row[:-1], False) if len(kept) else np.zeros(0, bool)
    edges = np.zeros(len(part.data) + 2, np.int8)
    edges[words.start[kept]] += 1
    # the byte after a word is white space if another word follows
    edges[words.end[kept] + spaced] -= 1
    keep = np.cumsum(edges[:-2], dtype=np.int8) > 0
    data = part.data.copy()
    data[words.end[kept[spaced]]] = 0x20
    offsets = np.concatenate([[0], np.cumsum(keep)])[part.offsets].astype(np.int64)
    return pa.LargeStringArray.from_buffers(part.rows, pa.py_buffer(offsets), pa.py_buffer(data[keep]))


def _search(least: int):
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches):
        for batch in batches:
            for part in flat_text.text_slices(batch["text"]):
                words = flat_text.split_words(part.data, part.offsets)
                hashes = flat_text.SpanHasher(part.data)(words.start, words.end)
                runs = find_runs(hashes, words.first, least)
                offsets = np.searchsorted(runs[:, 0], np.arange(part.rows + 1)).astype(np.int32)
                values = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(run))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(part.first_row, part.rows),
                        pa.ListArray.from_arrays(offsets, values),
                        _collapsed(part, words, runs).cast(pa.string()),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )

    return search


def periodic_runs(documents: DataFrame, least_words: int = 12) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``): ``doc_id``,
    ``runs`` and ``collapsed``.

    ``runs`` has every run of ``least_words`` words or more: ``start`` (the number
    of its first word, from 0), ``length`` and smallest ``period`` in words, in
    order of start and period. Words are what stands between white space (space
    and tab to carriage return) and are compared byte by byte. ``collapsed`` is the
    text with each run cut to its first period and one space between words. A
    NULL or blank text has no run and collapses to an empty text.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_search(least_words), f"doc_id bigint, runs {_RUNS}, collapsed string")
