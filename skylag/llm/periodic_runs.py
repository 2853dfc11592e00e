"""Finds stretches of text that repeat with a fixed period, and collapses them.

A suffix automaton grows word by word.  Its suffix links form a tree, and each
new word recolours the path from the new state to the root with the word's
position, so a state always knows where its words last ended.  A link-cut
forest keeps equally coloured path segments together and recolours each as a
whole.  If words that now end at ``r`` ended at ``e`` before and are at least
``r - e`` long, the two occurrences touch: that is a square of period
``r - e``, and it grows into a run as long as further words continue it.

Only words that can lie in a long run go through the automaton: inside one,
every five words come again at most a quarter of the run away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.text_arrays import byte_table, sequence_hashes, slices, word_hashes

MIN_WORDS = 6
MIN_PERIODS = 4
_EXACT_WORDS = byte_table(lower=False)
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_FAR = np.iinfo(np.int64).max
_FILTER_ROUNDS = 32


def find_runs(words: list[int], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each maximal run, by start and period.

    A run has at least ``min_words`` words and ``min_periods`` (3 or more)
    periods.  Time is O(n log n) amortised for n words.
    """
    # Suffix automaton; state 0 is the root.
    steps, link, longest = [{}], [-1], [0]
    # Link-cut forest over the suffix links: one splay tree per path segment, ordered by depth.  The root of a
    # splay tree holds the segment's last end and, in ``up``, the state above the segment.
    left, right, up, end = [-1], [-1], [-1], [-1]

    def rotate(x: int, p: int) -> None:
        g = up[p]
        if g >= 0 and left[g] == p:
            left[g] = x
        elif g >= 0 and right[g] == p:
            right[g] = x
        else:
            end[x] = end[p]
        if left[p] == x:
            moved = left[p] = right[x]
            right[x] = p
        else:
            moved = right[p] = left[x]
            left[x] = p
        if moved >= 0:
            up[moved] = p
        up[p], up[x] = x, g

    def splay(x: int) -> None:
        while (p := up[x]) >= 0 and (left[p] == x or right[p] == x):
            g = up[p]
            if g >= 0 and (left[g] == p or right[g] == p):
                if (left[g] == p) == (left[p] == x):
                    rotate(p, g)
                else:
                    rotate(x, p)
                    p = g
            rotate(x, p)

    def new_state(transitions: dict, length: int) -> int:
        steps.append(transitions)
        longest.append(length)
        link.append(0)
        for column in (left, right, up, end):
            column.append(-1)
        return len(steps) - 1

    found: dict[tuple[int, int], int] = {}
    last = 0
    for r, word in enumerate(words):
        state = new_state({}, r + 1)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at >= 0:
            target = steps[at][word]
            if longest[target] != longest[at] + 1:
                # A shorter copy of the target goes between it and the state above, with the same last end.
                copy = new_state(dict(steps[target]), longest[at] + 1)
                link[copy], link[target] = link[target], copy
                splay(target)
                above = left[copy] = left[target]
                if above >= 0:
                    up[above] = copy
                left[target], up[copy] = copy, target
                while at >= 0 and steps[at].get(word) == target:
                    steps[at][word] = copy
                    at = link[at]
                target = copy
            link[state] = target
        up[state] = link[state]
        last = state

        below, x = -1, state
        while x >= 0:
            splay(x)
            before = end[x]
            if before >= 0:
                period = r - before
                length = longest[x] + period
                if length >= min_words and length >= min_periods * period:
                    found[r - length + 1, period] = length
            cut = right[x]
            if cut >= 0:
                end[cut] = before
            right[x] = below
            below, x = x, up[x]
        end[below] = r
    return sorted((start, length, period) for (start, period), length in found.items())


def _repeating_stretches(words: np.ndarray, bounds: np.ndarray, min_words: int, min_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of all stretches that can hold a run; they never cross the texts' ``bounds``."""
    # In a run of period q each such shingle has an equal one q words before or after it in the run.
    width = min(max(min_words, min_periods * q) - 2 * q + 1 for q in range(1, min_words + 1))
    if len(words) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = np.flatnonzero(text[width - 1:] == text[:len(text) - width + 1])
    keys = sequence_hashes(words, list(range(width)))[inside] + text[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys, kind="stable")
    places, keys = inside[order], keys[order]
    gap = np.where(keys[1:] == keys[:-1], np.diff(places), _FAR)
    nearest = np.full(len(words) + 1, _FAR)
    nearest[places] = np.minimum(np.append(gap, _FAR), np.insert(gap, 0, _FAR))[:len(places)]
    alive = np.flatnonzero(nearest != _FAR)
    for _ in range(_FILTER_ROUNDS):
        breaks = np.flatnonzero(np.diff(alive) != 1) + 1
        sizes = np.diff(np.concatenate([[0], breaks, [len(alive)]])) + width - 1
        kept = np.repeat((sizes >= min_words) * (sizes // min_periods), sizes - width + 1) >= nearest[alive]
        if kept.all():
            break
        alive = alive[kept]
    if not len(alive):
        return alive, alive
    breaks = np.flatnonzero(np.diff(alive) != 1) + 1
    return alive[np.insert(breaks, 0, 0)], alive[np.append(breaks, len(alive)) - 1] + width


def _collapsed(text: bytes, runs: list[dict]) -> bytes:
    words = text.split()
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for run in runs:
            change[run["start"] + run["period"]] += 1
            change[run["start"] + run["length"]] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Runs of every text and the text without their repetitions.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words
    are split at ASCII white space and compared as they are.  Returns a row
    per input row: ``doc_id``, ``runs`` (``start`` counted in words from 0,
    ``length`` and smallest ``period`` in words, by start and period) and
    ``collapsed``, the words joined by single blanks, without those that a run
    holds after its first period.  Null, empty and blank texts have no runs
    and an empty ``collapsed``.  Each text is handled alone, so copies, ties
    and repeated rows each get their own row.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = word_hashes(part.column("text"), _EXACT_WORDS)
                runs: list[list[dict]] = [[] for _ in range(part.num_rows)]
                known: dict[bytes, list] = {}
                for a, b in zip(*(x.tolist() for x in _repeating_stretches(words, bounds, min_words, min_periods))):
                    text = int(np.searchsorted(bounds, a, side="right")) - 1
                    key = words[a:b].tobytes()
                    if key not in known:
                        known[key] = find_runs(words[a:b].tolist(), min_words, min_periods)
                    shift = a - int(bounds[text])
                    runs[text] += [{"start": s + shift, "length": n, "period": p} for s, n, p in known[key]]
                texts = part.column("text").cast(pa.large_binary())
                left = pa.array([_collapsed(t.as_py() or b"", r) for t, r in zip(texts, runs)], pa.large_binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(runs, kind), left.cast(pa.large_string()).cast(pa.string())],
                                                 ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {_RUNS}, collapsed string")
