"""Finds benchmark passages in training documents, also where words were replaced.

Spaced seeds: a mask over a run of words marks the positions that count; the
others may differ.  The words at the marked positions of every window are
hashed under each mask, on the benchmark and on the training side, and equal
hashes are joined.  Around each hit the two texts are then laid side by side
and the best aligned stretch that is long enough is kept if enough of its
words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.key_filter import DEFAULT_BITS, build_filter, perhaps_present
from skylag.llm.text_arrays import BARE_WORDS, list_array, sequence_hashes, slices, word_hashes
from skylag.llm.text_tables import free_name, read_text_table, text_key
from skylag.session import store

#: 1: the word counts, 0: it may differ.  One of these fits wherever up to a fifth of the words differ, in
#: stretches of 13 words or more and in whole items of eight or more.
MASKS = ("1111011", "110010111", "1110100011", "1011111", "11101101", "1101000111")
MIN_WORDS = 13
MIN_AGREEMENT = 0.8
#: Words kept on both sides of a hit for the comparison.
REACH = 64

_REGION = "text_key long, text_id long, first long, words array<long>, seeds array<long>, at array<long>"


def _seeds(words: np.ndarray, bounds: np.ndarray, masks: tuple[str, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per mask: the starts of the windows that lie within one text, and their hashes."""
    last = np.repeat(bounds[1:], np.diff(bounds))
    for number, mask in enumerate(masks):
        hashes = sequence_hashes(words, [i for i, c in enumerate(mask) if c == "1"])
        hashes = hashes[:max(0, len(words) - len(mask) + 1)] ^ np.uint64(number)
        starts = np.flatnonzero(np.arange(len(hashes)) + len(mask) <= last[:len(hashes)])
        yield starts, hashes[starts]


def _regions(texts: DataFrame, id_column: str, masks: tuple[str, ...], table: np.ndarray | None = None) -> DataFrame:
    """Stretches of word hashes with the masked windows in them.

    With a filter ``table``, only windows that it lets through count, and a
    stretch ends ``REACH`` words after the last of them.
    """
    shared = texts.sparkSession.sparkContext.broadcast(table)
    width = max(map(len, masks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = word_hashes(part.column("text"), BARE_WORDS)
                found = list(_seeds(words, bounds, masks))
                if shared.value is not None:
                    found = [(at[k], seeds[k]) for at, seeds in found for k in [perhaps_present(shared.value, seeds)]]
                at, seeds = (np.concatenate(x) for x in zip(*found))
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, seeds = at[order], seeds[order]
                text = np.searchsorted(bounds, at, side="right") - 1
                cuts = np.flatnonzero((np.diff(text) > 0) | (np.diff(at) > 2 * REACH)) + 1
                lows, highs = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(at)]))
                text = text[lows]
                first = np.maximum(bounds[text], at[lows] - REACH)
                end = np.minimum(bounds[text + 1], at[highs - 1] + width + REACH)
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_key").take(pa.array(text)), part.column("text_id").take(pa.array(text)),
                     pa.array(first - bounds[text]), list_array([words[a:b] for a, b in zip(first, end)]),
                     list_array([seeds[a:b] for a, b in zip(lows, highs)]),
                     list_array([at[a:b] - bounds[t] for a, b, t in zip(lows, highs, text)])],
                    ["text_key", "text_id", "first", "words", "seeds", "at"])

    return texts.select(text_key(texts, id_column).alias("text_key"), F.col(id_column).cast("long").alias("text_id"),
                        "text").mapInArrow(run, _REGION)


def _best_stretch(agree: np.ndarray, min_agreement: float, min_words: int) -> tuple[int, int]:
    """Bounds of the stretch of ``min_words`` or more with the highest score.

    Agreement is worth what keeps the wanted share at zero.
    """
    score = np.concatenate(([0.0], np.cumsum(np.where(agree, 1 - min_agreement, -min_agreement)))).round(9)
    gain = score[min_words:] - np.minimum.accumulate(score[:len(score) - min_words])
    end = int(len(score) - 1 - np.argmax(gain[::-1]))
    return int(np.argmin(score[:end - min_words + 1])), end


def _aligned(min_words: int, min_agreement: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                doc, item = np.array(r["words"]), np.array(r["item_words"])
                shift = r["first"] - r["diagonal"] - r["item_first"]  # from a kept document word to the item's word beside it
                a, b = max(0, -shift), min(len(doc), len(item) - shift)
                agree = doc[a:b] == item[a + shift:b + shift]
                needed = min(min_words, len(item))
                if len(agree) < needed:
                    continue
                start, end = _best_stretch(agree, min_agreement, needed)
                same = int(agree[start:end].sum())
                if same >= min_agreement * (end - start) - 1e-9:
                    rows.append({"doc_key": r["doc_key"], "doc_id": r["doc_id"], "item_id": r["item_id"],
                                 "doc_start": r["first"] + a + start, "item_start": r["item_first"] + a + shift + start,
                                 "n_words": end - start, "n_equal": same})
            yield pa.RecordBatch.from_pylist(rows, schema=_OVERLAP_ARROW)

    return run


_OVERLAP = "doc_key long, doc_id long, item_id long, doc_start long, item_start long, n_words long, n_equal long"
_OVERLAP_ARROW = pa.schema([(c.split()[0], pa.int64()) for c in _OVERLAP.split(", ")])


def benchmark_overlaps(docs: DataFrame, items: DataFrame, masks: tuple[str, ...] = MASKS, min_words: int = MIN_WORDS,
                       min_agreement: float = MIN_AGREEMENT, filter_bits: int = DEFAULT_BITS) -> DataFrame:
    """Verified overlaps of documents (``doc_id``, ``text``) with benchmark items (``item_id``, ``text``).

    Words are split at white space and ASCII punctuation, with A-Z in lower
    case.  An overlap is an aligned stretch of at least ``min_words`` words (or
    the whole item, if that is shorter) of which ``min_agreement`` agree.
    Returns one row per document row, item and alignment: ``doc_key``,
    ``doc_id``, ``item_id``, the first word in each text, and the numbers of
    compared and equal words (the longest stretch seen around any hit).  Null
    and empty texts, and items too short for every mask, overlap with nothing;
    repeated rows are reported once; empty tables give no rows.

    The filter sent to the executors has a fixed size of ``filter_bits``; hits
    it lets through are joined exactly.
    """
    known = store(_regions(items, "item_id", masks).dropDuplicates(["text_key", "first"]), "benchmark_seeds")
    seeds = known.select("text_key", "first", F.explode(F.arrays_zip("seeds", "at")).alias("s")) \
        .select(F.col("text_key").alias("item_key"), F.col("first").alias("item_first"), F.col("s.seeds").alias("seed"),
                F.col("s.at").alias("item_at"))
    seen = store(_regions(docs, "doc_id", masks, build_filter(seeds, "seed", filter_bits)), "seed_hits") \
        .dropDuplicates(["text_key", "first"])
    hits = (seen.select("text_key", "first", F.explode(F.arrays_zip("seeds", "at")).alias("s"))
            .select("text_key", "first", F.col("s.seeds").alias("seed"), F.col("s.at").alias("at")).join(seeds, "seed")
            .select("text_key", "first", "item_key", "item_first", (F.col("at") - F.col("item_at")).alias("diagonal")).distinct())
    aligned = (hits.join(seen.select("text_key", "first", F.col("text_id").alias("doc_id"), "words"), ["text_key", "first"])
               .join(known.select(F.col("text_key").alias("item_key"), F.col("first").alias("item_first"),
                                  F.col("text_id").alias("item_id"), F.col("words").alias("item_words")), ["item_key", "item_first"])
               .select(F.col("text_key").alias("doc_key"), "doc_id", "item_id", "first", "words", "item_first", "item_words", "diagonal"))
    return (aligned.mapInArrow(_aligned(min_words, min_agreement), _OVERLAP)
            .groupBy("doc_key", "doc_id", "item_id", (F.col("doc_start") - F.col("item_start")).alias("diagonal"))
            .agg(F.max(F.struct("n_equal", "n_words", "doc_start", "item_start")).alias("best"))
            .select("doc_key", "doc_id", "item_id", "best.doc_start", "best.item_start", "best.n_words", "best.n_equal"))


def without_benchmark_text(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that overlap with no benchmark item, with all their columns."""
    key = free_name(docs, "doc_key")
    leaked = benchmark_overlaps(docs, items).select(F.col("doc_key").alias(key)).distinct()
    return docs.withColumn(key, text_key(docs)).join(leaked, key, "left_anti").select(*docs.columns)


def document_benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlaps of all ``documents`` with all ``benchmark`` items."""
    return benchmark_overlaps(read_text_table(spark, tables_dir, "documents"),
                              read_text_table(spark, tables_dir, "benchmark")).drop("doc_key")
