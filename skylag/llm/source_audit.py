"""Shows how the vocabulary of each source differs from that of its language.

The vocabulary of a language is kept as minimal acyclic transducers: equal
endings of terms share their states, and the numbers along a term's path add
up to its place in the sorted vocabulary.  All texts are streamed through them
to recount the terms per source, all words of a batch in step.  The places
then stand for the terms: they are what is counted, compared and, at equal
values, sorted by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.llm.text_arrays import SPACE, byte_table, slices, text_bytes, word_spans
from skylag.llm.text_tables import read_text_table
from skylag.session import store

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
SCALE = 1_000_000_000
#: Terms of one transducer, and bytes of the transducers that one pass over the texts carries along.
SEGMENT_TERMS = 1 << 18
PASS_BYTES = 64 << 20
#: Terms whose shares are compared in one task, for all sources of a language.
BLOCK_TERMS = 1024
_PREFIX = 3
_NO_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_LETTERS = byte_table(spaces=bytes(c for c in range(128) if not chr(c).isalpha()))


class Transducer:
    """Maps the terms that it was built from to their places in sorted order.

    ``keys`` holds all transitions as state * 256 + byte, sorted; ``target``
    and ``passed`` give the state each leads to and how many terms sort before
    those that take it.
    """

    def __init__(self, keys: np.ndarray, target: np.ndarray, passed: np.ndarray, final: np.ndarray, root: int):
        self.keys, self.target, self.passed, self.final, self.root = keys, target, passed, final, root

    @classmethod
    def build(cls, terms: list[bytes]) -> Transducer:
        """Minimal transducer of distinct terms in byte order."""
        known: dict[tuple, int] = {}
        sizes: list[int] = []

        def state(final: bool, steps: list[tuple[int, int]]) -> int:
            # States with equal endings are one; those below a state are already numbered.
            key = (final, *steps)
            if key not in known:
                known[key] = len(sizes)
                sizes.append(final + sum(sizes[to] for _, to in steps))
            return known[key]

        path: list[tuple[bool, list]] = [(False, [])]

        def close(depth: int, term: bytes) -> None:
            while len(path) > depth + 1:
                done = state(*path.pop())
                path[-1][1].append((term[len(path) - 1], done))

        before = b""
        for term in terms:
            shared = next((i for i, (a, b) in enumerate(zip(before, term)) if a != b), min(len(before), len(term)))
            close(shared, before)
            path += [(False, []) for _ in range(len(term) - shared)]
            path[-1] = (True, path[-1][1])
            before = term
        close(0, before)
        root = state(*path[0])
        edges = []
        for number, (final, *steps) in enumerate(known):
            passed = int(final)
            for byte, to in steps:
                edges.append((number << 8 | byte, to, passed))
                passed += sizes[to]
        table = np.array(edges, np.int64).reshape(-1, 3)
        return cls(table[:, 0].copy(), table[:, 1].astype(np.int32), table[:, 2].astype(np.int32),
                   np.array([key[0] for key in known], bool), root)

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Place of the term at each byte span, or -1 if it is none; all spans advance by one byte at a time."""
        found = np.full(len(starts), -1, np.int64)
        span, at = np.arange(len(starts)), starts
        state, place = np.full(len(starts), self.root, np.int64), np.zeros(len(starts), np.int64)
        while len(span) and len(self.keys):
            key = state << 8 | data[at]
            step = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            ok = self.keys[step] == key
            span, at, step, place = span[ok], at[ok] + 1, step[ok], place[ok]
            state, place = self.target[step].astype(np.int64), place + self.passed[step]
            over = at == ends[span]
            done = over & self.final[state]
            found[span[done]] = place[done]
            span, at, state, place = span[~over], at[~over], state[~over], place[~over]
        return found


def _lowered_terms(text: Column) -> Column:
    capitals = "".join(map(chr, range(65, 91)))
    return F.split(F.translate(text, capitals, capitals.lower()), _NO_LETTERS)


def language_vocabulary(texts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Terms found in at least ``min_documents`` rows of a ``lang``, with their ``place`` in byte order from 0.

    Terms are counted within groups of equal first letters, so no task sorts a
    whole vocabulary.
    """
    terms = texts.select("lang", F.explode(F.array_distinct(_lowered_terms(F.col("text")))).alias("term")).where("term <> ''")
    kept = store(terms.groupBy("lang", "term").count().where(F.col("count") >= min_documents)
                 .select("lang", "term", F.substring("term", 1, _PREFIX).alias("prefix")), "vocabulary_terms")
    sizes = kept.groupBy("lang", "prefix").count()
    before = sizes.select("lang", "prefix", (F.sum("count").over(Window.partitionBy("lang").orderBy("prefix")) - F.col("count")).alias("before"))
    number = F.row_number().over(Window.partitionBy("lang", "prefix").orderBy("term")) - 1
    return store(kept.withColumn("number", number).join(before, ["lang", "prefix"])
                 .select("lang", "term", (F.col("before") + F.col("number")).alias("place")), "vocabulary")


_PARTS = {"keys": np.int64, "target": np.int32, "passed": np.int32, "final": np.bool_}


def build_transducers(vocabulary: DataFrame, segment_terms: int = SEGMENT_TERMS) -> DataFrame:
    """A row per ``lang`` and ``segment`` of ``segment_terms`` neighbouring terms, with the parts of its transducer."""

    def build(group: tuple, table: pa.Table) -> pa.Table:
        terms = table.column("term").combine_chunks().cast(pa.binary())
        made = Transducer.build(terms.take(pc.sort_indices(terms)).to_pylist())
        parts = {name: [getattr(made, name).tobytes()] for name in _PARTS}
        return pa.table({"lang": [group[0].as_py()], "segment": [group[1].as_py()], "root": pa.array([made.root], pa.int64()),
                         "bytes": pa.array([sum(len(p[0]) for p in parts.values())], pa.int64()), **parts})

    segment = F.floor(F.col("place") / segment_terms).alias("segment")
    kind = "lang string, segment long, root long, bytes long, " + ", ".join(f"{name} binary" for name in _PARTS)
    return store(vocabulary.select("lang", "term", segment).groupBy("lang", "segment").applyInArrow(build, kind), "transducers")


def _count_with(texts: DataFrame, carried: dict[str, list[tuple[int, Transducer]]]) -> DataFrame:
    """Occurrences per batch, ``lang``, ``source`` and ``place`` of the terms of some transducers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for lang in pc.unique(part.column("lang")).to_pylist():
                    rows = part.filter(pc.equal(part.column("lang"), lang))
                    sources = rows.column("source").dictionary_encode()
                    data, offsets = text_bytes(rows.column("text"))
                    data = _LETTERS[data]
                    starts, ends, bounds = word_spans(data, offsets)
                    source = np.repeat(sources.indices.to_numpy(), np.diff(bounds)).astype(np.int64)
                    for first, transducer in carried.get(lang, []):
                        place = transducer.places(data, starts, ends)
                        hit = place >= 0
                        pairs, n = np.unique(source[hit] << 40 | place[hit], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(n), pa.string()), sources.dictionary.take(pa.array(pairs >> 40)),
                             pa.array((pairs & ((1 << 40) - 1)) + first), pa.array(n)], ["lang", "source", "place", "n"])

    wanted = texts.where(F.col("lang").isin(list(carried)))
    return wanted.select("lang", "source", "text").mapInArrow(run, "lang string, source string, place long, n long")


def recount(texts: DataFrame, transducers: DataFrame, segment_terms: int = SEGMENT_TERMS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Occurrences ``n`` of each vocabulary term, by ``place``, per ``lang`` and ``source``.

    The transducers go to the tasks in passes of at most ``pass_bytes``, or
    one transducer; a larger vocabulary takes more passes over the texts.
    """
    passes: list[list] = []
    room = 0
    for row in transducers.select("lang", "segment", "bytes").orderBy("lang", "segment").toLocalIterator():
        if row["bytes"] > room:
            passes.append([])
            room = pass_bytes
        passes[-1].append((row["lang"], row["segment"]))
        room -= row["bytes"]
    counts = None
    for chosen in passes:
        carried: dict[str, list] = {}
        low, high = (F.struct(F.lit(lang).alias("lang"), F.lit(segment).cast("bigint").alias("segment")) for lang, segment in (chosen[0], chosen[-1]))
        for row in transducers.where(F.struct("lang", "segment").between(low, high)).collect():
            parts = [np.frombuffer(row[name], kind) for name, kind in _PARTS.items()]
            carried.setdefault(row["lang"], []).append((row["segment"] * segment_terms, Transducer(*parts, row["root"])))
        found = _count_with(texts, carried)
        counts = found if counts is None else counts.union(found)
    if counts is None:
        return texts.sparkSession.createDataFrame([], "lang string, source string, place long, n long")
    return store(counts.groupBy("lang", "source", "place").agg(F.sum("n").alias("n")), "term_counts")


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one."""
    return F.expr(f"1 + cast({SCALE} as decimal(10,0)) * cast({n} + {SMOOTHING} as decimal(18,0)) "
                  f"div cast(nullif({total} + {SMOOTHING} * {terms}, 0) as decimal(20,0))")


def _source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed differences of the term shares of all ordered pairs of sources of a language.

    A task gets the shares of one block of terms and adds up the differences
    of each pair over them, so a pair costs one row a block and not one a term.
    """
    blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"greatest(terms - 1, 0) div {BLOCK_TERMS}"))).alias("block")
    # A row without a place tells each block of every source and of the share of terms that the source lacks.
    rest = groups.select("lang", "source", blocks, F.lit(None).cast("bigint").alias("place"), F.coalesce("unseen", F.lit(0)).alias("share"), "terms")
    seen = counts.select("lang", "source", F.expr(f"place div {BLOCK_TERMS}").alias("block"), "place", "share", "terms")

    def compare(group: tuple, table: pa.Table) -> pa.Table:
        lang, block = (x.as_py() for x in group)
        names = table.column("source").combine_chunks().dictionary_encode()
        source, share = names.indices.to_numpy(), table.column("share").to_numpy()
        place = pc.fill_null(table.column("place"), -1).to_numpy()
        width = min(BLOCK_TERMS, int(table.column("terms")[0].as_py()) - block * BLOCK_TERMS)
        shares = np.zeros((len(names.dictionary), width), np.int64)
        shares[source[place < 0]] = share[place < 0][:, None]
        shares[source[place >= 0], place[place >= 0] - block * BLOCK_TERMS] = share[place >= 0]
        sums = np.array([np.abs(shares - own).sum(axis=1) for own in shares])
        a, b = np.nonzero(~np.eye(len(sums), dtype=bool))
        return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": names.dictionary.take(pa.array(a)),
                         "item": names.dictionary.take(pa.array(b)), "value": pa.array(sums[a, b], pa.int64())})

    return (rest.union(seen).groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Ranked differences between the sources of each language.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty, and
    other columns are ignored.  Terms are runs of letters, with A-Z lowered.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` ranks all other sources of the language by the summed
    difference of their term shares from this source's.  Part ``term`` ranks
    the terms that are more frequent here than in the whole language, up to
    ``top_terms``.  Equal values rank by item.  A source without terms still
    has its pairs; repeated rows count again; an empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    vocabulary = language_vocabulary(texts, min_documents)
    counts = recount(texts, build_transducers(vocabulary))
    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = store(texts.groupBy("lang", "source").agg(F.lit(0)).select("lang", "source").join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
                   .na.fill(0, ["total", "terms"]).withColumn("unseen", _share("0", "total", "terms")), "source_totals")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    in_lang = F.sum("n").over(Window.partitionBy("lang", "place"))
    typical = (shares.withColumn("lang_n", in_lang).join(whole, "lang").withColumn("value", F.col("share") - _share("lang_n", "lang_total", "terms"))
               .where("value > 0").withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "place")))
               .where(F.col("rank") <= top_terms).join(vocabulary, ["lang", "place"]))
    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs = _source_distances(shares, groups).withColumn("rank", F.row_number().over(by_value))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").union(
        typical.select("lang", "source", F.lit("term"), "term", "value", "rank"))


def document_source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the sources of all ``documents``."""
    return audit_sources(read_text_table(spark, tables_dir, "documents"))
