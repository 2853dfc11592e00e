"""Scores texts for toxicity by their nearest labelled examples.

Terms are whole words and word beginnings.  Those whose presence depends on
the label make up the vocabulary, weighted by how rare they are in all texts
and how often they come among the words of the text.
The labelled examples lie in an inverted index whose posting lists are cut
into blocks that know their highest weight; a query visits blocks from
the highest that they can reach and stops when no other can beat the neighbours
found, so the nearest examples by TF-IDF cosine are exact.  Their votes,
weighted by similarity, give the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.text_arrays import BARE_WORDS, list_array, mix, slices, span_hashes, text_bytes, word_spans
from skylag.llm.text_tables import read_text_table
from skylag.session import store

#: Bound of the training sample, per label value.
EXAMPLES = 6000
#: Bound of the vocabulary.
TERMS = 4096
#: A term must explain this share of the label's variance (chi-square by number of examples), however many labels there are.
MIN_EXPLAINED = 0.004
#: Least chi-square statistic, with one degree of freedom, against terms that seem telling by chance among few labels.
MIN_CHI_SQUARE = 15.0
NEIGHBOURS = 25
BLOCK = 64
#: Votes that the base rate has beside those of the neighbours.
_PRIOR_VOTES = 0.5
#: Lengths of the word beginnings that are terms; the word must go on after them.
_STEM_BYTES = (4, 5)


def _term_hashes(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Terms of all texts, one row per kind of term, and the word range of each text."""
    data, offsets = text_bytes(part.column("text"))
    data = BARE_WORDS[data]
    starts, ends, bounds = word_spans(data, offsets)
    kinds = [span_hashes(data, starts, ends)]
    for n in _STEM_BYTES:
        stems = mix(span_hashes(data, starts, np.minimum(ends, starts + n)) ^ np.uint64(n))
        kinds.append(np.where(ends - starts > n, stems, np.uint64(0)))
    return np.stack(kinds), bounds


def _known_terms(part: pa.RecordBatch, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vocabulary positions and how often they come in a hundred words, for each text; ``vocabulary`` is sorted."""
    terms, bounds = _term_hashes(part)
    at = np.minimum(np.searchsorted(vocabulary, terms), max(0, len(vocabulary) - 1))
    kind, word = np.nonzero(vocabulary[at] == terms) if len(vocabulary) else (np.zeros(0, int), np.zeros(0, int))
    found = at[kind, word] if len(vocabulary) else word
    order = np.argsort(word, kind="stable")
    word, found = word[order], found[order]
    cuts = np.searchsorted(word, bounds)
    for a, b, words in zip(cuts[:-1], cuts[1:], np.diff(bounds)):
        own, counts = np.unique(found[a:b], return_counts=True)
        yield own, 100 * counts / max(1, words)


@dataclass
class ExampleIndex:
    """Labelled examples by TF-IDF weight: posting lists per term, with the highest weight per block of examples."""

    vocabulary: np.ndarray
    idf: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    weights: list[tuple[np.ndarray, np.ndarray]]
    base_rate: float
    #: What a vote for either label counts, as the sample holds them in another proportion than the labels do.
    worth: tuple[float, float] = (1.0, 1.0)

    def __post_init__(self) -> None:
        self.blocks = -(-len(self.labels) // BLOCK)
        postings: dict[int, tuple[list[int], list[float]]] = {}
        for example, (terms, weights) in enumerate(self.weights):
            for t, w in zip(terms.tolist(), weights.tolist()):
                examples, values = postings.setdefault(t, ([], []))
                examples.append(example)
                values.append(w)
        self.postings = {}
        for t, (examples, values) in postings.items():
            own, row = np.unique(np.array(examples) // BLOCK, return_inverse=True)
            inside = np.zeros((len(own), BLOCK))
            inside[row, np.array(examples) % BLOCK] = values
            self.postings[t] = (own, inside, inside.max(axis=1))

    def vector(self, terms: np.ndarray, rates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of unit length.

        All other words of the text count as one more term, so a telling word
        weighs less in a long text than in a short one.
        """
        weights = np.append(np.log1p(rates) * self.idf[terms], 1.0)
        return np.append(terms, len(self.vocabulary)), weights / np.sqrt((weights ** 2).sum())

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the highest cosine above zero, and their cosines; ties go to the first example."""
        lists = [(w, self.postings[t]) for t, w in zip(terms.tolist(), weights.tolist()) if t in self.postings]
        reach = np.zeros(self.blocks)
        for w, (own, _, highest) in lists:
            reach[own] += w * highest
        ahead = np.argsort(-reach, kind="stable")
        ahead = ahead[reach[ahead] > 0]
        best, similar, step = np.zeros(0, int), np.zeros(0), 4
        while len(ahead):
            now, ahead, step = ahead[:step], ahead[step:], step * 4
            slot = np.full(self.blocks, -1)
            slot[now] = np.arange(len(now))
            scores = np.zeros((len(now), BLOCK))
            for w, (own, inside, _) in lists:
                at = slot[own]
                scores[at[at >= 0]] += w * inside[at >= 0]
            row, column = np.nonzero(scores > (similar[-1] - 1e-12 if len(best) == k else 0))
            best, similar = np.append(best, now[row] * BLOCK + column), np.append(similar, scores[row, column])
            top = np.lexsort((best, -similar.round(12)))[:k]
            best, similar = best[top], similar[top]
            if len(best) == k:
                ahead = ahead[reach[ahead] >= similar[-1] - 1e-12]
        return best, similar

    def score(self, terms: np.ndarray, rates: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Score, and the neighbours that speak for it with their similarities."""
        if not len(terms):
            return self.base_rate, terms, np.zeros(0)
        near, similar = self.nearest(*self.vector(terms, rates))
        votes = similar * np.where(self.labels[near] > 0, self.worth[1], self.worth[0])
        toxic = float((votes * self.labels[near]).sum()) + _PRIOR_VOTES * self.base_rate
        return toxic / (float(votes.sum()) + _PRIOR_VOTES), near, similar


def fit_index(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, max_terms: int = TERMS) -> ExampleIndex:
    """Index of at most ``examples`` documents of each label value.

    ``labels`` has ``doc_id`` and ``toxic``; null values are left out and a
    document with several labels is toxic if one says so.  The sample is drawn
    by a hash of the id.  The rarity of terms is counted over all of ``docs``.
    """
    spark = docs.sparkSession
    judged = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = [judged.where(test).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for test in ("toxic > 0", "toxic = 0")]
    sample = store(docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").dropDuplicates(["doc_id"]), "toxicity_sample")

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                terms, bounds = _term_hashes(part)
                own = [np.unique(terms[:, a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column("toxic"), list_array(own)], ["toxic", "terms"])

    sizes = {r["toxic"] > 0: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = sizes.get(True, 0), sizes.get(False, 0)
    n = max(1, bad + good)
    with_bad, with_good = F.sum(F.when(F.col("toxic") > 0, 1).otherwise(0)).cast("double"), F.sum(F.when(F.col("toxic") > 0, 0).otherwise(1)).cast("double")
    seen = (sample.select("toxic", "text").mapInArrow(terms_of, "toxic int, terms array<long>").select("toxic", F.explode("terms").alias("term"))
            .groupBy("term").agg(with_bad.alias("a"), with_good.alias("b")))
    chance = (F.col("a") + F.col("b")) * (n - F.col("a") - F.col("b")) * float(bad) * float(good)
    cross = F.col("a") * (good - F.col("b")) - F.col("b") * (bad - F.col("a"))
    telling = (seen.withColumn("chi", n * cross * cross / F.nullif(chance, F.lit(0.0))).where(F.col("chi") >= max(MIN_CHI_SQUARE, MIN_EXPLAINED * n))
               .orderBy(F.desc("chi"), "term").limit(max_terms).select("term").toArrow())
    vocabulary = np.sort(telling["term"].to_numpy().view(np.uint64))

    shared = spark.sparkContext.broadcast(vocabulary)

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, total = 0, np.zeros(len(shared.value), np.int64)
        for batch in batches:
            texts += batch.num_rows
            for part in slices(batch, "text"):
                for terms, _ in _known_terms(part, shared.value):
                    total[terms] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total))), pa.array(np.append(texts, total))], ["term", "n"])

    spread = docs.select("text").mapInArrow(presence, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(vocabulary) + 1)
    frequency[spread["term"].to_numpy() + 1] = spread["n"].to_numpy()
    idf = np.log((frequency[0] + 1) / (frequency[1:] + 1)) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = list(_known_terms(part, shared.value))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), part.column("toxic"), list_array([t for t, _ in found]),
                                                  pa.array([r.tolist() for _, r in found], pa.list_(pa.float64()))], ["doc_id", "toxic", "terms", "rates"])

    rows = sorted(sample.select("doc_id", "toxic", "text").mapInArrow(vectors, "doc_id long, toxic int, terms array<long>, rates array<double>")
                  .toArrow().to_pylist(), key=lambda r: (r["terms"], r["doc_id"]))
    # Examples without any telling term have no direction; they set the score of texts that have none either.
    blank = [r["toxic"] > 0 for r in rows if not r["terms"]]
    share = F.avg(F.when(F.col("toxic") > 0, 1.0).otherwise(0.0))
    toxic_share = judged.agg(share).first()[0] or 0.0
    # The sample holds toxic examples in another proportion than the labels.
    odds = (sum(blank) + 0.5 * toxic_share) * toxic_share * max(1, good) / ((len(blank) - sum(blank) + 0.5) * max(1e-9, 1 - toxic_share) * max(1, bad))
    index = ExampleIndex(vocabulary, idf, np.zeros(0), np.zeros(0), [], odds / (1 + odds))
    rows = [r for r in rows if r["terms"]]
    weights = [index.vector(np.array(r["terms"]), np.array(r["rates"])) for r in rows]
    return ExampleIndex(vocabulary, idf, np.array([float(r["toxic"] > 0) for r in rows]), np.array([r["doc_id"] for r in rows], np.int64), weights, index.base_rate,
                        ((1 - toxic_share) * n / max(1, good), toxic_share * n / max(1, bad)))


def toxicity_scores(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``doc_id``, ``score``, ``neighbours`` and ``similarities`` of every row of ``docs`` (``doc_id``, ``text``).

    The score runs from 0 to 1.  Null and empty texts, and texts without any
    telling term, get the rate of such texts among the examples.  Repeated rows
    stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                vectors = [(t.tobytes(), r.tobytes()) for t, r in _known_terms(part, known.vocabulary)]
                scored = {(t, r): known.score(np.frombuffer(t, np.int64), np.frombuffer(r)) for t, r in set(vectors)}
                found = [scored[v] for v in vectors]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array([float(s) for s, _, _ in found]),
                     list_array([known.ids[near] if len(near) else known.ids[:0] for _, near, _ in found]),
                     pa.array([s.tolist() for _, _, s in found], pa.list_(pa.float64()))], ["doc_id", "score", "neighbours", "similarities"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, neighbours array<long>, similarities array<double>")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from the ``labels`` that are not held out."""
    docs = read_text_table(spark, tables_dir, "documents")
    labels = read_text_table(spark, tables_dir, "labels")
    index = fit_index(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = toxicity_scores(docs, index)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours")
