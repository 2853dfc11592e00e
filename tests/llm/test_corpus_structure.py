"""Sharding, source audit and run detection against brute-force versions on small made-up texts."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from skylag.llm import periodic_runs, sharding, source_audit

DOCS = "doc_id long, text string, lang string, source string, shard string, slot string, count long, place long, runs string"


def _rows(n: int, rng: random.Random) -> list[tuple]:
    """Texts invented for these tests; two thirds come from one source, some cells are null and some rows repeat."""
    words = ["Haus", "haus", "été", "ÉTÉ", "river", "stone", "a1b", "x-y", "日本", "lamp", "zu", "z"]
    rows = []
    for i in range(n):
        text = rng.choice([None, "", " \t"]) if i % 17 == 0 else " ".join(rng.choice(words[i % 5:]) for _ in range(rng.randrange(1, 40)))
        source = "big" if i % 3 else rng.choice(["a", "b", None, "", "é"])
        rows.append((i, text, rng.choice(["en", "en", "de", None]), source, "x", "y", 1, 2, "z"))
    return rows + rows[:3]


@pytest.fixture(scope="module")
def rows():
    return _rows(400, random.Random(3))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def _brute_runs(w: list, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(w) // min_periods + 1):
        i = 0
        while i < len(w) - q:
            start = i
            while i < len(w) - q and w[i] == w[i + q]:
                i += 1
            length = i - start + q
            smaller = any(all(w[start + j] == w[start + j + d] for j in range(length - d)) for d in range(1, q))
            if i > start and length >= max(min_words, min_periods * q) and not smaller:
                found.append((start, length, q))
            i += i == start
    return sorted(found)


def _periodic_words(rng: random.Random) -> list[int]:
    w: list[int] = []
    while len(w) < 60:
        part = [rng.randrange(3) for _ in range(rng.randrange(1, 6))]
        w += (part * 9)[:rng.randrange(1, 40)] if rng.random() < 0.6 else part
    return w


@pytest.mark.parametrize("min_words, min_periods", [(6, 4), (3, 3), (8, 3)])
def test_runs_equal_brute_force(min_words, min_periods):
    rng = random.Random(min_words)
    for _ in range(300):
        w = _periodic_words(rng)
        assert periodic_runs.find_runs(w, min_words, min_periods) == _brute_runs(w, min_words, min_periods)


def test_collapsed_texts(spark):
    rng = random.Random(5)
    texts = [" \n".join("ab c"[x] + "é" for x in _periodic_words(rng)) for _ in range(60)]
    texts += [None, "", " \t", "one", "again " * 30_000, texts[0], " ".join(str(i % 997) for i in range(9_970))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "a a a a a a", "x")],
                                 "doc_id long, text string, runs string")
    got = periodic_runs.periodic_runs(docs).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        words = ("a a a a a a" if row["doc_id"] is None else texts[row["doc_id"]] or "").encode().split()
        runs = [tuple(r) for r in row["runs"]]
        if len(words) < 9_000:
            assert runs == _brute_runs(words, 6, 4)
        repeated = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in repeated)
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[64]["collapsed"] == "again" and [tuple(r) for r in by_id[66]["runs"]] == [(0, 9_970, 997)]
    assert periodic_runs.periodic_runs(docs.limit(0)).collect() == []


def test_shards_have_the_mixture_of_all_rows(spark, docs, rows, scratch):
    path = f"{scratch}/shards"
    sharding.write_shards(docs, path, shards=7)
    got = spark.read.parquet(path).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in got) == sorted((r[0], r[1] or "") for r in rows)
    shards = collections.defaultdict(list)
    for r in got:
        shards[r["shard"]].append(r)
    assert sorted(shards) == list(range(7))
    assert {len(s) for s in shards.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    sizes = collections.Counter(r[3] for r in rows)
    for s in shards.values():
        assert sorted(r["slot"] for r in s) == list(range(len(s)))
        held = collections.Counter(r["source"] for r in s)
        assert all(abs(held[name] - n / 7) < 2 for name, n in sizes.items())


def test_shard_order_is_by_fractional_rank_and_repeats(spark, docs, rows, scratch):
    places = []
    for run in ("first", "second"):
        sharding.write_shards(docs.repartition(3 if run == "first" else 5), f"{scratch}/order-{run}", shards=2)
        got = spark.read.parquet(f"{scratch}/order-{run}").orderBy("shard", "slot").collect()
        places.append([r["doc_id"] for r in got])
        seen, sizes = collections.Counter(), collections.Counter(r[3] for r in rows)
        ranks = []
        for r in got:
            seen[r["source"]] += 1
            ranks.append((seen[r["source"]] - 0.5) / sizes[r["source"]])
        assert all(b - a > -1e-12 for a, b in zip(ranks, ranks[1:]))
    assert places[0] == places[1]


def test_empty_table_gives_no_shards(spark, docs, scratch):
    sharding.write_shards(docs.limit(0), f"{scratch}/no-shards")
    assert spark.read.schema("doc_id long, shard int").parquet(f"{scratch}/no-shards").count() == 0


def test_transducer_gives_sorted_places():
    rng = random.Random(2)
    terms = sorted({"".join(rng.choice("abcé") for _ in range(rng.randrange(1, 7))).encode() for _ in range(900)})
    made = source_audit.Transducer.build(terms[::2])
    ends = np.cumsum([len(t) for t in terms])
    got = made.places(np.frombuffer(b"".join(terms) + b" ", np.uint8), ends - [len(t) for t in terms], ends)
    assert got.tolist() == [i // 2 if i % 2 == 0 else -1 for i in range(len(terms))]
    # Minimal: no two states have the same ending.
    endings = [(bool(f), *((k & 255, t) for k, t in zip(made.keys, made.target) if k >> 8 == s)) for s, f in enumerate(made.final)]
    assert len(set(endings)) == len(endings)


def _brute_audit(rows: list[tuple], least: int, top: int) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        found[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    kept = {lang: [t for t, n in c.items() if n >= least] for lang, c in found.items()}

    def shares(lang: str, count: collections.Counter) -> dict:
        total = sum(count[t] for t in kept[lang]) + 5 * len(kept[lang])
        return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept[lang]}

    p = {key: shares(key[0], c) for key, c in counts.items()}
    want = []
    for lang, source in counts:
        q = shares(lang, sum((c for (other, _), c in counts.items() if other == lang), collections.Counter()))
        own = p[lang, source]
        pairs = [(sum(abs(own[t] - p[lang, s][t]) for t in own), s) for other, s in counts if other == lang and s != source]
        terms = [(own[t] - q[t], t) for t in own if counts[lang, source][t] and own[t] > q[t]]
        for part, items in (("pair", pairs), ("term", terms)):
            items.sort(key=lambda x: (-x[0], x[1].encode()))
            want += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(items[:top if part == "term" else None])]
    return sorted(want)


@pytest.mark.parametrize("least, top", [(10, 3), (1, 50), (10_000, 50)])
def test_audit_equals_brute_force(docs, rows, least, top):
    got = source_audit.audit_sources(docs, min_documents=least, top_terms=top)
    assert sorted(map(tuple, got.collect())) == _brute_audit(rows, least, top)


def test_small_transducers_in_several_passes_count_the_same(docs):
    texts = docs.na.fill("", ["text", "lang", "source"])
    vocabulary = source_audit.language_vocabulary(texts, 1)
    want = source_audit.recount(texts, source_audit.build_transducers(vocabulary))
    got = source_audit.recount(texts, source_audit.build_transducers(vocabulary, 3), 3, 400)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []


def test_audit_of_an_empty_table_is_empty(docs):
    assert source_audit.audit_sources(docs.limit(0)).collect() == []
