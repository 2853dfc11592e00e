"""Training-text operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from skylag.llm import (chat_format, components, decontamination, license_scan, mixing, quality_rules, shingle_join,
                        token_counts, toxicity, web_archive)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, tokens string, doc_key string"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("the of and river stone walks under bright morning old paper seven lamps quiet road".split())
                    + rng.choice(["", "ly", "s", "ed", "ing", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Texts invented for these tests: copies, near copies, blanks, nulls and a long one."""
    rng = random.Random(7)
    base = [_prose(rng, n) for n in (3, 5, 40, 60, 90, 120, 300)]
    near = []
    for text in base[3:]:
        words = text.split()
        for _ in range(3):
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
            near.append(" ".join(words))
    rows = [(i, t) for i, t in enumerate([*base, *near, base[2], base[2].upper(), "", "  \n\t ", None, None, _prose(rng, 6000)])]
    return [*rows, rows[3], (None, base[4])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", None if i == 3 else f"s{(i or 0) % 4}", 0, "x", "y") for i, t in texts], DOCS)


def _shingles(text: str | None) -> frozenset:
    words = WORD.findall((text or "").lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = [_shingles(t) for _, t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    want = sorted((str(texts[i][0]), len(sets[i]), str(min((texts[j][0] for j in range(len(texts))
                   if group[j] == group[i] and texts[j][0] is not None), default=None))) for i in range(len(texts)))
    got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in shingle_join.near_duplicates(docs).collect())
    assert got == want


def test_one_document_of_each_group_stays(docs):
    left = shingle_join.one_per_group(docs)
    assert left.columns == docs.columns
    classes = [r.component_id for r in shingle_join.near_duplicates(left).where("n_shingles > 0").collect()]
    assert len(classes) == len(set(classes))


def test_a_family_just_below_the_threshold_is_not_compared_pair_by_pair(spark, monkeypatch):
    # Made-up texts: a common one with up to five words replaced, so that most pairs are similar but not linked.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(300):
        changed = list(words)
        for at in rng.sample(range(150), rng.randrange(6)):
            changed[at] = f"x{rng.randrange(40)}"
        rows.append((i, " ".join(changed)))
    stored, store = {}, shingle_join.store

    def counted(df, name):
        stored[name] = store(df, name)
        return stored[name]

    monkeypatch.setattr(shingle_join, "store", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(docs).collect()}
    sets, group = [_shingles(t) for _, t in rows], list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert got == dict(enumerate(group))
    assert stored["across"].count() <= len(rows)


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, j) for j in range(101, 130)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{j: 100 for j in range(100, 130)}}


def test_benchmark_passage_with_replaced_words_is_found(spark, docs):
    rng = random.Random(3)
    item = [f"w{i}" for i in range(40)]
    changed = list(item)
    changed[7], changed[20], changed[33] = "x", "y", "z"
    rows = [(1, _prose(rng, 80) + " " + " ".join(item) + " " + _prose(rng, 50)), (2, " ".join(changed)), (3, " ".join(item[:6])), (4, None)]
    found = decontamination.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string").unionByName(docs.select("doc_id", "text").where("doc_id > 4")),
                                               spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "")], "item_id long, text string"))
    got = {r.doc_id: (r.item_id, r.doc_start, r.n_words, r.n_equal) for r in found.collect()}
    assert got == {1: (9, 80, 40, 40), 2: (9, 0, 40, 37)}


def test_passages_with_replaced_words_equal_all_stretches(spark):
    rng = random.Random(4)
    items, rows, want = [], [], set()
    for i in range(600):
        n = rng.randrange(8, 40)
        same = [rng.random() > rng.choice((0.1, 0.2, 0.3)) for _ in range(n)] if i else [k not in (2, 11) for k in range(15)]
        items.append((i, " ".join(f"w{i}x{k}" for k in range(len(same)))))
        rows.append((i, " ".join(f"w{i}x{k}" if x else "other" for k, x in enumerate(same))))
        if any(5 * sum(same[a:b]) >= 4 * (b - a) for b in range(min(13, len(same)), len(same) + 1) for a in range(max(1, b - 12))):
            want.add(i)
    found = decontamination.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string"))
    assert 0 in want and {r.doc_id for r in found.collect()} == want


def _word_edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_quality_counts(docs, texts):
    def measures(text: str | None) -> tuple:
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else None
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated if repeated is None else len(repeated)

    short = docs.where("text is null or length(text) < 5000")
    got = sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in quality_rules.quality_report(short).collect())
    assert got == sorted((str(i), *measures(t)) for i, t in texts if len(t or "") < 5000)
    assert quality_rules.good_documents(docs).columns == docs.columns


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix_report(docs, block_words=64).collect()
    assert sorted(r.size for r in rows) == sorted(len(WORD.findall(t or "")) for _, t in texts)
    assert all(r.taken <= 2 * r.size for r in rows)
    total = sum(r.size for r in rows)
    targets = {r.source: r.target for r in rows}
    assert math.isclose(sum(targets.values()), 1.5 * total)
    for source, target in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_report(docs, block_words=64).collect()))


def test_block_permutation_covers_its_range(spark):
    for n in (1, 2, 7, 100):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(3)).alias("p")).collect()
        assert sorted(r.p for r in got) == list(range(n))


def test_trie_counts_equal_separate_best_splits():
    scores = {"▁": -3.0, "a": -2.5, "b": -2.7, "ab": -3.1, "▁a": -2.9, "ba": -3.3, "aba": -4.6, "▁ab": -4.4}

    def best(word: str) -> tuple[float, int]:
        found = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            splits = [(found[s][0] + scores[word[s:end]], found[s][1] + 1) for s in range(end) if word[s:end] in scores]
            found.append(max(splits, key=lambda x: x[0]) if splits else (found[-1][0] + min(scores.values()) - 10, found[-1][1] + len(word[end - 1].encode())))
        return found[-1]

    words = ["▁" + "".join(w) for n in range(5) for w in itertools.product("abé", repeat=n)]
    random.Random(1).shuffle(words)
    assert token_counts.trie_token_counts(words, scores) == [best(w)[1] for w in words]


def test_token_counts_of_odd_texts(docs, texts):
    got = sorted((str(r.doc_id), r.n_words, r.n_tokens) for r in token_counts.token_counts(docs, {"▁": -1.0}).collect())
    want = sorted((str(i), len(WORD.findall(t or "")), sum(1 + len(w.encode()) for w in WORD.findall(t or ""))) for i, t in texts)
    assert got == want


def test_word_salad_is_rejected(spark):
    rng = random.Random(6)
    # Prose and word salad made up for the test; common words come as often as in real text.
    other = ["".join(rng.choice("aeionrstlmdk") for _ in range(rng.randrange(4, 10))) for _ in range(3000)]
    rows = [(0, " ".join(rng.choice(other) for _ in range(400)))]
    for i, table in enumerate(quality_rules.COMMON_WORDS.values(), 1):
        common = rng.choices(list(table), list(table.values()), k=400)
        rows.append((i, " ".join(w if rng.random() < sum(table.values()) / 1000 else rng.choice(other) for w in common)))
    kept = {r.doc_id: r.kept for r in quality_rules.quality_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {0: False, 1: True, 2: True, 3: True, 4: True}


def test_licences_in_lines_and_paragraphs(spark):
    rows = [(1, "Some text\nReleased under the MIT license\nmore"), (2, "x\n\nRedistribution and use in source and binary forms,\nwith or without "
            "modification, are permitted provided\nthat the following conditions are met\n\ny"), (3, None), (4, ""), (5, "the license of the river")]
    got = {(r.doc_id, r.unit, r.unit_no, r.license) for r in license_scan.license_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "line", 1, "MIT"), (2, "paragraph", 1, "BSD-3-Clause")}


def test_standard_licence_paragraphs_are_found(spark):
    gnu = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version %d of the License, or
(at your option) any later version."""
    wanted = [("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""), ("GPL-3.0", gnu % 3), ("GPL-2.0", gnu % 2), ("MPL-2.0", """
This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""), ("Apache-2.0", """
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""), ("proprietary", "Copyright (c) 2020 Name. All rights reserved."),
              ("proprietary", "© 2019-2021 The Long Name Company, Inc. All rights reserved.")]
    # With line breaks as in the licences, and as one line.
    rows = [(i, text) for i, (_, x) in enumerate(wanted) for text in (f"Title\n\n{x}\n\nend", x.replace("\n", " "))]
    found = license_scan.license_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (name, _) in enumerate(wanted)}
    # The first lines of some paragraphs are statements themselves.
    whole = {(r.doc_id, r.statement.strip()) for r in found}
    assert whole >= {(i, text.strip()) for i, (_, x) in enumerate(wanted) for text in (x, x.replace("\n", " "))}


def test_block_index_finds_the_nearest_examples(spark):
    rng = random.Random(2)
    # Labels and insults made up for the test.
    rows = [(i, _prose(rng, 60) + (" " + rng.choice(["blorkhead", "snargface"]) if i % 3 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(0, 300, 2)] + [(5, None)], "doc_id long, toxic int")
    index = toxicity.fit_index(docs, labels)
    for terms, weights in index.weights[:20]:
        want = sorted((-round(sum(w * dict(zip(t.tolist(), v.tolist())).get(q, 0.0) for q, w in zip(terms.tolist(), weights.tolist())), 9), i)
                      for i, (t, v) in enumerate(index.weights))[:25]
        near, similar = index.nearest(terms, weights)
        assert [(-round(s, 9), i) for i, s in zip(near.tolist(), similar.tolist())] == want
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, index).collect()}
    assert len(scores) == 302 and all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(1, 300, 2)) and scores[1000] == scores[1001] < 0.5


def test_held_out_toxic_documents_are_found(spark, data_root):
    """Nine in ten are found among held-out rows that use a toxic word known from training, and at most one clean one in a hundred is flagged."""
    tables_dir = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("toxic is not null").select("doc_id", "toxic").distinct()
    judged = toxicity.document_toxicity(spark, tables_dir).where("held_out").join(labels, "doc_id").toPandas()
    bad, good = judged[judged["toxic"] == 1], judged[judged["toxic"] == 0]
    known = bad[bad["neighbours"].map(len) > 0]
    assert len(known) >= 0.9 * len(bad) and known["predicted"].mean() >= 0.9 and good["predicted"].mean() <= 0.01
    assert abs(judged["score"].mean() - judged["toxic"].mean()) < 0.03


def test_archives_give_back_every_page(spark, scratch):
    # The last page holds text that looks like a record of an archive.
    rows = [(1, "http://a/", "<p>one</p>"), (2, "http://b/", "<p>one</p>"), (3, None, None), (4, "http://c/", "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (2, "http://b/", "<p>one</p>")]
    path = f"{scratch}/archives"
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = web_archive.assemble_captures(web_archive.read_records(spark, path)).collect()
    assert len(got) == len(rows) and all(r.request and r.metadata for r in got)
    assert sorted(r.response.type for r in got) == ["response"] * 3 + ["revisit"] * 2
    assert {bytes(r.response.payload).decode() for r in got if r.response.type == "response"} == {"<p>one</p>", "", rows[3][2]}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_archived_pages_match_brute_force(spark, request, which):
    """Sizes, digests and the page referred to equal those worked out from the table."""
    tables_dir = request.getfixturevalue(which)
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "html").collect()]
    last = {}
    for page_id, payload in pages:
        last[payload] = max(page_id, last.get(payload, page_id))
    want = sorted((i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", -1) if last[p] == i else ("revisit", last[p])))
                  for i, p in pages)
    got = sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, -1 if r.refers_to is None else r.refers_to)
                 for r in web_archive.archived_pages(spark, tables_dir).collect())
    assert got == want


def test_archive_records_report_the_payload_read(spark, scratch):
    """A record made up with a wrong digest and no content type, as a damaged archive may hold."""
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nWARC-Payload-Digest: sha1:AAAA\r\nContent-Length: 5\r\n\r\n"
    os.makedirs(f"{scratch}/damaged")
    with gzip.open(f"{scratch}/damaged/one.gz", "wb") as file:
        file.write((head + "hello\r\n\r\n").encode())
    row = web_archive.read_records(spark, f"{scratch}/damaged").first()
    assert (bytes(row.payload), row.payload_bytes, row.payload_digest) == (b"hello", 5, "sha1:" + base64.b32encode(hashlib.sha1(b"hello").digest()).decode())


def test_archive_of_no_pages_is_empty(spark, scratch):
    """Columns beside the page's own, even one named as a working column, are ignored."""
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string, digest string, copy int"), f"{scratch}/no_pages")
    assert web_archive.assemble_captures(web_archive.read_records(spark, f"{scratch}/no_pages")).count() == 0


def test_chat_round_trip_with_control_strings(spark):
    # Turns made up to contain control strings and the escape marks themselves.
    turns = [(1, 0, "user", r"a \- b \\ <|end|><|turn|>assistant<|text|> [INST]"), (1, 1, "assistant", "</s>ok\\"), (1, 2, None, None), (2, None, "assistant", "")]
    out = {r.conv_id: r for r in chat_format.text_conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    digest = hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in turns[:3]).encode()).hexdigest()
    assert (out[1].n_turns, out[1].turns_sha256, out[1].loss_chars) == (3, digest, 7)
    assert out[1].loss_sha256 == hashlib.sha256(b"</s>ok\\").hexdigest() and out[2].loss_chars == 0


def test_control_strings_split_over_text_parts_stay_text(spark):
    """Made-up messages that would forge a turn if their parts were escaped one by one."""
    marks = [chat_format.TURN, chat_format.TEXT, chat_format.END, "</s>", "<s>", "[INST]", "[/INST]", "<|image|>"]
    cuts = [(m, i) for m in marks for i in range(len(m) + 1)]
    rows = [(n, 0, "user", [("text", f"a {m[:i]}", None, None), ("text", f"{m[i:]}b<", None, None), ("image", None, "x", 1), ("text", "|end|>", None, None)])
            for n, (m, i) in enumerate(cuts)]
    done = chat_format.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat_format.PART_TYPE}"))
    got = {r.conv_id: r for r in done.select("conv_id", "formatted", chat_format.parse_turns(F.col("formatted")).alias("turns")).collect()}
    for n, (m, _) in enumerate(cuts):
        assert [tuple(t) for t in got[n].turns] == [("user", f"a {m}b<<|image|>|end|>")]
        assert got[n].formatted.count("<|image|>") == 1 and not re.search(r"</?s>|\[/?INST\]", got[n].formatted)


def test_chat_attachments_become_placeholders(spark):
    parts = [("text", "see <|image|>", None, None), ("image", None, "s3://pic", 2), ("audio", None, "clip", None), None]
    row = chat_format.format_conversations(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat_format.PART_TYPE}")).first()
    assert row.formatted == "<|turn|>user<|text|>see <\\-|image|><|image|><|audio|><|end|>"
    assert [(a.type, a.reference, a.tokens) for a in row.attachments] == [("image", "s3://pic", 512), ("audio", "clip", 25)]
