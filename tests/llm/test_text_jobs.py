import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.llm.language import detect_languages, learn_profiles
from churnlab.llm.licenses import BASE_RULES, RULES, SENTENCES, base_places, mentions, normalise, scan_licenses
from churnlab.llm.mixing import mix, targets
from churnlab.llm.pieces import Encoder, best_and_loss, encode_documents, load_vocabulary, nbest
from churnlab.llm.revisits import canonical_url, resolve_revisits
from churnlab.llm.sharding import assign_shards, even_map, rebalance
from churnlab.llm.spot_signatures import edit_resistance, fingerprints, with_next


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def all_cuts(text, vocabulary):
    for k in range(len(text)):
        for cut in itertools.combinations(range(1, len(text)), k):
            parts = [text[a:b] for a, b in zip((0, *cut), (*cut, len(text)), strict=True)]
            if all(vocabulary.pieces.get(p) for p in parts):
                yield sum(vocabulary.pieces[p][1] for p in parts)


def test_best_segmentations_match_all_cuts(vocabulary):
    for text in ("▁the", "▁nations", "▁segments", "▁a"):
        want = sorted(all_cuts(text, vocabulary), reverse=True)
        got = nbest(text, 6, vocabulary)
        assert np.allclose([g.score for g in got], want[:6])
        _, score, loss = best_and_loss(text, vocabulary)
        assert np.isclose(score, want[0]) and (np.isclose(loss, want[0] - want[1]) if len(want) > 1 else loss == float("inf"))


def test_alternatives_of_a_text_are_the_next_best(vocabulary):
    encoder = Encoder(vocabulary)
    ids, score, others = encoder.encode("the nations, segments", 4)
    whole = nbest("▁the▁nations,▁segments", 4, vocabulary)
    assert np.allclose([score, *[o["score"] for o in others]], [w.score for w in whole])
    for other in others:
        changed = ids.tolist()
        for c in reversed(other["changes"]):
            changed[c["first"]:c["first"] + c["n_pieces"]] = c["ids"]
        assert encoder.decode(np.array(changed)) == "the nations, segments"


def test_every_text_is_restored(odd_docs, no_docs):
    rows = encode_documents(odd_docs).collect()
    assert all(r.restored for r in rows if r.doc_id != 4)
    assert [r.ids for r in rows if r.doc_id == 4] == [None]
    assert encode_documents(no_docs).count() == 0


def test_targets_share_the_excess_by_weight():
    assert targets({"b": 100, "a": 10, None: 90}, [1, 2, 3]) == pytest.approx({"a": 30, "b": 68, None: 102})
    assert targets({"a": 0, "b": 5}, [1]) == {"a": 0, "b": 5}


def test_mix_comes_near_its_targets(spark, odd_docs, no_docs):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 80), f"s{min(i % 7, 2)}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mix(docs, [1, 2, 3]).collect()
    sums = {}
    for r in first:
        assert r.taken <= 3 * r.size
        sums.setdefault(r.source, [r.target, 0])[1] += r.taken
    assert all(abs(taken / target - 1) < 0.01 for target, taken in sums.values())
    assert sorted(first) == sorted(mix(docs.repartition(5), [1, 2, 3]).collect())
    assert mix(odd_docs, [1]).count() == 12 and mix(no_docs, [1]).count() == 0


def test_licences():
    def found(text):
        return [m.label for m in mentions(normalise(text.encode()))]
    assert found("Licensed under the GNU General Public License, version 3.") == ["gpl-3.0"]
    assert found("CC-BY-SA 4.0 and the MIT License") == ["cc-by-sa-4.0", "mit"]
    assert found("SPDX-License-Identifier: Apache-2.0") == ["apache-2.0"]
    assert found("Mit der Lizenz, gplx, summit license") == []
    assert found("3-clause BSD license, MPL 2.0, Apache-2.0") == ["bsd-3-clause", "mpl-2.0", "apache-2.0"]
    assert found("Licensed under CC BY-SA 4.0") == ["cc-by-sa-4.0"]
    assert found("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal") == ["mit"]
    assert found("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.") == ["mpl-2.0"]


def test_sentences_hold_their_phrases():
    for phrase, sentences in SENTENCES.items():
        assert all(f" {phrase}" in f" {s}" for _, s in sentences), phrase


def test_mentions_match_a_plain_search():
    rng = random.Random(4)
    parts = "the mit license|gnu gpl v3|cc by sa 4 0|cc by|apache license|version 2 0|licensed under|bsd|3 clause|foo|gpl".split("|")
    for _ in range(40):
        words = " ".join(rng.choices(parts, k=30)).encode()
        accepted = []
        for rule in RULES:
            places = [m.span() for m in rule.pattern.finditer(words) if any(k in b" " + words for k in rule.keywords)]
            accepted += [(a, b, rule) for a, b in places if not any(x <= a and b <= y for x, y, _ in accepted)]
        want = [(r.label, words.count(b" ", 0, a), words.count(b" ", a, b) + 1) for a, b, r in sorted(accepted, key=lambda x: x[:2])]
        assert [(m.label, m.first_word, m.n_words) for m in mentions(words)] == want
        base = [(words[:m.start()].count(b" "), label) for label, _, pattern in BASE_RULES for m in pattern.finditer(words)]
        assert base_places(words) == sorted(base)


def test_licence_rows(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "A CC-BY b, cc by; MIT  LICENSE", 9), (2, "È cc", 9)], "doc_id long, text string, score int")
    a, b = scan_licenses(docs).orderBy("doc_id").collect()
    assert (a.n_words, a.n_base, a.first_word, a.last_word, a.base_labels) == (8, 3, 1, 6, "cc-by,mit")
    assert (b.n_words, b.n_base, b.first_word, b.labels, b.score) == (2, 0, None, "", 0)
    assert scan_licenses(odd_docs).count() == 12 and scan_licenses(no_docs).count() == 0


def test_languages_of_held_out_documents(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    profiles = learn_profiles(docs.where("doc_id % 5 <> 0"))
    rows = detect_languages(docs.where("doc_id % 5 = 0"), profiles).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    odd = {r.doc_id: r.lang_pred for r in detect_languages(odd_docs, profiles).collect()}
    assert odd[4] == odd[5] == odd[6] == "und" != odd[7]
    assert detect_languages(odd_docs, learn_profiles(no_docs)).where("lang_pred <> 'und'").count() == 0


def test_shards_are_even_and_places_gapless(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "é" * (i % 97), i) for i in range(5000)], "doc_id long, text string, shard int")
    rows = assign_shards(docs, 8).collect()
    load, places = [0] * 8, [[] for _ in range(8)]
    for r in rows:
        load[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert max(load) - min(load) < 0.002 * sum(load)
    assert all(sorted(p) == list(range(len(p))) for p in places)
    assert assign_shards(odd_docs, 3).count() == 12 and assign_shards(no_docs, 3).count() == 0


def test_rebalancing_moves_few_slots():
    weights = [100 + i % 13 for i in range(4096)]
    old = even_map(8)
    grown = rebalance(old, weights, 9)
    load = [sum(w for w, s in zip(weights, grown, strict=True) if s == k) for k in range(9)]
    assert max(load) - min(load) < 120
    assert sum(a != b for a, b in zip(old, grown, strict=True)) < 4096 / 8


def test_next_document(spark):
    from churnlab.llm import spot_signatures
    ids = [3, 1, 4, 15, 9, 26, 5, 35, 8, 97]
    docs = fingerprints(spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string"))
    old, spot_signatures.BUCKET_ROWS = spot_signatures.BUCKET_ROWS, 2
    try:
        got = {r.doc_id: r.next_text for r in with_next(docs, ["text"]).collect()}
    finally:
        spot_signatures.BUCKET_ROWS = old
    down = sorted(ids, reverse=True)
    assert got == {a: f"text {b}" for a, b in zip(down, down[1:] + down[:1], strict=True)}


def test_fingerprints_of_odd_documents(odd_docs, no_docs):
    rows = with_next(fingerprints(odd_docs), ["text", "signatures"]).collect()
    assert len(rows) == 12 and all(r.signatures and r.next_signatures for r in rows)
    assert with_next(fingerprints(no_docs), ["text"]).count() == 0


def test_fingerprints_of_edited_texts(spark):
    """Made-up texts; the last one is a near copy of the first."""
    rng = random.Random(6)
    words = "the of and house tree river stone cloud é☃ light door paper glass".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 200))) for _ in range(30)] + ["", "x"]
    texts[0] = " ".join(f"the w{i} v{i}" for i in range(100))
    texts.append(texts[0] + " the end comes")
    rows = {r.doc_id: r for r in edit_resistance(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    edited = []
    for i, text in enumerate(texts):
        cut = len(text) // 3
        edited.append(text[:len(text) - cut] + texts[i - 1][:cut])
        assert rows[i].edited_sha256 == hashlib.sha256(edited[i].encode()).hexdigest() and rows[i].n_chars == len(text)
    prints = {r.doc_id: r.signatures for r in fingerprints(spark.createDataFrame(list(enumerate(edited)), "doc_id long, text string")).collect()}

    def jaccard(a, b):
        return len(a & b) / len(a | b)

    for i, r in rows.items():
        own = set(r.fingerprint.split())
        assert set(r.edited_fingerprint.split()) == set(map(str, prints[i]))
        assert r.near_edited == pytest.approx(jaccard(own, set(map(str, prints[i]))))
        assert r.near_next == pytest.approx(jaccard(own, set(rows[(i - 1) % len(texts)].fingerprint.split())))
    assert rows[len(texts) - 1].component_id == 0 == rows[0].component_id


def test_canonical_urls(spark):
    urls = ["HTTP://WWW.Example.com:80/a/?utm_source=x&b=2&a=1#top", "https://example.com/a?a=1&b=2", None, ""]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()]
    assert got == ["example.com/a?a=1&b=2", "example.com/a?a=1&b=2", None, ""]


def test_revisits(spark):
    rows = [  # made-up captures
        ("a", "http://x.org/", 100, 200, {"ETag": "1", "Content-Type": "t", "Date": "d1"}, "old"),
        ("b", "https://x.org", 90_000, 200, {"ETag": "2", "Content-Type": "t", "Date": "d2"}, "new"),
        ("c", "https://x.org#f", 50_000, 304, {"etag": 'W/1', "date": "d3", "content-type": "other"}, None),
        ("d", "https://x.org/", 90_000, 304, {"etag": "1"}, None), ("e", "https://x.org/", 200_000, 304, {"etag": "1"}, None),
        ("f", "https://x.org/", 50, 304, {"etag": "1"}, None), ("g", "https://x.org/", 300_000, 304, None, None),
        ("h", None, 300, 304, {"etag": "1"}, None), ("i", "https://x.org/", None, 304, {"etag": "1"}, None),
    ]
    captures = spark.createDataFrame(rows, "record_id string, url string, t long, status int, headers map<string,string>, payload string")
    captures = captures.withColumn("captured_at", F.timestamp_seconds("t"))
    got = {r.record_id: r for r in resolve_revisits(captures).collect()}
    assert {k: r.resolution for k, r in got.items()} == {
        "c": "resolved", "d": "resolved", "e": "changed", "f": "no response", "g": "no validator", "h": "no response",
        "i": "no response"}
    assert got["c"].payload == "old" and got["c"].headers == {"etag": "W/1", "date": "d3", "content-type": "t"}
    assert resolve_revisits(captures.where("false")).count() == 0


def test_revisits_of_a_busy_address_match_a_plain_search(spark):
    """Made-up captures: many of one address, with equal moments, repeated rows and repeated record ids."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        url = rng.choice(["http://busy.org/", "http://busy.org/", f"http://x.org/{i % 9}"])
        status = rng.choice([200, 304])
        rows.append((f"r{rng.randint(0, 400)}", url, rng.randint(0, 400) * 500, status, {"etag": str(i % 3)}, f"text {i}" if status == 200 else None))
    rows += rng.choices(rows, k=100)
    captures = spark.createDataFrame(rows, "record_id string, url string, t long, status int, headers map<string,string>, payload string")
    got = resolve_revisits(captures.withColumn("captured_at", F.timestamp_seconds("t"))).collect()
    want = []
    for record, url, t, status, headers, _ in rows:
        if status == 304:
            before = [(r[2], r[0], r[5], r[4]["etag"]) for r in rows if r[3] == 200 and r[1] == url and r[2] < t]
            best = max(before) if before else None
            same = best and best[3] == headers["etag"]
            want.append((record, best and best[1], "no response" if not best else "resolved" if same else "changed", best[2] if same else None))
    assert sorted(map(str, want)) == sorted(str((r.record_id, r.source_id, r.resolution, r.payload)) for r in got)
