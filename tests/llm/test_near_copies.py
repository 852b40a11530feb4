import itertools
import random
import re

import numpy as np

from churnlab.llm import linking, spot_signatures
from churnlab.llm.components import connected_components
from churnlab.llm.embedding_dedup import link_vectors
from churnlab.llm.linking import tune_bands, without_unlike
from churnlab.llm.near_dedup import near_duplicates, super_minhash
from churnlab.llm.passages import find_repeats, remove_paragraphs
from churnlab.llm.spot_signatures import COMMON, fingerprints, near_copies, unmatched
from churnlab.llm.stored import stored


def smallest_reachable(ids, linked):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in itertools.combinations(sorted(ids), 2):
        if linked(a, b):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in ids}


def edited_texts(n, seed):
    """Made-up texts, many of them copies of others with a few words changed."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(rng.randint(1, 60))) for _ in range(n // 3)]
    while len(texts) < n:
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"new{rng.randint(0, 999)}"
        texts.append(" ".join(words))
    return dict(enumerate(texts))


def test_components_of_a_path_a_star_and_a_cycle(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = {r.id: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 150)} | {201: 200, 202: 200}
    assert got == want


def test_documents_match_all_pairs(spark):
    texts = edited_texts(240, 1)
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", t.lower())
        sets[i] = set(zip(words, words[1:], strict=False)) or {tuple(words)}
    want = smallest_reachable(texts, lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 2**63, 3000, np.uint64)
    both = np.concatenate([items[:2000], items[1000:]])
    a, b = super_minhash(both, np.array([0, 2000, 4000]), 256)
    assert abs((a == b).mean() - 1 / 3) < 0.1
    assert (super_minhash(items[:2], np.array([0, 2]), 64) < 64).all()


def test_odd_documents(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == 12
    found = {r.doc_id: r for r in rows}
    assert [found[i].component_id for i in (1, 2, 3)] == [1, 1, 1]
    assert all(found[i].kept and found[i].n_shingles == 0 for i in (4, 5, 6))
    assert found[None].component_id is None and found[None].kept
    assert near_duplicates(no_docs).count() == 0


def test_bands_reach_their_recall():
    bands, rows = tune_bands(150, 0.8, 0.99999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99999 and bands * rows <= 150


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    x = np.concatenate([centres + rng.standard_normal((12, 16)) * s for s in (0, 0.1, 0.1, 0.2, 0.9)] + [centres * 3])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, [float("nan")] * 16, 1), (904, [], 1)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = smallest_reachable(range(len(x)), lambda a, b: near[a, b])
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n long")
    got = {r.vec_id: r for r in link_vectors(vectors).collect()}
    assert len(got) == len(rows)
    assert {i: got[i].component_id for i in want} == want
    assert [got[i].n_links for i in want] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))
    assert link_vectors(vectors.where("false")).count() == 0


def test_passages_go_and_notices_stay(spark, odd_docs, no_docs):
    passage = "\n".join(" ".join(f"p{k}q{i}" for i in range(22)) for k in range(3))
    notice = "All rights reserved by the people who made this."
    texts = [(i, f"Own start {i}.\n{passage if i != 4 else 'Nothing shared here.'}\n\n{notice}", i) for i in range(5)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, place int")
    repeats = find_repeats(docs)
    assert {(r.doc_id, r.first_doc_id) for r in repeats.collect()} == {(1, 0), (2, 0), (3, 0)}
    left = {r.doc_id: r.text for r in remove_paragraphs(docs, repeats).collect()}
    assert left[0] == texts[0][1] and left[4] == texts[4][1]
    assert left[2].startswith("Own start 2.") and "p0q0" not in left[2]
    assert {r.doc_id for r in find_repeats(odd_docs).collect()} == {2, 3}
    cleaned = remove_paragraphs(odd_docs, find_repeats(odd_docs))
    assert cleaned.columns == odd_docs.columns and cleaned.count() == 10
    assert find_repeats(no_docs).count() == 0


def test_passages_in_mid_line_go_to_their_last_word(spark):
    rng = random.Random(3)
    texts = {i: [f"w{rng.randrange(10**6)}" for _ in range(150)] for i in range(12)}  # made-up words
    for i in range(1, 12):
        n = 45 + i  # the first four are too short
        texts[i][10 * i - 5:10 * i - 5] = texts[0][i:i + n]
    texts[20] = ["again"] * 120  # its first 50 words stay
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    repeats = find_repeats(docs)
    want = {(i, 10 * i - 5, 45 + i, 0, i) for i in range(5, 12)} | {(20, 50, 70, 20, 0)}
    assert {tuple(r) for r in repeats.collect()} == want
    left = {r.doc_id: r.text for r in remove_paragraphs(docs, repeats).collect()}
    cuts = {i: (place, n) for i, place, n, _, _ in want}
    assert left == {i: " ".join(t[:cuts[i][0]] + t[sum(cuts[i]):] if i in cuts else t) for i, t in texts.items()}


def test_spot_signature_groups_match_all_pairs(spark):
    rng = random.Random(5)
    texts = {i: " ".join(f"the {w}" for w in t.split()) for i, t in edited_texts(90, 7).items()}
    rows = spark.createDataFrame(sorted(texts.items(), key=lambda _: rng.random()), "doc_id long, text string")
    signed = fingerprints(rows)
    sets = {r.doc_id: set(r.signatures) for r in signed.collect()}
    want = smallest_reachable(texts, lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = {r.id: r.root for r in near_copies(signed).collect()}
    assert {i: got.get(i, i) for i in texts} == want


def test_edited_texts_without_common_words_stay_alike(spark):
    # Made-up texts: a list, Cyrillic words, Chinese letters without spaces, and nothing but common words.
    rng = random.Random(9)
    texts = [[f"item{i}" for i in range(90)], ["".join(rng.choices("абвгдежзик", k=6)) for _ in range(90)],
             [chr(0x4E00 + rng.randrange(5000)) for _ in range(90)], rng.choices(COMMON, k=90)]
    rows = []
    for i, words in enumerate(texts):
        gap = "" if i == 2 else " "
        rows += [(2 * i, gap.join(words)), (2 * i + 1, gap.join([*words[:40], words[0], *words[41:]]))]
    signed = fingerprints(spark.createDataFrame(rows, "doc_id long, text string"))
    assert all(len(r.signatures) > 60 for r in signed.collect())
    assert {(r.id, r.root) for r in near_copies(signed).collect()} == {(1, 0), (3, 2), (5, 4), (7, 6)}


def test_long_sets_are_told_apart_without_bringing_them_together(spark):
    rng = random.Random(4)
    base = [rng.randrange(2**31) for _ in range(2000)]
    sets = {0: base, 1: base[200:] + [-i for i in range(1, 201)], 2: base[1000:] + [-i for i in range(1, 1001)], 3: base[:100], 4: base[50:150]}
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2), (3, 4), (0, 3)], "a long, b long")
    left = without_unlike(pairs, spark.createDataFrame(list(sets.items()), "id long, items array<long>"), 80)
    assert {tuple(r) for r in left.collect()} == {(0, 1), (3, 4), (0, 3)}  # short sets are left to the exact comparison


def test_lone_keys_are_dropped_before_ids_are_shuffled(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(linking, "stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df))
    buckets = spark.createDataFrame([(i, i) for i in range(50)] + [(0, 1), (7, 9)], "id long, key long")
    outlines = spark.createDataFrame([(i, (1, [1, 0, 0, 0])) for i in range(50)], "id long, outline struct<n: int, bits: array<long>>")
    sets = spark.createDataFrame([(i, [5]) for i in range(50)], "id long, items array<long>")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = linking.linked(buckets, outlines, lambda ids: sets.join(ids, "id"), 80)
        assert {(r.a, r.b) for r in links.collect()} == {(0, 1), (7, 9)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    first_with_ids = next(p for p in plans if "Join" in p)
    assert "BroadcastHashJoin" in first_with_ids and "SortMergeJoin" not in first_with_ids


def test_documents_with_too_many_signatures_of_their_own_are_not_compared(spark):
    common = list(range(80))
    rows = [(1, [*common, *range(100, 120)]), (2, common), (3, [*common, *range(200, 221)]), (4, [*range(300, 310)]), (4, common), (5, [*range(400, 410)])]
    sets = spark.createDataFrame(rows, "doc_id long, signatures array<int>")
    assert {r.doc_id for r in unmatched(sets, 80).collect()} == {3, 5}
    assert {(r.id, r.root) for r in near_copies(sets.where("doc_id < 4")).collect()} == {(2, 1)}
    assert {r.doc_id for r in unmatched(sets, 80, 2).collect()} <= {3, 5}


def test_sets_without_near_copies_are_dropped_and_none_is_shuffled_for_that(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(spot_signatures, "stored", lambda df: kept.append(df) or stored(df))
    sets = [(1, [*range(99)]), (2, [*range(100)]), (3, [*range(100)]), *((i, [*range(100 * i, 100 * i + 50)]) for i in range(4, 40))]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        signed = stored(spark.createDataFrame(sets, "doc_id long, signatures array<int>"))
        assert {(r.id, r.root) for r in near_copies(signed).collect()} == {(2, 1), (3, 1)}
        with_sets = [df for df in kept if "signatures" in df.columns]
        assert {r.doc_id for r in with_sets[-1].collect()} == {1, 2}
        assert not any("SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString() for df in with_sets)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
