"""Conversation repair and the prefix trie against plain searches over small, made-up conversations."""

import hashlib
import random
import re
from itertools import product

from churnlab.llm.conversation_repair import BLOCK, COSTS, Turn, repair, repair_conversations, repair_report
from churnlab.llm.prefix_trie import LEAST_WIDTH, count_min, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, cost long, block string"
FORM = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """The best of all edit sequences with at most two turns inserted in a row, by trying every one."""
    best = None
    for inserts in product(range(3), repeat=len(turns) + 1):
        for edits in product("KRD", repeat=len(turns)):
            for roles in product("ua", repeat=edits.count("R")):
                pick, audit, out, cost = iter(roles), "", "", 0
                for n, edit, turn in zip(inserts, edits + ("",), turns + [None]):
                    audit, cost, out = audit + "I" * n + edit, cost + 3 * n, out + "?" * n
                    if turn and edit != "D":
                        cost += COSTS[edit] + 3 * (turn.fault == "truncated") + 99 * (turn.fault in ("blank", "duplicate"))
                        out += turn.role[:1] if edit == "K" else next(pick)
                    elif turn:
                        cost += COSTS["D"]
                fits = any(FORM.fullmatch(re.sub(r"\?", lambda _: next(fill), out)) for ins in product("ua", repeat=out.count("?"))
                           for fill in [iter(ins)])
                if fits and (best is None or (cost, audit) < best):
                    best = cost, audit
    return best


def test_repair_is_the_cheapest_of_all_edits():
    rng = random.Random(3)
    for _ in range(40):
        turns = [Turn(i, rng.choice(["system", "user", "assistant", "tool"]), f"text {i}", rng.choice([None, None, "truncated", "blank"]))
                 for i in range(rng.randint(0, 3))]
        steps = list(repair(turns))
        cost = sum(COSTS[e] + 3 * (e != "D" and f is not None and f.fault == "truncated") for e, f, _ in steps)
        assert (cost, "".join(e for e, _, _ in steps)) == cheapest(turns)
        assert FORM.fullmatch("".join(r[0] for _, _, r in steps if r))


def test_long_conversation_is_repaired_across_blocks():
    turns = [Turn(i, "user" if i % 2 == 0 else "assistant", f"{i}.", None) for i in range(3 * BLOCK + 1)]
    assert "".join(e for e, _, _ in repair(turns)) == "K" * len(turns) + "I"
    assert "".join(e for e, _, _ in repair(turns[1:])) == "IK" + "K" * (len(turns) - 2) + "I"


def test_report_counts_faults_and_odd_rows(spark):
    rows = [(1, 0, "user", "Hi.", 9, "x"), (1, 2, "assistant", "Yes", 9, "x"), (1, 2, "assistant", "Yes", 9, "x"), (1, 5, "user", " ", 0, ""),
            (2, None, None, None, None, None), (None, 3, "user", "No id.", 1, ""), (3, 1, "user", "x" * 300_000 + ".", 1, ""),
            (3, 2, "assistant", "End.", 1, "")]
    turns = spark.createDataFrame(rows, TURNS)
    got = {r["conv_id"]: r for r in repair_report(turns).collect()}
    assert set(got) == {1, 2, 3, None}
    assert tuple(got[1])[1:8] == (3, 1, 1, 1, 1, 11, "KKDD")
    assert got[1]["repaired_sha256"] == hashlib.sha256(b"user:Hi.\nassistant:Yes").hexdigest()
    assert (got[2]["blank"], got[2]["audit"], got[2]["gaps"]) == (1, "D", 0)
    assert (got[None]["audit"], got[3]["audit"]) == ("KI", "KK")
    steps = repair_conversations(turns).where("conv_id = 1").orderBy("step").collect()
    assert [(r["edit"], r["fault"], r["role"], r["text"]) for r in steps] == [
        ("K", None, "user", "Hi."), ("K", "truncated", "assistant", "Yes"), ("D", "duplicate", None, None), ("D", "blank", None, None)]
    assert repair_report(turns.where("false")).count() == 0


def plain_trie(conversations):
    """All prefixes, children and ends by plain dictionaries."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {k: [c for c in members if len(c) == len(k) + 1 and c[:-1] == k] for k in members}

    def below(k):
        return [k] + [x for c in children[k] for x in below(c)]

    rows = []
    for k, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(k))
        rows.append((min(convs), len(k), min(members[k[:-1]]) if k else None, len(convs), len(children[k]),
                     sum(not children[x] for x in below(k)), sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below(k) if x),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_equals_plain_dictionaries(spark):
    rng = random.Random(5)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["a", "é", ""])) for _ in range(rng.randint(0, 5))] for c in range(0, 9000, 60)}
    conversations |= {c: [("user", "copy")] * 4 for c in range(10_001, 10_080)}
    rows = [(c, i, r, t or None, 1, "") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "no id", 1, "")], TURNS)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    want = plain_trie(conversations)
    assert sorted(map(tuple, prefix_trie(turns, ids).collect()), key=str) == want
    assert prefix_trie(turns.where("false")).count() == 0


def test_small_sketch_changes_nothing(spark):
    """With many more prefixes than counters, false alarms send singletons to the exact grouping."""
    conversations = {c: [("user", f"{c} {i}") for i in range(5)] for c in range(6000)}
    turns = spark.createDataFrame([(c, i, r, t) for c, v in conversations.items() for i, (r, t) in enumerate(v)],
                                  "conv_id long, turn long, role string, text string")
    small, large = (sorted(map(tuple, prefix_trie(turns, width=w).collect()), key=str) for w in (LEAST_WIDTH, 1 << 20))
    assert small == large and len(small) == 30_001


def test_sketch_never_counts_too_low(spark):
    keys = spark.range(5000).selectExpr("xxhash64(id % 3000) AS key1", "xxhash64(id % 3000, 1) AS key2")
    sketch = count_min(keys, LEAST_WIDTH)
    for row in keys.limit(2000).collect():
        assert min(sketch[row[0] & (LEAST_WIDTH - 1)], sketch[(row[1] & (LEAST_WIDTH - 1)) + LEAST_WIDTH]) == 2
