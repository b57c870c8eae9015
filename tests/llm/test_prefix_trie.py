"""The conversation trie against a dictionary of all prefixes. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from sparkpatterns.llm import prefix_trie as trie_module
from sparkpatterns.llm.prefix_trie import ZFastTrie, fattest, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def nodes(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members, below = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    for k in members:
        if k:
            below[k[:-1]].append(k)
    leaves, saved, found = {}, {}, {}
    for k in sorted(members, key=len, reverse=True):
        leaves[k] = sum(leaves[x] for x in below[k]) or 1
        saved[k] = sum(saved[x] for x in below[k]) + ((len(members[k]) - 1) * len(k[-1][1]) if k else 0)
        ends = ",".join(str(c) for c in members[k] if len(conversations[c]) == len(k))
        found[members[k][0], len(k)] = (
            members[k[:-1]][0] if k else None, len(members[k]), len(below[k]), leaves[k], saved[k], hashlib.sha256(ends.encode()).hexdigest(),
        )
    return found


def conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    pick = random.Random(seed)
    turns = [("user", "Hi"), ("user", "Hello é"), ("assistant", "Hi"), ("assistant", "")]
    found = {k: [pick.choice(turns) for _ in range(pick.randrange(9))] for k in range(150)}
    long = [pick.choice(turns) for _ in range(700)]
    return found | {200 + k: long[: 100 * k] + [("user", str(k))] for k in range(8)} | {300 + k: long for k in range(40)} | {2000: []}


def got(frame) -> dict:
    return {(r[0], r[1]): tuple(r)[2:] for r in frame.collect()}


def test_all_prefixes_match_a_dictionary(spark, monkeypatch):
    given = conversations(1)
    rows = [(c, k, role, text, "x") for c, turns in given.items() for k, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in given], "conv_id long")
    want = nodes(given)
    assert got(prefix_trie(frame, ids)) == want
    monkeypatch.setattr(trie_module, "ID_BUCKET", 16)
    assert got(prefix_trie(frame, ids)) == want


def test_tries_given_out_in_parts_add_up(spark, monkeypatch):
    given = {c: t for c, t in conversations(3).items() if t}
    rows = [(c, k, role, text, None) for c, turns in given.items() for k, (role, text) in enumerate(turns)]
    monkeypatch.setattr(trie_module, "TRIE_TURNS", 20)
    assert got(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == nodes(given)


def test_nulls_and_empty_tables(spark):
    rows = [(1, None, "user", None, None), (1, 0, None, "b", None), (2, 5, "user", "", None), (None, 1, "user", "c", None), (2, 5, "user", "", None)]
    want = nodes({1: [("user", ""), ("", "b")], 2: [("user", ""), ("user", "")]})
    assert got(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == want
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_exits_are_found_with_few_lookups():
    class Counted(dict):
        asked = 0

        def get(self, key):
            self.asked += 1
            return dict.get(self, key)

    trie, pick = ZFastTrie(), random.Random(7)
    trie.handles = Counted()
    paths = []
    for _ in range(400):
        path = list(pick.choice(paths)[: pick.randrange(1, 900)]) if paths and pick.random() < 0.8 else [b""]
        path += [pick.randbytes(8) for _ in range(pick.randrange(200))]
        paths.append(path)
        trie.insert(path, [0] * len(path), len(paths), (1, 0))
    for path in paths:
        assert trie.exit(path).path[: trie.exit(path).depth + 1] == path[: trie.exit(path).depth + 1]
        before = trie.handles.asked
        assert trie.exit(path).depth == len(path) - 1
        assert trie.handles.asked - before <= len(path).bit_length() + 1
    assert fattest(4, 7) == 6 and fattest(0, 7) == 4 and fattest(6, 7) == 7
