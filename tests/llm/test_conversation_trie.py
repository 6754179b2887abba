"""The conversation trie against all prefixes listed in plain Python. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from sieve.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _plain(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    ends = lambda n: ",".join(str(c) for c in sorted(members[n]) if conversations[c] == n)
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(ends(n).encode()).hexdigest())
        for n, m in members.items()
    )


def _rows(conversations):
    return [(c, i, *turn, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]


def _found(frame):
    return sorted(tuple(-1 if v is None else v for v in r) for r in frame.collect())


def test_nodes_equal_all_prefixes(spark):
    rng = random.Random(2)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "a b", "a  b c\n"]))
    conversations = {i * 40000: tuple(turn() for _ in range(rng.randint(0, 5))) for i in range(300)}
    # Two deep ones that part only at their last turn, and copies of one conversation.
    deep = tuple(turn() for _ in range(150))
    conversations |= {1: (*deep, ("user", "one")), 2: (*deep, ("user", "two")), 3: deep[:149]}
    conversations |= {100 + i: deep[:3] for i in range(50)}
    rows = _rows(conversations)
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert _found(conversation_trie(turns, ids)) == _plain(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, 0, "user", "b c", "x"), (2, 5, "", "", "x"), (None, 1, "user", "lost", "x"),
            (3, 1, "user", "b", "x"), (3, 1, "user", "b", "x"), (4, 1, "user", "long " * 90000, "x")]
    want = {1: (("", ""), ("user", "b c")), 2: (("", ""),), 3: (("user", "b"),) * 2, 4: (("user", "long " * 90000),)}
    assert _found(conversation_trie(spark.createDataFrame(rows, SCHEMA))) == _plain(want)
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
