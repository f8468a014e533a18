"""The trie of conversations against a plain grouping of all openings. All turns are made up."""

import hashlib
import random
import re
from collections import defaultdict

from linkwise.llm.conversation_trie import conversation_trie, ending_digests, gather_turns

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def made_up(seed: int = 2) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", ""]), " ".join(rng.choice("ab") for _ in range(rng.randint(0, 2))))
    told = {i: [turn() for _ in range(rng.randint(0, 6))] for i in range(-20, 100)}
    chain = [("user", f"step {k}") for k in range(70)]
    told |= {200 + k: chain[:k] for k in rng.sample(range(71), 25)}  # each ends within the next one's path
    told |= {300 + k: [*chain[:k], ("user", "leave")] for k in rng.sample(range(70), 25)}
    told |= {i: chain[:9] for i in range(1000, 1700)}  # many equal ones
    return told


def plain(told: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, below = defaultdict(list), defaultdict(set)
    for i, turns in told.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
            if d:
                below[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    out, sums = set(), {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves = sum(sums[b][0] for b in below[node]) or 1
        saved = sum(sums[b][1] for b in below[node]) + (len(members[node]) - 1) * words
        sums[node] = leaves, saved
        ends = ",".join(str(i) for i in sorted(members[node]) if len(told[i]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]), leaves, saved,
                 hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return out


def test_trie_equals_all_openings(spark):
    told = made_up()
    nodes, ends = conversation_trie(spark.createDataFrame(list(told.items()), TURNS).repartition(5))
    found = nodes.join(ending_digests(ends), "node", "left").drop("node").collect()
    want = plain(told)
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_turns_are_ordered_and_odd_rows_count(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 1, "user", "a"), (2, 5, "x", "y"), (2, 5, "x", "a"), (None, 1, "user", "a")]
    told = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in told.collect()} == {
        1: [("", ""), ("user", "a"), ("user", "b")], 2: [("x", "a"), ("x", "y")], None: [("user", "a")]}
    odd = spark.createDataFrame([(1, None), (1, []), (2, [("a", "b c")]), (None, [("a", "b c")])], TURNS)
    nodes, ends = conversation_trie(odd)
    assert {tuple(r)[1:] for r in nodes.collect()} == {(1, 0, None, 4, 1, 1, 2), (2, 1, 1, 2, 0, 1, 2)}
    assert ends.count() == 4
    assert conversation_trie(odd.limit(0))[0].count() == 0
