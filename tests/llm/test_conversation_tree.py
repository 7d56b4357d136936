"""The prefix tree against one built from written-out conversations. All turns are invented for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from orderlens.llm import conversation_tree
from orderlens.llm.conversation_tree import prefix_tree

TURNS, FORKS = "conv_id long, turn long, role string, text string, depth string", "conv_id long, base_id long, head int"


def written_out(rows, forks):
    """The same tree from the full text of every conversation."""
    stored = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            stored[conv_id].append(((turn is not None, turn or 0), (role or "", text or "")))
    stored = {c: [said for _, said in sorted(turns)] for c, turns in stored.items()}
    bases = {c: (base, head) for c, base, head in forks}
    full, members = {}, defaultdict(list)
    for c, turns in stored.items():
        base, head = bases.get(c, (None, 0))
        full[c] = (*stored.get(base, [])[:head], *turns[head:])
        for depth in range(len(full[c]) + 1):
            members[full[c][:depth]].append(c)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(full[c]) == len(node)).encode()).hexdigest())
        for node, convs in members.items())


def tree(spark, rows, forks):
    found = prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame(forks, FORKS))
    return sorted(tuple(-1 if v is None else v for v in row) for row in found.collect())


@pytest.fixture(scope="module")
def rows():
    """Few different turns, so that beginnings meet; long, repeated, null and empty ones; one long conversation."""
    rng = random.Random(3)
    rows = [(c, t if t else None, rng.choice(["user", "assistant", None]), rng.choice(["hello there", "yes", "", None, "so it goes on " * 50]), "x")
            for c in range(60) for t in range(rng.randint(1, 5))]
    rows += [(2**60 + 1, t, "user", "yes", "x") for t in range(40)] + [(None, 1, "user", "yes", "x")]
    return rows + [(7, 9, "user", "twice", "x")] * 2


def test_tree_with_forks(spark, rows):
    rng = random.Random(5)
    forks = [(c, rng.choice([0, 7, 20, 2**60 + 1, 999]), rng.randint(0, 6)) for c in range(0, 60, 2)]
    assert tree(spark, rows, forks) == written_out(rows, forks)


def test_long_conversations_are_summed_in_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(conversation_tree, "BLOCK", 3)
    monkeypatch.setattr(conversation_tree, "LISTED", 4)
    assert tree(spark, rows, []) == written_out(rows, [])


def test_empty_table(spark):
    assert tree(spark, [], []) == []
