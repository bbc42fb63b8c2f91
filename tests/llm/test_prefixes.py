"""The tree of shared beginnings on made-up conversations, against a plain walk over all of them."""

import hashlib
import random
from collections import defaultdict

import pytest

from meterlens.llm.prefixes import conversation_prefixes


def plain(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
            if d:
                children[turns[: d - 1]].add(turns[:d])
        ends[turns].append(i)

    def below(node):
        return [node, *(x for c in children[node] for x in below(c))]

    out = []
    for node, ids in members.items():
        subtree = below(node)
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                    sum(not children[x] for x in subtree), sum((len(members[x]) - 1) * len(x[-1][1]) for x in subtree if x),
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("part_rows", [50_000, 9])
def test_prefixes_equal_a_walk_over_all_conversations(spark, part_rows):
    draw = random.Random(3)
    turns = [("user", "a"), ("user", ""), ("", "user"), ("assistant", "a\U0001f600"), ("assistant", "b" * 3000)]
    conversations = {i: tuple(draw.choices(turns, (5, 3, 1, 1, 1), k=draw.randint(0, 5))) for i in range(0, 700, 7)}
    conversations |= {i: (turns[0],) * 3 for i in range(1001, 1100)} | {5000: (turns[0],) * 400}
    rows = [(i, d, role or None, text or None, "x") for i, c in conversations.items() for d, (role, text) in enumerate(c)]
    rows += [(i, None, None, None, None) for i in conversations] + [(None, 1, "user", "lost", None)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(5)
    got = conversation_prefixes(df, part_rows=part_rows)
    assert sorted(map(tuple, got.collect()), key=str) == plain(conversations)


def test_no_conversation_has_no_prefix(spark):
    assert conversation_prefixes(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
