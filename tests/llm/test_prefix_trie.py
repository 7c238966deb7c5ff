"""The trie of conversation prefixes against a plain dictionary of prefixes."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest

from dropstream.llm import prefix_trie
from dropstream.llm.prefix_trie import PerfectHash, prefix_nodes, rebuilt_turns

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected(rows):
    talks = defaultdict(list)
    for conv_id, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        talks[conv_id].append((role or "", text or ""))
    rebuilt = {}
    for c, turns in talks.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = tuple(talks[c - c % 100][:h] if c - c % 100 in talks else []) + tuple(turns[h:])
    members = defaultdict(list)
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    totals = defaultdict(lambda: [0, 0])
    for node, convs in members.items():
        for d in range(len(node) + 1):
            totals[node[:d]][0] += not children[node]
            totals[node[:d]][1] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if rebuilt[c] == node)
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_conversations():
    """Invented turns: shared beginnings, copies, a very long conversation, odd rows."""
    rows = []
    for c in [*range(0, 260), 405, 406, 1000]:
        for t in range(c % 7 + 1):
            rows.append((c, t, "user" if t % 2 == 0 else "assistant", f"turn {t} of {c % 3 if t < 3 else c % 11}", 5))
    rows += [(300, t, "user", f"long {t}", 5) for t in range(400)]
    rows += [(301, t, "user", f"long {t}", 5) for t in range(390)]
    rows += [(500, None, None, "null first", 5), (500, 0, "user", None, 5), (501, 1, "user", "", 5), (None, 0, "user", "nobody", 5)]
    rows += [(502, 3, "user", "said twice", 5)] * 2
    return rows


@pytest.mark.parametrize("partitions", [1, 30])
def test_equals_a_dictionary_of_prefixes(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # conversations are cut between shards
    try:
        rows = made_up_conversations()
        found = prefix_nodes(rebuilt_turns(spark.createDataFrame(rows, SCHEMA)))
        found = [tuple(r) for r in found.collect()]
        assert len(found) == len(set(found))
        assert set(found) == expected(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_an_empty_table_has_no_nodes(spark):
    assert prefix_nodes(rebuilt_turns(spark.createDataFrame([], SCHEMA))).count() == 0


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(1).integers(0, 2**64, size=(5000, 4), dtype=np.uint64)
    table = PerfectHash(keys[:4000])
    assert sorted(table.slots(keys[:4000])) == list(range(4000))
    assert (table.slots(keys[4000:]) == -1).all()
    assert len(prefix_trie.PerfectHash(keys[:0]).slots(keys[:3])) == 3
