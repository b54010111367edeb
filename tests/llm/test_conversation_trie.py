"""The prefix trie against brute force, on conversations made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from sheetfold.llm import conversation_trie as trie_module
from sheetfold.llm.conversation_trie import conversation_trie, list_hashes, with_last_turns

TURNS = "conv_id long, turn long, role string, text string, node string, depth string"


@pytest.fixture(scope="module")
def turns():
    """Made-up chats of few different turns, with repeats, nulls, equal conversations and proper prefixes."""
    rng = random.Random(4)
    out = []
    for conv_id in range(0, 4000, 13):
        for turn in range(rng.choice([1, 2, 3, 3, 9])):
            out.append((conv_id, turn or None, None if turn == 5 else "ab"[turn % 2],
                        rng.choice([None, "", "one", "two  words", "three\tshort words"][:5 if turn else 2]), "x", "y"))
    return out + out[:3]


def expected(sequences):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        words = len(node[-1][1].split()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(own) - 1) * words
    return {(min(own), len(n), min(members[n[:-1]]) if n else None, len(own), len(children[n]), leaves[n], saved[n],
             hashlib.sha256(",".join(str(c) for c in sorted(own) if sequences[c] == n).encode()).hexdigest(),
             n[-1] if n else (None, None)) for n, own in members.items()}


def rows_of(spark, turns, conversations=None):
    docs = spark.createDataFrame(turns, TURNS).repartition(3)
    trie = conversation_trie(docs, conversations)
    rows = with_last_turns(trie.nodes, docs).join(list_hashes(trie.ends), "node", "left").collect()
    none = hashlib.sha256(b"").hexdigest()
    return [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
             r.ends_sha256 or none, (r.role or "", r.text or "") if r.depth else (r.role, r.text)) for r in rows]


@pytest.mark.parametrize("widest", [1, 1000])
def test_trie_equals_brute_force(spark, turns, widest, monkeypatch):
    monkeypatch.setattr(trie_module, "WIDEST_PARENTS", widest)
    sequences = defaultdict(list)
    for conv_id, turn, role, text, *_ in turns:
        role, text = role or "", text or ""
        digest = hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()
        sequences[conv_id].append(((turn is not None, turn or 0, digest), (role, text)))
    whole = {c: tuple(x for _, x in sorted(s)) for c, s in sequences.items()} | {5: (), 9999999: ()}
    got = rows_of(spark, turns, spark.createDataFrame([(5,), (9999999,), (0,)], "conv_id long"))
    assert set(got) == expected(whole)
    assert len(got) == len(set(got))


def test_conversations_without_id_and_no_conversations(spark):
    got = rows_of(spark, [(None, 1, "a", "x y", "", ""), (3, 1, "a", "x y", "", "")])
    assert sorted((g[1], g[3], g[4], g[5], g[6]) for g in got) == [(0, 2, 1, 1, 2), (1, 2, 0, 1, 2)]
    assert rows_of(spark, []) == []
