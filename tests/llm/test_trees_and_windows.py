"""Byte-pair encoding, hard negatives and the conversation trie against plain versions of themselves.

All texts, vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from machine_health.llm import byte_pairs, conversation_trie, hard_negatives, queries

ALPHABETS = ["abx", "é日🙂a", "the ing er", "01 2", " \n\t.", "'resvt l", "=-#"]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(queries.byte_pair_ranks())


def test_pieces_are_encoded_as_by_tiktoken(ranks):
    encoder = byte_pairs.PairEncoder(ranks)
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(0, 200))) for _ in range(3000)]
    texts += ["x" * 70_000, "ab" + "x" * 5000, "日本" * 3000, " " * 9000 + "a", "<|endoftext|>"]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), "<i4").tolist()
        assert ids == plain.encode_ordinary(text), text[:80]
        assert byte_pairs.decode_tokens(ids, encoder.token) == text.encode()


def test_encoding_keeps_rows_and_odd_texts(spark, ranks):
    texts = [None, "", "It's  1 day\n", "x" * 100_000, "It's  1 day\n"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    path = queries.byte_pair_ranks()
    encoded = rows.select("*", byte_pairs.encode_text(F.col("text"), path).alias("ids"))
    got = encoded.select("*", byte_pairs.decode_ids(F.col("ids"), path).alias("bytes")).orderBy("doc_id").collect()
    assert [bytes(r.bytes) for r in got] == [(t or "").encode() for t in texts]
    assert got[0].ids == [] == got[1].ids and got[2].ids == got[4].ids
    assert encoded.where("false").collect() == []


def expected_negatives(rows, is_anchor, positives=5, negatives=5):
    usable = [
        (i, label, [math.floor(256 * float(x)) for x in v]) for i, v, label in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    anchors = {}
    for row in usable:
        if is_anchor(row[0]):
            anchors[row[0]] = max(anchors.get(row[0], row), row, key=lambda r: (r[1], r[2]))
    out = []
    for anchor, label, vector in anchors.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, name) for i, name, v in usable if i != anchor)
        for top, positive, _ in [x for x in scored if x[2] == label][:positives]:
            below = [x for x in scored if x[2] != label and 80 * -top <= 100 * -x[0] <= 100 * -top][:negatives]
            out += [(anchor, positive, rank, x[1], -top, -x[0]) for rank, x in enumerate(below, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 1000])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "HELD_SCORES", 40)
    rng = random.Random(2)
    # Few different components, so that many scores tie.
    rows = [(i, [rng.choice([0.1, 0.5, 0.9, -0.2]) for _ in range(3)], rng.randint(0, 2)) for i in range(90)]
    rows += [(200, [1.0, 2.0], 1), (210, [3e5, 4e8, 1.0], 2), (None, [1.0], 1), (220, None, 1), (230, [0.1, None], 1)]
    rows += [(240, [float("nan")], 0), (250, [float("inf"), 1.0], 0), (260, [0.5] * 3, None), (270, [], 1)]
    rows += [rows[10], rows[10], rows[33], (20, [0.9, 0.9, 0.9], 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("x"))
    mined = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    expected = expected_negatives(rows, lambda i: i % 10 == 0)
    assert expected and sorted(map(tuple, mined.collect())) == expected
    assert hard_negatives.mine_hard_negatives(vectors.where("false"), F.lit(True)).collect() == []


def test_keys_sort_by_anchor_falling_score_and_id():
    parts = [(a, s, n, i) for a in (-3, 0, 2) for s in (9, 0, -(1 << 40)) for n in (False, True) for i in (-1, 5, 1 << 50)]
    keys = [hard_negatives.pack_key(*p) for p in parts]
    assert keys == sorted(keys) and [hard_negatives.unpack_key(k) for k in keys] == parts


def expected_nodes(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        convs = members[node]
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + ((len(convs) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("container_turns", [1, 12, 100, 10_000])
def test_trie_matches_brute_force(spark, container_turns):
    rng = random.Random(7)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "", "日本"])) for _ in range(rng.randint(1, 6))] for c in range(80)}
    # Copies of one long conversation, a common opening, and conversations without turns.
    long = [("user", f"turn {k}") for k in range(40)]
    conversations |= {c: long for c in range(100, 120)} | {c: [*long[:30], ("user", str(c))] for c in range(120, 125)} | {130: [], 131: []}
    rows = [(c, None if k == 0 else k, role or None, text or None, 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", 1))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = conversation_trie.build_trie(turns, ids, container_turns)
    assert sorted(map(tuple, nodes.collect()), key=str) == expected_nodes(conversations)


def test_trie_of_repeated_rows_and_no_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    a = ("user", "a")
    assert sorted(map(tuple, conversation_trie.build_trie(turns).collect()), key=str) == expected_nodes({1: [a, a], 2: [a]})
    assert conversation_trie.build_trie(turns.where("false")).collect() == []
