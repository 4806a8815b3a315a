import random
import re

import numpy as np
import pytest
import xxhash

from oalake.llm import simhash
from oalake.llm.simhash import GrayIndex, gray_rank, similar_fingerprints


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected(rows):
    codes = [(i, plain_fingerprint(t)) for i, t in rows]
    group = {i: i for i, _ in codes if i is not None}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for a, x in codes:
        for b, y in codes:
            if None not in (a, b) and (x ^ y).bit_count() <= 2:
                u, v = sorted((root(a), root(b)))
                group[v] = u
    return sorted(((i, f"{c:016x}", None if i is None else root(i)) for i, c in codes), key=str)


def found(docs):
    return sorted(map(tuple, similar_fingerprints(docs).collect()), key=str)


@pytest.mark.parametrize("node_fingerprints", [7, 40, 100_000])
def test_groups_match_brute_force(documents, monkeypatch, node_fingerprints):
    monkeypatch.setattr(simhash, "NODE_FINGERPRINTS", node_fingerprints)
    draw = random.Random(node_fingerprints)
    words = [f"W{draw.randrange(10**6)}é" for _ in range(400)]
    bases = [draw.choices(words, k=draw.choice([1, 2, 3, 30, 300])) for _ in range(40)]
    rows = []
    for i in range(300):
        text = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 2])):
            text[draw.randrange(len(text))] = draw.choice(words)
        rows.append((i * 3, draw.choice([" ", "\n", "  "]).join(text)))
    assert found(documents(rows)) == expected(rows)


def test_index_finds_all_near_codes():
    draw = np.random.default_rng(5)
    codes = draw.integers(0, 2**63, 60, dtype=np.uint64)
    codes = np.unique(np.concatenate([codes, *(codes ^ (np.uint64(1) << draw.integers(0, 64, 60, dtype=np.uint64)) for _ in range(4))]))
    codes = codes[np.argsort(gray_rank(codes))]
    index = GrayIndex(codes, np.full(len(codes), 2**64 - 1, np.uint64))
    pairs = {(int(a), int(b)) for search, leaf in index.near(codes) for a, b in zip(search, leaf)}
    assert pairs == {(a, b) for a in range(len(codes)) for b in range(len(codes)) if int(codes[a] ^ codes[b]).bit_count() <= 2}


def test_gray_neighbours_differ_in_one_bit():
    codes = np.arange(1000, dtype=np.uint64)
    ordered = codes[np.argsort(gray_rank(codes))][:512]
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1]).tolist()) == {1}


def test_odd_rows(odd_documents):
    assert found(odd_documents) == expected([(r.doc_id, r.text) for r in odd_documents.collect()])


def test_rows_that_repeat_an_id_link_their_texts(documents):
    rows = [(5, "one text of its own"), (5, "another text with other words"), (3, "another text with other words"), (9, "one text of its own")]
    assert {i: c for i, _, c in found(documents(rows))} == {3: 3, 5: 3, 9: 3}


def test_empty_table(documents):
    assert found(documents([])) == []
