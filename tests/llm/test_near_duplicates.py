import itertools
import random
import re

import pyarrow as pa
import pytest

import oalake.llm.near_duplicates as module
from oalake.llm.components import components
from oalake.llm.near_duplicates import bucket_edges, near_duplicates, signatures


class Groups:
    """Plain union-find."""

    def __init__(self):
        self.up = {}

    def root(self, i):
        while self.up.get(i, i) != i:
            i = self.up[i]
        return i

    def link(self, a, b):
        self.up[self.root(a)] = self.root(b)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows if i is not None}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return sorted([(i, len(shingles(t)), None if i is None else root(i), i is None or root(i) == i) for i, t in rows], key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_brute_force(documents, seed):
    draw = random.Random(seed)
    words = [f"W{draw.randrange(10**6)}é" for _ in range(400)]
    bases = [draw.choices(words, k=draw.choice([5, 20, 60, 200])) for _ in range(25)]
    rows = []
    for i in range(300):
        text = list(draw.choice(bases))
        for _ in range(draw.choice([0, 1, 2, 4])):
            text[draw.randrange(len(text))] = draw.choice(words)
        rows.append((i * 3, draw.choice([" ", "\n", "  "]).join(text)))
    assert sorted(map(tuple, near_duplicates(documents(rows)).collect()), key=str) == expected(rows)


@pytest.mark.parametrize("most", [3, 4096])
def test_links_of_bands_over_batches_and_partitions(most, monkeypatch):
    """Rows of equal bits are connected, wherever batches and partitions cut their key; others only in crowded bands."""
    monkeypatch.setattr(module, "COMPARED_BAND", most)
    draw = random.Random(4)
    kinds = [draw.randbytes(48) for _ in range(3)]
    rows = [(key, i, kinds[i % 3]) for i, key in enumerate(sorted(draw.choices(range(30), k=400)))]
    groups, later = Groups(), []
    for part in (rows[:7], rows[7:190], rows[190:200], rows[200:]):
        batches = [pa.record_batch([pa.array(c) for c in zip(*part[k: k + 5])], ["key", "id", "bits"]) for k in range(0, len(part), 5)]
        for out in module.bucket_links(iter(batches)):
            for r in out.to_pylist():
                later.append(r) if r["v"] is None else groups.link(r["u"], r["v"])
    for key in {r["key"] for r in later}:
        for r in module.links_across(pa.Table.from_pylist([r for r in later if r["key"] == key])).to_pylist():
            groups.link(r["u"], r["v"])
    for a, b in itertools.combinations(rows, 2):
        together = groups.root(a[1]) == groups.root(b[1])
        assert together or a[0] != b[0] or a[2] != b[2]
        assert not together or a[0] == b[0] and (most == 3 or a[2] == b[2])


@pytest.mark.parametrize("size", [1, 2, 7, 100])
def test_only_keys_of_one_row_inside_a_partition_are_left_out(size):
    keys = [1, 2, 2, 3, 4, 4, 4, 5, 6, 7, 7, 8]
    batches = [pa.record_batch([pa.array(keys[k: k + size]), pa.array(range(k, min(k + size, len(keys))))], ["key", "id"])
               for k in range(0, len(keys), size)]
    rows = [tuple(r.values()) for out in module.shared_keys(iter([batches[0].slice(0, 0), *batches])) for r in out.to_pylist()]
    assert rows == [(k, i) for i, k in enumerate(keys) if keys.count(k) > 1 or i in (0, len(keys) - 1)]


def test_a_group_larger_than_one_chunk(documents, monkeypatch):
    monkeypatch.setattr(module, "CHUNK_DOCUMENTS", 20)
    draw = random.Random(3)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for i in range(150):
        text = list(base)
        for _ in range(draw.choice([1, 2, 3, 4, 5])):
            text[draw.randrange(120)] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(text)))
    assert sorted(map(tuple, near_duplicates(documents(rows)).collect()), key=str) == expected(rows)


def test_odd_rows(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert sorted(map(tuple, near_duplicates(odd_documents).collect()), key=str) == expected(rows)


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(1000, i) for i in range(1001, 1100)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 1000 for i in range(1001, 1100)}


def test_pages_with_a_common_menu_are_not_compared(documents):
    menu = " ".join(f"menu{k}" for k in range(100))
    pages = documents([(i, menu + " " + " ".join(f"w{i}x{k}" for k in range(100))) for i in range(3000)]).select("doc_id", "text")
    facts = pages.mapInArrow(signatures, "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>, bits binary")
    largest = components(bucket_edges(facts.withColumnRenamed("doc_id", "first_id"))).groupBy("component").count().agg({"count": "max"}).first()[0]
    assert (largest or 0) < 20


def test_long_words_built_to_collide_stay_apart(documents):
    # The words differ in every letter, but agree under any polynomial hash modulo 2**64.
    one = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    assert [r.kept for r in near_duplicates(documents([(1, one), (2, other)])).collect()] == [True, True]
