import zlib
from collections import Counter, defaultdict

from oalake.llm.sharding import balanced_shards


def check_even(result, shards):
    slots = defaultdict(list)
    for r in result:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1 and set(slots) <= set(range(shards))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_equal_texts_share_a_shard(documents):
    rows = [(i, f"group {i % 150}" if i < 600 else f"text {i}") for i in range(2003)]
    result = balanced_shards(documents(rows)).collect()
    assert len(result) == 2003
    check_even(result, 16)
    groups = defaultdict(Counter)
    for r in result:
        if r.doc_id < 600:
            groups[r.doc_id % 150][r.shard] += 1
    together = sum(max(c.values()) for c in groups.values())
    assert together >= 0.8 * 600


def test_a_group_of_most_of_a_shard_stays_whole_and_a_larger_one_goes_in_blocks(documents):
    for size, blocks in ((100, [100]), (200, [125, 75])):
        result = balanced_shards(documents([(i, "same" if i < size else f"text {i}") for i in range(2000)])).collect()
        check_even(result, 16)
        assert sorted(Counter(r.shard for r in result if r.doc_id < size).values(), reverse=True) == blocks


def test_groups_stay_whole_when_all_fit(documents):
    result = balanced_shards(documents([(i, f"group {i % 16}" if i < 800 else f"text {i}") for i in range(1000)])).collect()
    check_even(result, 16)
    assert len({(r.doc_id % 16, r.shard) for r in result if r.doc_id < 800}) == 16


def test_a_group_larger_than_a_shard_is_split(documents):
    rows = [(i, "same" if i % 3 else f"text {i}") for i in range(1500)]
    check_even(balanced_shards(documents(rows)).collect(), 16)


def test_odd_rows(odd_documents):
    result = balanced_shards(odd_documents).collect()
    check_even(result, 16)
    texts = [(r.text or "").encode() for r in odd_documents.collect()]
    assert sorted((r.size, r.text_crc32) for r in result) == sorted((len(t) + 1, zlib.crc32(t)) for t in texts)
    assert {r.law for r in result} == {"rows"} and {r.grown_shard for r in result} == {None}


def test_empty_table(documents):
    assert balanced_shards(documents([])).collect() == []
