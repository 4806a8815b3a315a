import random
import re
from collections import Counter, defaultdict

import pytest

from oalake.llm.mixing import BLOCK_WORDS, mix_sources, mixed_blocks, permuted


def targets(sizes):
    """Shares by weight with the excess over the limit reshared until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, fixed = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = [s for s in rest if share[s] > 2 * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: 2.0 * sizes[s] for s in over}


@pytest.mark.parametrize("seed", [1, 2])
def test_sources_reach_their_targets(documents, seed):
    draw = random.Random(seed)
    rows = [(i, "w " * draw.choice([0, 1, 5, 300, 2000]), draw.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(400)]
    result = mix_sources(documents(rows)).collect()
    assert sorted(r.doc_id for r in result) == list(range(400))
    sizes, taken = defaultdict(int), defaultdict(int)
    source = {i: s for i, _, s in rows}
    for r in result:
        assert 0 <= r.taken <= 2 * r.size and r.size == len(rows[r.doc_id][1].split())
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    want = targets(sizes)
    for r in result:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(want[source[r.doc_id]])
    for name, goal in want.items():
        assert abs(taken[name] - goal) <= 1


def test_blocks_hold_the_words_that_are_counted(documents):
    draw = random.Random(5)
    texts = [[f"d{i}w{k}" for k in range(draw.choice([0, 1, 40, 700, 3000]))] for i in range(80)]
    docs = documents([(i, " \n".join(words), draw.choice("aab")) for i, words in enumerate(texts)])
    blocks, counts = mixed_blocks(docs).collect(), {r.doc_id: r for r in mix_sources(docs).collect()}
    taken, shards = Counter(), defaultdict(set)
    for block in blocks:
        words = block.text.split(" ")
        assert len(words) == block.n_words <= BLOCK_WORDS
        ids = [int(w[1:].split("w")[0]) for w in words]
        assert list(dict.fromkeys(ids)) == block.doc_ids
        for i in set(ids):
            shards[i].add(block.shard)
            own = [w for w in words if w.startswith(f"d{i}w")]
            first = texts[i].index(own[0])
            assert own == texts[i][first: first + len(own)]
        taken.update(ids)
    assert len({block.shard for block in blocks}) > 8
    for i, r in counts.items():
        assert (r.taken, r.shards) == (taken[i], sorted(shards[i]))


def test_reruns_agree(documents):
    rows = [(i, "w " * (i % 700), f"s{i % 5}") for i in range(200)]
    runs = [sorted(map(str, mix_sources(documents(rows).repartition(n)).collect())) for n in (1, 5)]
    assert runs[0] == runs[1]


def test_odd_rows(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    result = mix_sources(odd_documents).collect()
    sizes = sorted((str(i), len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t in rows)
    assert sorted((str(r.doc_id), r.size) for r in result) == sizes
    assert all(r.taken <= 2 * r.size for r in result)


def test_empty_table(documents):
    assert mix_sources(documents([])).collect() == []


def test_index_permutation_hits_every_block_once(spark):
    from pyspark.sql import functions as F
    for n in (1, 2, 1000, 1_000_003):
        frame = spark.range(n).select(permuted(F.col("id"), F.lit(n), F.lit(-12345)).alias("to"))
        assert frame.distinct().where(f"to >= 0 and to < {n}").count() == n
