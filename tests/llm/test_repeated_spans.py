import random
from collections import Counter

import numpy as np
import pytest

from oalake.llm import repeated_spans, suffixes
from oalake.llm.repeated_spans import without_repeats


def expected(rows):
    texts = [(t or "").encode() for _, t in rows]
    count = Counter(t[i: i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for (doc_id, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            if count[t[i: i + 200]] > 1:
                gone[i: i + 200] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((doc_id, len(t), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if len(t) else 0, kept))
    return sorted(out, key=str)


def result(docs):
    return sorted(((*r[:4], bytes(r.kept)) for r in without_repeats(docs).collect()), key=str)


@pytest.mark.parametrize("shard_bytes,anchor_limit", [(1, 64 << 20), (8 << 20, 64 << 20), (8 << 20, 2000), (8 << 20, 0)])
def test_spans_match_brute_force(documents, monkeypatch, shard_bytes, anchor_limit):
    monkeypatch.setattr(repeated_spans, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeated_spans, "ANCHOR_LIMIT", anchor_limit)
    draw = random.Random(6)

    def prose(n):
        return "".join(draw.choice("abcdé ") for _ in range(n))
    passages = [prose(n) for n in (150, 199, 200, 201, 260, 600)] + ["x" * 450, "ab" * 300]
    rows = []
    for i in range(120):
        text = prose(draw.choice([0, 50, 300]))
        for _ in range(draw.choice([0, 1, 1, 2, 3])):
            passage = draw.choice(passages)
            cut = draw.choice([0, 0, 30])
            text += passage[cut:] + prose(draw.choice([0, 1, 90]))
        rows.append((i, text))
    rows += [(200, rows[3][1]), (201, rows[3][1]), (202, "y" * 5000)]
    assert result(documents(rows)) == expected(rows)


def test_odd_rows(documents):
    from conftest import ODD_ROWS
    rows = [(i, t if i != 10 else t[:4000]) for i, t in ODD_ROWS]
    assert result(documents(rows)) == expected(rows)


def test_empty_table(documents):
    assert without_repeats(documents([])).collect() == []


@pytest.mark.parametrize("in_memory", [10, 1 << 24])
def test_suffixes_are_sorted(monkeypatch, in_memory):
    monkeypatch.setattr(suffixes, "QUEUED_IN_MEMORY", in_memory)
    draw = np.random.default_rng(2)
    for n, letters in ((1, 2), (50, 1), (400, 2), (3000, 4), (3000, 256)):
        text = draw.integers(0, letters, n).astype(np.uint8)
        order = suffixes.suffix_order(text, suffixes.words_at(text, n + 8), n + 8)
        raw = text.tobytes()
        assert order.tolist() == sorted(range(n), key=lambda i: raw[i:])
