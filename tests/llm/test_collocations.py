import random
import re
from collections import Counter

import numpy as np
import pytest

from oalake.llm import collocations as module
from oalake.llm.collocations import collocations, equal_parts


def expected(rows, least=10, longest=3, top=2000):
    counts, words_of = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        longer = [n for (other, *w), n in counts.items() if other == lang and n >= least and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if any(100 * n >= 50 * a for n in longer):
            continue
        score, _, left, right = min((10**6 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k, counts[lang, *words[:k]],
                                     counts[lang, *words[k:]]) for k in range(1, len(words)))
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranks, result = Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            result.append((lang, ranks[lang], phrase.decode(), -a, left, right, words_of[lang], -score))
    return result


def table(documents, rows):
    docs = documents([(i, text) for i, (_, text) in enumerate(rows)]).drop("lang")
    langs = docs.sparkSession.createDataFrame([(i, lang) for i, (lang, _) in enumerate(rows)], "doc_id long, lang string")
    return docs.join(langs, "doc_id")


def corpus(seed, documents):
    draw = random.Random(seed)
    words = ["the", "The", "of", "é", "漢字", "a\x01", "a", "a\x00b", "a\x02", "new", "York", "|"] + [f"w{k}" for k in range(15)]
    return [(draw.choice(["en", "en", "de", "und", None, "e\x00n"]),
             "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " new york city "]) for _ in range(draw.randrange(80))))
            for _ in range(documents)]


@pytest.mark.parametrize("slice_bytes", [300, 8 << 20])
def test_phrases_match_brute_force(documents, monkeypatch, slice_bytes):
    monkeypatch.setattr(module, "SLICE_BYTES", slice_bytes)
    rows = corpus(slice_bytes, 400)
    found = sorted(map(tuple, collocations(table(documents, rows)).collect()))
    assert found and found == sorted(expected(rows))


def test_four_words_and_a_short_list(documents):
    rows = corpus(4, 150)
    found = sorted(map(tuple, collocations(table(documents, rows), least=5, longest=4, top=9).collect()))
    assert found == sorted(expected(rows, 5, 4, 9))


def test_equal_parts_are_counts():
    draw = np.random.default_rng(1)
    words, weights = draw.integers(-1, 4, (500, 3)), draw.integers(1, 5, 500)
    found = {(column, *words[row, :column + 1].tolist()): int(n) for column, rows, part in equal_parts(words, weights, 20) for row, n in zip(rows, part)}
    plain = Counter()
    for row, n in zip(words.tolist(), weights.tolist()):
        for k in range(3):
            if row[k] < 0:
                break
            plain[k, *row[:k + 1]] += n
    assert found == {k: n for k, n in plain.items() if n >= 20}


def test_odd_rows(odd_documents):
    rows = [(r.lang, r.text) for r in odd_documents.collect()]
    assert sorted(map(tuple, collocations(odd_documents).collect())) == sorted(expected(rows))


def test_large_counts_are_exact(spark, monkeypatch):
    big = 3_000_000_007
    counts = [("en", 0, "", 10**10), ("en", 1, "x", big), ("en", 1, "y", big + 4), ("en", 2, "x y", big - 2)]
    monkeypatch.setattr(module, "stored", lambda df, name: spark.createDataFrame(counts, module.COUNTS))
    rows = collocations(spark.createDataFrame([("en", "x y")], "lang string, text string")).collect()
    assert [(r.phrase, r.score) for r in rows] == [("x y", 10**6 * (big - 2) ** 2 // (big * (big + 4)))]


def test_empty_table(documents):
    assert collocations(documents([])).collect() == []
