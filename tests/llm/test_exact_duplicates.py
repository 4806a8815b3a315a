import hashlib
import re
from collections import defaultdict

from oalake.llm.exact_duplicates import exact_duplicates


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def test_groups_match_brute_force(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert sorted(map(tuple, exact_duplicates(odd_documents).collect()), key=str) == expected(rows)


def test_one_group_of_most_rows(documents):
    rows = [(i, "same text" if i % 3 else f"text {i}") for i in range(3000)]
    assert sorted(map(tuple, exact_duplicates(documents(rows)).collect()), key=str) == expected(rows)


def test_empty_table(documents):
    assert exact_duplicates(documents([])).collect() == []
