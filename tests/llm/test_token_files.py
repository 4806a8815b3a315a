import os
import zlib

import numpy as np
import pytest

from oalake.llm import token_files
from oalake.llm.entropy import FrequencyTable
from oalake.llm.token_files import block_bytes, read_block, tokenized_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(rows):
    from tokenizers import Tokenizer
    plain, start, out = Tokenizer.from_file(PATH), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def in_order(result):
    return sorted(map(tuple, result.collect()), key=lambda r: r[1])


@pytest.mark.parametrize("block_ids", [1, 500, 1 << 20])
def test_round_trip(documents, monkeypatch, block_ids):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block_ids)
    texts = [None, "", " \n", "Hello, World's end", "<|endoftext|> a <|ENDOFTEXT|>", "é ü Σίσυφος ΟΔΟΣ 漢字  x y", "é ́a", '"quoted" 12345', "w" * 5000]
    rows = [(i * 7 % 1000, f"{texts[i % len(texts)] or ''} number{i}" if i > 20 else texts[i % len(texts)]) for i in range(300)]
    assert in_order(tokenized_documents(documents(rows), PATH)) == expected(rows)


def test_all_documents_of_a_table(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    assert in_order(tokenized_documents(docs, PATH)) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_odd_rows(odd_documents):
    result, rows = in_order(tokenized_documents(odd_documents, PATH)), expected([(r.doc_id, r.text) for r in odd_documents.collect()])
    assert [r[0] for r in result] == [r[0] for r in rows] and sum(r[2] for r in result) == sum(r[2] for r in rows)
    assert sorted(r[2:] for r in result) == sorted(r[2:] for r in rows)


def test_empty_table(documents):
    assert tokenized_documents(documents([]), PATH).collect() == []


@pytest.mark.parametrize("n", [1, 63, 64, 5000, 300_000])
def test_coding_is_exact_and_close_to_the_entropy(n):
    draw = np.random.default_rng(n)
    ids = np.minimum(draw.zipf(1.3, n), 40_000).astype(np.uint32)
    counts = np.bincount(ids)
    table = FrequencyTable(counts)
    states, words = table.encode(ids)
    assert (table.decode(states, words, n) == ids).all()
    if n > 100_000:
        share = counts[counts > 0] / n
        assert 4 * len(words) + 8 * len(states) < 1.05 * n * -(share * np.log2(share)).sum() / 8 + 8 * len(states)


def test_a_damaged_block_is_noticed():
    table = FrequencyTable(np.array([3, 1]))
    block = bytearray(block_bytes(table, [5, None], [np.array([0, 1]), np.array([0])]))
    assert read_block(table, bytes(block))[0] == [5, None]
    block[-1] ^= 1
    with pytest.raises(ValueError):
        read_block(table, bytes(block))


def test_long_words_built_to_collide_keep_their_own_ids(documents):
    # The words differ in every letter, but agree under any polynomial hash modulo 2**64.
    one = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    rows = [(1, one), (2, one.translate(str.maketrans("ab", "ba")))]
    assert in_order(tokenized_documents(documents(rows), PATH)) == expected(rows)
