import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, position string, _row string"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text[, source]) rows, with extra columns named like internal ones."""
    def build(rows):
        return spark.createDataFrame([(r[0], r[1], "en", r[2] if len(r) > 2 else "web", None, "x", "y", "z") for r in rows], SCHEMA)
    return build


ODD_ROWS = [
    (1, None), (2, ""), (3, " "), (4, "one"), (5, "one"), (5, "one"), (6, "ONE"), (7, "a b\n\nc"), (8, "a  b c"), (9, "a b c"),
    (10, "word " * 30_000), (11, "é ü 漢字 " * 40), (12, "é ü 漢字 " * 40), (None, "one"), (None, None), (13, "one two three four five six"),
]


@pytest.fixture
def odd_documents(documents):
    """NULLs, empty and very long texts, ties and repeated rows."""
    return documents([(*r, None if i % 3 == 0 else f"s{i % 4}") for i, r in enumerate(ODD_ROWS)])
