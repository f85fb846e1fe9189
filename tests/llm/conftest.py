import pytest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, size int, code string, row string, label string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text[, source]) rows, with extra columns of clashing names."""
    def build(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "web", "en", 0, 1, "c", "r", "l") for r in rows]
        return spark.createDataFrame(full, SCHEMA)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: nulls, blanks, repeated rows and ids, one long text."""
    sentence = " ".join(f"word{i}" for i in range(60))
    return [(1, sentence), (1, sentence), (2, None), (None, "a lonely text without an id"), (3, ""), (4, " \t\n "),
            (5, "Été ÉTÉ\nline\n\nline"), (5, "another text with the same id"), (6, "x" * 300_000), (7, "tiny")]
