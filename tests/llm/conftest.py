import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, a string, b string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, lang, source) rows, with extra columns named like inner ones."""
    return lambda rows: spark.createDataFrame([(*r, len(r[1] or ""), "x", None, "y") for r in rows], COLUMNS)


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Made-up rows: null, empty and blank texts, a very long text and word, ties and repeated rows."""
    long = " ".join(f"w{k % 997}" for k in range(30_000))
    return make_docs([
        (1, None, None, None), (2, "", "en", "b"), (3, " \n\t ", None, "a"), (4, "one", "en", "a"), (5, "one", "de", None),
        (6, long, "en", "a"), (7, long + " end", None, "b"), (8, "x" * 50_000, None, "é"), (9, "1234 !!", "en", "a"),
        (10, "a b c d e f\na b c d e f\nA B C D E F G", "de", "b"), (11, "same text here", "en", "b"), (11, "same text here", "en", "b")])
