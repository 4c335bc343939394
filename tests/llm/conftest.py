import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from texts, with ids from 0 on and columns that operators also use."""

    def make(texts):
        rows = [(i, text, "kept", 7, i % 2) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, row string, digest int, score int")

    return make


#: Made up for the tests: nothing, white space, marks only, repeats, odd characters, a very long word.
ODD = [None, "", " ", "\n\t", "...", "a", "a", "Ä ö ß — 日本語 😀", "x" * 70_000, "one two three", None, "\x01\x02 \x1c", "a  b   c "]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD
