import pytest

#: Rows made up for the tests: prose of numbered words, so that texts differ where they should.
WORDS = [f"w{i}x{i * 7 % 13}" for i in range(400)]


@pytest.fixture(scope="session")
def documents(spark):
    """A table of documents from (doc_id, text) pairs, with columns that clash with inner names."""
    def make(rows):
        rows = [(i, t, "en" if n % 3 else None, f"s{n % 2}", None if t is None else len(t), "mine", "mine")
                for n, (i, t) in enumerate(rows)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, spans string, label string")
    return make


@pytest.fixture(scope="session")
def odd_texts():
    long = " ".join(WORDS[i * i % 400] for i in range(20000))
    base = " ".join(WORDS[:120])
    return [(1, base), (2, base), (3, base + " more"), (4, None), (5, ""), (6, " \n\t "), (7, "two words"),
            (8, "Two  words"), (9, long), (10, " ".join(WORDS[200:320])), (11, base.replace("w50x12", "changed")),
            (12, "one\nline\none\nline"), (13, "\u00e9t\u00e9 \u4e2d\u6587 " * 5)]
