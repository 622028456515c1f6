import pytest

SCHEMA = "doc_id long, text string, source string, lang string, kept string, `group` int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls in any column, empty and blank texts, repeats, a long text, and columns with clashing names."""
    long = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
    prose = "the quick brown fox jumps over the lazy dog while the old cat sleeps in the warm sun"
    rows = [(1, prose, "a", "en", "x", 1), (2, prose, "a", "en", "x", 1), (2, prose, "a", "en", "x", 1), (3, None, "a", None, None, None),
            (4, "", None, "en", "x", 2), (5, " \n\t ", None, None, "x", 2), (None, "no id here", "b", "en", "x", 3), (6, long, "b", "en", "x", 3),
            (7, "one", "b", "de", "x", 3), (8, "one", None, "de", "x", 3), (9, "é ü 123 !!", "b", "de", None, 3)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
