import pytest

DOC = "doc_id long, text string, source string, lang string, size long, component_id long, root string"
BASE = " ".join(f"word{i % 7}x{i}" for i in range(120))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: copies, NULLs in every column, empty and blank texts, a repeated row and clashing columns."""
    rows = [
        (1, BASE, "a", "en", 0, 0, ""), (2, BASE.upper(), "b", "en", None, None, None),
        (3, BASE + " and more", None, None, 1, 1, "x"), (4, None, "a", "en", 0, 0, ""), (5, "", "a", None, 0, 0, ""),
        (6, " \t\n ", "b", "en", 0, 0, ""), (7, "single", "b", "en", 0, 0, ""), (None, "no id here at all", "a", "en", 0, 0, ""),
        (8, "twice the same row", "a", "en", 0, 0, ""), (8, "twice the same row", "a", "en", 0, 0, ""),
        (9, "x" * 300_000, "c", "en", 0, 0, ""), (10, "mark ▁ and \0 and ☃ 12.5 €", "c", "en", 0, 0, ""),
    ]
    return spark.createDataFrame(rows, DOC)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
