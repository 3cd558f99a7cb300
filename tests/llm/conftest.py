import pytest

ODD_TEXTS = [None, "", "   \n", "word", "tie tie tie", "tie tie tie", "ünï 漢字 🙂", "long " * 30_000]


@pytest.fixture()
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, nulls in other columns
    and extra columns whose names operators might use themselves."""
    rows = [(i, t, None if i % 2 else "en", None if i % 3 else "s", len(t or ""), "x", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, score int")
