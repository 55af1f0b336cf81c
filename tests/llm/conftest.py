import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, group string, place int"


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents with nulls, an empty and a long text, copies, and columns that operators use themselves."""
    base = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, base, "en"), (2, base, "en"), (3, base.replace("word30", "other"), "en"), (4, None, "en"), (5, "", None),
        (6, "Short text", "de"), (6, "Short text", "de"), (None, "no id but words", "en"), (8, "x " * 30_000, "de"),
        (9, " ".join(f"unlike{i}" for i in range(50)), "de"),
    ]
    return spark.createDataFrame([(i, t, lang, None if i == 9 else "s", "clash", 1) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="session")
def empty(corpus):
    return corpus.limit(0)
