import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, doc string, size string, copies string, keep string"


def invented_words(seed: int, n: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choice("abcdefgh") for _ in range(chance.randint(1, 8))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Made-up documents: nulls, empty and very long texts, ties, repeated rows; some column names clash with inner ones."""
    plain, long = " ".join(invented_words(1, 120)), " ".join(invented_words(2, 60_000))
    near = plain.replace(" ", "\n", 3) + " end"
    rows = [(1, plain, "en", "a"), (2, plain + " ", "en", "a"), (3, near, "de", "b"), (4, long, "en", "b"),
            (5, "", "en", None), (6, None, None, None), (7, " \t\n", "en", "a"), (8, "one two", "en", "c"),
            (8, "one two", "en", "c"), (None, "no id", "en", "c"), (None, plain, None, "c"), (9, "a" * 5_000, "en", "a")]
    return [(*r, 0, "doc", "size", "copies", None) for r in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (3, 0, 0), (4, 1, 1), (4, 1, 1), (None, 1, 0), (5, None, 1), (99, 1, 0)],
                                 "doc_id long, quality int, toxic int")
