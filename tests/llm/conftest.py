"""Small document tables with awkward rows; all texts here are made up for the tests."""

import pytest

WORDS = "river stone amber candle forest quiet market signal harbor velvet ladder copper meadow engine pocket silver garden window thunder basket".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of n words in sentences of nine."""
    picked, state = [], seed * 7919 + 17
    for i in range(n):
        state = (state * 1103515245 + 12345) % (1 << 31)
        word = WORDS[(state >> 16) % len(WORDS)] + ("s" if state >> 10 & 1 else "")
        picked.append(word.capitalize() if i % 9 == 0 else word + "." if i % 9 == 8 else word)
    return " ".join(picked)


@pytest.fixture(scope="session")
def awkward(spark):
    """Documents with nulls, empty, blank, repeated and long texts, and columns whose names operators might use themselves."""
    rows = [(1, prose(1, 200), "en", "a"), (2, prose(1, 200), "en", "a"), (3, prose(2, 150), None, None), (4, None, "en", "a"), (5, "", "en", "b")]
    rows += [(6, " \n\t ", "en", "b"), (7, "word", "en", "b"), (8, "x" * 50_000, "de", "b"), (9, prose(1, 199) + " other", "en", "c")]
    rows += [(10, prose(3, 20_000), "en", "c"), (10, prose(3, 20_000), "en", "c"), (11, "Und " * 300, "de", "c"), (12, "日本語 🙂 text", "ja", "c")]
    schema = "doc_id long, text string, lang string, source string, size string, hash string, n_chars long"
    return spark.createDataFrame([(*r, "s", "h", len(r[1] or "")) for r in rows], schema)
