"""Small invented texts for the tests of this folder."""

import random

SYLLABLES = "ka lo mi ne ru sa te vo pi du".split()


def prose(seed: int, words: int) -> list[str]:
    """Made-up words, the same for the same seed."""
    r = random.Random(seed)
    return ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words)]


ODD = [
    (1, None), (2, ""), (3, "  \n\t "), (4, "one two three"), (5, "One TWO three"), (6, "é ü\x85ß 日本 😀 '\x1c' don't"),
    (7, " ".join(prose(1, 9000))), (8, "x" * 5000), (9, "same line here\nsame line here"), (9, "same line here\nsame line here"),
]


def odd_rows(spark):
    """Nulls, empty and long texts, a repeated row, and columns whose names clash with results."""
    rows = [(i, t, "a", 0.5, "g", 1) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, score double, component string, lines_removed int")
