"""Small tables of documents for tests. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, score string"


def words(seed: int, n: int, kinds: int = 500) -> list[str]:
    random_ = random.Random(seed)
    return [f"w{random_.randrange(kinds)}" for _ in range(n)]


def texts() -> list[str | None]:
    """Odd and ordinary texts: copies, near copies, shared passages, empty, NULL and long ones."""
    base, passage = words(1, 300), words(2, 40)
    near = [*base[:150], "changed", *base[151:]]
    far = [*base[:150], *words(3, 150)]
    line = "A line of more than forty characters that repeats"
    return [
        None, "", " \n\t ", "one", "one two three", " ".join(base), " ".join(base), " ".join(near), " ".join(far),
        " ".join(words(4, 60) + passage), " ".join(passage + words(5, 60)), " ".join(words(6, 9000)),
        *(f"{line}\n{' '.join(words(10 + k, 30))}\n  {line.upper()}\t" for k in range(6)),
        "é́ Ünï \x1c 漢字 <|endoftext|> it's 2024!! O'Neil...", "x" * 5000,
    ]


def documents(spark, rows=None):
    """Documents with NULLs in every column and extra columns that operators also use as names."""
    rows = texts() if rows is None else rows
    data = [
        (k, text, None if k % 5 == 0 else "en", None if k % 4 == 0 else f"s{k % 3}", None if k % 7 == 0 else len(text or ""), k, "kept")
        for k, text in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMA)
