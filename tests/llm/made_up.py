"""Small made-up tables with the odd rows every operator must take."""

import random

ODD_TEXTS = [None, "", " \t\n", "one", "a b c", "a b c", "Zwölf Boxkämpfer\r\njagen\x0bViktor", "😀 emoji 😀", "x " * 30000, "y" * 50000]


def documents(spark, texts, sources=None):
    """Documents with ids 0.. and columns whose names clash with those of results."""
    rows = [(i, t, sources[i] if sources else "s", None, "mine", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept boolean, size string, copy int")


def random_texts(count, seed=1, length=120, vocabulary=300):
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)]
    return [" ".join(pick.choices(words, k=pick.randrange(1, length))) for _ in range(count)]
