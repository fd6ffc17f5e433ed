"""Small made-up document tables for the tests, with odd rows."""

import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
        # extra columns whose names clash with ones the operators use inside
        StructField("set_id", StringType()),
        StructField("component", StringType()),
    ]
)


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def made_up_documents(seed: int = 1, n: int = 160) -> list[tuple]:
    """Prose with exact copies, near copies, shared passages, short, blank, null and very long texts."""
    rng = random.Random(seed)
    passage = prose(rng, 70)
    texts = []
    for i in range(n):
        words = prose(rng, rng.choice([1, 3, 4, 5, 30, 49, 50, 51, 120, 200]))
        if texts and i % 4 == 0:
            words = rng.choice(texts).split()
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                if words:
                    words[rng.randrange(len(words))] = "new"
        if i % 7 == 0:
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[: rng.choice([49, 50, 70])]
        texts.append(rng.choice([" ", " ", "\n", "\t "]).join(words))
    texts += ["", " \n\t", None, None, "Same Words", "same words ", "x " * 300, "x " * 120, "a b " * 90, "é à " * 80]
    texts.append(" ".join(prose(rng, 30_000)))
    rows = [(i, t, "s", "c") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, texts[8], "s", "c"), (None, None, None, None)]
    rng.shuffle(rows)
    return rows
