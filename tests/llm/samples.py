"""Small made-up texts that several tests share."""

from __future__ import annotations

import random

WORDS = "the of and river stone cloud über maß señal год light paper seven glass window garden music winter".split()


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) * (rng.random() < 0.5) for _ in range(n))


def documents(spark, rows):
    """A documents table with a few columns that operators might also use themselves."""
    return spark.createDataFrame(
        [(i, text, "en", "source", 0) for i, text in rows],
        "doc_id long, text string, fingerprint string, contamination string, score int",
    )
