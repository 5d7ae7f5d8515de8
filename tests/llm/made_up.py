"""Small document tables made up for the tests."""

import random

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = ["ba", "cor", "den", "fi", "gal", "hu", "jin", "ko", "lem", "mu"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def prose(seed: int, n: int) -> str:
    return " ".join(words(random.Random(seed), n)).capitalize() + "."


def documents(spark, texts: dict[int | None, str | None] | list[tuple], partitions: int = 3, **extra: str):
    """A documents table; ``extra`` adds constant text columns, to clash with names that operators use."""
    from pyspark.sql import functions as F

    pairs = texts.items() if isinstance(texts, dict) else texts
    df = spark.createDataFrame([(i, t, "en", "src", None if t is None else len(t)) for i, t in pairs], DOCS).repartition(partitions)
    return df.withColumns({k: F.lit(v) for k, v in extra.items()}) if extra else df
