"""Made-up texts and tables for the tests of the text operators."""

import random
import re

from pyspark.sql import types as T

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                     T.StructField("n_chars", T.LongType())])
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def words(text: str | None, lower: bool = False) -> list[str]:
    return WORDS.findall((text or "").translate(LOWER) if lower else text or "")


def made_up(n: int, rng: random.Random, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}{'é' if rng.random() < 0.1 else ''}" for _ in range(n))


def odd_texts(seed: int = 5) -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, nulls, empty and long texts, repeated ids."""
    rng = random.Random(seed)
    rows: list[tuple[int | None, str | None]] = []
    passage = made_up(60, rng)
    for _ in range(25):
        base = made_up(rng.choice([3, 9, 14, 40, 120, 400]), rng, 5000)
        rows.append((len(rows), base))
        for _ in range(rng.randrange(4)):
            parts = base.split()
            for _ in range(rng.randrange(4)):
                parts[rng.randrange(len(parts))] = "changed"
            rows.append((len(rows), " ".join(parts)))
        rows.append((len(rows), f"{made_up(20, rng, 5000)}\n{passage}  {made_up(5, rng, 5000)}\t"))
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, " \n\t"), (len(rows) + 3, "one"),
             (len(rows) + 4, "ONE"), (len(rows) + 5, made_up(30000, rng, 50000)), (len(rows) + 6, "no break x y"),
             rows[0], rows[0], rows[7]]
    return rows


def documents(spark, rows):
    """A documents table from (doc_id, text), with other columns filled in."""
    full = [(i, t, ("en", "fr", None)[k % 3], ("a", "a", "b", None)[k % 4], len(t or "")) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, DOCS)
