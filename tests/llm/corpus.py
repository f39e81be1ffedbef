"""Small corpora for the tests; every text in them is made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, place int"


def prose(seed: int, n_words: int) -> str:
    """Words without meaning, some of them with accents, with a line break now and then."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioulnrstdéü", k=rng.randint(2, 8))) for _ in range(n_words)]
    return "".join(w + ("\n" if rng.random() < 0.1 else " ") for w in words).strip()


def odd_texts() -> list[str | None]:
    return [
        None, "", " ", "\n\n", "a", "A b", "tab\tand\x0bform\x0cfeed  double  spaces \n x", "no\xa0break  em", "😀 ok 😀",
        prose(1, 300), prose(1, 300), prose(2, 3000), "same same " * 40, "l'été, it's <|endoftext|> here",
    ]


def documents(spark, texts, ids=None):
    """A documents table with two more columns whose names operators use themselves."""
    ids = ids or list(range(len(texts)))
    rows = [(i, t, "en", "s", None, "x", 7) for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)
