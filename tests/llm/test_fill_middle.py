"""Fill-in-the-middle cuts against a version that follows the description token by token."""

import hashlib
import re

from pyspark.sql import functions as F

from tests.llm.corpus import documents, odd_texts, prose
from tidemark.llm import fill_middle, jobs

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def expected(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or h3 % 100 >= 90 or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(tokens), "plain", None, None, text
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h4 % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_and_round_trip(spark):
    texts = odd_texts() + ["an <S> inside", "<P", "S><M", "x", "Z" * 9, "漢字" * 50, "\x00\r\n"] + [prose(s, 30) for s in range(300)]
    ids = [None, *range(7, len(texts) + 6)]
    docs = documents(spark, texts + texts[:3], ids + ids[:3])
    found = fill_middle.fill_middle(docs)
    rows = found.withColumn("again", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(str, (tuple(r)[:6] for r in rows))) == sorted(str((i, *expected(i, t))) for i, t in zip(ids + ids[:3], texts + texts[:3], strict=True))
    assert sorted(r["again"] for r in rows) == sorted(t or "" for t in texts + texts[:3])
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert fill_middle.fill_middle(docs.limit(0)).count() == 0


def test_very_long_texts(spark):
    texts = ["ab " * 1_000_000, "é" * 2_000_000, "x" * 3_000_000]
    rows = fill_middle.fill_middle(documents(spark, texts, [5, 6, 8])).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == [expected(i, t) for i, t in zip([5, 6, 8], texts, strict=True)]


def test_digests_of_a_folder(spark, tmp_path):
    texts = ["some text, cut in parts", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.fill_middle_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        assert row["output_sha256"] == hashlib.sha256(expected(i, text)[-1].encode()).hexdigest()
        assert row["restored_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
