"""Token counts, binary records and packing against the tokenizers library and brute force."""

import os
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

import pyarrow as pa
from pyspark.sql import functions as F
from tests.llm.corpus import documents, odd_texts, prose
from tidemark.llm import cutting_stock, packing, records, wordpiece
from tidemark.llm.tokens import TokenEncoder
from tidemark.session import fresh_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected_ids(texts):
    tokenizer = Tokenizer.from_file(FILE)
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4") for t in texts]


def test_encoder_gives_the_ids_of_the_library():
    texts = odd_texts() + ["a \nb", "a\n b", "x\n\n \n y", "a   b", " lead", "trail ", "end\n", "\x1c a\x85 b", "１２ ３"]
    encoded = TokenEncoder(FILE).encode(pa.array(texts)).to_pylist()
    assert encoded == [ids.tobytes() for ids in expected_ids(texts)]


def test_remembered_words_take_little_room():
    encoder, n_words = TokenEncoder(FILE), 50_000
    text = pa.array([" ".join(f"w{i}" for i in range(n_words))])
    columns = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode(text)
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - columns
    tracemalloc.stop()
    assert held < 80 * n_words
    assert encoder.encode(text).to_pylist() == [ids.tobytes() for ids in expected_ids(text.to_pylist())]


def test_piece_counter_agrees_with_greedy_word_pieces():
    first, later = ["a", "ab", "abcd", "b", "x"], ["b", "bc", "c", "cde", "d", "e", "ab"]
    model = WordPiece({"?": 0} | {p: i for i, p in enumerate([*first, *("##" + p for p in later)], 1)}, unk_token="?")
    rng = np.random.default_rng(0)
    words = ["".join(rng.choice(list("abcdex"), n)) for n in rng.integers(1, 12, 3000)]
    counter = wordpiece.PieceCounter([p.encode() for p in first], [p.encode() for p in later])
    assert counter.count(pa.array(words)).tolist() == [len(model.tokenize(w)) for w in words]


def test_count_tokens_of_odd_rows(spark):
    rows = wordpiece.count_tokens(documents(spark, odd_texts()), FILE).orderBy("doc_id").collect()
    assert [r["n_words"] for r in rows][:6] == [0, 0, 0, 0, 1, 2]
    assert rows[0]["n_tokens"] == 0 and rows[9]["n_tokens"] == rows[10]["n_tokens"] > 300
    assert wordpiece.count_tokens(documents(spark, []), FILE).count() == 0


def test_records_round_trip_in_any_order(spark):
    texts = odd_texts()
    ids = [5, 3, 9, 1, 0, 2, 4, 6, 7, 8, 8, None, None, 10]
    folder = fresh_dir(spark, "records-test")
    records.write_records(documents(spark, texts, ids), folder, FILE)
    index = records.read_index(spark, folder)
    read = records.read_records(index.orderBy(F.rand(3)), folder).collect()
    end = np.array([0], "<u4").tobytes()
    expected = sorted(((i is not None, i or 0), x.tobytes() + end) for i, x in zip(ids, expected_ids(texts), strict=True))
    assert sorted(((r["doc_id"] is not None, r["doc_id"] or 0), bytes(r["ids"])) for r in read) == expected
    at = 0
    for row in sorted(read, key=lambda r: r["start"]):
        assert row["start"] == at
        at += len(row["ids"]) // 4
    by_start = [r["doc_id"] for r in sorted(read, key=lambda r: r["start"])]
    assert by_start == sorted(by_start, key=lambda i: (i is not None, i or 0))


def test_damaged_record_is_refused():
    record = bytearray(records.frame(7, np.array([1, 2, 70_000])))
    assert records.unframe(bytes(record))[1].tolist() == [1, 2, 70_000]
    record[20] ^= 1
    with pytest.raises(ValueError):
        records.unframe(bytes(record))


def test_plan_covers_the_histogram():
    counts = np.zeros(129, np.int64)
    counts[[3, 17, 64, 100, 127]] = [50, 400, 31, 90, 2]
    plan, rest = cutting_stock.whole_plan(counts, 128)
    assert (sum(p * n for p, n in plan) + rest == counts).all() and (rest >= 0).all()
    assert all(p @ np.arange(129) <= 128 for p, _ in plan)
    assert cutting_stock.whole_plan(np.zeros(129, np.int64), 128)[0] == []


@pytest.mark.parametrize("texts", [odd_texts() + [prose(s, 40 + 7 * s) for s in range(150)], ["a"], []])
def test_packing_places_each_token_once(spark, texts):
    pieces = packing.pack(documents(spark, texts), FILE, 128).collect()
    ids = [np.append(x, 0).astype("<u4") for x in expected_ids(texts)]
    seen = {}
    for p in pieces:
        assert bytes(p["ids"]) == ids[p["doc_id"]][p["start"] : p["start"] + p["length"]].tobytes()
        assert p["doc_tokens"] == len(ids[p["doc_id"]])
        seen.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert sum(p["length"] for p in pieces) == sum(map(len, ids))
    for parts in seen.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    if len(texts) > 100:
        assert sum(map(len, ids)) > 0.96 * 128 * len(seen)


def test_checksum_covers_the_ids():
    assert records.masked(b"") == 0xA282EAD8
    assert records.masked(b"ab") != zlib.crc32(b"ab")
