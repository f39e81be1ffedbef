"""Fill-in-the-middle examples: documents cut at token borders and put in another order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import text_slices

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents, how many are cut, and how many of these begin with the suffix.
CUT_SHARE, SUFFIX_FIRST_SHARE = 90, 20
RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"

ONES = np.uint64(0x0101010101010101)
HIGH = np.uint64(0x8080808080808080)  # the highest bit of every byte
LOW7 = np.uint64(0x7F7F7F7F7F7F7F7F)


def every(byte: int) -> np.uint64:
    """A word with ``byte`` in all of its eight places."""
    return np.uint64(int(ONES) * byte)


def letters(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that holds A-Z or a-z."""
    low = (words & LOW7) | every(0x20)  # sums below stay within their byte
    return (low + every(0x80 - ord("a"))) & ~(low + every(0x80 - ord("z") - 1)) & ~words & HIGH


def continuations(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is not the first of its character."""
    return words & ~(words << np.uint64(1)) & HIGH


def next_byte(marks: np.ndarray) -> np.ndarray:
    """Marks moved to the byte before theirs, over the borders of words."""
    return (marks >> np.uint64(8)) | (np.append(marks[1:], np.uint64(0)) << np.uint64(56))


class Marks:
    """Marked bytes of a buffer, held as words of eight bytes, with their running count."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each byte position."""
        word, byte = np.divmod(at, 8)
        inside = np.append(self.words, np.uint64(0))[word] & ((np.uint64(1) << (byte * 8).astype(np.uint64)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(inside)

    def after(self, count: np.ndarray) -> np.ndarray:
        """The position behind the ``count``-th marked byte, counted from 1."""
        word = np.searchsorted(self.before, count, "left") - 1
        left, bits = count - self.before[word], self.words[word]
        for turn in range(1, 8):  # clear the marks before the wanted one
            bits = np.where(left > turn, bits & (bits - np.uint64(1)), bits)
        lowest = bits & (~bits + np.uint64(1))
        return word * 8 + np.bitwise_count(lowest - np.uint64(1)).astype(np.int64) // 8 + 1


class Units:
    """Tokens and characters of a column of texts, looked up in the column's own bytes.

    A token is a run of A-Z and a-z, or any other single character.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string())
        offsets, data = texts.buffers()[1:]
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.ends = ends - ends[0]
        size = int(self.ends[-1])
        raw = np.zeros(size // 8 * 8 + 8, np.uint8)
        raw[:size] = np.frombuffer(data, np.uint8, size, ends[0]) if size else 0
        words = raw.view("<u8")
        letter, inner = letters(words), continuations(words)
        ending = HIGH & ~next_byte(inner) & ~(letter & next_byte(letter))
        last = self.ends[1:][np.diff(self.ends) > 0] - 1  # a text's last byte ends a token whatever follows it
        np.bitwise_or.at(ending, last // 8, np.uint64(0x80) << (last % 8 * 8).astype(np.uint64))
        self.tokens, self.characters = Marks(ending), Marks(HIGH & ~inner)
        self.first = self.tokens.rank(self.ends[:-1])
        self.count = self.tokens.rank(self.ends[1:]) - self.first

    def border(self, tokens: np.ndarray) -> np.ndarray:
        """For each text, the byte behind so many of its tokens."""
        found = self.tokens.after(np.maximum(self.first + tokens, 1))
        return np.where(tokens > 0, found, self.ends[:-1])


def cut_texts(rows: pa.RecordBatch) -> pa.RecordBatch:
    """One batch of ``fill_middle``: doc_id, text and the four draws h1 to h4."""
    texts = pc.fill_null(rows.column("text"), "")
    h1, h2, h3, h4 = (rows.column(f"h{i}").to_numpy(zero_copy_only=False) for i in range(1, 5))
    marked = np.zeros(len(texts), bool)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    units = Units(texts)
    plain = marked | (units.count == 0) | (h3 % 100 >= CUT_SHARE)
    suffix_first = h4 % 100 < SUFFIX_FIRST_SHARE
    one, two = h1 % (units.count + 1), h2 % (units.count + 1)
    begin, end = units.border(np.minimum(one, two)), units.border(np.maximum(one, two))
    counted = [units.characters.rank(at) for at in (units.ends[:-1], begin, end)]

    outputs = []
    for row, text in enumerate(texts.to_pylist()):
        if not plain[row]:
            data, start = text.encode(), units.ends[row]
            a, b = begin[row] - start, end[row] - start
            prefix, middle, suffix = PREFIX + data[:a].decode(), MIDDLE + data[a:b].decode(), SUFFIX + data[b:].decode()
            text = suffix + prefix + middle if suffix_first[row] else prefix + suffix + middle
        outputs.append(text)
    return pa.RecordBatch.from_pydict({
        "doc_id": rows.column("doc_id"),
        "n": pa.array(units.count),
        "form": pa.array(np.where(plain, "plain", np.where(suffix_first, "spm", "psm")).tolist(), pa.string()),
        "prefix_chars": pa.array(counted[1] - counted[0], mask=plain),
        "middle_chars": pa.array(counted[2] - counted[1], mask=plain),
        "output": pa.array(outputs, pa.string()),
    })


def draws() -> list[Column]:
    """Four numbers below 2**32 that depend on the doc_id alone: h1 to h4."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]


def fill_middle(docs: DataFrame) -> DataFrame:
    """Each text with its middle moved to the end: doc_id, n, form, prefix_chars, middle_chars, output.

    ``docs`` has doc_id and text; other columns are ignored. A text of ``n`` tokens (runs of
    ASCII letters, or any other single character) is cut at two token borders drawn from its
    doc_id. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: the text as it is, for a share of documents, empty texts and texts that hold
    one of the markers. The lengths are in code points, null for plain texts. A null text
    counts as empty and a null doc_id as an empty one; repeated rows are cut alike.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(cut_texts, text_slices(batch, "text"))

    return docs.select(F.col("doc_id").cast("long"), "text", *draws()).mapInArrow(cut, RESULT)


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_middle`` made an output.

    Every marker occurs once in such an output, because texts that hold one are left plain.
    """
    middle = F.substring_index(output, MIDDLE, -1)
    head = F.substring_index(output, MIDDLE, 1)
    psm = F.concat(F.substring_index(F.substring_index(head, SUFFIX, 1), PREFIX, -1), middle, F.substring_index(head, SUFFIX, -1))
    spm = F.concat(F.substring_index(head, PREFIX, -1), middle, F.substring_index(F.substring_index(head, PREFIX, 1), SUFFIX, -1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
