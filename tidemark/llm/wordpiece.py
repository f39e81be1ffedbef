"""Token counts: greedy longest-match word pieces, counted without building them."""

from __future__ import annotations

import functools
import json
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import text_slices, words_of

NOWHERE = -1


class PieceCounter:
    """Longest-match automaton over the bytes of a word.

    One trie holds the pieces that may begin a word, another those that continue one. Each node
    has a failure link and the number of pieces that following it completes, so a word is read
    once from left to right and no byte is looked at again. A word that pieces cannot spell
    counts as one unknown token.
    """

    def __init__(self, first: Iterable[bytes], later: Iterable[bytes]):
        children: list[dict[int, int]] = [{}, {}]  # node 0 begins a word, node 1 continues one
        ends = {*()}
        for root, pieces in enumerate((first, later)):
            for piece in pieces:
                node = root
                for byte in piece:
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                    node = children[node][byte]
                if node != root:
                    ends.add(node)
        self.link = np.full(len(children), NOWHERE)
        self.popped = np.zeros(len(children), np.int64)
        waiting = deque([0, 1])
        while waiting:  # parents before children
            node = waiting.popleft()
            for byte, child in children[node].items():
                waiting.append(child)
                if child in ends:
                    self.link[child], self.popped[child] = 1, 1
                    continue
                at, count = self.link[node], self.popped[node]
                while at != NOWHERE and byte not in children[at]:
                    count, at = count + self.popped[at], self.link[at]
                if at != NOWHERE:
                    self.link[child], self.popped[child] = children[at][byte], count
        edges = sorted((node << 8 | byte, child) for node, found in enumerate(children) for byte, child in found.items())
        self.edges, self.targets = np.array(edges, np.int64).reshape(-1, 2).T.copy()

    def count(self, words: pa.Array) -> np.ndarray:
        """Pieces of each word; all words advance together, one byte at a time."""
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset :][: len(words) + 1]
        text = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        starts, sizes = offsets[:-1], np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")  # the words still being read come first
        left = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
        node, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for place, n in enumerate(left.tolist()):
            who = order[:n]
            who = who[node[who] != NOWHERE]
            byte = text[starts[who] + place]
            while len(who):
                key = node[who] << 8 | byte
                found = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
                goes = self.edges[found] == key
                node[who[goes]] = self.targets[found[goes]]
                who, byte = who[~goes], byte[~goes]
                who, byte = self.follow(node, total, who, byte)
        who = np.flatnonzero((node != 1) & (node != NOWHERE) & (sizes > 0))
        while len(who):
            who, _ = self.follow(node, total, who, who)
            who = who[node[who] != 1]
        total[node == NOWHERE] = 1
        return total

    def follow(self, node: np.ndarray, total: np.ndarray, who: np.ndarray, also: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take the failure links of some words; those without one are unknown and drop out."""
        total[who] += self.popped[node[who]]
        node[who] = self.link[node[who]]
        known = node[who] != NOWHERE
        return who[known], also[known]


@functools.cache
def byte_bpe_counter(path: str) -> PieceCounter:
    """Counter over the pieces of a byte-level BPE file, read from the word's leading space.

    The file writes printable bytes as they are and the others from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    pieces = [bytes(map(byte.__getitem__, piece)) for piece in vocabulary]
    return PieceCounter([p for p in pieces if p[:1] == b" "], [p for p in pieces if p[:1] != b" "])


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Words and greedy longest-match pieces of each text: doc_id, n_words, n_tokens.

    ``docs`` has doc_id and text; other columns are ignored. Words lie between ASCII white
    space. Each is read with the space before it against the vocabulary of ``tokenizer``, a
    byte-level BPE file, so pieces differ from those of BPE merges but use the same vocabulary.
    A null or empty text has none of either. Repeated rows and null ids are counted each for itself.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                words = words_of(rows.column("text"))
                pieces = byte_bpe_counter(tokenizer).count(pc.binary_join_element_wise("", words.distinct, " "))
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "n_words": pa.array(words.count(), pa.int64()), "n_tokens": pa.array(words.total(pieces))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
