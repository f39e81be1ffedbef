"""Words of Arrow text columns, with each distinct word handled once.

Natural text repeats its words, so per-word work is done on the distinct words of a batch
and dealt out to their places by number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time. A longer text is still handled whole.
SLICE_BYTES = 4 << 20


@dataclass
class Words:
    """Every word of a column of texts, in reading order."""

    distinct: pa.Array  # the distinct words
    ids: np.ndarray  # of each word: its place in `distinct`
    rows: np.ndarray  # of each word: the row of its text
    n_rows: int

    def total(self, per_distinct: np.ndarray) -> np.ndarray:
        """For each text, the sum over its words of a value known for each distinct word."""
        return np.bincount(self.rows, per_distinct[self.ids], self.n_rows).astype(np.int64)

    def count(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.n_rows)


def pieces_of(texts: pa.Array, lists: pa.Array) -> Words:
    """The pieces that a split of ``texts`` gave, empty ones left out."""
    found = lists.flatten().dictionary_encode()
    ids = found.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    filled = pc.greater(pc.binary_length(found.dictionary), 0).to_numpy(zero_copy_only=False)
    if len(ids) and not filled.all():
        keep = filled[ids]
        ids, rows = ids[keep], rows[keep]
    return Words(found.dictionary, ids, rows, len(texts))


def words_of(texts: pa.Array) -> Words:
    """Words between ASCII white space; a null text has none."""
    texts = pc.fill_null(texts, "")
    return pieces_of(texts, pc.ascii_split_whitespace(texts))


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, one row at least.

    Memory that the work on a run left unused goes back to the system before the next one: workers
    live on from job to job, and each would keep the most that it ever took.
    """
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(piece, prepend=-1))
    for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()
