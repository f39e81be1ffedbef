"""Token ids of whole texts by a byte-level BPE file of the tokenizers library."""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words whose ids a worker remembers; then it starts anew.
REMEMBERED_WORDS = 700_000
#: Words encoded in one call.
JOINED_WORDS = 32
#: Texts handed to the library at once; what it returns for each token takes far more room than the id.
CALL_TEXTS = 256
#: White space before a space: such a text is encoded in one piece.
UNEVEN_SPACES = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] "


def binary_array(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Runs of 32-bit ids, from each of ``ends`` to the next, as bytes."""
    offsets = (ends * 4).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


class TokenEncoder:
    """Encodes columns of texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE never joins a word with the space after it, so a text's ids are those of
    its space-led words in turn. Each distinct word is encoded once and remembered, in columns: as
    Python objects, the words would take several times the room. Texts with several white-space
    characters in a row before a word are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.leads = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that begin with a space, written as Ġ
        self.leads[[i for piece, i in vocabulary.items() if piece.startswith("Ġ")]] = True
        self.forget()

    def forget(self) -> None:
        self.words, self.word_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        calls = (texts[i : i + CALL_TEXTS] for i in range(0, len(texts), CALL_TEXTS))
        return [np.array(e.ids, "<u4") for call in calls for e in self.tokenizer.encode_batch_fast(call, add_special_tokens=False)]

    def ids_of_words(self, words: list[str]) -> pa.Array:
        """The ids of each word with the space before it."""
        odd = np.array([not w or w != w.strip() for w in words], bool)  # these could join with a neighbour's space
        order = np.argsort(odd, kind="stable")
        plain = [words[i] for i in order[: len(words) - odd.sum()].tolist()]
        groups = [" " + " ".join(plain[i : i + JOINED_WORDS]) for i in range(0, len(plain), JOINED_WORDS)]
        alone = [" " + words[i] for i in np.flatnonzero(odd).tolist()]
        joined = np.concatenate([np.array([], "<u4"), *self.ids(groups)])
        starts = np.flatnonzero(self.leads[joined])
        if len(starts) != len(plain):
            raise ValueError("the tokenizer does not begin each word with an id of its own")
        found = binary_array(joined, np.append(starts, len(joined)))
        return pa.concat_arrays([found, pa.array([i.tobytes() for i in self.ids(alone)], pa.large_binary())]).take(pa.array(np.argsort(order)))

    def places(self, words: pa.Array) -> np.ndarray:
        """Where the ids of each of these distinct words lie in ``word_ids``; new words are encoded and remembered."""
        if len(self.words) > REMEMBERED_WORDS:
            self.forget()
        found = pc.index_in(words, value_set=self.words)
        new = words.filter(found.is_null())
        places = found.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        places[places < 0] = len(self.words) + np.arange(len(new))
        step = JOINED_WORDS * CALL_TEXTS
        learned = [self.ids_of_words(new.slice(at, step).to_pylist()) for at in range(0, len(new), step)]
        self.words, self.word_ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.word_ids, *learned])
        return places

    def encode(self, texts: pa.Array) -> pa.Array:
        """Binary array with the ids of each text; a null text has none."""
        if not len(texts):
            return pa.array([], pa.large_binary())
        texts = pc.fill_null(texts, "")
        uneven = np.flatnonzero(pc.match_substring_regex(texts, UNEVEN_SPACES).to_numpy(zero_copy_only=False))
        even = texts if not len(uneven) else pc.if_else(pc.match_substring_regex(texts, UNEVEN_SPACES), "", texts)
        lists = pc.split_pattern(even, " ")
        found = lists.flatten().dictionary_encode()
        distinct = found.dictionary.cast(pa.large_string())
        places = self.places(distinct)[found.indices.to_numpy(zero_copy_only=False)]
        # The first word of a text has no space before it; uneven texts stand as one such word.
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        ends = np.cumsum(counts)
        first = ends - counts
        heads = distinct.take(found.indices.take(pa.array(first))).to_pylist()
        for row in uneven.tolist():
            heads[row] = texts[row].as_py()
        places[first] = len(self.word_ids) + np.arange(len(texts))
        head_ids = pa.array([ids.tobytes() for ids in self.ids(heads)], pa.large_binary())
        ids = pa.concat_arrays([self.word_ids, head_ids]).take(pa.array(places))
        offsets = np.frombuffer(ids.buffers()[1], np.int64)[: len(ids) + 1]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets[np.append(first, len(ids))].tobytes()), ids.buffers()[2]])


@functools.cache
def encoder(path: str) -> TokenEncoder:
    """One encoder for each worker process and file."""
    return TokenEncoder(path)
