"""Toxicity scores by weak supervision: many weak voters, a label model and a linear classifier."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.words import text_slices, words_of

#: Labelled documents, at most, that voters and models are fitted on: those with the smallest hashes of their ids.
FIT_DOCUMENTS = 6000
#: How often a given label is taken to be right.
LABEL_ACCURACY = 0.999
#: Words found in so few of them are no voters.
LEAST_DOCUMENTS = 5
#: Lexicon voters, at most.
LEXICON = 200
#: What may stand around a word.
EDGES = " .,;:!?\"'()[]*#%&$|-_"
#: Insults that vote from the start, whether or not labelled documents hold them.
INSULTS = ("idiot", "moron", "stupid", "scum", "trash", "pathetic", "disgusting", "worthless", "clown", "loser")
#: Patterns that vote beside words.
PATTERNS = (r"!{2,}", r"\b(?:you|they) are (?:a|an|all)\b", r"\b[A-Z]{4,}\b.*\b[A-Z]{4,}\b", r"\b(?:hate|kill|shut up)\b")

#: Lengths of word beginnings that vote, and the signs of a word at most.
BEGINNINGS = (4, 5, 6, 7)
MOST_SIGNS = 1 + 2 * len(BEGINNINGS)
#: What ends the sign of a beginning, and of a beginning that several different words of a text share.
ONE, SEVERAL = "…", "……"


def plain(words: pa.Array) -> list[str]:
    """Words in lower case and without what stands around them."""
    return pc.utf8_trim(pc.utf8_lower(words), characters=EDGES).to_pylist()


def signs(word: str) -> tuple[str, ...]:
    """What may vote in a word: itself and, for languages that inflect, its first letters."""
    return (word, *(word[:n] + end for n in BEGINNINGS if len(word) > n for end in (ONE, SEVERAL)))


def words_needed(sign: str) -> int:
    """How many different words of a text must bear a sign before it votes.

    One rough word is often harmless where several of its family are abuse.
    """
    return 2 if sign.endswith(SEVERAL) else 1


@dataclass
class Scorer:
    """A linear classifier over the votes of words and patterns, with its weights."""

    lexicon: dict[str, int]  # word: number of its voter
    weights: np.ndarray  # of word voters, then of patterns
    bias: float

    def votes(self, texts: pa.Array) -> np.ndarray:
        found = np.zeros((len(texts), len(self.weights)))
        words = words_of(texts)
        distinct, ids = np.unique(np.array(plain(words.distinct), object), return_inverse=True)
        voters = np.full((len(distinct), MOST_SIGNS), -1)
        for i, word in enumerate(distinct.tolist()):
            for k, sign in enumerate(signs(word)):
                voters[i, k] = self.lexicon.get(sign, -1)
        ids = ids[words.ids]
        heard = (voters >= 0).any(axis=1)[ids]
        rows, ids = np.divmod(np.unique(words.rows[heard] * len(voters) + ids[heard]), max(len(voters), 1))
        for k in range(MOST_SIGNS):
            called = voters[ids, k]
            np.add.at(found, (rows[called >= 0], called[called >= 0]), 1)
        found[:, : len(self.lexicon)] = found[:, : len(self.lexicon)] >= [words_needed(sign) for sign in self.lexicon]
        for k, pattern in enumerate(PATTERNS, len(self.lexicon)):
            found[:, k] = pc.match_substring_regex(pc.fill_null(texts, ""), pattern).to_numpy(zero_copy_only=False)
        return found

    def score(self, texts: pa.Array) -> np.ndarray:
        return logistic((self.votes(texts) * self.weights).sum(axis=1) + self.bias)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def choose_lexicon(texts: pa.Array, toxic: np.ndarray) -> list[str]:
    """Words and beginnings of words that are found much more often in toxic documents than in others."""
    seen: dict[str, list[int]] = {}
    words = words_of(texts)
    written = plain(words.distinct)
    ends = np.cumsum(words.count())
    for ids, label in zip(np.split(words.ids, ends[:-1]) if len(ends) else [], toxic.tolist(), strict=True):
        for sign, n_words in Counter(sign for word in {written[i] for i in ids.tolist()} - {""} for sign in signs(word)).items():
            if n_words >= words_needed(sign):
                seen.setdefault(sign, [0, 0])[label] += 1
    n = np.bincount(toxic, minlength=2) + 1
    gains = {}
    for word, (clean, bad) in seen.items():
        rates = (clean + 0.5) / n[0], (bad + 0.5) / n[1]
        if clean + bad >= LEAST_DOCUMENTS and rates[1] > 3 * rates[0]:
            spread = np.sqrt(1 / (clean + 0.5) + 1 / (bad + 0.5))
            gains[word] = np.log(rates[1] / rates[0]) / spread
    chosen = sorted((w for w in gains if gains[w] > 3), key=lambda w: (-gains[w], w))[:LEXICON]
    return list(dict.fromkeys([*chosen, *INSULTS]))


def label_model(votes: np.ndarray, toxic: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior chance of each document being toxic under a generative model of its votes.

    Each voter has a rate of firing on toxic and on clean documents. Voters that fire together
    more often than these rates explain are correlated; a vote counts less, the more such
    company it has. A silent voter abstains: words of one language say nothing about texts in
    another. Rates begin at what the known labels say and are refined on the posteriors
    (expectation and maximisation), with the labels as one more, very accurate voter.
    """
    posterior, trust = np.where(toxic == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY), np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    share = np.ones(votes.shape[1])
    for step in range(rounds):
        rates = [((votes * w[:, None]).sum(axis=0) + 0.1) / (w.sum() + 1) for w in (posterior, 1 - posterior)]
        if not step:
            rest = votes - posterior[:, None] * rates[0] - (1 - posterior)[:, None] * rates[1]
            common = np.abs(np.einsum("ij,ik->jk", rest, rest))
            size = np.sqrt(np.maximum(np.diag(common), 1e-9))
            correlation = common / size[:, None] / size
            share = 1 / np.where(correlation > 0.2, correlation, 0).sum(axis=1).clip(1)
        odds = share * votes * np.log(rates[0] / rates[1])
        prior = np.log((posterior.sum() + 1) / ((1 - posterior).sum() + 1))
        new = logistic(odds.sum(axis=1) + prior + np.where(toxic == 1, trust, -trust))
        if np.abs(new - posterior).max() < 1e-4:
            break
        posterior = new
    return posterior


def fit(texts: pa.Array, toxic: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> Scorer:
    """Choose voters, estimate labels from their votes and train a linear classifier on them."""
    lexicon = choose_lexicon(texts, toxic)
    model = Scorer({w: k for k, w in enumerate(lexicon)}, np.zeros(len(lexicon) + len(PATTERNS)), 0.0)
    if len(set(toxic.tolist())) < 2:  # nothing to learn from: insults alone decide
        model.weights[[model.lexicon[w] for w in INSULTS]], model.bias = 4.0, -2.0
        return model
    votes = model.votes(texts)
    target = label_model(votes, toxic)
    speed = np.zeros(len(model.weights) + 1)
    inputs = np.hstack([votes, np.ones((len(votes), 1))])
    weights = np.zeros(len(speed))
    scale = np.zeros(len(speed))
    for step in range(1, steps + 1):  # gradient steps with momentum, each weight at a pace of its own
        error = logistic((inputs * weights).sum(axis=1)) - target
        slope = (inputs * error[:, None]).mean(axis=0) + penalty * weights
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        weights -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    model.weights, model.bias = weights[:-1], float(weights[-1])
    unseen = [model.lexicon[w] for w in INSULTS if not votes[:, model.lexicon[w]].any()]
    model.weights[unseen] = np.median(model.weights[model.weights > 0]) if (model.weights > 0).any() else 0
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document never teaches: the CRC-32 of its id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Fit a scorer on up to FIT_DOCUMENTS labelled documents that are not held out.

    An id with two different labels teaches nothing; of texts that share an id the least is read.
    """
    known = labels.where("toxic in (0, 1)").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").drop("most")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    table = texts.orderBy("doc_id").select("text", "toxic").toArrow().combine_chunks()
    if not table.num_rows:
        return fit(pa.array([], pa.string()), np.zeros(0, np.int64))
    batch = table.to_batches()[0]
    return fit(batch.column(0), batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of each document: doc_id, held_out, score from 0 to 1.

    ``docs`` has doc_id and text; ``labels`` has doc_id and toxic (0 or 1); other columns are
    ignored. The text alone makes the score. A null or empty text is scored like one without
    any vote. Repeated rows are scored each for itself, and an empty table gives no rows.
    """
    model = learn(docs, labels)

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
            yield pa.array(np.concatenate([np.zeros(0), *(model.score(part.column(0)) for part in parts)]))

    scored.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    score = arrow_udf(scored, "double").asNondeterministic()
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
