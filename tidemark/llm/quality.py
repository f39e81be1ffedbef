"""Quality rules whose cut-offs are certified on labelled documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.words import Words, pieces_of, text_slices, words_of
from tidemark.session import broadcast_if_small, reusable

#: Words in a window that counts as repeated when it is found again in the same text.
WINDOW = 8
#: Bytes of text measured at a time.
SLICE_BYTES = 1 << 20
#: Documents with fewer words, or with a larger share of repeated words, fail without a model.
MIN_WORDS, MAX_REPEATED = 20, 0.3

MEASURES = pa.struct([
    *((name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    ("oddity", pa.float64()),
])
MEASURES_DDL = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, oddity double"


def repeated_words(words: Words) -> np.ndarray:
    """For each text, its words inside windows of WINDOW words that the text holds twice or more."""
    n = len(words.ids) - WINDOW + 1
    if n < 1:
        return np.zeros(words.n_rows, np.int64)
    rng = np.random.default_rng(7)
    hashes = rng.integers(1, 2**63, len(words.distinct), dtype=np.uint64)[words.ids]
    window = rng.integers(1, 2**63, words.n_rows, dtype=np.uint64)[words.rows[:n]]
    for k in range(WINDOW):
        window = window * np.uint64(0x9E3779B97F4A7C15) + hashes[k : n + k]
    starts = np.flatnonzero(words.rows[:n] == words.rows[WINDOW - 1 :])
    starts = starts[np.argsort(window[starts], kind="stable")]
    a, b = starts[:-1], starts[1:]
    alike = np.flatnonzero((window[a] == window[b]) & (words.rows[a] == words.rows[b]))
    for k in range(WINDOW):  # equal hashes are proposals; the words decide
        alike = alike[words.ids[a[alike] + k] == words.ids[b[alike] + k]]
    edge = np.zeros(len(words.ids) + 1, np.int64)
    again = np.union1d(a[alike], b[alike])
    edge[again] += 1
    edge[again + WINDOW] -= 1
    inside = np.cumsum(edge[:-1]) > 0
    return np.bincount(words.rows[inside], minlength=words.n_rows)


def repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its lines with a word, and those of them equal to an earlier line."""
    texts = pc.fill_null(texts, "")
    lines = pieces_of(texts, pc.split_pattern(texts, "\n"))
    if len(lines.ids):
        worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)), 0).to_numpy(zero_copy_only=False)[lines.ids]
        lines.ids, lines.rows = lines.ids[worded], lines.rows[worded]
    distinct = np.unique(lines.rows * max(1, len(lines.distinct)) + lines.ids) // max(1, len(lines.distinct))
    return lines.count(), lines.count() - np.bincount(distinct, minlength=lines.n_rows)


def measure_texts(texts: pa.Array) -> pa.Array:
    """One MEASURES value for each text; a null text counts as empty.

    ``oddity`` is the largest of several shares, each near 0 in prose: symbols for a word,
    words without any letter or digit, words in capitals, exclamation marks for a word,
    repeated words and repeated lines.
    """
    words = words_of(texts)
    distinct, n_words = words.distinct, words.count()
    n_symbols = words.total(pc.count_substring_regex(distinct, r"[#*$%&|<>]").to_numpy(zero_copy_only=False))
    marks = words.total(pc.count_substring(distinct, "!").to_numpy(zero_copy_only=False))
    bare = words.total(pc.invert(pc.match_substring_regex(distinct, r"[\pL\pN]")).to_numpy(zero_copy_only=False).astype(int))
    capitals = words.total(pc.match_substring_regex(distinct, r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$").to_numpy(zero_copy_only=False).astype(int))
    n_repeated, (n_lines, n_dup_lines) = repeated_words(words), repeated_lines(texts)
    shares = [x / np.maximum(n, 1) for x, n in ((n_symbols, n_words), (marks, n_words), (bare, n_words), (capitals, n_words), (n_repeated, n_words), (n_dup_lines, n_lines))]
    columns = [n_words, words.total(pc.utf8_length(distinct).to_numpy(zero_copy_only=False)), n_symbols, n_dup_lines, n_repeated, np.minimum(np.max(shares, axis=0), 1)]
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, MEASURES, strict=True)], fields=list(MEASURES))


def measures():
    """Arrow UDF for ``measure_texts``. Marked nondeterministic so that the planner runs it once a row."""

    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [measure_texts(part.column(0)) for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", SLICE_BYTES)]
            yield pa.concat_arrays(parts) if parts else pa.array([], MEASURES)

    measured.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return arrow_udf(measured, MEASURES_DDL).asNondeterministic()


def surely_below(errors: int, n: int, limit: float, risk: float) -> bool:
    """Exact binomial test: is the error rate below ``limit``, but for a chance of ``risk``?

    True if ``errors`` or fewer among ``n`` have at most that probability at a rate of ``limit``;
    then the upper Clopper-Pearson bound at that risk is at most ``limit``.
    """
    if errors >= n * limit:
        return False
    logs = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(limit) + (n - k) * math.log1p(-limit) for k in range(errors + 1)]
    return sum(map(math.exp, logs)) <= risk


def certified_cutoffs(measured: DataFrame, labels: DataFrame, limit: float = 0.01, risk: float = 0.05, steps: int = 40) -> dict[str | None, float]:
    """For each language the cut-off on ``oddity`` that rejects most poor documents safely.

    ``measured`` has doc_id, lang and oddity; ``labels`` has doc_id and quality (1 good, 0 poor).
    A cut-off is safe if at most ``limit`` of good documents exceed it, in each language, with
    all languages right at once but for a chance of ``risk``. Null is a language of its own.
    Languages whose good labelled documents are too few to certify any cut-off are left out; the
    others get an equal part of the risk each. Their cut-offs are tested from the laxest to the
    strictest, up to the first that fails, which needs no further correction. Among the safe
    ones, the laxest that catches as many poor documents as any other wins. 1.0 rejects nothing.
    """
    step = F.ceil(F.col("oddity") * steps).cast("int")
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    counts = measured.select("doc_id", "lang", step.alias("step")).join(known, "doc_id")
    counts = counts.groupBy("lang", "quality", "step").agg(F.count("*").alias("n"))
    rows = counts.groupBy("lang").agg(F.sum(F.when(F.col("quality") == 1, F.col("n"))).alias("good"), F.collect_list(F.struct("quality", "step", "n")).alias("counts"))
    rows = rows.where(F.col("good") >= math.log(risk) / math.log1p(-limit)).collect()  # languages with many labels
    rows.sort(key=lambda row: (-row["good"], row["lang"] or ""))
    able = max((k for k, row in enumerate(rows, 1) if surely_below(0, row["good"], limit, risk / k)), default=0)

    found = {}
    for row in rows[:able]:
        poor, fine = table = np.zeros((2, steps + 1), np.int64)
        for quality, at, n in row["counts"]:
            table[quality, at] += n
        best, caught = steps, 0
        for cutoff in range(steps - 1, 0, -1):
            if not surely_below(int(fine[cutoff + 1 :].sum()), int(fine.sum()), limit, risk / able):
                break
            if poor[cutoff + 1 :].sum() > caught:
                best, caught = cutoff, poor[cutoff + 1 :].sum()
        found[row["lang"]] = best / steps
    return found


def verdict(measured: DataFrame, cutoffs: dict[str | None, float]) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with lang and the measures; without a cut-off only the base rules reject."""
    cutoff = F.lit(1.0)
    for lang, value in cutoffs.items():
        cutoff = F.when(F.col("lang").eqNullSafe(F.lit(lang)), value).otherwise(cutoff)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("oddity") <= cutoff))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of each document: doc_id, MEASURES, base_failed, kept.

    ``docs`` has doc_id, text and lang; other columns are ignored. A null or empty text has no
    words and fails. Repeated rows are judged each for itself. In languages with too few labels
    only the base rules reject.
    """
    measured = docs.select("doc_id", "lang", measures()("text").alias("m")).select("doc_id", "lang", "m.*")
    measured = reusable(measured, "quality")
    return verdict(measured, certified_cutoffs(measured, labels)).drop("lang")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass ``judge``, with all their columns.

    Only labelled documents are measured to find the cut-offs; then every row is judged in place,
    so no text is shuffled.
    """
    labelled = labels.where("quality in (0, 1)").select("doc_id").distinct()
    known = docs.select("doc_id", "lang", "text").join(broadcast_if_small(labelled), "doc_id", "left_semi")
    measured = known.select("doc_id", "lang", measures()("text").alias("m")).select("doc_id", "lang", "m.*")
    cutoffs = certified_cutoffs(reusable(measured, "quality"), labels)
    held = docs.select(F.struct(*docs.columns).alias("row"), measures()("text").alias("m")).select("row", F.col("row.lang").alias("lang"), "m.*")
    return verdict(held, cutoffs).where("kept").select("row.*")
