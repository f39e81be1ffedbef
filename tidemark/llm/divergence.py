"""Source divergence audit: how far the words of each source stray from those of its language.

Shares are whole parts of a billion with one added to every count, so all arithmetic is exact.
A group is one source within one language.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import pieces_of, text_slices
from tidemark.session import reusable

#: Everything but ASCII letters and non-ASCII characters parts terms.
NO_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Kept terms of a language that one task compares over all its sources.
TERMS_PER_BLOCK = 50_000
#: Cells of a table of terms by sources that are compared at once.
CELLS = 1 << 20
#: Rows gathered before a skyband is thinned out, and rows compared at once with those it holds.
GATHERED, STEP = 1_000_000, 512
#: Counts that a task gathers before it adds them up and hands them on.
GATHERED_COUNTS = 600_000

COUNTS = "lang string, source string, term string, n long, docs long"
CANDIDATES = "lang string, source string, term string, n long, lang_n long"
RANKED = "lang string, source string, item string, value long"


def share(n: np.ndarray, total: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (n + 1) / (total + terms))``, by three steps of long division that stay within 64 bits."""
    rest, whole = n + 1, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + terms)
        whole = whole * 1000 + digits
    return 1 + whole


def strayed(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far share ``p`` lies from share ``q``, measured in ``q``."""
    return (p - q) ** 2 // q


def codes(column: pa.Array) -> tuple[np.ndarray, int]:
    """A number for each distinct value of a column, and how many there are."""
    found = column.dictionary_encode()
    return found.indices.to_numpy(zero_copy_only=False).astype(np.int64), max(1, len(found.dictionary))


def group_numbers(langs: pa.Array, sources: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of its lang and source, and for each number a row that has it."""
    (lang, _), (source, n_sources) = codes(langs), codes(sources)
    _, first, number = np.unique(lang * n_sources + source, return_index=True, return_inverse=True)
    return number, first


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per lang, source and term the occurrences and the documents, added up over many slices of texts."""
    held, waiting = [], 0
    for counts in slice_counts(batches):
        held.append(counts)
        waiting += counts.num_rows
        if waiting >= GATHERED_COUNTS:
            yield from added_up(held)
            held, waiting = [], 0
    if held:
        yield from added_up(held)


def added_up(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    summed = pa.Table.from_batches(counts).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return summed.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(["lang", "source", "term", "n", "docs"]).to_batches(100_000)


def slice_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each slice of texts, per lang, source and term the occurrences and the documents."""
    for batch in batches:
        for rows in text_slices(batch, "text"):
            texts = pc.ascii_lower(pc.fill_null(rows["text"], ""))
            terms = pieces_of(texts, pc.split_pattern_regex(texts, NO_TERM))
            group, first = group_numbers(rows["lang"], rows["source"])
            width = max(1, len(terms.distinct))
            found, n = np.unique(group[terms.rows] * width + terms.ids, return_counts=True)
            rows_terms = np.unique(terms.rows.astype(np.int64) * width + terms.ids)
            docs = np.unique(group[rows_terms // width] * width + rows_terms % width, return_counts=True)[1]
            of = pa.array(first[found // width])
            yield pa.RecordBatch.from_pydict({
                "lang": rows["lang"].take(of), "source": rows["source"].take(of),
                "term": terms.distinct.take(pa.array(found % width)), "n": pa.array(n), "docs": pa.array(docs),
            })


def compare_sources(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Sum ``strayed`` over a block of terms for each two sources of one language.

    ``terms`` has for each term the sources that use it and how often (``uses``); ``groups``
    has all sources of the language with their totals. The two come from the same (lang, block).
    """
    sources, total = groups["source"].combine_chunks(), groups["total"].to_numpy()
    n_terms, size = groups["terms"].to_numpy(), len(groups)
    sums = np.zeros((size, size), np.int64)
    uses = terms["uses"].combine_chunks()
    lengths = pc.list_value_length(uses).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = uses.flatten()
    column = pc.index_in(flat.field("source"), sources).to_numpy(zero_copy_only=False).astype(np.int64)
    n, ends = flat.field("n").to_numpy(zero_copy_only=False), np.append(0, np.cumsum(lengths))
    step = max(1, CELLS // size)
    for low in range(0, len(terms), step):
        high = min(len(terms), low + step)
        inside = slice(ends[low], ends[high])
        table = np.zeros((high - low, size), np.int64)
        table[np.repeat(np.arange(high - low), lengths[low:high]), column[inside]] = n[inside]
        table = share(table, total, n_terms)
        for row in range(size):
            sums[row] += strayed(table[:, row : row + 1], table).sum(axis=0)
    one, other = np.nonzero(~np.eye(size, dtype=bool))
    return pa.table({"lang": groups["lang"].take(one), "source": sources.take(pa.array(one)), "item": sources.take(pa.array(other)), "value": sums[one, other]})


def kth_smallest(values: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th smallest among the first 0, 1, 2... values; larger than any where there are fewer than ``k``."""
    found = np.full(len(values) + 1, np.iinfo(np.int64).max)
    smallest = (-values[:k]).tolist()
    if len(smallest) == k:
        heapq.heapify(smallest)
        found[k] = -smallest[0]
        for place, value in enumerate((-values[k:]).tolist(), k + 1):
            heapq.heappushpop(smallest, value)
            found[place] = -smallest[0]
    return found


def undominated(n: np.ndarray, lang_n: np.ndarray, name: np.ndarray, k: int) -> np.ndarray:
    """Places of the terms that fewer than ``k`` others dominate.

    A term dominates another if it occurs at least as often in the group, at most as often in the
    language and comes earlier by name. Dominators come first in the order below. A term with
    ``k`` dominators has as many among the terms kept, so only these are compared. Most terms
    fall at once: they come after the ``k``-th name of those kept that are as rare in the language.
    """
    order = np.lexsort((name, lang_n, -n))
    n, lang_n, name = (np.unique(x[order], return_inverse=True)[1].astype(np.int32) for x in (n, lang_n, name))
    new = np.flatnonzero(np.append(True, (np.diff(n) != 0) | (np.diff(lang_n) != 0)))
    early = np.arange(len(n)) - np.repeat(new, np.diff(np.append(new, len(n)))) < k  # among terms of equal counts
    order, n, lang_n, name = order[early], n[early], lang_n[early], name[early]
    kept = np.zeros(0, np.int64)
    for low in range(0, len(order), STEP):
        at = np.arange(low, min(len(order), low + STEP))
        kept = kept[np.argsort(lang_n[kept], kind="stable")]
        rare = np.searchsorted(lang_n[kept], lang_n[at], "right")
        at = at[name[at] < kth_smallest(name[kept], k)[rare]]
        earlier = (lang_n[kept][:, None] <= lang_n[at]) & (name[kept][:, None] < name[at])
        beside = (n[at][:, None] >= n[at]) & (lang_n[at][:, None] <= lang_n[at]) & (name[at][:, None] < name[at])
        dominators = earlier.sum(axis=0, dtype=np.int32) + beside.sum(axis=0, dtype=np.int32)
        kept = np.concatenate([kept, at[dominators < k]])
    return order[kept]


def skyband(rows: pa.Table, k: int) -> pa.Table:
    """The rows of CANDIDATES that fewer than ``k`` others of their lang and source dominate."""
    if not len(rows):
        return rows
    name = np.empty(len(rows), np.int64)
    name[pc.sort_indices(rows["term"]).to_numpy()] = np.arange(len(rows))  # by UTF-8
    group, first = group_numbers(rows["lang"].combine_chunks(), rows["source"].combine_chunks())
    members = np.split(np.argsort(group, kind="stable"), np.cumsum(np.bincount(group, minlength=len(first)))[:-1])
    n, lang_n = rows["n"].to_numpy(), rows["lang_n"].to_numpy()
    return rows.take(pa.array(np.concatenate([m[undominated(n[m], lang_n[m], name[m], k)] for m in members])))


def skybands(k: int):
    """Task function: the skyband of all rows of a partition, held in bounded memory."""

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            held.append(batch)
            waiting += batch.num_rows
            if waiting >= GATHERED:
                held, waiting = skyband(pa.Table.from_batches(held), k).combine_chunks().to_batches(), 0
        if held:
            yield from skyband(pa.Table.from_batches(held), k).to_batches()

    return reduced


def value_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms with a larger share in their group than in the language, and by how much they stray."""
    for rows in batches:
        n, total, terms, lang_n, lang_total = (rows[c].to_numpy() for c in ("n", "total", "terms", "lang_n", "lang_total"))
        p, q = share(n, total, terms), share(lang_n, lang_total, terms)
        found = pa.RecordBatch.from_arrays([rows["lang"], rows["source"], rows["term"], pa.array(strayed(p, q))], ["lang", "source", "item", "value"])
        yield found.filter(pa.array(p > q))


def audit_sources(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """How sources differ in their words: lang, source, part, item, value, rank.

    ``docs`` has text, lang and source; other columns are ignored and nulls count as ''. Terms
    are runs of ASCII letters and non-ASCII characters, A-Z in lower case; a language keeps
    those in at least ``min_docs`` of its documents. With the part ``pair`` the item is another
    source of the language and the value says how far the group strays from it over all kept
    terms. With ``term`` it is a term that the group uses more than its language does; the
    ``top`` of them are listed. Ranks begin at 1; ties go by the item's UTF-8. Repeated rows
    count each. An empty table gives no rows, a language without kept terms pairs of value 0.

    Terms of a group are first thinned out to a skyband in each partition, before any totals
    are known, then over all partitions; the ``top`` by value are always among them.
    """
    docs = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    counts = docs.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("uses")
    )
    terms = reusable(terms.where(F.col("docs") >= min_docs).drop("docs"), "terms")
    each = terms.select("lang", "term", "lang_n", F.inline("uses"))

    used = each.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = reusable(groups.na.fill(0, ["total", "terms", "lang_total"]), "groups")

    # Every block of a language's terms meets all its sources.
    n_blocks = F.ceil((F.col("terms") + 1) / TERMS_PER_BLOCK)
    blocks = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
    dealt = terms.join(groups.groupBy("lang").agg(F.max(n_blocks).alias("n_blocks")), "lang")
    dealt = dealt.select("lang", F.pmod(F.xxhash64("term"), "n_blocks").alias("block"), "uses")
    pairs = dealt.groupBy("lang", "block").cogroup(blocks.groupBy("lang", "block")).applyInArrow(compare_sources, RANKED)
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    near = reusable(each.select("lang", "source", "term", "n", "lang_n").mapInArrow(skybands(top), CANDIDATES), "skybands")
    merged = near.repartition("lang", "source").mapInArrow(skybands(top), CANDIDATES)
    strayed_terms = merged.join(groups, ["lang", "source"]).mapInArrow(value_terms, RANKED)

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        part.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
        for name, part in (("pair", pairs), ("term", strayed_terms))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
