"""Line dedup: passages of several lines that occur again anywhere in the corpus are removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import bound, running_sums
from tidemark.llm.text_keys import TEXT_KEY, same_text, text_key, with_text_key
from tidemark.session import broadcast_if_small, reusable

#: A line with so many words is a passage of its own.
LONG_LINE = 50
#: Repeated runs of lines with fewer words stay, such as closing brackets or two menu entries.
LEAST_WORDS = 20

#: Line numbers that may be sent to every executor, about 60 MB of them; more are joined by a shuffle.
LISTED_LINES = 8_000_000


def listed(gone: DataFrame) -> DataFrame:
    """``gone`` of ``repeated_lines``, broadcast if its size allows."""
    size = gone.agg(F.sum(F.size("gone") + 8)).first()[0] or 0
    return F.broadcast(gone) if size <= LISTED_LINES else gone


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def word_count(line: Column) -> Column:
    return F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))


def passages(text: Column) -> Column:
    """The smallest passages of a text: array of (begin, end, passage), with line numbers from 0.

    These are each two neighbouring lines with words, with any blank lines between them, and each
    line of LONG_LINE words. Every longer passage is made of them, so a run of lines that two
    texts share is found whole, whatever stands around it.
    """

    def spans(worded: Column) -> Column:
        pairs = F.transform(worded, lambda x, k: F.struct(x["line"].alias("begin"), F.get(worded, k + 1)["line"].alias("end")))
        long = F.filter(worded, lambda x: x["words"] >= LONG_LINE)
        return F.concat(F.filter(pairs, lambda x: x["end"].isNotNull()), F.transform(long, lambda x: F.struct(x["line"].alias("begin"), x["line"].alias("end"))))

    def cut(lines: Column) -> Column:
        counted = F.transform(lines, lambda x, i: F.struct(i.alias("line"), word_count(x).alias("words")))
        return F.transform(bound(F.filter(counted, lambda x: x["words"] > 0), spans), lambda x: F.struct(
            x["begin"].alias("begin"), x["end"].alias("end"),
            F.array_join(F.slice(lines, x["begin"] + 1, x["end"] - x["begin"] + 1), "\n").alias("passage"),
        ))

    return bound(lines_of(text), cut)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Which lines of which texts belong to a passage that occurs earlier: TEXT_KEY, gone (line numbers from 0).

    ``docs`` has the columns of ``with_text_key``. Hashes only propose repeats; passages are the
    same if their bytes are.
    """
    pieces = docs.select(*TEXT_KEY, F.explode(passages(F.col("text"))).alias("piece")).select(*TEXT_KEY, "piece.*")
    pieces = pieces.withColumn("hash", F.xxhash64("passage"))

    often = reusable(pieces.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "often")
    again = reusable(pieces.join(broadcast_if_small(often), "hash"), "again")
    order = F.struct(F.col("key_id").isNull().alias("last"), *TEXT_KEY, "begin", "end")
    first = again.groupBy("hash", "passage").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = reusable(first.select("hash", "passage", "first"), "first")
    later = again.join(first, ["hash", "passage"]).where(order != F.col("first"))
    # In a run of equal lines a passage can begin on the last line of its first occurrence, which stays.
    shared = F.col("key_id").eqNullSafe(F.col("first.key_id")) & F.col("key_hash").eqNullSafe(F.col("first.key_hash")) & (F.col("begin") == F.col("first.end"))
    later = later.select(*TEXT_KEY, F.sequence(F.when(shared, F.col("end")).otherwise(F.col("begin")), "end").alias("lines"))
    return reusable(later.groupBy(*TEXT_KEY).agg(F.flatten(F.collect_set("lines")).alias("gone")), "gone")


def kept_lines(lines: Column, gone: Column) -> Column:
    """The numbers of the lines that stay: all but ``gone``, and runs of these with fewer than LEAST_WORDS words."""
    size = F.size(lines)

    def with_short_runs(state: Column) -> Column:
        stops, words = state["stops"], state["words"]

        def upto(stop: Column, place: Column) -> Column:
            begin = F.coalesce(F.get(stops, place - 1), F.lit(-1)) + 1
            held = F.get(words, stop - 1) - F.coalesce(F.get(words, begin - 1), F.lit(0))
            return F.when((begin < stop) & (held < LEAST_WORDS), F.sequence(begin, stop)).otherwise(F.array(stop))

        return F.filter(F.flatten(F.transform(stops, upto)), lambda line: line < size)

    stops = F.array_except(F.sequence(F.lit(0), size), gone)  # the last stands for the end of the text
    words = running_sums(F.transform(lines, lambda line: word_count(line).cast("long")))
    return bound(F.struct(stops.alias("stops"), words.alias("words")), with_short_runs)


def cleaned(text: Column, gone: Column) -> Column:
    """A text without the lines that ``kept_lines`` leaves out, and how many these were: text, n_removed."""

    def without(lines: Column) -> Column:
        return bound(kept_lines(lines, gone), lambda kept: F.struct(
            F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n").alias("text"),
            (F.size(lines) - F.size(kept)).cast("long").alias("n_removed"),
        ))

    return F.when(gone.isNotNull(), bound(lines_of(text), without)).otherwise(F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_removed")))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Texts without passages that an earlier document holds: doc_id, text, n_removed.

    ``docs`` has doc_id and text; other columns are ignored. A passage is a run of lines of which
    two or more have words, or one line of LONG_LINE words, and has LEAST_WORDS words or more.
    Earlier means by doc_id (null last) and place, in the texts as they are given; so every line
    stays where it occurs first.
    ``n_removed`` counts the lines taken out. Rows that repeat both doc_id and text are treated
    alike. A null text stays null.
    """
    docs = with_text_key(docs)
    gone = repeated_lines(docs)
    found = docs.join(listed(gone), same_text(docs, gone), "left")
    return found.select(docs["doc_id"], cleaned(docs["text"], F.col("gone")).alias("cleaned")).select("doc_id", "cleaned.*")


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, n_chars and any others) with texts as ``remove_repeated_chunks`` leaves them."""
    gone = repeated_lines(with_text_key(docs))
    held = docs.select(F.struct(*docs.columns).alias("row"), *text_key())
    found = held.join(listed(gone), same_text(held, gone), "left")
    found = found.select("row", cleaned(F.col("row.text"), F.col("gone"))["text"].alias("new"))
    renewed = {"text": F.col("new"), "n_chars": F.length("new").cast("long")}
    return found.select(*(renewed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
