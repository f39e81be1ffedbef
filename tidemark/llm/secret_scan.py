"""Secret scans: rules are looked up in a trigram index before their patterns run."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from re._parser import parse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import bound, running_sums
from tidemark.llm.text_keys import TEXT_KEY, same_text, with_text_key
from tidemark.session import reusable


#: Alternatives that a rule's trigram query may have.
ALTERNATIVES = 24


def strings_of(part: tuple) -> set[str] | None:
    """All strings that one part of a parsed pattern matches, in lower case; None if they are too many to list."""
    kind, value = part
    match str(kind):
        case "LITERAL":
            return {chr(value).lower()}
        case "IN":
            single = all(str(k) == "LITERAL" for k, _ in value)
            return {chr(v).lower() for _, v in value} if single else None
        case "SUBPATTERN":
            return joined_strings(value[-1])
        case "BRANCH":
            found = [joined_strings(branch) for branch in value[1]]
            return None if None in found else set().union(*found)
        case "MAX_REPEAT" if value[:2] == (0, 1):
            found = joined_strings(value[2])
            return None if found is None else found | {""}
    return None


def joined_strings(parts: Iterable[tuple]) -> set[str] | None:
    found = {""}
    for part in parts:
        ends = strings_of(part)
        if ends is None or len(found) * len(ends) > ALTERNATIVES:
            return None
        found = {a + b for a in found for b in ends}
    return found


def mandatory_strings(pattern: str) -> set[str]:
    """Strings in lower case of which every match of ``pattern`` holds one; empty if none has three characters.

    Neighbouring parts that match few strings are joined. Of the sets found so, the one whose
    shortest string is longest says most about a text.
    """
    runs, run = [], {""}
    for part in parse(pattern):
        ends = strings_of(part)
        if ends is not None and len(run) * len(ends) <= ALTERNATIVES:
            run = {a + b for a in run for b in ends}
            continue
        runs.append(run)
        run = ends or {""}
    best = max([*runs, run], key=lambda r: min(map(len, r)))
    if min(map(len, best)) < 3:
        return set()
    return {w for w in best if not any(other in w for other in best - {w})}


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, in syntax that Python and Java share.

    A match counts if its ``group`` has ``least`` characters or more. A rule whose matches need
    hold no string of three characters has no mandatory trigrams and scans every text.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    def query(self) -> list[set[str]]:
        """The Boolean trigram query: alternatives, each a set of trigrams that must all occur."""
        return [{w[i : i + 3] for i in range(len(w) - 2)} for w in sorted(mandatory_strings(self.pattern))]


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Token formats that their issuers document publicly.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The numbers of the indexed rules that each text may match: the text's key, rules.

    ``docs`` has the columns of ``with_text_key``. The inverted index lists, for every trigram
    that some rule asks for, the texts that hold it. Each alternative of a rule intersects the
    lists of its trigrams.
    """
    asked = [(n, alternative, trigrams) for n, rule in enumerate(rules) for alternative, trigrams in enumerate(rule.query())]
    known = sorted({t for *_, trigrams in asked for t in trigrams})
    lowered = F.lower("text")
    held = F.filter(F.array(*(F.when(F.contains(lowered, F.lit(t)), F.lit(t)) for t in known)), lambda t: t.isNotNull())
    postings = docs.select(*TEXT_KEY, F.explode(held).alias("trigram"))
    wanted = docs.sparkSession.createDataFrame(
        [(t, n, a, len(trigrams)) for n, a, trigrams in asked for t in sorted(trigrams)], "trigram string, rule int, alternative int, size int"
    )
    met = postings.join(F.broadcast(wanted), "trigram")  # as long as the rules
    met = met.groupBy(*TEXT_KEY, "rule", "alternative", "size").agg(F.countDistinct("trigram").alias("n")).where("n = size")
    return met.groupBy(*TEXT_KEY).agg(F.collect_set("rule").alias("rules"))


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's matches, leftmost first and without overlap: start, order, end.

    The text between matches and the matches themselves alternate, so their lengths add up to
    positions in characters; ends are exclusive.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found

    def spans(hits: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(hits))
        ends = running_sums(F.zip_with(gaps, hits, lambda gap, hit: (F.length(gap) + F.length(hit)).cast("long")))
        placed = F.zip_with(hits, ends, lambda hit, end: F.struct((end - F.length(hit)).cast("int").alias("start"), F.lit(order).alias("order"), end.cast("int").alias("end")))
        held = F.zip_with(placed, groups, lambda span, group: F.when(F.length(group) >= rule.least, span))
        return F.filter(held, lambda span: span.isNotNull())

    return bound(found, lambda hits: F.when(F.size(hits) > 0, spans(hits)))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Every secret in ``docs`` (doc_id, text): doc_id, spans array of (kind, start, end).

    Spans are in order of start, then of the rules. Positions count characters and ends are
    exclusive. A null or empty text has none. Rows that repeat a doc_id are scanned each for
    itself; other columns are ignored.
    """
    docs = with_text_key(docs)
    found = reusable(candidates(docs, rules), "candidates")
    docs = docs.join(found, same_text(docs, found), "left").select(docs["doc_id"], docs["text"], "rules")
    spans = []
    for order, rule in enumerate(rules):
        hits = matches(F.col("text"), rule, order)
        spans.append(F.when(F.array_contains("rules", order), hits) if rule.query() else hits)
    nothing = F.array().cast("array<struct<start:int,order:int,end:int>>")
    together = F.array_sort(F.concat(*(F.coalesce(s, nothing) for s in spans)))
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    named = F.transform(together, lambda s: F.struct(F.get(kinds, s["order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return docs.select("doc_id", named.alias("spans"))
