"""The source audit against a version in plain Python integers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "text string, lang string, source string, value string, rank int"


def expected(rows, top):
    uses, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
        sources[lang or ""].add(source or "")
    found = []
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        of = {s: shares(uses[lang, s]) for s in names}
        whole = shares(sum((uses[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(sum((of[s][t] - of[o][t]) ** 2 // of[o][t] for t in kept), o) for o in names - {s}]
            terms = [((of[s][t] - whole[t]) ** 2 // whole[t], t) for t in kept if uses[lang, s][t] and of[s][t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                found += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(items[:limit], 1)]
    return sorted(found)


def corpus():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcXYZéß漢", k=rng.randint(1, 4))) for _ in range(400)]
    rows = [(" ".join(rng.choices(vocabulary, range(400), k=60)), rng.choice(["en", "de"]), rng.choice("aaaabcé")) for _ in range(150)]
    return rows + rows[:4] + [(None, "en", "a"), ("", "en", "new"), ("x1y2z", None, None), ("x y", None, "b"), ("12 .", "fr", None), ("word", "fr", "b"), ("alone", "it", "a")]


@pytest.mark.parametrize("top", [5, 200])
def test_audit_equals_plain_python(spark, monkeypatch, top):
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", 100)
    rows = corpus()
    docs = spark.createDataFrame([(*r, "clashes", 1) for r in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, divergence.audit_sources(docs, top=top).collect())) == expected(rows, top)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_shares_of_very_large_counts_are_exact():
    n, total = np.array([0, 7 * 10**14, 9 * 10**14]), 9 * 10**14
    assert divergence.share(n, total, 5).tolist() == [1 + 10**9 * (int(x) + 1) // (total + 5) for x in n]


def test_skyband_keeps_what_fewer_than_k_dominate():
    rng = np.random.default_rng(1)
    n, lang_n, name = rng.integers(0, 12, 900), rng.integers(0, 40, 900), rng.permutation(900)
    for k in (1, 3, 30):
        dominators = ((n[:, None] >= n) & (lang_n[:, None] <= lang_n) & (name[:, None] < name)).sum(axis=0)
        assert sorted(divergence.undominated(n, lang_n, name, k)) == np.flatnonzero(dominators < k).tolist()
