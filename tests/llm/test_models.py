"""Embedding links, mixing weights and toxicity scores."""

import random

import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F
from tests.llm.corpus import documents, prose
from tidemark.llm import cover_tree, mixing, toxicity


def brute_links(vectors, labels):
    def unit(v):
        usable = v and all(x is not None and np.isfinite(x) for x in v) and any(v)
        return np.array(v, float) / np.linalg.norm(np.array(v, float)) if usable else None

    units = [unit(v) if label is not None else None for v, label in zip(vectors, labels, strict=True)]
    near = [[j for j, w in enumerate(units) if w is not None and u is not None and j != i and labels[i] == labels[j] and u.dot(w) >= 0.98] for i, u in enumerate(units)]
    return near


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK", 60)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = [(c + rng.normal(size=16) * rng.choice([0.02, 0.12, 0.3])).tolist() for c in centres for _ in range(30)]
    vectors += [vectors[0]] * 5 + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, vectors[1]]
    labels = [i % 2 for i in range(len(vectors) - 1)] + [None]
    frame = spark.createDataFrame([(i, v, b, "x") for i, (v, b) in enumerate(zip(vectors, labels, strict=True))], "vec_id long, embedding array<double>, label int, root string")
    rows = cover_tree.near_vectors(frame).orderBy("vec_id").collect()
    near = brute_links(vectors, labels)
    assert [r["n_links"] for r in rows] == [len(n) for n in near]
    root = list(range(len(vectors)))
    for _ in root:
        root = [min([root[i], *(root[j] for j in n)]) for i, n in enumerate(near)]
    assert [r["component_id"] for r in rows] == root
    assert [r["kept"] for r in rows] == [i == r for i, r in enumerate(root)]
    assert cover_tree.near_vectors(frame.limit(0)).count() == 0


def test_weights_meet_their_targets(spark):
    cells = spark.createDataFrame([(s, x, "t", 1000 * (1 + 9 * (s == "a"))) for s in "abc" for x in "xy"], "source string, lang string, topic string, tokens long")
    targets = {
        "source": spark.createDataFrame([("a", 3000.0), ("b", 1000.0), ("c", 500.0)], "source string, target double"),
        "lang": spark.createDataFrame([("x", 1500.0), ("y", 3000.0)], "lang string, target double"),
        "topic": spark.createDataFrame([("t", 4500.0)], "topic string, target double"),
    }
    fitted = mixing.rake(cells, targets, sweeps=20)
    for dimension, target in targets.items():
        sums = {r[0]: r[1] for r in fitted.groupBy(dimension).agg(F.sum("weight")).collect()}
        assert all(abs(sums[r[0]] / r[1] - 1) < 0.02 for r in target.collect())


def test_scarce_values_are_used_up_and_others_fill_the_mix(spark):
    source = F.when(F.col("doc_id") < 150, "large").when(F.col("doc_id") < 290, "other").otherwise("scarce")
    docs = documents(spark, [prose(s, 50) for s in range(300)]).withColumn("source", source).withColumn("lang", F.when(F.col("doc_id") % 7 == 0, "de").otherwise("en"))
    drawn = mixing.sample_mix(docs, share=0.8, power=0.5)
    cells = drawn.groupBy(*mixing.DIMENSIONS).agg(F.sum("tokens").alias("tokens"), F.sum(F.col("tokens") * F.col("chance")).alias("weight"))
    for dimension in mixing.DIMENSIONS:
        targets = {r[0]: r[1] for r in mixing.tempered(cells, dimension, 0.8 * 300 * 50, 0.5).collect()}
        sums = {r[0]: (r[1], r[2]) for r in cells.groupBy(dimension).agg(F.sum("weight"), F.sum("tokens")).collect()}
        assert abs(sum(targets.values()) - 0.8 * 300 * 50) < 1
        assert all(abs(sums[v][0] - t) < 1 and t <= sums[v][1] + 1e-6 for v, t in targets.items())
    assert drawn.where("source = 'scarce' and chance < 0.999").isEmpty()


def test_drawing_documents(spark):
    docs = documents(spark, [None, "", "", *(prose(s, 50) for s in range(300))], [None, None, 3, *range(3, 303)])
    drawn = mixing.sample_mix(docs, share=0.5)
    assert drawn.count() == 303 and drawn.where("chance between 0 and 1").count() == 303
    assert 0.4 * 303 < mixing.keep_drawn(docs, share=0.5).count() < 0.6 * 303
    assert mixing.keep_drawn(docs).columns == docs.columns
    assert mixing.keep_drawn(docs.limit(0)).count() == 0


def test_toxicity_on_held_out_documents(spark):
    # Insults and labels are made up for this test.
    rng, texts, labels = random.Random(0), [], []
    for i in range(900):
        words, toxic = prose(i, 40).split(), int(i % 4 == 0)
        if toxic:
            for _ in range(2):
                words[rng.randrange(40)] = rng.choice(["blargh,", "Snerk", "idiot.", "frumptious"])
        texts.append(" ".join(words))
        labels.append((i, toxic))
    docs = documents(spark, [*texts, None, ""])
    frame = spark.createDataFrame(labels, "doc_id long, toxic int")
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, frame).collect()}
    assert len(rows) == 902 and all(0 <= r["score"] <= 1 for r in rows.values())
    tested = [i for i, _ in labels if rows[i]["held_out"]]
    assert 200 < len(tested) < 400
    assert sum((rows[i]["score"] >= 0.7) == labels[i][1] for i in tested) > 0.97 * len(tested)
    assert rows[900]["score"] == rows[901]["score"] < 0.5
    assert toxicity.score_toxicity(docs.limit(3), frame.limit(0)).count() == 3


def test_families_of_words_vote_where_several_are_heard():
    # Words and labels are made up for this test: one word of a family is harmless, three are not.
    rng, ends, texts, toxic = random.Random(1), ["ab", "ec", "id", "of", "ug", "am", "en", "ip", "ot", "us"], [], []
    for i in range(600):
        words, bad = prose(i, 40).split(), i % 5 == 0
        if i % 5 < 2:
            words[:3] = ["grumpf" + e + "!" for e in (rng.sample(ends, 3) if bad else rng.choices(ends) * 3)]
        texts.append(" ".join(words))
        toxic.append(int(bad))
    model = toxicity.fit(pa.array(texts[:400]), np.array(toxic[:400]))
    assert ((model.score(pa.array(texts[400:])) >= 0.7) == np.array(toxic[400:], bool)).mean() > 0.97


def test_contradictory_and_repeated_labels(spark):
    docs = documents(spark, ["one", "two", "two", None], [3, 4, 4, None])
    labels = spark.createDataFrame([(3, 0), (3, 1), (4, 1), (4, 1), (None, 1)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, labels).count() == 4
