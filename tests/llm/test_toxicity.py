from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa

from marquee.llm import jobs, toxicity
from marquee.llm.toxicity import FUNCTION_WORDS, best_limit, calibrate, guess_languages, letter_words, score_toxicity, train


def test_finds_held_out_toxic_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    judged = jobs.toxic_documents(spark, base).where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").collect()
    caught = [r for r in judged if r.predicted]
    assert sum(r.toxic for r in caught) >= 0.9 * len(caught)
    assert sum(r.toxic for r in caught) >= 0.75 * sum(r.toxic for r in judged)


def made_up(rng, toxic):
    """Made-up sentences in English and German; toxic ones insult with an invented word."""
    words = rng.choice(["the house of a friend is near that river", "das haus von einem freund ist nicht weit vom fluss"]).split()
    if toxic:
        words.insert(rng.randrange(len(words)), "Zorpl" + rng.choice(["er!", "ing", "s,"]))
    return " ".join(words)


def test_learns_an_insult_and_keeps_odd_rows(spark, documents):
    rng = random.Random(4)
    labelled = [(i, made_up(rng, i % 4 == 0), i % 4 == 0) for i in range(400)]
    table = documents([(i, text) for i, text, _ in labelled] + [(900, "You zorpler, this is the HOUSE."), (901, None), (902, ""), (903, "..."), (None, "a house"),
                                                                (904, "zorpling " + "of the river " * 50_000)])
    labels = spark.createDataFrame([(i, int(toxic), "x") for i, _, toxic in labelled] + [(0, None, "x"), (0, 0, "x")], "doc_id long, toxic int, text string")
    found = {r.doc_id: r for r in score_toxicity(table, labels).collect()}
    assert all(found[i].toxic == toxic for i, _, toxic in labelled)
    assert found[900].toxic and found[904].toxic and not found[None].toxic
    assert found[901].score == found[902].score == found[903].score < 0.5
    assert score_toxicity(table.limit(0), labels).count() == 0


def test_every_labelled_text_counts(spark, documents):
    rng = random.Random(8)
    # Made-up texts; five of 900 have an insult that no other text has.
    rows = [(i, made_up(rng, i % 4 == 0) + (" Quuxfop!" if i % 180 == 1 else ""), int(i % 4 == 0 or i % 180 == 1)) for i in range(900)]
    model = train(documents([row[:2] for row in rows]), spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int"), part=100)
    slot = letter_words(pa.array(["quuxfop"])).slots[0, 0]
    assert model.embeddings[slot, 0] > 0
    found = model.scores(pa.array([text for _, text, _ in rows])) >= 0.5
    assert np.mean(found == [toxic == 1 for *_, toxic in rows]) > 0.99


def test_without_labels_nothing_is_toxic(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = train(documents([(1, "some text")]), labels)
    assert (model.scores(pa.array(["some text", None])) < 0.5).all()


def test_limits_separate_classes_by_language():
    assert best_limit(np.array([3.0, 1.0, -1.0]), np.array([1, 1, 0])) == 0
    values = np.concatenate([np.linspace(2, 3, 30), np.linspace(0, 1, 30), np.linspace(-3, -2, 30), np.linspace(-5, -4, 30)])
    toxic, languages = np.tile(np.repeat([1.0, 0.0], 30), 2), np.repeat([0, 1], 60)
    limits = calibrate(values, toxic, languages)
    assert 1 < limits[0] < 2 and -4 < limits[1] < -3
    words = letter_words(pa.array(["La casa y los libros", "Der Hund und die Katze", "xyz", None]))
    assert guess_languages(words.hashes, words.first).tolist() == [3, 1, len(FUNCTION_WORDS), len(FUNCTION_WORDS)]


def test_cores_add_up_their_parts_before_sending(spark):
    parts = spark.range(100, numPartitions=40)
    assert toxicity._sums_by_core(parts, toxicity._word_counts).getNumPartitions() <= spark.sparkContext.defaultParallelism
