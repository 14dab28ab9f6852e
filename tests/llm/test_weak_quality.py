from __future__ import annotations

import os

from marquee.llm.weak_quality import drop_low_quality, hash_bound, judge_quality, training_texts


def test_agrees_with_held_out_labels(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    judged = judge_quality(spark.read.parquet(f"{base}/documents.parquet"))
    labels = spark.read.parquet(f"{base}/labels.parquet").join(judged.withColumnRenamed("quality", "score"), "doc_id").collect()
    assert sum(r.kept == (r.quality == 1) for r in labels) >= 0.97 * len(labels)


def test_odd_rows_and_empty_tables(documents):
    rows = [(i, f"An ordinary sentence about the {w} and its many uses in town.") for i, w in enumerate("abcdefgh" * 5)]
    table = documents(rows + [(100, None), (101, " "), (None, "Another plain line of words."), (3, rows[3][1])])
    found = {r.doc_id: r.kept for r in judge_quality(table).collect()}
    assert not found[100] and not found[101]
    assert drop_low_quality(table).columns == table.columns
    assert judge_quality(documents([])).count() == 0


def test_training_texts_are_drawn_at_any_size_and_once_each(documents):
    assert hash_bound(4000, 10) == 2**63 - 1
    for total in (10**10, 10**14):
        assert abs((hash_bound(4000, total) + 2**63) / 2**64 * total - 4000) < 1
    texts = documents([(i, "very common" if i % 3 else f"text {i}") for i in range(3000)]).select("text")
    drawn = [r.text for r in training_texts(texts, 5000).collect()]
    assert len(drawn) == len(set(drawn)) == 1001
    assert 50 < training_texts(texts, 100).count() < 170
