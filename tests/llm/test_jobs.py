"""What the corpus jobs return over a folder of tables."""

from __future__ import annotations

import hashlib
import os

from marquee.llm import alignment, jobs

DOCUMENTS = "doc_id long, text string"


def test_token_alignments_hold_digests_of_the_groups(spark, tmp_path):
    rows = [(1, "two words"), (2, None), (3, "two words"), (4, "")]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.token_alignments(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), *((name, "bigint") for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")),
                            ("groups_sha256", "string")]
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (jobs.BYTE_TOKENIZER, jobs.TOKENIZER)]
    groups = {r.doc_id: r.groups for r in alignment.align_documents(spark.createDataFrame(rows, DOCUMENTS), *files).collect()}
    digests = {r.doc_id: r.groups_sha256 for r in found.collect()}
    assert digests == {i: hashlib.sha256(text.encode()).hexdigest() if text else "" for i, text in groups.items()}
    assert digests[1] == digests[3] != "" == digests[2] == digests[4]


def test_drawn_pseudonym_keys_are_secret_and_stay_for_the_run(monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    jobs.pseudonym_key.cache_clear()
    drawn = jobs.pseudonym_key()
    assert len(drawn) == 64 and jobs.pseudonym_key() == drawn
    jobs.pseudonym_key.cache_clear()
    assert jobs.pseudonym_key() != drawn
    jobs.pseudonym_key.cache_clear()
