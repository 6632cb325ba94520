"""Stages of the corpus pipeline on small made-up rows: null, empty, repeated and very long texts included."""

from __future__ import annotations

import random

from corpus_pipeline import drop_benchmark_leaks, drop_near_copies, keep_good, mix, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_drop_only_what_they_look_for(spark, tmp_path):
    rng = random.Random(9)

    def prose(n):
        return " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))

    item, long = prose(60), prose(60_000)
    texts = [None, "", *(prose(80) for _ in range(40)), long, long, f"{prose(50)} {item} {prose(50)}"]
    texts.append(texts[5] + " more")
    docs = spark.createDataFrame([(i, t, None, "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    def left(stage):
        result = stage(spark, docs, str(tmp_path))
        assert result.columns[: len(docs.columns)] == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        return {r.doc_id for r in result.select("doc_id").collect()}

    everything = set(range(len(texts)))
    assert left(drop_near_copies) == everything - {43, 45}
    assert left(drop_benchmark_leaks) == everything - {44}
    assert left(keep_good) == everything  # nothing is rated, so nothing is known to be bad
    assert left(mix) <= everything - {0, 1}


def test_all_stages_in_turn(spark, tmp_path):
    rng = random.Random(12)

    def prose(n):
        return " ".join(f"w{rng.randint(0, 300)}" for _ in range(n))

    item = prose(40)
    # Made up: stand-ins for the words of junk.
    texts = [f"{prose(60)}\nread more" if i % 4 else f"{prose(30)} click%% win%% free%%" for i in range(200)]
    texts += [texts[1], f"{prose(20)} {item} {prose(20)}", None]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, int(i % 4 > 0), 0) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    result = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    good = {i for i in range(200) if i % 4}
    assert set(result) <= good
    assert len(result) > 0.8 * len(good)
    assert sum("read more" in r.text for r in result.values()) <= 1
    assert all(0 < r.taken <= 2 * len(r.text.split()) for r in result.values())
