"""The corpus pipeline from documents to batches; all texts and labels are made up for the test."""

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch_dir):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(2_000)]
    prose = lambda n: "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(n))
    clean = [prose(rng.randint(6, 12)) for _ in range(240)]
    near = [t.replace("\n", " ", 1).rsplit(" ", 3)[0] for t in clean[:20]]  # lines joined, end cut
    texts = clean + near + ["too short", None, "", "again " * 200]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    out = corpus_pipeline.run(spark, scratch_dir)
    assert {"doc_id", "text", "lang", "source", "n_chars", "batch_id"} <= set(out.columns)
    kept = {r["doc_id"]: r for r in out.collect()}
    assert set(range(240)) <= set(kept) and not any(i in kept for i in range(260, 264))
    assert all(kept[i]["text"] == clean[i] and kept[i]["n_chars"] == len(clean[i]) for i in range(240))
    # Of a near copy only the joined line and the cut one are left.
    assert all(len(kept[i]["text"].split()) <= 33 for i in range(240, 260) if i in kept)
