import random

import corpus_pipeline


def _text(draw, n_lines):
    return [" ".join(f"{draw.choice('bcdfglmnprst')}{draw.choice('aeiou')}{draw.choice('lmnrst')}{draw.randrange(99)}" for _ in range(12)) for _ in range(n_lines)]


def test_no_scrap_of_a_copy_survives(spark, documents):
    draw = random.Random(9)
    texts = [_text(draw, 30) for _ in range(5)]
    edited = [t[:14] + _text(draw, 1) + t[15:] for t in texts]
    code = "open {\n  a {\n    b\n  }\n}\nopen {\n  c {\n    d\n  }\n}"
    rows = [*enumerate("\n".join(t) for t in [*texts, *edited, *texts]), (90, code), (91, None), (92, "")]
    docs = documents(*rows)
    for stage in (corpus_pipeline.remove_repeated_lines, corpus_pipeline.remove_near_duplicates):
        docs = stage(spark, docs, "")
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert left == {i: "\n".join(t) for i, t in enumerate(texts)} | {90: code, 91: None, 92: ""}


def test_all_stages_run_and_leave_out_benchmark_copies(spark, documents, tmp_path):
    draw = random.Random(2)
    item = " ".join(_text(draw, 3))
    texts = [" ".join(_text(draw, draw.randrange(4, 20))) for _ in range(60)]
    texts[7] += " " + item
    rows = [(i, t, "en", f"s{i % 2}") for i, t in enumerate(texts)] + [(100, texts[3], "en", "s0"), (101, None, None, None)]
    documents(*rows).selectExpr("*", "length(text) AS n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(kept) > 30 and not {7, 100, 101} & set(kept)
    assert all(r["text"] == texts[i] and r["taken"] > 0 for i, r in kept.items())
