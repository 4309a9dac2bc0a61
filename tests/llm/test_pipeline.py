"""The pipeline's stages on small made-up documents."""

import random

import corpus_pipeline


def test_each_stage_does_its_part(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)) + "."
    body, passage, notice = [text(60) for _ in range(9)], text(20), text(8)
    rows = [(i, f"{b}\n{notice}", "en", "s", 1) for i, b in enumerate(body)]
    rows += [(20, body[0].replace("a", "b", 1), "en", "s", 1), (21, "123 456", None, None, None), (22, None, None, None, None),
             (23, f"{text(30)}\n{text(20)} {passage}", "en", "s", 1)]
    root = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{root}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs, ids = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, root).persist()
        assert docs.columns == columns
        ids[name] = {r.doc_id for r in docs.collect()}
    clean = set(range(9))
    assert ids["language_id"] == ids["line_dedup"] == clean | {20, 23}
    assert ids["near_duplicates"] == clean | {23} and ids["decontamination"] == clean
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == clean
