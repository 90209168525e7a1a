"""The pipeline's stages on made-up documents: what each must catch goes, the rest stays."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_toxicity import made_texts


def test_stages_catch_what_is_planted(spark, tmp_path):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8)))  # made-up words
    texts, labels = made_texts(600, 4)
    shared, passage = " ".join(word() for _ in range(12)), " ".join(word() for _ in range(15))
    clean = [" ".join(word() for _ in range(80)) for _ in range(40)]
    copy, leak, lined = len(texts), len(texts) + 2, len(texts) + 3
    texts += [clean[0], clean[0], f"{clean[1]} {passage} {clean[2]}", *(f"{c}\n{shared}" for c in clean[3:11]), None, ""]
    rows = [(i, t, None if i % 50 == 0 else "en", "ab"[i % 2], len(t or ""), "extra") for i, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, score string"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("i1", passage), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{k}")
        assert docs.columns == before.columns
        kept.append({r.doc_id: r for r in docs.collect()})
    toxic = {i for i, y in enumerate(labels) if y}
    assert len(toxic & set(kept[0])) <= 0.02 * len(toxic) and len(set(range(len(texts))) - toxic - set(kept[0])) <= 5
    assert set(kept[1]) == set(kept[0])
    with_line = [i for i in range(lined, lined + 8) if shared in kept[1][i].text]
    assert with_line == [lined + 7] and kept[1][lined].n_chars == len(kept[1][lined].text)
    assert copy in kept[2] and copy + 1 not in kept[2]
    assert set(kept[2]) - set(kept[3]) == {leak}
    assert set(kept[4]) <= set(kept[3]) and docs.count() > 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()
