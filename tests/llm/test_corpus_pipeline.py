import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    """Made-up documents: plain ones, a near copy, one without letters, a shared passage and a benchmark question."""
    rng = random.Random(5)
    words = lambda n: [f"{rng.choice(['ka', 'to', 'ri'])}{rng.choice('abcdefgh')}{rng.choice('klmnop')}{rng.choice('aeiou')}{rng.choice('rstvz')}" for _ in range(n)]
    first, passage, question = words(200), words(40), words(30)
    rows = {
        1: first,
        2: [*first[:-1], "other"],
        3: ["12", "34"],
        4: words(100) + passage,
        5: words(100) + passage,
        6: words(80) + question,
        7: words(90),
    }
    docs = [(i, " ".join(w), "aa", "site", len(w)) for i, w in rows.items()] + [(8, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(question))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in out.collect()) == [1, 4, 5, 7]
