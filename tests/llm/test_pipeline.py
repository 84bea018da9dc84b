"""The corpus pipeline from end to end on the smallest tables."""

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_packs_what_is_left(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_repeated_rows_and_copies_are_kept_once(spark, data_root):
    same, other = (" ".join(f"{w}{k}" for k in range(40)) for w in ("red", "blue"))
    docs = spark.createDataFrame([(1, same), (1, same), (2, same + " more"), (3, other), (4, None), (None, ""), (None, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, data_root).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "3", "4", "None", "None"]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), data_root).count() == 0
