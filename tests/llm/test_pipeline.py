"""The stages one after another on a small corpus."""

import corpus_pipeline
from tests.llm.corpus import documents, odd_texts, prose


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    texts = odd_texts() + [prose(9, 400) for _ in range(5)] + [prose(s, 80) for s in range(50, 90)]
    docs = documents(spark, texts).drop("kept", "place")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, str(tmp_path))
        assert kept.schema.names == docs.schema.names, name
        assert kept.count() <= before.count()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.where("length > 0").count() == packed.count() > 20
