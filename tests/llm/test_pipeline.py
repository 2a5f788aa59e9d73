"""The whole pipeline on documents with null and shared ids and a column of its own name."""

import corpus_pipeline


def test_documents_without_an_own_id_pass(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    clean = docs.join(spark.read.parquet(f"{sf0001}/labels.parquet").filter("quality = 1 and toxic = 0"), "doc_id", "left_semi")
    few = clean.filter("n_chars between 400 and 3000").orderBy("doc_id").limit(12)
    # The same texts are handed in once without ids and once under one id.
    lost = docs.join(few.select("doc_id"), "doc_id", "left_anti")
    odd = few.selectExpr("if(doc_id % 2 = 0, null, -7) as doc_id", "text", "lang", "source", "n_chars")
    lost.select(odd.columns).unionByName(odd).unionByName(odd).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, str(tmp_path))
    assert kept.columns == table.columns
    alone = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.select("text").distinct().count() == kept.count() == alone.count()
    assert kept.filter("doc_id is null").count() > 1 and kept.filter("doc_id = -7").count() > 1
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.filter("doc_id is null").count() > 1 and packed.filter("length > 2048").count() == 0
