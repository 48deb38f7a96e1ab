import pytest
from pyspark.sql.functions import col, lit, sha1

from civiclake.llm.corpus import join_document_results, row_key


@pytest.mark.parametrize("doc_id", [None, 0])
def test_join_key_does_not_collide_when_many_rows_share_doc_id(spark, doc_id):
    text = sha1(col("id").cast("string"))
    input_df = spark.range(600_000).select(
        "id", lit(doc_id).cast("long").alias("doc_id"), text.alias("text")
    )
    rejected_df = input_df.filter("id % 2 = 1").select(*row_key())
    assert join_document_results(input_df, rejected_df, "left_anti").count() == 300_000
