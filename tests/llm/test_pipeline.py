"""Every stage of the pipeline on odd tables: nulls, repeated rows, extra
columns with names that the operators use themselves, and no rows at all."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHES = ["full", "cut", "_mix_lang", "_quality", "quality", "score", "id", "place", "kept", "domain", "budget", "tokens"]


@pytest.fixture()
def tables(spark, tmp_path):
    """Made-up documents with labels, and one benchmark item."""
    good = ["A quiet river runs past the old mill, and number %d of its boats is moored there." % i for i in range(30)]
    bad = ["x%d $$$ ### 00 11 @@ ~~ zz" % i for i in range(30)]
    rows = [(i, t, "en", "web") for i, t in enumerate(good + bad)]
    rows += [(None, good[0], None, None), (70, None, "en", "web"), (71, "", None, "web"), (5, good[5], "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint")).withColumns({c: F.lit("mine") for c in CLASHES})
    spark.createDataFrame([(i, int(i < 30), 0) for i in range(60)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", "what is the capital of the invented land of seven lakes and nine hills")],
                          "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return docs, str(tmp_path)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_extra_columns_and_take_odd_rows(spark, tables, name, stage):
    docs, folder = tables
    result = stage(spark, docs, folder)
    assert set(docs.columns) <= set(result.columns)
    rows = result.collect()
    assert rows and all(r[c] == "mine" for r in rows for c in CLASHES)
    if name != "source mixing":
        assert result.columns == docs.columns
        assert None in {r["doc_id"] for r in rows}
    assert stage(spark, docs.where("false"), folder).count() == 0
    without = stage(spark, docs.drop("n_chars", *CLASHES), folder)
    assert without.count() == len(rows)
