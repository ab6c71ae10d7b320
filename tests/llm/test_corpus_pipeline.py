from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import drop_near_duplicates


def test_one_row_of_each_group_stays_whatever_the_ids(spark, documents):
    first, second, third, fourth = (" ".join(f"{name}{i}" for i in range(50)) for name in ("oak", "elm", "ash", "fir"))
    rows = [(1, first), (1, second), (1, second), (2, second), (None, third), (None, fourth), (None, fourth), (3, fourth + " end")]
    wordless = [(1, None), (None, None), (None, None), (4, " \n"), (4, " \n")]
    found = drop_near_duplicates(spark, documents(rows + wordless), "").collect()
    expected = [(1, first), (1, second), (None, third), (3, fourth + " end"), *wordless]
    assert Counter((x.doc_id, x.text) for x in found) == Counter(expected)


def test_all_stages_take_columns_of_any_name(spark, tmp_path):
    """Texts are made up. Two copies, a passage in two texts, a toxic text and junk."""
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = [(i, " ".join(f"word{i}x{j}" for j in range(80)) + ".") for i in range(20)]
    rows += [(20, rows[0][1]), (21, None), (22, ""), (23, "too short")]
    rows += [(i, f"{passage} " + " ".join(f"own{i}x{j}" for j in range(90)) + ".") for i in (24, 25)]
    table = spark.createDataFrame([(i, x, 1, "a", "b", "c") for i, x in rows], ["doc_id", "text", "page count", "a.b", "kept_id", "document"])
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns
    texts = {x.doc_id: x.text for x in docs.select("doc_id", "text").collect()}
    assert set(texts) == {*range(20), 24, 25} and "shared" not in texts[24] + texts[25]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {x.doc_id for x in packed.select("doc_id").distinct().collect()} == set(texts)
    empty = table.limit(0)
    assert corpus_pipeline.sequences(spark, corpus_pipeline.clean(spark, empty, ""), "").where(F.lit(True)).count() == 0
