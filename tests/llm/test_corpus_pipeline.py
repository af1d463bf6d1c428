"""The stages of the corpus pipeline on small rows built here, odd ones included."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from creditlake.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
KEY = "AKIA" + "Q7" * 8  # made up for this test


def prose(seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"word{pick.randrange(3000)}" for _ in range(80))


def table(spark, texts, ids):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in zip(ids, texts)], SCHEMA)


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    texts = [prose(0), prose(0), prose(0) + " more", prose(1), prose(2), None]
    for ids in (range(6), [3] * 6, [None] * 6):
        kept = corpus_pipeline.drop_near_copies(spark, table(spark, texts, ids), "").collect()
        assert len(kept) == 4 and {prose(1), prose(2), None} < {r.text for r in kept}


def test_quality_follows_each_text_and_not_its_id(spark):
    root = new_work_dir(spark, "tables")
    shout = lambda k: prose(k).upper().replace(" ", "!! ")
    spark.createDataFrame([(k, k % 2, 0) for k in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    texts = [prose(k) if k % 2 else shout(k) for k in range(200)] + [prose(900), shout(901)]
    kept = corpus_pipeline.drop_low_quality(spark, table(spark, texts, [*range(200), None, None]), root).collect()
    assert {r.text for r in kept} == {t for t in texts if "!!" not in t}


def test_extra_columns_may_have_any_name(spark):
    root, extra = new_work_dir(spark, "tables"), ("_id", "_cuts", "_key", "component", "label", "topic")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    docs = table(spark, [prose(k) + f" {KEY}" for k in range(20)], range(20))
    for name in extra:
        docs = docs.withColumn(name, F.lit("clash"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns, name
    assert all(KEY not in r.text and r["_key"] == "clash" for r in docs.collect())


def test_all_stages_run_and_hand_on_the_columns(spark):
    root = new_work_dir(spark, "tables")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    for texts in ([], [prose(k) + f" {KEY}" for k in range(40)] + [None, ""]):
        docs = table(spark, texts, range(len(texts)))
        docs.write.parquet(f"{root}/{len(texts)}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, root)
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        rows = docs.collect()
        assert all(KEY not in (r.text or "") and r.n_chars == len(r.text or "") for r in rows)
        pieces = corpus_pipeline.pack_sequences(spark, docs, root).collect()
        assert {r.doc_id for r in pieces} == {r.doc_id for r in rows}
