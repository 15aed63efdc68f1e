import os

from pyspark.sql import functions as F

from datasets import tables_dir
from tracestats.llm.languages import document_languages, identify_languages, learn_dictionaries, letters_only

ENGLISH = "the house stands on the hill and the people of the town walk there when it is warm"
GERMAN = "das haus steht auf dem hügel und die leute aus der stadt gehen dorthin wenn es warm ist"


def labelled(spark):
    rows = [(ENGLISH, "en"), (GERMAN, "de"), (None, "en"), ("the end", None), ("12 34", "xx")]
    return spark.createDataFrame(rows, "text string, lang string")


def test_predicts_by_the_smaller_result(spark):
    learned = learn_dictionaries(labelled(spark))
    assert sorted(learned) == ["de", "en"]
    docs = spark.createDataFrame(
        [(1, "The people walk there, when it is warm!"), (2, "Die Leute gehen dorthin."), (3, None), (4, ""), (5, "42 $%"), (5, "42 $%")],
        "doc_id int, text string",
    )
    found = {r["doc_id"]: r["language"] for r in identify_languages(docs, learned).collect()}
    assert [found[k]["lang"] for k in (1, 2, 3, 4, 5)] == ["en", "de", "und", "und", "und"]
    assert [found[k]["accepted"] for k in (1, 2, 3, 4, 5)] == [True, True, False, False, False]
    assert all(0 <= f["score"] <= 1 for f in found.values())


def test_narrow_margins_are_rejected(spark):
    learned = {"a": b" one two three ", "b": b" one two three "}
    docs = spark.createDataFrame([("one two three one",)], "text string")
    assert identify_languages(docs, learned).first()["language"]["accepted"] is False


def test_nothing_learned_and_empty_table(spark):
    docs = labelled(spark)
    assert learn_dictionaries(docs.limit(0)) == {}
    assert {r["language"]["lang"] for r in identify_languages(docs, {}).collect()} == {"und"}
    assert identify_languages(docs.limit(0), {"en": b" the "}).collect() == []


def test_held_out_accuracy(spark):
    tables = tables_dir("sf0.01")
    truth = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "lang")
    held = document_languages(spark, tables).where("held_out").join(truth, "doc_id").where("lang is not null")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.96


def test_letters_of_all_scripts_count_and_number_signs_do_not():
    assert [letters_only(text) for text in ("½ ²", "①", "Ⅷ 8_", "\u0301")] == [b""] * 4
    assert letters_only("हिन्दी, भाषा!") == " हिन्दी भाषा ".encode()
