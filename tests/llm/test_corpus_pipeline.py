import pytest

import corpus_pipeline
from datasets import tables_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string, language string, secrets string"
PROSE = "The {0} river runs past the {0} town, where people {0} meet each morning to talk about {0} weather and work. "


@pytest.fixture(scope="module")
def docs(spark):
    text = lambda k: "".join(PROSE.format(f"{k * 31 % 97}th") for _ in range(3))
    rows = [(k, text(k), "en", "s", 1) for k in range(1, 9)]
    rows += [(20, None, "en", "s", None), (21, "", None, None, 0), (None, text(3), None, "s", 5), rows[0], rows[0]]
    # A made-up credential.
    rows += [(30, "Der Fluss fließt durch die Stadt, token=abcdef123456 und die Leute gehen am Morgen zur Arbeit.", "de", "s", 9)]
    return spark.createDataFrame([(*row, "k", "l", "s") for row in rows], COLUMNS)


def test_languages_keeps_readable_documents(spark, docs):
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 30]
    assert kept.where("lang is null").count() == 0


def test_one_of_each_group_stays(spark, docs):
    copies = docs.where("doc_id in (1, 3) or doc_id is null or text is null or text = ''")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, copies, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) in ([1, 3, 20], [1, 20])


def test_secrets_are_masked_and_lengths_follow(spark, docs):
    scanned = {r["doc_id"]: r for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert "abcdef123456" not in scanned[30]["text"] and "[secret]" in scanned[30]["text"]
    assert scanned[30]["n_chars"] == len(scanned[30]["text"])
    assert scanned[20]["text"] is None


def test_contaminated_documents_go(spark, docs):
    tables = tables_dir("sf0.001")
    passage = spark.read.parquet(f"{tables}/benchmark.parquet").where("length(text) > 100").first()["text"]
    planted = spark.createDataFrame([(99, "Before it. " + passage, "en", "s", 1, "", "", "")], COLUMNS)
    kept = corpus_pipeline.drop_contaminated(spark, docs.unionByName(planted), tables)
    assert kept.count() == docs.count() and kept.where("doc_id = 99").count() == 0


def test_stages_take_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables_dir("sf0.001")).count() == 0


def test_whole_pipeline_packs_the_documents(spark):
    packed = corpus_pipeline.run(spark, tables_dir("sf0.001"))
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    assert packed.select("doc_id").distinct().count() > 100
