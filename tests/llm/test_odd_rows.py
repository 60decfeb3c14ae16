"""Every operator and pipeline stage on nulls, empty and long texts, repeated rows, clashing columns and empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storelens.llm import (
    decontamination, html_text, packing, quality_rules, secret_scan, sentence_dedup, simhash, token_files, toxicity, url_filter, workers,
)
from storelens.sources.tables import TableStore

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score double, failures string"
ITEM = " ".join(f"exam{k}" for k in range(20))
# Invented texts; the credential is made up for the test.
ROWS = [
    (1, "a plain text about the weather of the day", "en", "s", 1, "x", 0.5, "f"), (1, "a plain text about the weather of the day", "en", "s", 1, "x", 0.5, "f"),
    (2, None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None), (3, "", "en", "s", 0, None, None, None),
    (4, "word " * 60_000, "en", "s", 9, None, None, None), (None, "token = abcdefghijklmnop123", "en", None, 1, None, None, None),
    (5, f"Before. {ITEM} after.", "en", "s", 1, None, None, None), (6, "\n \t é", "fr", "s", 1, None, None, None),
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    return spark.createDataFrame(ROWS if request.param == "odd" else [], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(7, ITEM), (8, None), (9, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(1, 1, 0), (1, 1, 0), (None, 1, 1), (4, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_operators_keep_every_row(spark, docs, data_dir):
    n = docs.count()
    benchmark, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("benchmark", "labels"))
    assert simhash.near_duplicates(docs).count() == n
    assert decontamination.overlaps(docs, benchmark).count() == n
    assert decontamination.overlaps(docs, benchmark.limit(0)).filter("n_hit > 0").isEmpty()
    assert toxicity.toxicity_scores(docs, labels).filter("score between 0 and 1").count() == n
    assert secret_scan.without_secrets(docs).count() == n
    assert sentence_dedup.without_repeats(docs).count() == n
    assert quality_rules.ledger(docs).count() == n
    assert html_text.with_main_text(docs, "text", "text").count() == n
    assert url_filter.url_verdicts(docs, url_col="text").count() == n
    pieces = packing.token_pieces(docs, workers.read_tokenizer())
    placed = packing.pack(pieces)
    assert placed.count() == pieces.count() >= n
    files = token_files.write_token_files(docs, TableStore(spark).new_folder("test_tokens"), workers.read_tokenizer())
    assert token_files.read_token_files(files).count() == n


def test_stages_return_documents(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns, name
        assert kept.count() <= docs.count()
    assert set(corpus_pipeline.pack_sequences(spark, docs, data_dir).columns) >= {"doc_id", "sequence_id", "offset"}


def test_one_row_of_a_group_stays(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = simhash.without_near_duplicates(docs)
    assert kept.filter("doc_id = 1").count() == 1
    # Null, empty and wordless texts share fingerprint 0.
    assert kept.filter(F.coalesce(F.trim(F.col("text")), F.lit("")) == "").select("doc_id").collect() == [(2,)]


def test_secrets_and_passages_take_effect(spark, data_dir):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert secret_scan.without_secrets(docs).filter("text like 'token%'").isEmpty()
    assert corpus_pipeline.drop_contaminated(spark, docs, data_dir).filter("doc_id = 5").isEmpty()
