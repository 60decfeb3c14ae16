"""The last stage of the corpus pipeline returns what a model can be trained on."""

import corpus_pipeline
from storelens.llm import packing, workers


def test_sequences_hold_token_ids(spark):
    texts = {1: "a first text", 2: "another, longer text of some words", 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    encoder = workers.WordEncoder(workers.read_tokenizer())
    found = {r.doc_id: bytes(r.ids) for r in corpus_pipeline.pack_sequences(spark, docs, "").collect()}
    assert found == {k: encoder.encode([t])[0] + (1).to_bytes(4, "little") for k, t in texts.items()}


def test_pieces_with_and_without_numbers_fill_sequences_without_gaps(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "repeat('some words ', CAST(id * 37 % 900 AS INT)) AS text").repartition(5)
    pieces = packing.token_pieces(docs, workers.read_tokenizer(), capacity=500)
    used = []
    for some in (pieces.repartition(3), pieces.drop("cut_task", "cut_rank")):
        rows = sorted((r.sequence_id, r.offset, r.length) for r in packing.pack(some, capacity=500).collect())
        assert len(rows) == pieces.count()
        ends = {}
        for sequence, offset, length in rows:
            assert offset == ends.get(sequence, 0)
            ends[sequence] = offset + length
        assert max(ends.values()) <= 500
        used.append(len(ends))
    assert used[0] == used[1]


def test_ranks_run_on_over_all_documents_of_a_task(spark):
    n = 2 * packing.CUT_TOGETHER + 500
    docs = spark.range(n).selectExpr("id AS doc_id", "repeat('word ', CAST(id % 3 AS INT)) AS text").coalesce(1)
    rows = packing.token_pieces(docs, workers.read_tokenizer()).select("doc_id", "length", "cut_rank").collect()
    assert sorted(r.doc_id for r in rows) == list(range(n))
    for length in {r.length for r in rows}:
        ranks = sorted(r.cut_rank for r in rows if r.length == length)
        assert ranks == list(range(len(ranks)))
