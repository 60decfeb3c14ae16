"""Token alignment against a plain version that compares every two tokens of a text."""

import os
from collections import Counter
from hashlib import sha256

import sentencepiece
from tokenizers import Tokenizer

from storelens.llm.token_alignment import aligned_tokens, byte_level, piece_bytes
from storelens.llm.workers import tokenizer_file

TEXTS = [
    "The weather is unbelievably fine, isn't it?", "The weather is unbelievably fine, isn't it?", "  two  blanks\n and\ttabs \n\n end ", " x", "x ", " ", "\n",
    "naïve café 東京 🙂🙂 <|endoftext|> </s> <s> <0x41>", "a literal ▁ mark", "no break space ﬁ ligature", "", None, "1234567 3.14 -- ...", "x" * 3000,
    "word " * 500, "tab\u0000null", "é combining", "word\n word", "​zero width",
]


def spans(tokens):
    ends = [0]
    for t in tokens:
        ends.append(ends[-1] + len(t))
    return list(zip(ends, ends[1:]))


def plain(texts):
    a_tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found, links = [], []
    for text in texts:
        a = a_tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_tokenizer.encode(text or "")
        raw_a, raw_b = [byte_level(a_tokenizer.id_to_token(k)) for k in a], [piece_bytes(b_tokenizer.id_to_piece(k)) for k in b]
        if not text or not b"".join(raw_a) == b"".join(raw_b) == f" {text}".encode():
            found.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        a_spans, b_spans = spans(raw_a), spans(raw_b)
        linked = [(a[i], b[j]) for i, x in enumerate(a_spans) for j, y in enumerate(b_spans) if x[0] < y[1] and y[0] < x[1]]
        shared = sorted({x[1] for x in a_spans} & {y[1] for y in b_spans})
        groups = []
        for low, high in zip([0, *shared], shared):
            groups.append("|".join(",".join(str(k) for k, x in zip(ids, where) if low < x[1] <= high) for ids, where in ((a, a_spans), (b, b_spans))))
        found.append((len(a), len(b), len(groups), len(linked), sha256(";".join(groups).encode()).hexdigest()))
        links.append(linked)
    counts = Counter(x for some in links for x in some)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return [(*f, sum(counts[x] == most[x[1]] for x in some), sum(counts[x] for x in some)) for f, some in zip(found, links)], counts


def test_equals_the_plain_version(spark):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, pairs string").repartition(3)
    files = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    rows, pairs = aligned_tokens(docs, *files)
    expected, counts = plain(TEXTS)
    got = {r.doc_id: tuple(r)[1:] for r in rows.collect()}
    for k, row in enumerate(expected):
        assert got[k] == row, TEXTS[k]
    assert {(r.a, r.b): r.links for r in pairs.collect()} == counts
    assert aligned_tokens(docs.limit(0), *files)[0].isEmpty()


def test_null_and_repeated_ids_stay(spark):
    docs = spark.createDataFrame([(None, "one text"), (None, "one text"), (3, None), (3, "other")], "doc_id long, text string")
    rows, _ = aligned_tokens(docs, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))
    assert sorted((r.doc_id or 0, r.n_a) for r in rows.collect()) == [(0, 2), (0, 2), (3, 0), (3, 1)]
