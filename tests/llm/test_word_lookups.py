"""Words are looked up and encoded once for many places, with the ids of whole texts."""

import random
import string

from tokenizers import Tokenizer

from storelens.llm import workers


class Counted(dict):
    """A word cache that counts how often it is read."""

    reads = 0

    def __getitem__(self, key):
        self.reads += 1
        return super().__getitem__(key)

    def get(self, key, default=None):
        self.reads += 1
        return super().get(key, default)


def ids_of_whole_texts(texts):
    found = Tokenizer.from_str(workers.read_tokenizer()).encode_batch(texts, add_special_tokens=False)
    return [b"".join(i.to_bytes(4, "little") for i in x.ids) for x in found]


def test_lookups_grow_with_distinct_words_only():
    encoder, texts = workers.WordEncoder(workers.read_tokenizer()), ["one two\nthree " * 500] * 20
    encoder.known = Counted()
    assert encoder.encode(texts) == ids_of_whole_texts(texts)
    assert encoder.known.reads < 50


def test_a_word_is_encoded_once_for_all_symbols_after_it():
    encoder, encoded = workers.WordEncoder(workers.read_tokenizer()), []
    learn = encoder._learn
    encoder._learn = lambda words: (encoded.extend(words), learn(words))
    texts = [f"Harbour{a}{b} harbour" for a in "$%&*#.," for b in "$%&*#.,"]
    assert encoder.encode(texts) == ids_of_whole_texts(texts)
    assert [w for w in encoded if "harbour" in w.lower()] == ["harbour"]


def test_symbols_and_special_tokens_equal_whole_texts():
    # Made-up texts: special tokens of the tokenizer, and what only looks like them.
    rng = random.Random(5)
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|EndOfText|>", "<|startoftext|>", "'s", "'LL", "word", "Word", "É", "é", "9", "\t", " ",
             "̸", "ΣΑΣ", "ſ", "ﬁ", "", " ", "\n", "  ", "😀", *string.punctuation]
    texts = ["<|ENDOFTEXT|>", "x<|endoftext|>, y", "", " ", "\n"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(20_000)]
    encoder = workers.WordEncoder(workers.read_tokenizer())
    for text, ids, expected in zip(texts, encoder.encode(texts), ids_of_whole_texts(texts), strict=True):
        assert ids == expected, repr(text)


def test_no_texts_nulls_and_lots():
    encoder = workers.WordEncoder(workers.read_tokenizer())
    assert encoder.encode([]) == [] and encoder.encode([None, "", None]) == [b"", b"", b""]
    texts = ["a few words " * 100_000, None, "short", "more words " * 300_000, "", "end"]
    assert [len(x) // 4 for x in encoder.encode(texts)] == [300_000, 0, 1, 600_000, 0, 1]
