"""Words whose last letter turns into a letter and a mark, before punctuation."""

import random

from tokenizers import Tokenizer

from storelens.llm import workers


def test_marks_join_the_punctuation_as_in_whole_texts():
    rng = random.Random(11)
    letters, ends = ["İ", "क़", "שׁ", "Σ", "ß", "é", "é", "A", "b", "7", "-", "ŉ", "ǰ", "東"], ["", ".", ",", "!?", ";:", "...", "'s", "İ."]
    texts = ["GELDİ.", "GELDİ, dedi", "क़. x"]
    texts += [" ".join("".join(rng.choices(letters, k=rng.randint(1, 5))) + rng.choice(ends) for _ in range(8)) for _ in range(500)]
    whole = Tokenizer.from_str(workers.read_tokenizer()).encode_batch(texts, add_special_tokens=False)
    found = workers.WordEncoder(workers.read_tokenizer()).encode(texts)
    for text, ids, expected in zip(texts, found, whole):
        assert [int.from_bytes(ids[k : k + 4], "little") for k in range(0, len(ids), 4)] == expected.ids, text
