"""What Python workers share: state that outlives a task, and cheap text tokens."""

from __future__ import annotations

import os
import string
import sys
import types
from unicodedata import is_normalized, normalize

#: Words that a worker keeps encoded before it starts afresh: less than 100 MB.
CACHED_WORDS = 300_000

#: Characters that are encoded at a time, give or take a text: enough for most words to stand there repeatedly.
LOT_CHARACTERS = 500_000

#: Without the apostrophe, which begins endings like 's.
ENDING_PUNCTUATION = string.punctuation.replace("'", "")


def worker_state(key, make):
    """What ``make`` returned for ``key`` in this Python worker, kept across its tasks until another key is asked for."""
    state = sys.modules.setdefault("_storelens_worker_state", types.ModuleType("_storelens_worker_state")).__dict__
    if state.get("key") != key:
        forget_worker_state()  # frees the memory first
        state.update(key=key, value=make())
    return state["value"]


def forget_worker_state() -> None:
    """Drop what ``worker_state`` keeps in this Python worker, for tasks that have no use for it."""
    sys.modules.get("_storelens_worker_state", types.ModuleType("")).__dict__.update(key=None, value=None)
    return_memory()


def return_memory() -> None:
    """Give freed memory back to the system. Allocators keep it for later use, but Spark's JVM and other workers share an executor's limit."""
    import ctypes

    import pyarrow as pa

    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):  # other C libraries have none
        trim(0)


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; a bare file name is looked up in the folder ``TOKENIZER_DIR`` names.

    Jobs send this text to the workers, so the file need only exist where the job starts.
    """
    return tokenizer_file(path or "word_bpe_49k.json").decode()


def tokenizer_file(path: str) -> bytes:
    """A tokenizer file's content, looked up like that of ``read_tokenizer``."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path), "rb") as f:
        return f.read()


class WordEncoder:
    """Token ids of whole texts, from a tokenizer that never joins characters across blanks.

    Every distinct word goes through the tokenizer once per worker; a text is the concatenation of its words.
    That equals encoding the text in one piece for tokenizers that lower-case, drop white space and part letters
    from punctuation before they look up anything.
    """

    def __init__(self, tokenizer_json: str):
        import numpy as np
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # For small letters only: nothing to normalize, and blanks are the only bounds.
        self.plain = Tokenizer.from_str(tokenizer_json)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True

    @classmethod
    def of_worker(cls, tokenizer_json: str) -> WordEncoder:
        return worker_state(("encoder", tokenizer_json), lambda: cls(tokenizer_json))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Per text, its ids as little-endian unsigned 32-bit integers; nothing for a null or empty text."""
        import numpy as np

        if not len(texts):
            return []
        lot = np.cumsum([len(t or "") for t in texts]) // LOT_CHARACTERS
        bounds = [0, *(np.flatnonzero(np.diff(lot)) + 1).tolist(), len(texts)]
        return [ids for a, b in zip(bounds, bounds[1:]) for ids in self._encode(texts[a:b])]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        # Each distinct word of the texts is looked up once; Arrow then puts its ids wherever the word stands.
        split = pc.split_pattern(pc.replace_substring(pa.array([t or "" for t in texts], pa.large_string()), "\n", " "), " ")
        coded = split.values.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        found = list(map(self.known.get, words))
        if new := [k for k, ids in enumerate(found) if ids is None]:
            self._add([words[k] for k in new])
            for k in new:
                found[k] = self.known[words[k]]
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        _, ends, raw = ids.buffers()
        at = np.frombuffer(ends, "i8")[split.offsets.to_numpy()].tolist()
        return [raw[a:b].to_pybytes() for a, b in zip(at, at[1:])]

    def _add(self, words: list[str]) -> None:
        """Encode ``words``, which are not known yet: letters in small form, and punctuation after them apart."""
        known, wanted, made = self.known, set(), []
        for word in words:
            stem = word if word.isalpha() else self._stem(word)
            # Anything but letters stays as it is: it may be a special token. Two letters have a small form that depends on their place.
            small = stem if stem.islower() or not stem.isalpha() or "\u03a3" in stem or "\u0130" in stem else stem.lower()
            wanted.add(small)
            if small != word:
                wanted.add(tail := word[len(stem):])
                made.append((word, small, tail))
        self._learn(wanted.difference(known))
        for word, stem, tail in made:
            known[word] = known[stem] + known[tail]

    @staticmethod
    def _stem(word: str) -> str:
        """A word without the punctuation that ends it, which is encoded apart when a letter stands before it.

        The letter must still be one once it is small and normalized: some become a letter and a mark, which joins the punctuation.
        """
        stem = word.rstrip(ENDING_PUNCTUATION)
        return stem if stem.isalpha() and normalize("NFC", stem[-1].lower())[-1].isalpha() else word

    def _learn(self, words: set[str]) -> None:
        import numpy as np

        letters = [w for w in words if w.isalpha() and w == w.lower() and is_normalized("NFC", w)]
        if letters:
            # Plain words are encoded in one text and told apart by the tokens that end a word.
            ids = np.array(self.plain.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            if len(ends) == len(letters):
                raw = ids.tobytes()
                self.known.update((w, raw[a:b]) for w, a, b in zip(letters, [0, *ends[:-1].tolist()], ends.tolist()))
        others = [w for w in words if w not in self.known]
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, dtype="<u4").tobytes()
