"""Token ids of whole texts from a word-level BPE tokenizer, at the speed of a dictionary.

The tokenizer's file lower-cases, drops white space and cuts words, digits and
runs of signs apart before it merges bytes, so the ids of a text are the ids of
these pieces, one after another.  Corpora repeat their words: each distinct
piece goes through the ``tokenizers`` library once per task and is looked up
afterwards.  Texts with characters whose normalisation depends on their
neighbours, or that spell a special token, go through the library whole.
"""

from __future__ import annotations

import os
import re

import numpy as np

from sigmanet.llm.memo import Memo

TOKENIZER_FILE = "word_bpe_49k.json"
#: The library gets so many new words at once.
WORDS = 128

#: What is not plain Latin text, in which every character is normalised by itself
#: and has its small letter among _LETTERS.
_NEEDS_LIBRARY = re.compile("[^\t-\r -±´-¸º»¿-įı-ſ‐-‧]")
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
#: The tokenizer's own cut, for such text in lower case: endings, words, single digits, runs of signs.
_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^\s0-9{_LETTERS}]+")


def tokenizer_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes texts to little-endian ``uint32`` ids without special tokens.

    ``max_words`` bounds the memory of the cache; a full cache starts anew.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.max_words = max_words
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each of ``words``, which are pieces of plain text: a text of many costs less than many texts."""
        groups, found = [words[at : at + WORDS] for at in range(0, len(words), WORDS)], []
        for group, encoded in zip(groups, self.library.encode_batch(list(map(" ".join, groups)), add_special_tokens=False)):
            ids = np.array(encoded.ids, dtype="<u4").tobytes()
            ends = (4 * np.searchsorted(encoded.word_ids, np.arange(len(group) + 1))).tolist()
            found += [ids[start:end] for start, end in zip(ends, ends[1:])]
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """One id array per text; an empty text has no ids."""
        whole = [i for i, text in enumerate(texts) if "<|" in text or _NEEDS_LIBRARY.search(text)]
        ids: dict[int, bytes] = dict(zip(whole, self._ids([texts[i] for i in whole]))) if whole else {}
        pieces = {i: _PIECES.findall(text.lower()) for i, text in enumerate(texts) if i not in ids}
        if len(self.known) > self.max_words:
            self.known.clear()
        new = list(set().union(*pieces.values()).difference(self.known))
        self.known.update(zip(new, self._word_ids(new)))
        look = self.known.__getitem__
        ids.update((i, b"".join(map(look, words))) for i, words in pieces.items())
        return [np.frombuffer(ids[i], dtype="<u4") for i in range(len(texts))]


#: ``word_encoder(path)`` is the task's own encoder.
word_encoder = Memo(WordEncoder)
