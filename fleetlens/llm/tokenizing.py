"""Token ids of whole texts from public tokenizer files."""

from __future__ import annotations

import base64
import os
import re
import string

import numpy as np

#: How byte-level rank files split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters at which Python splits words and tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Ids under a tokenizer that drops white space, with the ids of recent words kept.

    Such a tokenizer never joins characters across white space, so a text's ids are those of its words
    in a row.  Nor does it join letters or digits with the punctuation after them, and it lowers case, so
    a new word is looked up again without either.  At most about `kept_words` words are held.
    """

    def __init__(self, definition: str, kept_words: int = 600_000) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._kept_words = kept_words
        self._ids: dict[str, bytes] = {}

    def _direct(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _learn(self, words: set[str]) -> None:
        """Keep the ids of words, encoding only stems not met before."""
        known = self._ids
        if len(known) > self._kept_words:
            known.clear()
        parts: dict[str, tuple[str, str]] = {}
        for word in words:
            stem = word.rstrip(string.punctuation)
            if not stem[-1:].lower()[-1:].isalnum() or "<|" in word:  # a special token's text is one token
                parts[word] = word, ""
            else:  # up to this letter, lowering case commutes with the tokenizer's normal form
                parts[word] = stem.lower() if max(stem) < "\u0130" else stem, word[len(stem) :]
        new = list({part for pair in parts.values() for part in pair if part and part not in known})
        known.update(zip(new, self._direct(new), strict=True))
        known[""] = b""
        for word, (stem, tail) in parts.items():
            known[word] = known[stem] + known[tail]

    def encode(self, text: str | None) -> np.ndarray:
        """Unsigned 32-bit ids of a text; none for a missing one."""
        if not text:
            return np.empty(0, dtype="<u4")
        if _SEPARATORS.search(text):
            return np.frombuffer(self._direct([text])[0], dtype="<u4")
        words = text.split()
        known = self._ids
        try:
            return np.frombuffer(b"".join([known[w] for w in words]), dtype="<u4")
        except KeyError:
            self._learn({w for w in words if w not in known} if len(known) <= self._kept_words else set(words))
            return np.frombuffer(b"".join([known[w] for w in words]), dtype="<u4")


def byte_tokenizer(ranks: bytes):
    """Lossless byte-level tokenizer from the content of a rank file: one base64 token and id a line."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
