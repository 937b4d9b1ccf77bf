"""Fast byte-level BPE encoding of whole texts with a cache of words.

A space between two other characters always starts a new token in this kind of
vocabulary, so a text is cut there and each distinct word is encoded once. Ids are
those that the ``tokenizers`` library gives for the same file.
"""

from __future__ import annotations

import json
import os
from array import array

import tiktoken

#: Pre-tokens of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WideSpace(Exception):
    """A space stands beside other white space, where a text cannot be cut."""


def default_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class SubwordEncoder(dict):
    """Maps a word (without the space before it) to its ids as little-endian 32-bit bytes."""

    def __init__(self, vocabulary: str, most_words: int = 300_000):
        """``vocabulary``: the text of a byte-level BPE ``tokenizer.json``."""
        spec = json.loads(vocabulary)
        special = {t["content"] for t in spec.get("added_tokens", [])}
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self.bpe = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.size = max(spec["model"]["vocab"].values()) + 1
        self.most_words = most_words

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise WideSpace
        ids = array("I", self.bpe.encode_ordinary(" " + word)).tobytes()
        if len(word) < 40:
            if len(self) >= self.most_words:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as consecutive little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        if rest and first and not first[-1].isspace():
            try:
                return array("I", self.bpe.encode_ordinary(first)).tobytes() + b"".join(map(self.__getitem__, rest))
            except WideSpace:
                pass
        return array("I", self.bpe.encode_ordinary(text)).tobytes()


_encoders: dict[int, SubwordEncoder] = {}


def encoder(vocabulary: str) -> SubwordEncoder:
    """The encoder of this Python process for a vocabulary."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = SubwordEncoder(vocabulary)
    return _encoders[key]
