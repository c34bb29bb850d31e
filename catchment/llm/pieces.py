"""Cutting texts into pieces that a tokenizer encodes independently of each other.

Byte-level tokenizers split a text at white space, keeping one space in front of a word.  Cutting
there and nowhere else leaves every finer rule (letters, numbers, punctuation, contractions) to the
tokenizer, so the pieces' tokens are exactly the text's tokens.  The pattern means the same to Java
and to Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import numpy as np

# The code points with the Unicode property White_Space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def piece_pattern(special: list[str]) -> str:
    """White space before a special string stays whole, since the tokenizer cuts the text there."""
    before = "".join(f"[{WHITE}]+(?={re.escape(s)})|" for s in special)
    return f"{before} ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"


def special_strings(tokenizer_file: str) -> list[str]:
    """The strings that the tokenizer recognises in a text before it splits it."""
    from tokenizers import Tokenizer

    added = Tokenizer.from_file(tokenizer_file).get_added_tokens_decoder().values()
    return [t.content for t in added]


class PieceIds(dict):
    """Token ids of many distinct pieces in one flat array, encoded once per worker.

    Looking a piece up gives its number; unseen pieces get the next one and are encoded together by
    ``encode``, which takes a list of pieces and returns their ids end to end and the count of each.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], most: int = 1_000_000):
        super().__init__()
        self.encode, self.most = encode, most
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new: list = []
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, piece):
        number = self[piece] = len(self)
        self.new.append(piece)
        return number

    def texts(self, pieces: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as lists of pieces, end to end, and the offsets of each text."""
        if len(self) > self.most:
            self.reset()
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(pieces)), np.int64, sum(map(len, pieces)))
        if self.new:
            ids, lengths = self.encode(self.new)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.new = []
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[numbers] - (ends - lengths), lengths)
        at += np.arange(len(at))
        texts = np.cumsum([0, *map(len, pieces)])
        return self.ids[at], np.append(0, ends)[texts]
