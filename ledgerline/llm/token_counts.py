"""Counting the tokens of texts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word.  Going through their ends in order,
the best score up to each character is kept with its number of pieces.  Of equal scores the one whose
last piece starts first stays, as in the tokenizers that use such vocabularies.  A character that is no
piece costs ten less than the lowest score and counts as its UTF-8 bytes.

Spaces become U+2581, and one is put before the text.  No piece crosses the start of a run of spaces or
a line break, so words are counted on their own and their results are kept for the next time.

Null and empty texts have no tokens and a score of 0.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .common import compiled, segments, shipped

SPACE = "▁"
WORD = re.compile(r" *[^ \n]+|\n| +")


def read_pieces(path: str) -> dict[str, float]:
    """The ordinary pieces and scores of a sentencepiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    other = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not other(i)}


class Counter(dict):
    """(tokens, score) of each word met before; holds a bounded number of them."""

    def __init__(self, pieces: dict[str, float], most: int = 500_000):
        crossing = [p for p in pieces if "\n" in p or SPACE in p.lstrip(SPACE)]
        if crossing:
            raise ValueError(f"pieces that go on after a space or line break aren't supported: {crossing[:3]}")
        self.most, self.unknown = most, min(pieces.values()) - 10
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.single = {piece for piece in pieces if len(piece) == 1}

    def __missing__(self, word: str) -> tuple[int, float]:
        text = word.replace(" ", SPACE)
        found: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, match in self.pieces.iter(text):
            found[end].append(match)
        best = [(0, 0.0)]
        for end, char in enumerate(text):
            if char not in self.single:
                found[end].append((1, self.unknown))
            top = None
            for length, score in sorted(found[end], reverse=True):  # the longest starts first
                tokens, before = best[end + 1 - length]
                if top is None or before + score > top[1]:
                    top = (tokens + (1 if length > 1 or char in self.single else len(char.encode("utf-8", "surrogatepass"))), before + score)
            best.append(top)
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = best[-1]
        return best[-1]

    def count(self, text: str | None) -> tuple[int, float]:
        tokens, total = 0, 0.0
        for i, part in enumerate(segments(text or "")):
            words = WORD.findall(part if i or not part else " " + part)
            if words:
                n, score = np.array(list(map(self.__getitem__, words))).sum(axis=0)
                tokens, total = tokens + int(n), total + float(score)
        return tokens, total


def token_count(spark: SparkSession, pieces: dict[str, float], text: Column) -> Column:
    """A struct of ``n_tokens`` and ``score`` for each text."""
    shared = shipped(spark, {"pieces": pieces})

    @F.pandas_udf("n_tokens long, score double")
    def count(texts: pd.Series) -> pd.DataFrame:
        counter = compiled(shared, lambda vocabulary: Counter(vocabulary["pieces"]))
        return pd.DataFrame([counter.count(x) for x in texts.tolist()], columns=["n_tokens", "score"])

    return count(text)
