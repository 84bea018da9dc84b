"""How many pieces a unigram tokenizer makes of each text, without making them.

An Aho-Corasick automaton finds every vocabulary piece in a word. One pass over
the matches carries the best score and its piece count to each position.
"""

from __future__ import annotations

import functools
import math

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers; the memory is emptied when full.
REMEMBERED = 1_000_000


def vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with log-probabilities by Zipf's law, as it lists them by frequency."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    own = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), -math.log(rank + 2)) for rank, i in enumerate(own)]


class PieceCounter(dict):
    """Counts as the unigram model of the ``tokenizers`` library does, unknown characters fused.

    On equal scores the longer last piece wins. A character that is no piece costs
    the lowest score less UNKNOWN_PENALTY; a run of them counts once.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        self[word] = n = self.of_word(SPACE + word)
        return n

    def of_word(self, word: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            ends[end].append(match)
        best, count, fused = [0.0], [0], [False]
        for end, matches in enumerate(ends, 1):
            top, size, single = -math.inf, 0, False
            for length, score in matches:
                total = score + best[end - length]
                if total > top or total == top and length > size:
                    top, size = total, length
                if length == 1:
                    single = True
            unknown = not single and self.unknown + best[end - 1] > top
            if unknown:
                top, size = self.unknown + best[end - 1], 1
            best.append(top)
            count.append(count[end - size] + (not (unknown and fused[end - size])))
            fused.append(unknown)
        return count[-1]

    def of_text(self, text: str) -> int:
        """Pieces of a text whose words begin at spaces; 0 for an empty one."""
        if not text:
            return 0
        words = text.replace(" ", SPACE).split(SPACE)
        words = words[1:] if not words[0] else words
        if len(self) > REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, words))


@functools.cache
def counter(path: str) -> PieceCounter:
    return PieceCounter(vocabulary(path))


def piece_count(text: Column, path: str) -> Column:
    """Number of pieces of a text column by the vocabulary file at ``path``, which every machine has."""
    return F.pandas_udf(lambda texts: pd.Series([counter(path).of_text(t or "") for t in texts], dtype="int64"), "long")(text)


def with_piece_count(docs: DataFrame, path: str, text: str = "text", into: str = "n_pieces") -> DataFrame:
    """``docs`` with the piece count of each whole text; null texts count 0."""
    return docs.withColumn(into, piece_count(F.col(text), path))
