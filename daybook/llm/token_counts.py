"""Token counts by a finite-state transducer compiled from a byte-pair vocabulary.

Reading a text character by character, the transducer's transitions say how many tokens each
character adds, or takes back when it merges earlier ones. Word borders bring it back to its start. A chunk of
text so maps each state to another one and a number of tokens; a parallel prefix scan composes the
maps of a long text's chunks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from daybook.llm.common import whole_text
from daybook.sources.tables import read_table

TOKEN_LIMIT = 4096
CHUNK_CHARACTERS = 1 << 16
# What a task remembers: states of the transducer, and counts of words up to a length.
STATES_HELD = 200_000
WORDS_HELD = 400_000
LONGEST_HELD = 40

_SPACE = "▁"  # the vocabulary's sign for a space
_WORDS = re.compile(f"{_SPACE}+[^{_SPACE}]*")


class _State(dict):
    """Transitions by character to (next state, tokens added), made as they are first needed.

    ``starts`` describes what may still grow: for each suffix of the text so far that begins some
    piece, the suffix, the token before it, and how many tokens it has now.
    """

    __slots__ = ("compiler", "starts")
    # States are told apart by identity, whatever transitions are known.
    __eq__, __hash__ = object.__eq__, object.__hash__

    def __init__(self, compiler: Transducer, starts: tuple) -> None:
        super().__init__()
        self.compiler, self.starts = compiler, starts

    def __missing__(self, character: str) -> tuple[_State, int]:
        step = self[character] = self.compiler.step(self.starts, character)
        return step


class Transducer:
    """Counts the tokens that merging by score gives, without merging.

    The last token of a text that ends here is the one piece that stays whole next to the token
    before it; so the tokens of all beginnings of a text follow from one another.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._beginnings = {piece[:n] for piece in scores for n in range(1, len(piece))}
        self._stays_apart = lru_cache(STATES_HELD)(self._merge_apart)
        self.reset()

    def reset(self) -> None:
        self._states: dict[tuple, _State] = {}
        self.start = self._state((("", "", 0),))

    def _state(self, starts: tuple) -> _State:
        if starts not in self._states:
            self._states[starts] = _State(self, starts)
        return self._states[starts]

    def merged(self, text: str) -> list[str]:
        """The text's tokens: always merge the neighbours with the best score, the first of equals."""
        parts = list(text)
        while True:
            scored = [(-self._scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self._scores]
            if not scored:
                return parts
            i = min(scored)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _merge_apart(self, before: str, token: str) -> bool:
        return self.merged(before + token) == ([before, token] if before else [token])

    def step(self, starts: tuple, character: str) -> tuple[_State, int]:
        """The state after one more character, and the tokens that this adds."""
        if len(self._states) > STATES_HELD:
            self._states = {self.start.starts: self.start}
            self.start.clear()  # lets go of all states behind it
        for suffix, before, tokens in starts:  # the longest suffix first
            last = suffix + character
            if (last in self._scores or not suffix) and self._stays_apart(before, last):
                # Characters that the vocabulary lacks become one token for each byte.
                added = (1 if last in self._scores else len(character.encode())) - tokens
                break
        grown = [(s + character, before, n + added) for s, before, n in starts if s + character in self._beginnings]
        return self._state((*grown, ("", last, 0))), added

    def read(self, state: _State, text: str) -> Iterator[tuple[_State, int]]:
        """The state after each character of a part of a word, and the tokens added so far."""
        total = 0
        for character in text:
            state, added = state[character]
            total += added
            yield state, total

    def count(self, word: str) -> int:
        """Tokens of a word that begins with its spaces."""
        state, total = self.start, 0
        for character in word:
            state, added = state[character]
            total += added
        return total


# A state of the transducer, and whether the character before was a space.
Place = tuple[_State, bool]


class StateMap:
    """Where a stretch of text leads from any place, and the tokens that it adds on the way.

    ``read`` finds that for one place; each place is read from once.
    """

    def __init__(self, read: Callable[[Place], tuple[Place, int]]) -> None:
        self._read, self._known = read, {}

    def __call__(self, place: Place) -> tuple[Place, int]:
        if place not in self._known:
            self._known[place] = self._read(place)
        return self._known[place]

    def then(self, following: StateMap) -> StateMap:
        """The map of this stretch and the ``following`` one together."""

        def read(place: Place) -> tuple[Place, int]:
            middle, tokens = self(place)
            end, more = following(middle)
            return end, tokens + more

        return StateMap(read)


class TokenCounter:
    """Token counts of whole texts by a sentencepiece byte-pair model."""

    def __init__(self, path: str) -> None:
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        normal = sentencepiece_model_pb2.ModelProto.SentencePiece.NORMAL
        self.transducer = Transducer({p.piece: p.score for p in model.pieces if p.type == normal})
        self._held: dict[str, int] = {}

    def word(self, word: str) -> int:
        if word in self._held:
            return self._held[word]
        if len(self._held) > WORDS_HELD:
            self._held.clear()
        count = self.transducer.count(word)
        if len(word) <= LONGEST_HELD:
            self._held[word] = count
        return count

    def chunk_map(self, chunk: str) -> StateMap:
        """The map of a chunk, which is read once, from the start state.

        From other states only its first word is read again, and only until both readings agree.
        """
        words = _WORDS.findall(chunk)
        head = chunk[: len(chunk) - sum(map(len, words))]
        # Spaces at the chunk's start may go on with spaces before it, so their word is the head.
        if not head:
            head, words = words[0], words[1:]
        start, reading = self.transducer.start, list(self.transducer.read(self.transducer.start, head))
        complete = sum(map(self.word, words[:-1]))
        last = list(self.transducer.read(start, words[-1]))[-1] if words else None

        def read(place: Place) -> tuple[Place, int]:
            state, after_space = place
            end, tokens = reading[-1]
            if state is not start and (after_space or head[0] != _SPACE):
                for (now, so_far), (same, usual) in zip(self.transducer.read(state, head), reading, strict=True):
                    if now is same:
                        tokens += so_far - usual
                        break
                else:
                    end, tokens = now, so_far
            if last:
                end, tokens = last[0], tokens + complete + last[1]
            return (end, chunk[-1] == _SPACE), tokens

        return StateMap(read)

    def scan(self, maps: list[StateMap]) -> list[StateMap]:
        """Maps of the text up to the end of each chunk, in a logarithmic number of parallel rounds."""
        apart = 1
        while apart < len(maps):
            maps = maps[:apart] + [a.then(b) for a, b in zip(maps, maps[apart:], strict=False)]
            apart *= 2
        return maps

    def running_counts(self, text: str, size: int = CHUNK_CHARACTERS) -> list[int]:
        """Tokens of the text up to the end of each chunk of ``size`` characters."""
        if not text:
            return [0]
        text = _SPACE + text.replace(" ", _SPACE)
        if len(text) <= size:
            return [sum(map(self.word, _WORDS.findall(text)))]
        maps = self.scan([self.chunk_map(text[at : at + size]) for at in range(0, len(text), size)])
        return [stretch((self.transducer.start, False))[1] for stretch in maps]


def count_tokens(documents: DataFrame, model: str | None = None) -> DataFrame:
    """Per row of ``documents``: doc_id, n_bytes, n_tokens and whether these are over the limit.

    Null and empty texts have no tokens. An empty table gives no rows.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(path)
        for texts in batches:
            yield pd.Series([counter.running_counts(text)[-1] for text in texts], dtype="int64")

    text = whole_text()
    counted = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.pandas_udf(count, "long")(text).alias("n_tokens"))
    return counted.select("*", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of each stored document."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
