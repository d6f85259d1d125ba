"""Byte-pair encoding in linear time, and decoding.

Merging pairs in rank order has exactly one result, and a token sequence is that
result if and only if every two neighbours could stand side by side without a
merge having crossed the border between them.  So instead of replaying merges, the
encoder finds all tokens that start at each position in one pass of an
Aho-Corasick automaton, takes the longest that is compatible with its left
neighbour, and steps back when none is.  Each position is given up at most once.

The vocabulary file is a tokenizer definition in JSON of the kind that lower-cases
text, splits it into letters, single digits and other signs, and marks word
ends with ``</w>``.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

WORD_VOCABULARY = "word_bpe_49k.json"
_SUFFIX, _END = "</w>", "\0"
_NEVER = 1 << 60
_ROWS = 256
_CACHED_WORDS, _CACHED_LENGTH = 200_000, 64
#: These count as blanks for Python's split, but not for the text rules.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def vocabulary_path(folder: str | None = None) -> str:
    """The word-end vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def _byte_signs() -> list[str]:
    """The printable sign that stands for each byte: itself for visible Latin-1 characters, else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


def _remembered(cache: dict[str, list[int]], text: str, encode: Callable[[str], list[int]]) -> list[int]:
    known = cache.get(text)
    if known is None:
        known = encode(text)
        if len(text) <= _CACHED_LENGTH and len(cache) < _CACHED_WORDS:
            cache[text] = known
    return known


class Vocabulary:
    """Tokens, merges and text rules of one tokenizer definition."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_text = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in [*ids.items(), *self.special.items()]:
            self.token_text[i] = token
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.ranks: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            pair = ids[left], ids[right]
            self.ranks[pair] = rank
            self.parts[ids[left + right]] = (rank, *pair)
        self.signs = _byte_signs()
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            text = token[: -len(_SUFFIX)] + _END if token.endswith(_SUFFIX) else token
            if i in self.parts or len(text.rstrip(_END)) == 1:
                self.automaton.add_word(text[::-1], (len(text), i))
        self.automaton.make_automaton()
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.split_words = regex.compile(
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"[^\s", r"[^\p{White_Space}")
        )
        self._fits: dict[tuple[int, int], bool] = {}
        self._words: dict[str, list[int]] = {}
        self._chunks: dict[str, list[int]] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """The tokens that have stood at one edge of ``token``: each with the ranks at which it was made and used up."""
        found, used = [], _NEVER
        while True:
            made = self.parts.get(token, (-1,))
            found.append((token, made[0], used))
            if len(made) == 1:
                return found
            token, used = made[side], made[0]

    def compatible(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border when ``left`` and ``right`` are made next to each other.

        Of two equal merges the left one comes first, hence the uneven comparisons.
        """
        pair = left, right
        if pair not in self._fits:
            self._fits[pair] = not any(
                made_a <= used_b and made_b < used_a and (rank := self.ranks.get((a, b), _NEVER)) < used_a and rank <= used_b and rank < _NEVER
                for a, made_a, used_a in self._edge(left, 2)
                for b, made_b, used_b in self._edge(right, 1)
            )
        return self._fits[pair]

    def encode_signs(self, word: str) -> list[int]:
        """Token ids of one word written in byte signs."""
        word += _END
        size = len(word)
        starting: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, found in self.automaton.iter(word[::-1]):
            starting[~end].append(found)
        tokens: list[int] = []
        ends, given_up, fits = [0], set(), self._fits
        while (at := ends[-1]) < size:
            left = tokens[-1] if tokens else None
            for length, token in starting[at]:
                if at + length in given_up:
                    continue
                fit = left is None or fits.get((left, token))
                if fit or fit is None and self.compatible(left, token):
                    tokens.append(token)
                    ends.append(at + length)
                    break
            else:
                given_up.add(at)
                tokens.pop()
                ends.pop()
        return tokens

    def _encode_word(self, word: str) -> list[int]:
        return self.encode_signs("".join([self.signs[b] for b in word.encode()]))

    def _encode_chunk(self, chunk: str) -> list[int]:
        """Token ids of text without blanks, which may hold several words."""
        return [i for word in self.split_words.findall(chunk) for i in _remembered(self._words, word, self._encode_word)]

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; special tokens written out in it count as such, a null text has none."""
        ids: list[int] = []
        for piece in self.split_special.split(text or "") if self.split_special else [text or ""]:
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            chunks = piece.split() if not _SEPARATORS.search(piece) else self.split_words.findall(piece)
            for chunk in chunks:
                ids += self._chunks.get(chunk) or _remembered(self._chunks, chunk, self._encode_chunk)
        return ids


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)


def _with(batch: pa.RecordBatch, drop: str, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [i for i, c in enumerate(batch.schema.names) if c != drop]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), values], names=[*(batch.schema.names[i] for i in kept), name])


def encode(docs: DataFrame, vocabulary: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``output``, the token ids of the whole text (none for a null text).

    ``vocabulary`` is the path of the tokenizer definition, read here and sent along with the tasks.  An existing column
    named like ``output`` is replaced.
    """
    definition = Path(vocabulary).read_text(encoding="utf-8")
    docs = docs.drop(output) if output != text else docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = _vocabulary(definition)
        for batch in _slices(batches):
            ids = [np.array(vocab.encode(t), np.int32) for t in batch.column(text).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]))
            yield _with(batch, text, output, pa.ListArray.from_arrays(pa.array(ends), values))

    return docs.mapInArrow(run, _schema(docs, text, f"`{output}` array<int>"))


def decode(encoded: DataFrame, vocabulary: str, ids: str = "token_ids", output: str = "text") -> DataFrame:
    """``encoded`` with the column ``ids`` replaced by ``output``: the tokens' texts, separated by blanks.

    All token texts lie in one byte array with a table of offsets, and a batch is decoded by copying ranges of it.
    Word ends stay visible as ``</w>``, special tokens as themselves.
    """
    definition = Path(vocabulary).read_text(encoding="utf-8")
    encoded = encoded.drop(output) if output != ids else encoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [(t + " ").encode() for t in _vocabulary(definition).token_text]
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.cumsum([0, *map(len, texts)])
        for batch in _slices(batches):
            lists = batch.column(ids)
            tokens = lists.flatten().to_numpy(zero_copy_only=False)
            first = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
            lengths = offsets[tokens + 1] - offsets[tokens]
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
            chars = data[np.arange(ends[-1]) + np.repeat(offsets[tokens] - ends[:-1], lengths)].tobytes()
            bounds = ends[first]
            decoded = [chars[a : max(a, b - 1)].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield _with(batch, ids, output, pa.array(decoded, pa.string()))

    return encoded.mapInArrow(run, _schema(encoded, ids, f"`{output}` string"))


def _schema(df: DataFrame, drop: str, more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != drop), more])
