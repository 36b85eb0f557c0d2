"""Byte-pair encoding and decoding as streaming transducers.

The encoder reads a word from left to right through a bounded buffer. How far to the right a decision can depend on
text not yet read follows from the merge list alone: a merge can only be prevented by an earlier merge that
takes its right part, which in turn can only be prevented by a still earlier one. The longest such chain gives
the lookahead. Tokens that end at least that far before the end of the buffer are final and are emitted; the
buffer then continues from there, so memory does not grow with the length of a word.

The decoder maps ids to bytes and bytes to text with an incremental UTF-8 state machine.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.byte_tokens import ids_to_bytes, load_tokenizer
from ledgerlens.llm.tables import id_and_text, slices

#: The word split of the vocabulary for plain ASCII text; other text is split by the tokenizer file's own rules.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
#: White space as the vocabulary's rules have it; str.split also cuts at the four ASCII separators.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def sufficient_lookahead(merges: list[tuple[str, str]], length=len) -> int:
    """Symbols to the right of a token that can still change it, for a merge list in order of priority."""
    reach: dict[str, int] = {}  # by left part: the longest chain that starts with a merge seen so far
    longest = 0
    for left, right in merges:
        inner = max((reach.get(right[i:], 0) for i in range(len(right))), default=0)
        chain = length(left) + length(right) + inner
        reach[left] = max(reach.get(left, 0), chain)
        longest = max(longest, chain)
    return longest


class MergeTransducer:
    """Applies a merge list to one word; long words stream through a buffer of `step` plus the lookahead."""

    def __init__(self, merges: list[tuple[str, str]], end_of_word: str = "", step: int = 256):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.end_of_word = end_of_word
        self.step = max(step, *(len(a + b) for a, b in merges))  # else a long token would never be final
        self.lookahead = sufficient_lookahead(merges, lambda s: len(s.removesuffix(end_of_word)) if end_of_word else len(s))

    def merge(self, symbols: list[str]) -> list[str]:
        """Merges the pair of highest priority, leftmost first, until none is left."""
        rank, none = self.ranks.get, len(self.ranks)
        pairs = [rank(pair, none) for pair in zip(symbols, symbols[1:])]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            symbols[i: i + 2] = [symbols[i] + symbols[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank((symbols[i - 1], symbols[i]), none)
            if i < len(pairs):
                pairs[i] = rank((symbols[i], symbols[i + 1]), none)
        return symbols

    def tokens(self, word: str) -> Iterator[str]:
        start, size = 0, self.step + self.lookahead
        while len(word) - start > size:
            stable = start + self.step
            for token in self.merge(list(word[start: start + size])):
                if start + len(token) > stable:
                    break
                yield token
                start += len(token)
        rest = list(word[start:])
        if rest:
            rest[-1] += self.end_of_word
            yield from self.merge(rest)


class WordCache(dict):
    """Maps a stretch of text without white space to its ids; starts afresh beyond `limit` entries."""

    def __init__(self, tokenizer_file: str, limit: int = 400_000):
        super().__init__()
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.tokenizer = load_tokenizer(tokenizer_file)
        self.transducer = MergeTransducer(merges, model["end_of_word_suffix"] or "")
        self.vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.limit = limit
        self.words: dict[str, list[int]] = {}

    def word(self, word: str) -> list[int]:
        found = self.words.get(word)
        if found is None:
            found = [self.vocabulary[token] for token in self.transducer.tokens(word)]
            if len(word) <= 40:
                if len(self.words) >= self.limit:
                    self.words.clear()
                self.words[word] = found
        return found

    def __missing__(self, stretch: str) -> bytes:
        ids: list[int] = []
        for part in self.cut_special.split(stretch) if self.cut_special else [stretch]:
            if part in self.special:
                ids.append(self.special[part])
            elif part.isascii() and part.isprintable():
                for word in ASCII_WORDS.findall(part.lower()):
                    ids += self.word(word)
            elif part:
                plain = self.tokenizer.normalizer.normalize_str(part)
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain):
                    ids += self.word(word)
        found = ids_to_bytes(ids)
        if len(stretch) <= 60:
            if len(self) >= self.limit:
                self.clear()
            self[stretch] = found
        return found

    def of_text(self, text: str) -> bytes:
        stretches = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, stretches))


@lru_cache(maxsize=2)
def worker_words(tokenizer_file: str) -> WordCache:
    """The cache of this Python worker, which later tasks of the worker find filled."""
    return WordCache(tokenizer_file)


def encode_texts(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and ids (binary, little-endian unsigned 32-bit).

    Text is lower-cased and its white space dropped, as the vocabulary has words with an end mark. A null or empty text has
    no ids.
    """
    def encode(batches):
        cache = worker_words(tokenizer_file)
        for rows in slices(batches):
            ids = [cache.of_text(text or "") for text in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    kept = id_and_text(documents, id_col, text_col)
    return kept.mapInArrow(encode, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, ids binary")


def token_bytes(tokenizer_file: str) -> list[bytes]:
    """The text of each id in UTF-8."""
    tokenizer = load_tokenizer(tokenizer_file)
    size = tokenizer.get_vocab_size(with_added_tokens=True)
    return [(tokenizer.id_to_token(i) or "").encode() for i in range(size)]


def decode_stream(ids: np.ndarray, table: list[bytes], separator: bytes = b" ", step: int = 65_536) -> Iterator[str]:
    """The decoded text in parts; a character whose bytes span two parts comes with the second."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for start in range(0, len(ids), step):
        part = separator.join(map(table.__getitem__, ids[start: start + step].tolist()))
        yield state.decode(separator + part if start else part)
    yield state.decode(b"", final=True)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds the decoded `text` to rows of doc_id and ids: token texts in order, with a blank between tokens."""
    def decode(batches):
        table = token_bytes(tokenizer_file)  # one entry per id
        for rows in slices(batches):
            texts = ["".join(decode_stream(np.frombuffer(ids, dtype="<u4"), table)) for ids in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "text"])

    kept = encoded.select("doc_id", "ids")
    return kept.mapInArrow(decode, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
