"""How many tokens a text has in a byte-level BPE vocabulary.

Most of a text consists of words that the vocabulary holds whole. So the vocabulary is tried
out once, before any text is read: each of its strings that is a single pre-token (a word with
its leading space, a number, a run of signs or white space) and that the tokenizer encodes as
one token counts 1 from then on. Texts are cut into pre-tokens, those in the table are only
looked up, and merges run for the rest alone.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The pre-tokens of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Between a letter and a space with a letter after it, two pre-tokens always part.
_SEAM = regex.compile(r"(?<=\p{L})(?= \p{L})")
_SLICE = 1 << 20  # characters of a text whose pre-tokens are held at a time
_REMEMBERED = 500_000  # merged pre-tokens whose counts a worker keeps


class Counter(dict):
    """Tokens of each pre-token seen; a missing one is merged when it is asked for."""

    def __init__(self, definition: str, whole: frozenset[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole = whole
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [str(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> int:
        if not piece.isascii() and any(unicodedata.category(c) == "Cn" for c in piece):
            # Too new a character: the tokenizer may take it for a letter where PRE_TOKEN doesn't.
            raise LookupError(piece)
        n = self.merged(piece)
        if len(self) - len(self.whole) < _REMEMBERED and len(piece) < 100:
            self[piece] = n
        return n

    def merged(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(t in text for t in self.added):
            return self.merged(text)
        try:
            return sum(sum(map(self.__getitem__, PRE_TOKEN.findall(part))) for part in slices(text))
        except LookupError:
            return self.merged(text)


def slices(text: str) -> Iterator[str]:
    """The text in parts of about a million characters, cut where two pre-tokens part."""
    start = 0
    while len(text) - start > _SLICE:
        seam = _SEAM.search(text, start + _SLICE)
        if seam is None:
            break
        yield text[start:seam.start()]
        start = seam.start()
    yield text[start:] if start else text


def whole_tokens(definition: str) -> frozenset[str]:
    """The strings of the vocabulary that are one pre-token and encode alone as one token."""
    kind = json.loads(definition)
    split = kind["pre_tokenizer"] or {}
    if (kind["model"]["type"], split.get("type"), split.get("use_regex"), split.get("add_prefix_space"),
            kind["normalizer"]) != ("BPE", "ByteLevel", True, False, None):
        raise ValueError("needs a byte-level BPE vocabulary with the usual pre-tokens and no normalizer")
    tokenizer = Tokenizer.from_str(definition)
    strings = (tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size()))
    single = [s for s in strings if PRE_TOKEN.fullmatch(s) and PRE_TOKEN.findall(s) == [s]
              and not any(unicodedata.category(c) == "Cn" for c in s)]
    return frozenset(s for s, e in zip(single, tokenizer.encode_batch(single, add_special_tokens=False), strict=True)
                     if len(e.ids) == 1)


@functools.lru_cache(maxsize=2)
def _counter(definition: str, whole: frozenset[str]) -> Counter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the machine's cores
    return Counter(definition, whole)


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of ``text`` without begin, end or other tokens that a model would add; 0 for null.

    ``vocabulary`` is the path of a tokenizer file, read once where the query is planned. Special
    strings that stand in a text, such as an end mark, count as the tokenizer takes them: one
    token each. Texts of any length are counted in full.
    """
    with open(vocabulary, encoding="utf-8") as f:
        definition = f.read()
    whole = whole_tokens(definition)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(definition, whole)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)
