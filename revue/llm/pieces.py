"""Encode texts into SentencePiece ids by sampling, and decode them without loss.

A text can be cut into vocabulary pieces in many ways. Each way has a probability, the
product of its pieces' probabilities to the power of ``sharpness``. Forward filtering adds up
the probabilities of all ways to reach each position; backward sampling then draws one way
from the end. The draws depend on a row's key and the seed alone, so a rerun cuts every text
alike, and another seed cuts it anew.

Vocabularies with merge ranks instead of probabilities get ``1 / (rank + 1)`` (Zipf's law).
Pieces stand for bytes, with a space where the vocabulary has its space mark. Any byte
has a piece of its own in case no other piece fits, so decoding returns the very text.
No piece runs past the end of a word, so equal words share their lattice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revue.llm.text import mix, span_hashes

_STEP = np.uint64(0x9E3779B97F4A7C15)
_TOGETHER = 2_000_000  # bytes of text whose lattices are built at a time
_END = 256  # stands after each word's last byte


@dataclass
class Vocabulary:
    """``surface``: each id's bytes, b"" for control ids. ``score``: its log-probability."""

    surface: list[bytes]
    score: list[float]
    _trie: tuple | None = field(default=None, repr=False)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file with byte pieces."""
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        surface, score = [], []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                surface.append(bytes([int(piece[3:5], 16)]))
                score.append(-20.0)
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                surface.append(b"")
                score.append(-np.inf)
            else:
                surface.append(piece.replace("▁", " ").encode())
                score.append(model.get_score(i))
        ranked = min(s for s in score if np.isfinite(s)) < -1000
        return cls(surface, [-float(np.log(1 - s)) if ranked and s > -np.inf and s != -20.0 else s for s in score])

    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """``step[node, byte]``: the next node, 0 for none; ``piece[node]``: the id that ends there, or -1."""
        if self._trie is None:
            after: list[dict[int, int]] = [{}, {}]
            ends: dict[int, int] = {}
            for i, piece in enumerate(self.surface):
                node = 1
                for byte in piece:
                    if byte not in after[node]:
                        after[node][byte] = len(after)
                        after.append({})
                    node = after[node][byte]
                if piece and (node not in ends or self.score[ends[node]] < self.score[i]):
                    ends[node] = i
            step = np.zeros((len(after), 257), dtype=np.int32)
            for node, ways in enumerate(after):
                step[node, list(ways)] = list(ways.values())
            piece = np.full(len(after), -1, dtype=np.int32)
            piece[list(ends)] = list(ends.values())
            self._trie = step, piece
        return self._trie

    def __getstate__(self) -> dict:
        return {"surface": self.surface, "score": self.score, "_trie": None}

    def decode(self, ids: Sequence[int]) -> str:
        return b"".join([self.surface[i] for i in ids]).decode("utf-8", "surrogatepass")

    def sample(self, texts: list[str], keys: np.ndarray, sharpness: float = 1.0) -> list[np.ndarray]:
        """One sampled segmentation, an array of ids, for each text; ``keys`` are 64-bit integers."""
        raw = [t.encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        if not len(data):
            return [np.zeros(0, dtype=np.int32) for _ in texts]
        sizes = np.array([len(x) for x in raw])
        borders = np.cumsum(sizes)
        # A word begins at a space after something else, and at the start of a text.
        begins = np.zeros(len(data), dtype=bool)
        begins[1:] = (data[1:] == 32) & (data[:-1] != 32)
        begins[(borders - sizes)[sizes > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        _, shown, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        last, choice, ids = self._lattice(data, starts[shown], ends[shown], sharpness)

        text = np.searchsorted(borders, starts, side="right")
        first = np.searchsorted(text, np.arange(len(texts)))
        state = mix(keys.astype(np.int64).view(np.uint64)[text] + (np.arange(len(word)) - first[text]).astype(np.uint64) * _STEP)
        place, left = last[word], (ends - starts).copy()
        active, drawn, steps = np.arange(len(word)), [], np.zeros(len(word), dtype=np.int64)
        while len(active):
            state = mix(state + _STEP)
            u = ((state >> np.uint64(40)) / float(1 << 24)).astype(np.float32)
            length = (choice[place] <= u[:, None]).sum(axis=1)
            drawn.append((active, ids[place, length]))
            steps[active] += 1
            place, left = place - length - 1, left - length - 1
            on = left > 0
            active, state, place, left = active[on], state[on], place[on], left[on]
        until = np.cumsum(steps)
        out = np.empty(until[-1], dtype=np.int32)
        for k, (which, found) in enumerate(drawn):
            out[until[which] - 1 - k] = found
        cuts = np.append(0, until)[np.searchsorted(starts, borders[:-1])]
        return np.split(out, cuts)

    def _lattice(self, data, starts, ends, sharpness):
        """For each position of each word: cumulated probabilities of the lengths, and the ids, of
        the pieces that end there. Returns each word's last position and the two tables."""
        step, piece = self.trie()
        score = np.append(np.array(self.score) * sharpness, -np.inf)
        sizes = ends - starts
        last = np.cumsum(sizes + 1) - 1
        depth = np.arange(last[-1] + 1) - np.repeat(last - sizes, sizes + 1)
        symbol = np.full(len(depth), _END, dtype=np.int64)
        inner = np.ones(len(depth), dtype=bool)
        inner[last] = False
        symbol[inner] = data[np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())]
        at, node, arcs = np.flatnonzero(inner), None, []
        while len(at):
            node = step[1 if node is None else node, symbol[at + len(arcs)]]
            at, node = at[node > 0], node[node > 0]
            arcs.append((at, piece[node]))
        ids = np.full((len(depth), len(arcs)), -1, dtype=np.int32)
        for k, (at, found) in enumerate(arcs):
            ids[at + k + 1, k] = found
        reach, choice = np.zeros(len(depth)), np.ones((len(depth), len(arcs)), dtype=np.float32)
        order = np.argsort(depth, kind="stable")
        cuts = np.searchsorted(depth[order], np.arange(1, depth.max() + 2))
        back = np.arange(1, len(arcs) + 1)
        for k in range(len(cuts) - 1):
            here = order[cuts[k]:cuts[k + 1]]
            n = min(k + 1, len(arcs))
            ways = reach[here[:, None] - back[:n]] + score[ids[here, :n]]
            most = ways.max(axis=1)
            total = np.exp(ways - most[:, None]).cumsum(axis=1)
            reach[here] = most + np.log(total[:, -1])
            choice[here, :n] = total / total[:, -1:]
        # The last possible length gets all that rounding leaves, so a draw always finds a piece.
        possible = ids >= 0
        final = len(arcs) - 1 - possible[:, ::-1].argmax(axis=1)
        choice[np.arange(len(arcs)) >= final[:, None]] = 2
        return last, choice, ids


def encode(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text",
           seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """For each document: ``key``, ``pieces`` (ids), ``n_pieces`` and ``lossless``, whether
    decoding gave the text back. Null text has null pieces; empty text has none. Equal rows are
    cut alike.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = batch["text"].fillna("").str.len().cumsum() // _TOGETHER
            for _, some in batch.groupby(part.to_numpy()):
                texts = some["text"].fillna("").tolist()
                found = vocabulary.sample(texts, some["draw"].to_numpy(), sharpness)
                null = some["text"].isna()
                yield pd.DataFrame({
                    key: some[key], "pieces": [None if n else x for x, n in zip(found, null, strict=True)],
                    "n_pieces": [len(x) for x in found],
                    "lossless": [vocabulary.decode(x.tolist()) == t for x, t in zip(found, texts, strict=True)]})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"), F.xxhash64(F.lit(seed), F.col(key).cast("string")).alias("draw"))
    return rows.mapInPandas(cut, f"`{key}` {kind}, pieces array<int>, n_pieces long, lossless boolean")
