"""Packing tokenised documents into training sequences, as vector bin packing.

A sequence is a bin with three limits: tokens, segments (pieces of documents) and tokens that bear
loss. An open sequence takes, again and again, the piece that fits and whose demand points most in
the direction of the room that is left (the largest dot product). When nothing fits whole, a piece
is cut to fill the gap. What is left at the end of a task fills no sequence; it is cut into sequences
whose lengths are powers of two, which training batches by length without padding.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import map_batches, text_of

POOL = 2048  # documents that one task considers at a time
CACHED_WORDS = 600_000
_TAIL = re.compile(rb"([a-z]+)([.,;:!?]?)")


class WordEncoder:
    """Token ids of texts, for a tokenizer that never joins text across white space.

    Ids are remembered per word (at most ``CACHED_WORDS`` of them, then the memory starts anew),
    as encoding a word costs many times more than looking it up.
    """

    def __init__(self, tokenizer_json: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.encode_special_tokens = False
        self.plain = [t.value for t in self.tokenizer.model.tokenize("a")] == ["a</w>"]
        self.words: dict[bytes, bytes] = {}

    def _full(self, word: bytes) -> bytes:
        return np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _encode(self, word: bytes) -> bytes:
        # A word of plain letters is one unit of the vocabulary's merges; a closing mark is another.
        if self.plain and (m := _TAIL.fullmatch(word)):
            stem, mark = m.groups()
            ids = self.words.get(stem) if mark else None
            if ids is None:
                ids = np.array([t.id for t in self.tokenizer.model.tokenize(stem.decode())], "<u4").tobytes()
            return ids + self.word(mark, self._full) if mark else ids
        return self._full(word)

    def word(self, word: bytes, how=None) -> bytes:
        if (ids := self.words.get(word)) is None:
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            ids = self.words[word] = (how or self._encode)(word)
        return ids

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        words, known = text.encode().lower().split(), self.words
        return b"".join([known.get(w) or self.word(w) for w in words])


def _encoder(tokenizer_json: bytes, kept={}) -> WordEncoder:
    """One encoder per worker process and tokenizer, so that later tasks find its words."""
    key = zlib.crc32(tokenizer_json)
    if key not in kept:
        kept.clear()
        kept[key] = WordEncoder(tokenizer_json)
    return kept[key]


def fill_sequences(tokens, loss, limits):
    """Assign items to bins; yields lists of ``(item, start, length)``, one list per bin.

    ``tokens`` and ``loss`` give each item's length and how many of its last tokens bear loss.
    """
    cap = np.array(limits, float)
    left, start = np.array(tokens, np.int64), np.zeros(len(tokens), np.int64)
    bearing = np.array(loss, np.int64)

    def demand(i):
        return np.stack([left[i], (left[i] > 0).astype(np.int64), np.minimum(bearing[i], left[i])], -1)

    need = demand(slice(None)).astype(float)
    while left.any():
        room, content = cap.copy(), []
        while room[0] > 0 and room[1] > 0:
            fits = (need[:, 0] <= room[0]) & (need[:, 1] <= room[1]) & (need[:, 2] <= room[2]) & (left > 0)
            if fits.any():
                i = int(np.argmax(np.where(fits, need @ (room / cap**2), -1)))
                n = int(left[i])
            else:
                # Cut the longest piece that has a start which fits.
                free = left - np.minimum(bearing, left)
                most = np.minimum(np.minimum(left, int(room[0])), free + int(room[2]))
                i = int(np.argmax(most * 1e9 + left))
                n = int(most[i])
                if n <= 0:
                    break
            free = int(left[i] - min(bearing[i], left[i]))
            content.append((i, int(start[i]), n))
            room -= (n, 1, max(0, n - free))
            left[i] -= n
            start[i] += n
            need[i] = demand(i)
        yield content


def cut_to_powers(content, max_tokens: int):
    """Cut a sequence that is not full into sequences with powers of two as lengths, the longest first."""
    left = sum(n for _, _, n in content)
    if left == max_tokens:
        return [content]
    pieces, out = list(content)[::-1], []
    while left:
        room = 1 << (left.bit_length() - 1)
        left, part = left - room, []
        while room:
            i, start, n = pieces.pop()
            part.append((i, start, min(n, room)))
            if n > room:
                pieces.append((i, start + room, n - room))
            room -= part[-1][2]
        out.append(part)
    return out


def pack_documents(docs: DataFrame, tokenizer_json: bytes, id_col: str = "doc_id", text_col: str = "text",
                   prompt_col: str | None = None, end_id: int = 1, max_tokens: int = 2048, max_segments: int = 2048,
                   max_loss: int | None = None) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``max_tokens`` tokens.

    A document is its prompt's ids (if ``prompt_col`` is given; these bear no loss), its text's ids
    and ``end_id``. It may be cut; every id lies in exactly one piece. Returns one row per piece:
    the id, ``start`` (ids of the document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id``, ``offset`` (the pieces of a sequence follow each other
    without gaps from 0) and ``loss_tokens``. A sequence holds at most ``max_segments`` pieces and
    ``max_loss`` loss-bearing tokens (by default no tighter than ``max_tokens``). One with fewer tokens than
    ``max_tokens`` has a power of two of them.

    A NULL or empty text is just ``end_id``. Repeated rows are packed once each; a NULL id stays
    NULL. Other columns are ignored, whatever their names. An empty table gives no rows. The
    tokenizer must not join text across white space and must fold A-Z to lower case.
    """
    if max_tokens < 1 or max_segments < 1 or (max_loss is not None and max_loss < 1):
        raise ValueError("every limit of a sequence must be at least 1")
    limits = (max_tokens, max_segments, max_loss or max_tokens)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches):
        encoder = _encoder(shared.value)
        sequence = TaskContext.get().partitionId() << 33

        def pools():
            ids, tokens, loss, size = [], [], [], 0
            for b in batches:
                for i, prompt, text in zip(b["id"], b["prompt"], b["text"], strict=True):
                    asked, said = encoder.ids(prompt) if prompt else b"", encoder.ids(text) + end
                    ids.append(i)
                    tokens.append(asked + said)
                    loss.append(len(said) // 4)
                    size += len(tokens[-1])
                    if len(ids) >= POOL or size > 1 << 26:
                        yield ids, tokens, loss
                        ids, tokens, loss, size = [], [], [], 0
            if ids:
                yield ids, tokens, loss

        for ids, tokens, loss in pools():
            out = {k: [] for k in ("id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "loss_tokens")}
            filled = fill_sequences([len(t) // 4 for t in tokens], loss, limits)
            for content in (part for whole in filled for part in cut_to_powers(whole, max_tokens)):
                offset = 0
                for i, start, n in content:
                    total = len(tokens[i]) // 4
                    for name, value in (("id", ids[i]), ("start", start), ("length", n),
                                        ("ids", tokens[i][4 * start:4 * (start + n)]), ("doc_tokens", total),
                                        ("sequence_id", sequence), ("offset", offset),
                                        ("loss_tokens", max(0, start + n - max(start, total - loss[i])))):
                        out[name].append(value)
                    offset += n
                sequence += 1
            yield out

    prompt = text_of(prompt_col) if prompt_col else F.lit("")
    rows = docs.select(F.col(id_col).alias("id"), prompt.alias("prompt"), text_of(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(rows, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, "
                             "offset long, loss_tokens long", pack).withColumnRenamed("id", id_col)
