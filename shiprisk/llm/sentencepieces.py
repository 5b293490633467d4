"""SentencePiece encoding and decoding of whole batches, by a suffix index.

The distinct space-led parts of a batch are laid end to end, and all suffixes of this text
are sorted by their first eight bytes. Binary search then finds each piece of the vocabulary
at all its places at once. The places are edges from one position to another; they are
relaxed in the order of their end.

In byte-pair models an edge extends a path only if its piece may follow the path's last
piece: merging the two pieces' text by the model's ranks must give just these two. For each
position one path remains, and it is the encoding that merging step by step gives.

Relaxing takes a step for each byte of the longest part, so runs of spaces and very long words
are merged on their own, with the open merges in a heap.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shiprisk.llm.tables import read_table
from shiprisk.llm.word_tokens import KNOWN_PIECES, in_place
from shiprisk.llm.words import Words, hash_ranges, mix, slices, text_bytes

SPACE_MARK = "▁"
_UNKNOWN = -2
_SLOTS = 1 << 21
#: Parts that share one suffix index, which takes about 2 KB of memory for each.
INDEXED_PARTS = 40_000
#: Bytes of a part from which it is merged on its own.
LONG_PART = 1000


class PieceModel:
    """A byte-pair SentencePiece model with byte fallback and without text normalisation."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = model.vocab_size()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.piece = {i: model.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in plain}
        self.rank = {p: (-model.get_score(i), i) for i, p in self.piece.items()}
        self.bodies = [self.piece.get(i, b"") for i in range(n)]
        for b, i in enumerate(self.byte_ids):
            self.bodies[i] = bytes([b])
        # Pieces in the order of their bytes, with the range of leading eight bytes that each covers.
        self.ids = np.array(plain)
        self.size = np.array([len(self.piece[i]) for i in plain])
        padded = np.frombuffer(b"".join(self.piece[i].ljust(64, b"\0") for i in plain), ">u8").reshape(-1, 8)
        self.words = padded.astype(np.uint64)
        self.lengths = np.array([len(b) for b in self.bodies])
        self.pairs = np.full(_SLOTS, -1, np.int64)
        self.known: dict[int, bytes] = {}

    def merge(self, text: bytes) -> list[int]:
        """Ids of a short text by merging the best-ranked neighbours, leftmost first; -1 for unknown characters."""
        parts = [c.encode() for c in text.decode()]
        if len(parts) > 16:
            parts = self._merge_by_heap(parts)
        while len(parts) > 1:
            best = min(((self.rank[p][0], i) for i, p in enumerate(map(b"".join, zip(parts, parts[1:], strict=False))) if p in self.rank), default=None)
            if best is None:
                break
            i = best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.rank[p][1] if p in self.rank else -1 for p in parts]

    def _merge_by_heap(self, parts: list[bytes]) -> list[bytes]:
        """The pieces that ``parts`` merge into. Merged parts are emptied, and links skip them."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(self.rank[p][0], i, p) for i, p in enumerate(map(b"".join, zip(parts, parts[1:], strict=False))) if p in self.rank]
        heapq.heapify(heap)
        while heap:
            _, i, piece = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j == len(parts) or parts[i] + parts[j] != piece:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = piece, b"", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(parts) and (p := parts[a] + parts[after[a]]) in self.rank:
                    heapq.heappush(heap, (self.rank[p][0], a, p))
        return [p for p in parts if p]

    def may_follow(self, last: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each ``piece`` can stand after ``last`` (a negative one follows and precedes anything)."""
        out = (last < 0) | (piece < 0)
        ask = np.flatnonzero(~out)
        pair = last[ask] * len(self.bodies) + piece[ask]
        slot = (mix(pair.astype(np.uint64)) & np.uint64(_SLOTS - 1)).astype(np.int64)
        found = self.pairs[slot]
        new = np.flatnonzero(found >> 1 != pair)
        if len(new):
            kinds, back = np.unique(pair[new], return_inverse=True)
            split = [divmod(p, len(self.bodies)) for p in kinds.tolist()]
            fits = np.array([self.merge(self.bodies[a] + self.bodies[b]) == [a, b] for a, b in split], np.int64)
            found[new] = (kinds << 1 | fits)[back]
            self.pairs[slot[new]] = found[new]
        out[ask] = found & 1 == 1
        return out

    def encode_parts(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each part, as uint32 bytes. A part has spaces at its start only."""
        text = np.frombuffer(b"\0".join(parts) + b"\0" * 65, np.uint8)
        n = len(text) - 64
        lead = np.zeros(n + 56, np.uint64)
        for k in range(8):
            lead |= text[k : k + n + 56].astype(np.uint64) << np.uint64(56 - 8 * k)
        order = np.argsort(lead[:n])
        ranked = lead[:n][order]
        free = np.uint64(8) * np.maximum(8 - self.size, 0).astype(np.uint64)
        low = np.searchsorted(ranked, self.words[:, 0])
        high = np.searchsorted(ranked, self.words[:, 0] | (np.uint64(1) << free) - np.uint64(1), "right")
        count = high - low
        piece = np.repeat(np.arange(len(count)), count)
        start = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(piece))]
        right = np.ones(len(piece), bool)
        long = np.flatnonzero(self.size[piece] > 8)
        for k in range(1, 8):  # compare the rest of longer pieces
            long = long[self.size[piece[long]] > 8 * k]
            drop = np.uint64(8) * np.maximum(8 * (k + 1) - self.size[piece[long]], 0).astype(np.uint64)
            right[long] &= lead[np.minimum(start[long] + 8 * k, n + 55)] >> drop == self.words[piece[long], k] >> drop
        start, piece = start[right], piece[right]
        size, piece = self.size[piece], self.ids[piece]

        # Characters without a piece of their own are edges too, written as bytes later.
        first = np.flatnonzero((text[:n] & 0xC0 != 0x80) & (text[:n] != 0))
        width = np.array([1, 2, 3, 4])[np.searchsorted([0xC0, 0xE0, 0xF0], text[first], "right")]
        single = np.zeros(n, bool)
        single[start[size == 1 + np.searchsorted([0xC0, 0xE0, 0xF0], text[start], "right")]] = True
        lost = ~single[first]
        start, size = np.concatenate([start, first[lost]]), np.concatenate([size, width[lost]])
        piece = np.concatenate([piece, np.full(lost.sum(), _UNKNOWN)])

        # Relax by end position, in all parts at the same time.
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        begin = np.cumsum(sizes + 1) - sizes - 1
        offset = start + size - np.repeat(begin, sizes + 1)[np.minimum(start, n - 1)]
        order = np.argsort(offset, kind="stable")
        start, size, piece = start[order], size[order], piece[order]
        steps = np.searchsorted(offset[order], np.arange(1, sizes.max(initial=0) + 2))
        last, step = np.full(n + 1, -9), np.zeros(n + 1, np.int64)
        last[begin] = -1
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            before = last[start[a:b]]
            good = a + np.flatnonzero(before > -9)
            good = good[self.may_follow(last[start[good]], piece[good])]
            last[start[good] + size[good]], step[start[good] + size[good]] = piece[good], size[good]

        # Walk back from the end of each part.
        at, part, walked = begin + sizes, np.arange(len(parts)), []
        while len(part := part[more := at > begin[part]]):
            at = at[more]
            walked.append((part, at - step[at], last[at], step[at]))
            at = at - step[at]
        if not walked:
            return [b""] * len(parts)
        part, at, ids, width = (np.concatenate(x[::-1]) for x in zip(*walked, strict=True))
        order = np.argsort(part, kind="stable")
        part, at, ids, width = part[order], at[order], ids[order], width[order]
        times = np.where(ids == _UNKNOWN, width, 1)
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        unknown = np.repeat(ids == _UNKNOWN, times)
        out = np.where(unknown, self.byte_ids[text[np.repeat(at, times) + within]], np.repeat(ids, times)).astype(np.uint32)
        edge = np.searchsorted(np.repeat(part, times), np.arange(len(parts) + 1)).tolist()
        return [out[a:b].tobytes() for a, b in zip(edge[:-1], edge[1:], strict=True)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and each text's bounds. NULL and empty texts have none."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE_MARK, " ")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        data, offsets = text_bytes(texts)
        begins = (data == 32) & (np.concatenate([[0], data[:-1]]) != 32)
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(begins)
        w = Words(data, offsets, start, np.append(start[1:], len(data)), np.searchsorted(start, offsets))
        kind, hashes = pd.factorize(hash_ranges(data, offsets, w.start, w.end))
        first = np.flatnonzero(np.diff(np.maximum.accumulate(kind), prepend=-1))
        keys, body = hashes.tolist(), data.tobytes()
        found = [self.known.get(k) for k in keys]
        new = [i for i, ids in enumerate(found) if ids is None]
        parts = [body[w.start[i] : w.end[i]] for i in first[new]]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        # Runs of spaces have pieces of equal rank, and a zero byte would end a part: merge these alone, like long ones.
        odd = [part.startswith(b"  ") or len(part) > LONG_PART or b"\0" in part for part in parts]
        plain = [part for part, alone in zip(parts, odd, strict=True) if not alone]
        encoded = (ids for at in range(0, len(plain), INDEXED_PARTS) for ids in self.encode_parts(plain[at : at + INDEXED_PARTS]))
        for i, part, alone in zip(new, parts, odd, strict=True):
            found[i] = self.known[keys[i]] = self._merged(part) if alone else next(encoded)
        return in_place(found, kind, w)

    def _merged(self, part: bytes) -> bytes:
        ids, at = [], 0
        for i in self.merge(part):
            size = len(self.bodies[i]) if i >= 0 else 1 + sum(part[at] >= x for x in (0xC0, 0xE0, 0xF0))
            ids += [i] if i >= 0 else [int(self.byte_ids[b]) for b in part[at : at + size]]
            at += size
        return array("I", ids).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the space that encoding puts first."""
        body = b"".join(map(self.bodies.__getitem__, ids.tolist()))
        return (body[1:] if body[:1] == b" " else body).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """One model for each Python process, so that later tasks find its known parts."""
    return PieceModel(path)


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, n_tokens, restored`` of each row: the ids, and whether they decode to the text.

    NULL texts count as empty and have no ids. A text that itself holds the model's mark for
    spaces (U+2581) decodes to spaces there.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for part in slices(batches):
            ids, bounds = model.encode(part["text"])
            texts = part["text"].to_pylist()
            restored = [model.decode(ids[a:b]) == (t or "") for t, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(np.diff(bounds)), pa.array(restored)], names=["doc_id", "ids", "n_tokens", "restored"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, n_tokens bigint, restored boolean")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_texts(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
