"""Conversations as token sequences in which shared beginnings stand once.

Conversations that begin with the same turns form a prefix tree. A sequence holds trees depth
first: each turn's tokens once, after those of the turns before it. A token's position id is its
place in its own conversation, and ``seen_until`` ends the interval of later tokens that descend
from it, the only ones that may attend to it. So a conversation is what its last token sees.

Template: ``[INST] text [/INST]`` for a user's turn, ``text</s>`` for an assistant's, and
``[ROLE] role [/ROLE] text</s>`` for any other. Control strings inside texts and roles get a
backslash after their first character, and those that have some get one more.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END, USER, ROLE = "</s>", ("[INST] ", " [/INST]"), ("[ROLE] ", " [/ROLE] ")
_CONTROL = r"(/?(?:s>|INST\]|ROLE\]))"
_PLAIN, _ESCAPED = re.compile(rf"([<\[]\\*){_CONTROL}"), re.compile(rf"([<\[]\\*)\\{_CONTROL}")
_TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|(?:\[ROLE\] (?P<role>.*?) \[/ROLE\] )?(?P<text>.*?)</s>", re.DOTALL)
#: A sequence ends before it has more tokens or conversations, unless one conversation alone is longer.
MAX_TOKENS, MAX_CONVERSATIONS = 16_384, 4096
_ROWS = 256
SEQUENCE = "ids array<int>, positions array<int>, seen_until array<int>, loss array<boolean>, conversations array<struct<conv_id: {}, last: int>>"


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before a turn's text, the escaped text, and what stands after it."""
    if role == "user":
        return USER[0], escape(text), USER[1]
    return "" if role == "assistant" else escape(role).join(ROLE), escape(text), END


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    turns = []
    for m in _TURN.finditer(formatted):
        role = "user" if m["user"] is not None else "assistant" if m["role"] is None else unescape(m["role"])
        turns.append((role, unescape(m["text"] if m["user"] is None else m["user"])))
    return turns


@lru_cache(maxsize=2)
def chat_tokenizer(path: str):
    """A byte-level tokenizer, which gives every text back exactly."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


class _Sequence:
    """One sequence while it is written, with the open turns from a root to the last leaf."""

    def __init__(self):
        self.ids, self.positions, self.seen_until, self.loss, self.conversations = [], [], [], [], []
        self.open: list[tuple[tuple[str, str], int, int]] = []  # turn, its first token, number of tokens

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many turns at the start of ``turns`` are open."""
        same = (a == b for (a, _, _), b in zip(self.open, turns, strict=False))
        return next((i for i, equal in enumerate(same) if not equal), min(len(self.open), len(turns)))

    def close(self, depth: int) -> None:
        """End the turns from ``depth`` on: no later token descends from them."""
        for _, first, n in self.open[depth:]:
            self.seen_until[first : first + n] = [len(self.ids)] * n
        del self.open[depth:]

    def add(self, turn: tuple[str, str], pieces: list[tuple[list[int], bool]]) -> None:
        """Write a turn below the open ones, from its token ids with and without loss."""
        first, position = len(self.ids), sum(n for _, _, n in self.open)
        for ids, loss in pieces:
            self.ids += ids
            self.loss += [loss] * len(ids)
        n = len(self.ids) - first
        self.positions += range(position, position + n)
        self.seen_until += [0] * n
        self.open.append((turn, first, n))

    def row(self) -> dict:
        self.close(0)
        return {k: getattr(self, k) for k in ("ids", "positions", "seen_until", "loss", "conversations")}


def _write_sequences(conversations: list[dict], sequence: _Sequence, tokenizer, max_tokens: int) -> Iterator[_Sequence]:
    """Add ``conversations`` to ``sequence``; yields it when it is full and goes on with a new one, which comes last."""
    turns = [[(t["role"], t["text"]) for t in c["turns"]] for c in conversations]
    parts = {turn: format_turn(*turn) for turn in {t for c in turns for t in c}}
    texts = list({x for p in parts.values() for x in p})
    ids = {x: e.ids for x, e in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True)}
    for conversation, path in zip(conversations, turns, strict=True):
        depth = sequence.shared(path)
        more = sum(len(ids[x]) for turn in path[depth:] for x in parts[turn])
        if sequence.ids and (len(sequence.ids) + more > max_tokens or len(sequence.conversations) == MAX_CONVERSATIONS):
            yield sequence
            sequence, depth = _Sequence(), 0
        sequence.close(depth)
        for turn in path[depth:]:
            before, text, after = parts[turn]
            sequence.add(turn, [(ids[before], False), (ids[text], turn[0] == "assistant"), (ids[after], False)])
        _, first, n = sequence.open[-1]
        sequence.conversations.append({"conv_id": conversation["conv_id"], "last": first + n - 1})
    yield sequence


def chat_sequences(turns: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Token sequences of all conversations in ``turns`` (``conv_id, turn, role, text``).

    Returns ``ids, positions, seen_until, loss, conversations``, the last with each conversation's
    last token. Only texts of assistants count for the loss. A NULL role or text counts as empty.
    Turns go by ``turn``, ties by role and text; repeated rows are turns of their own. Rows
    without a ``conv_id`` are conversations of one turn each. Other columns are left out.

    Conversations are sorted by their turns over all tasks, so a beginning that very many share
    is spread over several sequences and stands once in each.
    """
    kind = dict(turns.dtypes)["conv_id"]
    alone = F.when(F.isnull("conv_id"), F.monotonically_increasing_id()).alias("alone")
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).alias("turn")
    rows = turns.select("conv_id", alone, turn).groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t.role, t.text)).alias("path")
    rows = rows.select("conv_id", "alone", path, "turns").repartitionByRange("path", "conv_id", "alone").sortWithinPartitions("path", "conv_id", "alone")
    schema = SEQUENCE.format(kind)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sequence, layout = chat_tokenizer(tokenizer_path), _Sequence(), None
        for batch in batches:
            layout = layout or _layout(batch.schema.field("conv_id").type)
            for at in range(0, batch.num_rows, _ROWS):
                *full, sequence = _write_sequences(batch.slice(at, _ROWS).to_pylist(), sequence, tokenizer, max_tokens)
                if full:
                    yield pa.RecordBatch.from_pylist([s.row() for s in full], layout)
        if sequence.ids:
            yield pa.RecordBatch.from_pylist([sequence.row()], layout)

    return rows.select("conv_id", "turns").mapInArrow(write, schema)


def _layout(conv_id: pa.DataType) -> pa.Schema:
    numbers = [(name, pa.list_(pa.int32())) for name in ("ids", "positions", "seen_until")]
    return pa.schema([*numbers, ("loss", pa.list_(pa.bool_())), ("conversations", pa.list_(pa.struct([("conv_id", conv_id), ("last", pa.int32())])))])


def read_conversations(sequences: DataFrame, tokenizer_path: str) -> DataFrame:
    """``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars`` of each conversation, from its tokens.

    The first digest covers each turn's role and text, both followed by a line break; the
    second all text under the loss mask.
    """
    kind = sequences.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()
    names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_path)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, seen_until, loss = (batch[c][i].values.to_numpy(zero_copy_only=False) for c in ("ids", "seen_until", "loss"))
                conversations = batch["conversations"][i].values
                last, leaf = np.unique(conversations.field("last").to_numpy(), return_inverse=True)
                found = [_digests(tokenizer, ids, seen_until, loss, end) for end in last.tolist()]
                columns = [pa.array(x).take(pa.array(leaf)) for x in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([conversations.field("conv_id"), *columns], names=["conv_id", *names])

    return sequences.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digests(tokenizer, ids: np.ndarray, seen_until: np.ndarray, loss: np.ndarray, last: int) -> tuple[int, str, int, str, int]:
    """What ``read_conversations`` returns of the conversation that ends with the token ``last``."""
    seen = np.flatnonzero(seen_until[: last + 1] > last)
    formatted = tokenizer.decode(ids[seen].tolist(), skip_special_tokens=False)
    turns = parse_turns(formatted)
    masked = seen[loss[seen]]
    runs = np.split(masked, np.flatnonzero(np.diff(masked) > 1) + 1)
    answers = "".join(unescape(tokenizer.decode(ids[run].tolist(), skip_special_tokens=False)) for run in runs)
    text = "".join(f"{role}\n{text}\n" for role, text in turns)
    digest, loss_digest = (hashlib.sha256(x.encode()).hexdigest() for x in (text, answers))
    return len(turns), digest, len(answers), loss_digest, len(formatted)
