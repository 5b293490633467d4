"""A language model of three-word runs in a compact trie, and text scores from it.

The trie has three levels: words, the words seen after each, and those seen after each pair.
A node points to its successors by way of monotone pointers in Elias-Fano form, as are the
sorted word hashes of the first level. Below it, 32 bits of a successor's hash are enough,
since it is searched among the successors of its context only. Probabilities are quantised to
16 bits on a log scale. Scoring tasks map the levels into memory, so that all tasks of a
machine share them.

The trie is split into shards by the first word and by the range that the second word's hash
lies in, so the successors of a frequent word spread over several tasks. What the first word
has in all shards together, its count and its share for unseen successors, is kept apart.

Probabilities use absolute discounting: ``p(w | uv) = max(c(uvw) - D, 0) / c(uv) + b(uv) p(w | v)``,
and likewise ``p(w | v)``. What the discount takes from the successors of a context, b, goes to
the shorter context, and at last to single words: ``p(w) = (c(w) + 0.5) / (N + 0.5 (V + 1))``,
which leaves a share for unknown words. The first word of a text has the end mark as its context.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.elias_fano import EliasFano, search
from shiprisk.llm.quality_classifier import held_out
from shiprisk.llm.tables import read_table, written
from shiprisk.llm.token_files import open_folder
from shiprisk.llm.words import mix, segment, slices
from shiprisk.session import fresh_path

#: Stands for the end of a text, and before its first word.
END = np.uint64(0x656E64)
DISCOUNT = 0.75
#: Characters of training text for each shard.
SHARD_CHARS = 16_000_000
#: Bytes of text whose runs are counted together; the more, the fewer runs are sent on twice.
COUNTED_BYTES = 16 << 20
#: Ranges of second words that the successors of one word are spread by, as bits of their key.
_RANGE_BITS = 4
_STEPS = 4096  # of the quantised scale, for each power of ten
#: Pair counts are stored as shares of this number.
_MOST = 1e12
#: Columns of counted runs: a trie of words, seconds and thirds, with the number of successors of each.
RUNS = {"words": np.uint64, "n_seconds": np.uint32, "seconds": np.uint32, "n_thirds": np.uint32, "thirds": np.uint32, "n": np.uint32}


def quantise(p: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit codes, 0 for those of 1."""
    return np.round(-np.log10(p) * _STEPS).clip(0, 65_535).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    """The probabilities of 16-bit codes, within 0.03%."""
    return 10.0 ** (codes / -_STEPS)


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all tokens of the texts, ends included: the token before, the token, and each text's bounds."""
    w = segment(texts, lower=True)
    bounds = w.bounds + np.arange(len(w.bounds))
    tokens = np.full(bounds[-1], END)
    tokens[np.arange(len(w.start)) + w.text_of_word()] = w.hashes()
    return np.concatenate([[END], tokens[:-1]]).astype(np.uint64), tokens, bounds


def key(words: np.ndarray) -> np.ndarray:
    """The key of a word among the successors of a context: the upper 32 bits of its hash."""
    return (words >> np.uint64(32)).astype(np.uint32)


def shard_of(first: np.ndarray, second: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each pair, from the first word and the second one's key."""
    part = (second >> np.uint32(32 - _RANGE_BITS)).astype(np.uint64)
    return (mix(first * np.uint64(1 << _RANGE_BITS | 1) + part) % np.uint64(shards)).astype(np.int64)


def _edges(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _first_places(kind: np.ndarray) -> np.ndarray:
    """Where each kind occurs first, for kinds numbered in order of occurrence."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(kind), prepend=-1))


def nest(first: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
    """Distinct runs of three, sorted by their first two words, as the columns of ``RUNS``."""
    pair = _edges(first, second)
    word = _edges(first[pair])
    columns = first[pair][word], np.diff(word, append=len(pair)), second[pair], np.diff(pair, append=len(first)), third, n
    return {name: c.astype(kind) for (name, kind), c in zip(RUNS.items(), columns, strict=True)}


def squeeze(values: np.ndarray) -> bytes:
    """32-bit numbers, many of them equal, in few bytes: the distinct ones, and the place of each among them."""
    place, distinct = pd.factorize(values)
    # Bytes of the same weight stand side by side, since the upper ones are mostly 0.
    planes = place.astype("<u4").view(np.uint8).reshape(-1, 4).T
    sizes = np.array([len(values), len(distinct)], "<u4").tobytes()
    return sizes + pa.compress(distinct.astype("<u4").tobytes() + planes.tobytes(), codec="zstd", asbytes=True)


def unsqueeze(data: bytes) -> np.ndarray:
    """The numbers that ``squeeze`` was given."""
    size, kinds = np.frombuffer(data, "<u4", 2).tolist()
    found = np.frombuffer(pa.decompress(data[8:], 4 * (size + kinds), codec="zstd"), np.uint8)
    place = np.ascontiguousarray(found[4 * kinds:].reshape(4, -1).T).view("<u4").ravel()
    return found[: 4 * kinds].view("<u4")[place]


def build_shard(runs: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """The levels of a shard, from the columns of ``RUNS`` (runs may repeat), and what it knows of each first word."""
    first = np.repeat(np.repeat(runs["words"], runs["n_seconds"]), runs["n_thirds"])
    second = np.repeat(runs["seconds"], runs["n_thirds"])
    order = np.lexsort((runs["thirds"], second, first))
    first, second, third, n = first[order], second[order], runs["thirds"][order], runs["n"][order].astype(np.int64)
    edge = _edges(first, second, third)
    n = np.add.reduceat(n, edge) if len(n) else n
    trie = nest(first[edge], second[edge], third[edge], n)
    to_seconds, to_thirds = (np.concatenate([[0], np.cumsum(trie[c], dtype=np.int64)]) for c in ("n_seconds", "n_thirds"))
    pairs = np.add.reduceat(n, to_thirds[:-1]) if len(n) else n
    levels = {
        **_flat("words", EliasFano.encode(trie["words"])),
        **_flat("to_seconds", EliasFano.encode(to_seconds)),
        "seconds": trie["seconds"],
        "pairs": quantise((pairs - DISCOUNT) / _MOST),
        "backoff": quantise(DISCOUNT * trie["n_thirds"] / pairs),
        **_flat("to_thirds", EliasFano.encode(to_thirds)),
        "thirds": trie["thirds"],
        "probabilities": quantise((n - DISCOUNT) / np.repeat(pairs, trie["n_thirds"])),
    }
    counts = np.add.reduceat(pairs, to_seconds[:-1]) if len(n) else n
    return levels, {"word": trie["words"].view(np.int64), "n": counts, "kinds": trie["n_seconds"].astype(np.int64)}


def _flat(name: str, numbers: EliasFano) -> dict[str, np.ndarray]:
    return {f"{name}.{part}": values for part, values in vars(numbers).items()}


def _sequence(levels: dict[str, np.ndarray], name: str) -> EliasFano:
    return EliasFano(*(levels[f"{name}.{part}"] for part in EliasFano.__dataclass_fields__))


def save_levels(folder: str, name: str, levels: dict[str, np.ndarray]) -> None:
    """Write arrays as one Arrow file, a column of one value for each. A task that runs again writes the same bytes."""
    system, root = open_folder(folder)
    system.create_dir(root, recursive=True)
    schema = pa.schema([pa.field(c, pa.large_binary(), metadata={"kind": v.dtype.str}) for c, v in levels.items()])
    columns = [pa.LargeBinaryArray.from_buffers(pa.large_binary(), 1, [None, pa.py_buffer(np.array([0, v.nbytes])), pa.py_buffer(np.ascontiguousarray(v))])
               for v in levels.values()]
    with system.open_output_stream(f"{root}/{name}.arrow", compression=None) as sink, pa.ipc.new_file(sink, schema) as file:
        file.write_batch(pa.RecordBatch.from_arrays(columns, schema=schema))


@lru_cache(maxsize=4096)
def open_levels(folder: str, name: str) -> dict[str, np.ndarray] | None:
    """The arrays of a file, mapped into memory; from a remote store by way of an unnamed local file. None if no word fell there."""
    system, root = open_folder(folder)
    path = f"{root}/{name}.arrow"
    if system.get_file_info(path).type == fs.FileType.NotFound:
        return None
    if isinstance(system, fs.LocalFileSystem):
        source = pa.memory_map(path)
    else:
        with tempfile.NamedTemporaryFile() as copy, system.open_input_stream(path) as remote:
            while data := remote.read(1 << 24):
                copy.write(data)
            copy.flush()
            source = pa.memory_map(copy.name)
    batch = pa.ipc.open_file(source).get_batch(0)
    return {f.name: np.frombuffer(batch[f.name].buffers()[2] or b"", f.metadata[b"kind"].decode()) for f in batch.schema}


@dataclass(frozen=True)
class TrieModel:
    """A trained model: where its shards are, and the number of training tokens and of distinct ones."""

    folder: str
    shards: int
    tokens: int
    kinds: int

    def _words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each word, and the share of its unseen successors."""
        counts, backoff = np.zeros(len(words)), np.ones(len(words))
        for s, which in _groups(words.view(np.int64) % self.shards):
            if levels := open_levels(self.folder, f"words-{s:06d}"):
                at = _sequence(levels, "words").find(words[which])
                which, at = which[at >= 0], at[at >= 0]
                counts[which], backoff[which] = levels["counts"][at], restore(levels["backoff"][at])
        return counts, backoff

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Token counts and log10 probabilities of each text."""
        before, tokens, bounds = text_tokens(texts)
        kind, words = pd.factorize(tokens)
        counts, backoff = self._words(words)
        single = (counts + 0.5) / (self.tokens + 0.5 * (self.kinds + 1))
        # The word before: the kind of the token to the left, or of the end mark.
        left = np.concatenate([kind[-1:], kind[:-1]])
        # Each pair is looked up once, however often it occurs, and so is its first word.
        pair, _ = pd.factorize(mix(before * np.uint64(3) + tokens))
        place = _first_places(pair)
        first, second = before[place], key(tokens[place])
        shard = shard_of(first, second, self.shards)
        seen, share, low, high = np.zeros(len(place)), np.ones(len(place)), *np.zeros((2, len(place)), np.int64)
        for s, which in _groups(shard):
            if not (levels := open_levels(self.folder, f"runs-{s:06d}")):
                continue
            word, distinct = pd.factorize(first[which])
            at = _sequence(levels, "words").find(distinct)
            pointers = _sequence(levels, "to_seconds")
            begin, end = pointers[np.maximum(at, 0)], np.where(at < 0, 0, pointers[at + 1])
            at = search(begin[word], end[word], second[which], levels["seconds"].__getitem__)
            which, at = which[at >= 0], at[at >= 0]
            seen[which], share[which] = restore(levels["pairs"][at]) * _MOST, restore(levels["backoff"][at])
            pointers = _sequence(levels, "to_thirds")
            low[which], high[which] = pointers[at], pointers[at + 1]
        # A pair is the context of the token after it, unless its text ends there.
        inner = np.flatnonzero((tokens != END) & (high > low)[pair])
        context, thirds = pair[inner], np.zeros(len(tokens))
        for s, which in _groups(shard[context]):
            levels, at = open_levels(self.folder, f"runs-{s:06d}"), context[which]
            after = inner[which] + 1
            at = search(low[at], high[at], key(tokens[after]), levels["thirds"].__getitem__)
            thirds[after[at >= 0]] = restore(levels["probabilities"][at[at >= 0]])
        shares = np.ones(len(tokens))
        shares[inner + 1] = share[context]
        by_pair = seen[pair] / np.maximum(counts[left], 1) + backoff[left] * single[kind]
        sums = {"n_known": (counts > 0)[kind], "base_score": np.log10(single)[kind], "score": np.log10(thirds + shares * by_pair)}
        return {"n_tokens": np.diff(bounds)} | {k: np.add.reduceat(v, bounds[:-1], dtype=v.dtype if v.dtype != bool else int) for k, v in sums.items()}


def _groups(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that occurs, with the places where it does."""
    order = np.argsort(shard.astype(np.uint16) if shard.max(initial=0) < 65_536 else shard, kind="stable")
    found, edge = np.unique(shard[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, edge[1:]), strict=True) if len(found) else ()


def train(documents: DataFrame, folder: str) -> TrieModel:
    """Count the runs of three words of all texts of ``documents`` and write the model below ``folder``."""
    size = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_CHARS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=COUNTED_BYTES):
            before, tokens, _ = text_tokens(part["text"])
            # Nothing but an end follows an end, so each pair has a successor for each time it occurs.
            after = np.where(tokens == END, END, np.append(tokens[1:], END))
            run, _ = pd.factorize(mix(mix(before * np.uint64(3) + tokens) + after))
            place = _first_places(run)
            first, second, third, n = before[place], key(tokens[place]), key(after[place]), np.bincount(run)
            shard = shard_of(first, second, shards)
            order = np.lexsort((second, first, shard))
            edge = _edges(shard[order])
            packed = [nest(first[w], second[w], third[w], n[w]) for w in np.split(order, edge[1:])] if len(order) else []
            columns = [pa.array([p[c].tobytes() if c == "words" else squeeze(p[c]) for p in packed], pa.binary()) for c in RUNS]
            yield pa.RecordBatch.from_arrays([pa.array(shard[order][edge]), *columns], names=["shard", *RUNS])

    def build(table: pa.Table) -> pa.Table:
        runs = {c: np.concatenate([unsqueeze(v.as_py()) for v in table[c]]) for c in RUNS if c != "words"}
        runs["words"] = np.frombuffer(b"".join(table["words"].to_pylist()), RUNS["words"])
        levels, words = build_shard(runs)
        save_levels(folder, f"runs-{table['shard'][0].as_py():06d}", levels)
        return pa.table(words)

    def keep_words(table: pa.Table) -> pa.Table:
        word, n, kinds = (table[c].to_numpy() for c in ("word", "n", "kinds"))
        order = np.argsort(word.view(np.uint64))
        levels = {**_flat("words", EliasFano.encode(word.view(np.uint64)[order])), "counts": n[order], "backoff": quantise(DISCOUNT * kinds / n)[order]}
        save_levels(folder, f"words-{table['home'][0].as_py():06d}", levels)
        return pa.table({"tokens": [int(n.sum())], "kinds": [len(n)]})

    runs = documents.select("text").mapInArrow(count, "shard bigint, " + ", ".join(f"{c} binary" for c in RUNS))
    words = runs.groupBy("shard").applyInArrow(build, "word bigint, n bigint, kinds bigint")
    words = words.groupBy("word").agg(F.sum("n").alias("n"), F.sum("kinds").alias("kinds")).withColumn("home", F.pmod("word", F.lit(shards)))
    built = written(words.groupBy("home").applyInArrow(keep_words, "tokens bigint, kinds bigint"), "trie-words")
    tokens, kinds = built.agg(F.sum("tokens"), F.sum("kinds")).first()
    return TrieModel(folder, shards, tokens or 0, kinds or 0)


def score_documents(documents: DataFrame, model: TrieModel) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of each row.

    NULL texts count as empty; an empty text is its end alone. Scores are log10 probabilities,
    ``base_score`` that of single words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = model.score(part["text"])
            columns = [part["doc_id"], part["held_out"], *(pa.array(found[c]) for c in ("n_tokens", "n_known", "base_score", "score"))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    kind = dict(documents.dtypes)["doc_id"]
    rows = documents.select("doc_id", held_out(1).alias("held_out"), "text")
    rows = rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return rows.withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by a model of four fifths of them."""
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents.where(~held_out(1)), fresh_path(spark, "llm", "trie"))
    return score_documents(documents, model)
