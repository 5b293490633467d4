"""Linking texts that share most of their word sequences, by parity sketches.

A text stands for its set of 5-word shingles. To sketch a set, each shingle is XORed into one
of ``m`` cells, chosen by its hash. A shingle that only one of two sets has changes one cell,
so two sketches differ in at most as many cells as the sets do in shingles. Sets with a Jaccard
similarity of at least 0.8 differ in at most a ninth of their summed sizes, D. With m = D + r
cells, they agree in at least r. Joining sketches on single cells thus finds all such pairs.

* Sketches compare only within a band of set sizes, so that m suits both; a set joins its own
  band and the next lower one.
* Sets below ``SMALL`` shingles have too few for a sketch. They join on the shingles with the
  smallest hashes instead: similar sets share one of the first fifth.
* Texts with equal sets are one node throughout.
* A pair needs r common cells before its texts are read.
* Cells that many sets share give no pairs of their own. A set with fewer such cells than r is
  found by its others. The rest, large families of copies, join on their rarest shingles: of two
  similar sets, the smaller has a common shingle among its rarest ninth, the larger among its
  rarest fifth. Where many sets still meet, each is compared with a few of them. Those that this
  leaves outside the largest group are then compared with all others, block by block within
  tasks, so that their pairs never become rows.
* Pairs are then compared by bit sketches, which hold the parity of one cell for each shingle or
  so. These too differ in at most as many cells as the sets do in shingles.
* What is left is checked on the whole texts: first each set with one partner, then the pairs that
  this leaves in different groups. Within a group a further link would change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.components import components, joined_components
from shiprisk.llm.tables import read_table, written
from shiprisk.llm.words import mix, segment, slices, windows

SHINGLE = 5
SMALL = 32
STEP = 1.25
#: A cell with more sets than this is compared in two steps.
CROWD = 12
SHARD_ENTRIES = 2_500_000
#: Shingles of a block of sets that one task compares with another block; each set counts for some more.
BLOCK_SHINGLES, SET_COST = 64_000, 200
#: The same where only bit sketches are compared.
SKETCHED_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts, A-Z in lower case, and each text's bounds in them.

    A text with fewer than ``SHINGLE`` words has its whole word sequence as the only one.
    """
    w = segment(texts, lower=True)
    hashes = w.hashes()
    runs, first = windows(hashes, w.bounds, SHINGLE)
    text = np.searchsorted(w.bounds, first, "right") - 1
    short = np.flatnonzero((w.counts > 0) & (w.counts < SHINGLE))
    joined = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE - 1):
        has = w.counts[short] > k
        joined[has] = mix(joined[has] + hashes[w.bounds[short[has]] + k] + np.uint64(k + 1))
    runs, text = np.concatenate([runs, joined]), np.concatenate([text, short])
    order = np.argsort(text, kind="stable") if len(short) else slice(None)
    runs, text = runs[order], text[order]
    new = ~pd.Series(runs ^ mix(text.astype(np.uint64))).duplicated().to_numpy()
    return runs[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def set_names(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, the same for equal sets (0 for an empty one)."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5BD1E995)), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def band_cells(band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of a band's sketches, and how many of them similar sets share at least."""
    # Sets of the band have up to SMALL * STEP^(band + 1) shingles, their partners STEP times as many.
    differ = np.floor(SMALL * STEP ** (band + 1.0) * (1 + STEP) / 9).astype(np.int64)
    shared = 6 + differ // 12
    return differ + shared, shared


def sketch_keys(shingles: np.ndarray, bounds: np.ndarray, lower: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join keys of all sets' cells in their own band (``lower`` 0) or the next lower one (1).

    Returns the keys, the set of each, and for each set how many cells it can miss: shared
    cells less the empty ones, which give no key unless they are too many.
    """
    size = np.diff(bounds)
    band = np.floor(np.log(np.maximum(size, 1) / SMALL) / np.log(STEP) + 1e-9).astype(np.int64) - lower
    used = band >= 0
    cells, shared = band_cells(np.maximum(band, 0))
    cells = np.where(used, cells, 0)
    at = np.concatenate([[0], np.cumsum(cells)])
    owner = np.repeat(np.arange(len(size)), size)
    taken = used[owner]
    shingles, owner = shingles[taken], owner[taken]
    cell = at[owner] + ((shingles >> np.uint64(32)) * cells[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(cell)
    cell, values = cell[order], mix(shingles[order])
    edge = np.flatnonzero(np.diff(cell, prepend=-1))
    sketch = np.zeros(at[-1], np.uint64)
    if len(edge):
        sketch[cell[edge]] = np.bitwise_xor.reduceat(values, edge)
    filled = np.zeros(at[-1], bool)
    filled[cell[edge]] = True
    owner = np.repeat(np.arange(len(size)), cells)
    empty = np.bincount(owner[~filled], minlength=len(size))
    hollow = empty > shared - 2
    place = np.arange(at[-1]) - at[owner]
    keys = mix(sketch + mix((band[owner] << 32 | place).astype(np.uint64)))
    kept = filled | hollow[owner]
    return keys[kept], owner[kept], np.where(used, shared - np.where(hollow, 0, empty), 2**31)


def prefix_keys(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of small sets: the smallest hashes, as many as similar sets must share one of."""
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    taken = size[owner] < SMALL * STEP
    shingles, owner = shingles[taken], owner[taken]
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    kept = place < size[owner] - -(-4 * size[owner] // 5) + 1
    return mix(shingles[kept] + np.uint64(77)), owner[kept]


def cell_entries(texts: DataFrame, shards: int) -> DataFrame:
    """Join keys of all texts, packed: ``shard, keys, nodes, spare`` with binary arrays of the keys, their nodes and how many keys each node can miss."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(batches):
            shingles, bounds = shingle_sets(part["text"])
            names = set_names(shingles, bounds)
            # Copies met before in this task add nothing.
            new = np.array([not (x in seen or seen.add(x)) for x in names.tolist()], bool) & (np.diff(bounds) > 0)
            shingles = shingles[np.repeat(new, np.diff(bounds))]
            bounds, names = np.concatenate([[0], np.cumsum(np.diff(bounds)[new])]), names[new]
            small = np.diff(bounds) < SMALL * STEP
            found = [prefix_keys(shingles, bounds), *(sketch_keys(shingles, bounds, lower) for lower in (0, 1))]
            spare = np.where(small, 0, np.minimum(found[1][2], found[2][2]).clip(0, 60_000)).astype(np.uint16)
            keys, owner = (np.concatenate([x[i] for x in found]) for i in (0, 1))
            shard = ((keys >> np.uint64(40)) % np.uint64(shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            keys, nodes, spare = keys[order], names[owner[order]], spare[owner[order]]
            yield _packed(shard[order], {"keys": keys, "nodes": nodes, "spare": spare})

    return texts.select("text").mapInArrow(sketch, "shard int, keys binary, nodes binary, spare binary")


def _packed(shard: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """A row for each shard that occurs, with binary arrays of its entries; ``shard`` is in order."""
    edge = np.flatnonzero(np.diff(shard, prepend=-1, append=-1)) if len(shard) else np.zeros(1, np.int64)
    packed = [pa.array([x[a:b].tobytes() for a, b in zip(edge[:-1], edge[1:], strict=True)], pa.binary()) for x in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(shard[edge[:-1]], pa.int32()), *packed], names=["shard", *columns])


def meet(table: pa.Table) -> pa.Table:
    """Pairs of nodes that share a cell, from the entries of one shard.

    Returns ``a, b, cells, spare`` for pairs: how many cells they share here, and how many similar
    ones share in all. Crowded cells give ``a, cells, spare`` for each member instead.
    """
    kinds = {"keys": np.uint64, "nodes": np.int64, "spare": np.uint16}
    keys, nodes, spare = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in kinds.items())
    order = np.argsort(keys)
    order = order[_in_runs(keys[order])]
    order = order[np.lexsort((nodes[order], keys[order]))]
    keys, nodes, spare = keys[order], nodes[order], spare[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    keys, nodes, spare = keys[new], nodes[new], spare[new]
    edge = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    size = np.diff(np.append(edge, len(keys)))
    place = np.arange(len(keys)) - np.repeat(edge, size)
    size = np.repeat(size, size)
    crowded = size > CROWD
    pairs = [np.zeros((3, 0), np.int64)]
    for back in range(1, CROWD):
        late = np.flatnonzero((place >= back) & ~crowded)
        pairs.append(np.stack([nodes[late - back], nodes[late], np.minimum(spare[late - back], spare[late])]))
    pairs = pd.DataFrame(np.concatenate(pairs, axis=1).T, columns=["a", "b", "spare"])
    members = pd.DataFrame({"a": nodes[crowded], "spare": spare[crowded]})
    pairs = pairs.groupby(["a", "b"], as_index=False).agg(cells=("spare", "size"), spare=("spare", "min"))
    members = members.groupby("a", as_index=False).agg(cells=("spare", "size"), spare=("spare", "min"))
    return _stacked(pairs, members, ("a", "b", "cells", "spare"))


def _stacked(pairs: pd.DataFrame, members: pd.DataFrame, columns: tuple[str, ...]) -> pa.Table:
    """Both tables' rows, with NULL for the columns that one lacks."""
    parts = [pa.table({c: pa.array(t[c].to_numpy(), pa.int64()) for c in columns if c in t}) for t in (pairs, members)]
    return pa.concat_tables(parts, promote_options="default").select(list(columns))


def _in_runs(keys: np.ndarray) -> np.ndarray:
    """Which of the sorted keys occur twice or more."""
    same = keys[1:] == keys[:-1]
    return np.append(same, False) | np.append(False, same)


def bit_sketches(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """For each set the parities of 2^k cells, as bits, with k so that there are at least as many cells as shingles.

    A shingle's cell is given by the lowest bits of its hash, so the halves of a sketch, XORed,
    are the sketch with half as many cells.
    """
    size = np.diff(bounds)
    cells = 1 << np.ceil(np.log2(np.maximum(size, 64))).astype(np.int64)
    at = np.concatenate([[0], np.cumsum(cells)])
    owner = np.repeat(np.arange(len(size)), size)
    cell = at[owner] + (mix(shingles).astype(np.int64) & (cells[owner] - 1))
    bits = np.packbits((np.bincount(cell, minlength=at[-1]) & 1).astype(bool)).tobytes()
    return [bits[a:b] for a, b in zip(at[:-1] // 8, at[1:] // 8, strict=True)]


def may_be_similar(a: bytes, b: bytes, sizes: int) -> bool:
    """Whether sets with these sketches and sizes (summed) can have a similarity of 0.8."""
    x, y = (np.frombuffer(s, np.uint8) for s in sorted((a, b), key=len))
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return 9 * int(np.bitwise_count(x ^ y).sum()) <= sizes


def node_texts(nodes: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """``node, text, bits, size`` for the given nodes, with one text for each, its bit sketch and its number of shingles.

    A bitmap of fixed size lets most other texts go before they are shuffled.
    """
    keys = sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("text_key").alias("text_key"))
    keys = written(keys, "needed-texts")
    bitmap = np.zeros(1 << 20, bool)
    bitmap[keys.select(F.shiftrightunsigned("text_key", 44).alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["text_key"].to_numpy().view(np.uint64) >> np.uint64(44)
            yield batch.filter(pa.array(bitmap[bits.astype(np.int64)]))

    texts = documents.select(F.xxhash64("text").alias("text_key"), "text").mapInArrow(needed, "text_key bigint, text string")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            shingles, bounds = shingle_sets(part["text"])
            columns = [part["node"], part["text"], pa.array(bit_sketches(shingles, bounds), pa.binary()), pa.array(np.diff(bounds), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "text", "bits", "size"])

    found = texts.join(keys, "text_key").groupBy("node").agg(F.first("text").alias("text"))
    return written(found.mapInArrow(sketch, "node bigint, text string, bits binary, size bigint"), "node-texts")


def likely(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that the bit sketches of both sets allow to be similar."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("bits").alias(f"{side}_bits"), F.col("size").alias(f"{side}_size")), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = zip(batch["a_bits"].to_pylist(), batch["b_bits"].to_pylist(), batch["sizes"].to_pylist(), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([may_be_similar(*x) for x in sketches], pa.bool_()))

    return pairs.select("a", "b", "a_bits", "b_bits", (F.col("a_size") + F.col("b_size")).alias("sizes")).mapInArrow(compare, "a bigint, b bigint")


def rare_entries(texts: DataFrame, shards: int) -> DataFrame:
    """The rarest shingles of each node, packed: ``shard, keys, nodes, sizes, places``.

    The order of shingles is any fixed one in which common ones come late: by the count of the
    65,536 buckets that their hashes fall in, then by hash.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for part in slices(batches):
            counts += np.bincount((shingle_sets(part["text"])[0] >> np.uint64(48)).astype(np.int64), minlength=1 << 16)
        bucket = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(counts[bucket])], names=["bucket", "n"])

    table = texts.select("text").mapInArrow(tally, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(1 << 16, np.int64)
    common[table["bucket"].to_numpy()] = table["n"].to_numpy()

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            shingles, bounds = shingle_sets(part["text"])
            size = np.diff(bounds)
            owner = np.repeat(np.arange(len(size)), size)
            order = np.lexsort((shingles, common[(shingles >> np.uint64(48)).astype(np.int64)], owner))
            place = np.arange(len(owner)) - bounds[owner]
            kept = place <= size[owner] - -(-4 * size[owner] // 5)
            keys, owner, place = shingles[order][kept], owner[kept], place[kept]
            shard = ((mix(keys) >> np.uint64(40)) % np.uint64(shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            columns = {"keys": keys, "nodes": part["node"].to_numpy()[owner], "sizes": size[owner].astype(np.int32), "places": place.astype(np.int32)}
            yield _packed(shard[order], {name: x[order] for name, x in columns.items()})

    return texts.mapInArrow(pick, "shard int, keys binary, nodes binary, sizes binary, places binary")


def meet_rare(table: pa.Table) -> pa.Table:
    """Pairs ``a, b`` that may be similar by the place of a common shingle in both.

    If more than ``CROWD`` smaller sets fit a set, it is paired with so many of them, spread over
    their sizes, and it and they are returned as ``a, cell`` with their ``size``.
    """
    kinds = {"keys": np.uint64, "nodes": np.int64, "sizes": np.int32, "places": np.int32}
    keys, nodes, size, place = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in kinds.items())
    order = np.argsort(keys)
    order = order[_in_runs(keys[order])]
    order = order[np.lexsort((nodes[order], size[order], keys[order]))]
    keys, nodes, size, place = keys[order], nodes[order], size[order].astype(np.int64), place[order].astype(np.int64)
    run = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0) << 32
    early = np.flatnonzero(place <= size - -(-8 * size // 9))
    # All that follows the common shingle can be shared: it must reach 4/9 of both sizes.
    most = 9 * (size - place) // 4 - size
    low = np.searchsorted((run + size)[early], run + -(-4 * size // 5))
    high = np.maximum(low, np.searchsorted((run + size)[early], run + np.clip(most, 0, size), "right"))
    n = high - low
    crowded = n > CROWD
    times = np.minimum(n, CROWD)
    x = np.repeat(np.arange(len(keys)), times)
    turn = np.arange(len(x)) - np.repeat(np.cumsum(times) - times, times)
    y = early[low[x] + turn * n[x] // np.maximum(times[x], 1)]
    pairs = np.stack([np.minimum(nodes[x], nodes[y]), np.maximum(nodes[x], nodes[y])])[:, (nodes[x] != nodes[y]) & (size[x] <= most[y])]
    pairs = pd.DataFrame(pairs.T, columns=["a", "b"]).drop_duplicates()
    member = crowded.copy()
    member[early[np.isin(run[early], run[crowded])]] = True
    columns = {"a": nodes, "cell": keys.view(np.int64), "size": size}
    members = pd.DataFrame({c: x[member] for c, x in columns.items()})
    return _stacked(pairs, members, ("a", "b", "cell", "size"))


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of nodes whose sets have a Jaccard similarity of at least 0.8."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"{side}_text")), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "a_text"):
            sets = [shingle_sets(part[f"{side}_text"]) for side in ("a", "b")]
            shingles = np.concatenate([s for s, _ in sets])
            pair = np.concatenate([np.repeat(np.arange(part.num_rows), np.diff(bounds)) for _, bounds in sets])
            both = pair[pd.Series(shingles ^ mix(pair.astype(np.uint64))).duplicated().to_numpy()]
            shared = np.bincount(both, minlength=part.num_rows)
            union = np.bincount(pair, minlength=part.num_rows) - shared
            yield part.select(["a", "b"]).filter(pa.array(100 * shared >= 80 * union))

    return pairs.select("a", "b", "a_text", "b_text").mapInArrow(compare, "a bigint, b bigint")


def groups_of(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``node, component`` of all sets that similar ``pairs`` link, without comparing every pair (``a < b``)."""
    first = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    groups = components(written(similar(first, texts), "similar-pairs"))
    rest = pairs
    for side in ("a", "b"):
        rest = rest.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group")), side, "left")
    rest = rest.where("not a_group <=> b_group or a_group is null").select("a", "b").join(first, ["a", "b"], "left_anti")
    return joined_components(groups, written(similar(rest, texts), "similar-pairs"))


def link_across(table: pa.Table) -> pa.Table:
    """Links ``a, b`` from each set that ``asks`` to similar ones of the others, one for each other component."""
    table = table.take(pa.array(np.argsort(table["asks"].to_numpy(), kind="stable")))
    node, component = table["node"].to_numpy(), table["component"].to_numpy()
    shingles, bounds = shingle_sets(table["text"].combine_chunks())
    size, kinds = np.diff(bounds), pd.factorize(shingles)[0]
    n = int(np.count_nonzero(~table["asks"].to_numpy()))
    others, own = kinds[: bounds[n]], np.zeros(len(kinds), np.int64)
    links = [np.zeros((2, 0), np.int64)]
    for i in range(n, len(node) if n else 0):
        mine = kinds[bounds[i] : bounds[i + 1]]
        own[mine] = 1
        shared = np.add.reduceat(own[others], bounds[:n])
        own[mine] = 0
        near = np.flatnonzero((100 * shared >= 80 * (size[i] + size[:n] - shared)) & (component[:n] != component[i]))
        near = near[np.unique(component[near], return_index=True)[1]]
        links.append(np.stack([np.minimum(node[near], node[i]), np.maximum(node[near], node[i])]))
    a, b = np.concatenate(links, axis=1)
    return pa.table({"a": a, "b": b})


def _sketch_rows(sketches: list[bytes], width: int) -> np.ndarray:
    """Bit sketches of one length as rows of 64-bit words, folded to ``width`` bytes."""
    rows = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    while 8 * rows.shape[1] > width:
        half = rows.shape[1] // 2
        rows = rows[:, :half] ^ rows[:, half:]
    return rows


def near_sketches(table: pa.Table) -> pa.Table:
    """``cell, node`` of the sets that ask, and of others, which may be similar to one of the other side in another component."""
    asks, component, size = (table[c].to_numpy() for c in ("asks", "component", "size"))
    bits = table["bits"].to_pylist()
    length = np.fromiter(map(len, bits), np.int64, len(bits))
    near = np.zeros(len(bits), bool)
    for own in np.unique(length[asks]):
        x = np.flatnonzero(asks & (length == own))
        for other in (own // 2, own, 2 * own):  # similar sets have similar sizes
            y = np.flatnonzero(~asks & (length == other))
            if len(y):
                mine, theirs = (_sketch_rows([bits[i] for i in at], min(own, other)) for at in (x, y))
                for i, sketch in zip(x, mine, strict=True):
                    differ = np.bitwise_count(theirs ^ sketch).sum(axis=1, dtype=np.int64)
                    found = y[(9 * differ <= size[i] + size[y]) & (component[y] != component[i])]
                    near[found] = True
                    near[i] |= len(found) > 0
    return table.select(["cell", "node"]).filter(pa.array(near))


def in_blocks(crowd: DataFrame, limit: int) -> DataFrame:
    """Members of cells, dealt into pairs of blocks: ``cell, asking_block, asked_block, asks, node, component``.

    Sets outside a cell's largest component ask all sets of the cell. Both sides are cut into
    blocks of about ``limit`` shingles, and each pair of blocks is a group of its own.
    """
    parts = crowd.groupBy("cell", "component").agg(F.sum(F.col("size") + SET_COST).alias("cost"))
    cells = parts.groupBy("cell").agg(F.sum("cost").alias("cost"), F.max(F.struct("cost", "component")).alias("main")).where("cost > main.cost")
    asking, asked = (F.ceil(cost / limit) for cost in (F.col("cost") - F.col("main.cost"), F.col("cost")))
    cells = cells.select("cell", F.col("main.component").alias("main"), asking.alias("asking"), asked.alias("asked"))
    members = written(crowd.withColumnRenamed("a", "node").join(cells, "cell"), "crowded-cells")

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        """Each set in its own block of one side, once for each block of the other."""
        own, other = ("asking", "asked") if asks else ("asked", "asking")
        block = F.pmod(F.xxhash64("node"), F.col(own)).alias(f"{own}_block")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(f"{other}_block")
        return rows.select("cell", block, every, F.lit(asks).alias("asks"), "node", "component")

    return dealt(members.where("component != main"), True).unionByName(dealt(members, False))


def link_groups(crowd: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` that join different components within the cells of ``crowd`` (``a, cell, size, component``).

    Bit sketches tell which sets may have a link at all. Only their texts are compared.
    """
    block = ("cell", "asking_block", "asked_block")
    sketched = in_blocks(crowd, SKETCHED_SHINGLES).join(texts.select("node", "bits", "size"), "node")
    near = sketched.groupBy(*block).applyInArrow(near_sketches, "cell bigint, node bigint").distinct().withColumnRenamed("node", "a")
    crowd = written(crowd.join(near, ["cell", "a"], "left_semi"), "near-members")
    blocks = in_blocks(crowd, BLOCK_SHINGLES).join(texts.select("node", "text"), "node")
    return blocks.groupBy(*block).applyInArrow(link_across, "a bigint, b bigint").distinct()


def text_sets(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, node, n_shingles`` of each row; equal sets have the same node."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            shingles, bounds = shingle_sets(part["text"])
            columns = [part["doc_id"], part["text_key"], pa.array(set_names(shingles, bounds)), pa.array(np.diff(bounds))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "node", "n_shingles"])

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(name, f"doc_id {dict(documents.dtypes)['doc_id']}, text_key bigint, node bigint, n_shingles bigint")


def group_similar(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, component`` of each row of ``documents``.

    ``component_id`` is the smallest id among the rows that links reach, the row's own
    included; ``component`` names the group where ids are missing. NULL texts and texts
    without words have no shingles and no links. Repeated rows are linked like other copies.
    """
    sets = written(text_sets(documents), "shingle-sets")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    shards = 1 + int(0.6 * total) // SHARD_ENTRIES
    met = cell_entries(documents, shards).groupBy("shard").applyInArrow(meet, "a bigint, b bigint, cells bigint, spare bigint")
    met = written(met, "sketch-meetings")
    crowds = met.where("b is null").groupBy("a").agg(F.sum("cells").alias("crowded"), F.min("spare").alias("least"))
    pairs = met.where("b is not null").groupBy("a", "b").agg(F.sum("cells").alias("cells"), F.min("spare").alias("spare"))
    pairs = pairs.join(crowds.select("a", "crowded"), "a", "left").where("cells + coalesce(crowded, 0) >= spare").select("a", "b")
    pairs = written(pairs, "similar-candidates")
    unsure = written(crowds.where("crowded >= least").select(F.col("a").alias("node")), "crowded-nodes")
    full = sets.where("n_shingles > 0")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(unsure).distinct()
    texts = node_texts(needed, full, documents)

    rare = rare_entries(texts.join(unsure, "node").select("node", "text"), shards)
    rare = written(rare.groupBy("shard").applyInArrow(meet_rare, "a bigint, b bigint, cell bigint, size bigint"), "rare-meetings")
    pairs = pairs.union(rare.where("b is not null").select("a", "b")).distinct()
    groups = groups_of(written(likely(pairs, texts), "likely-pairs"), texts)
    crowd = rare.where("cell is not null").drop("b").join(groups.withColumnRenamed("node", "a"), "a", "left")
    crowd = crowd.withColumn("component", F.coalesce("component", "a"))
    more = written(link_groups(crowd, texts), "similar-pairs")
    if not more.isEmpty():
        groups = joined_components(groups, more)

    least = full.groupBy("node").agg(F.min("doc_id").alias("least")).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = least.groupBy("component").agg(F.min("least").alias("component_id"))
    names = least.join(names, "component").select("node", "component", "component_id")
    columns = ("doc_id", "text_key", "n_shingles", "component_id", "component")
    empty = sets.where("n_shingles = 0").withColumns({"component_id": F.col("doc_id"), "component": F.lit(None).cast("long")})
    return full.join(names, "node").select(*columns).unionByName(empty.select(*columns))


def link_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_similar(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near copies, the one with the smallest id; texts without words stay."""
    groups = group_similar(documents)
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")).alias("first")
    chosen = groups.where("component is not null").groupBy("component").agg(first)
    chosen = chosen.select(F.struct("first.doc_id", "first.text_key").alias("chosen"))
    empty = groups.where("component is null").select(F.struct("doc_id", "text_key").alias("chosen")).distinct()
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_key"))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), key.alias("key"))
    kept = rows.join(chosen.union(empty), F.expr("key <=> chosen")).groupBy("key").agg(F.first("row").alias("row"))
    return kept.select("row.*")
