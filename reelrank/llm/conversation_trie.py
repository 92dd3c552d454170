"""A prefix trie over whole tables of conversations, with figures for every node.

Conversations that begin alike share the turns of their common beginning, which
is what a cache of prompts can save.  Turns are stood for by digests, so no text
is moved.  The conversations are sorted by their digests, which puts every
subtree in one unbroken range, and each task works through its range in blocks:

1. It numbers the block's turns and packs the trie into a double array: from
   node s the turn c leads to BASE[s] + c, if CHECK there says s.
2. It sums up the nodes that lie in the block alone and puts them out.
3. Nodes on the block's first and last path may go on in the next block.  Their
   part sums go out as two paths, which are folded again in the same way, over
   and over, until one block holds them all.

However many conversations begin or are wholly alike, no task holds more than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.sinks import write_table

# Turns that a block holds at most, unless it has fewer paths than the least number.
BLOCK_TURNS = 1 << 19
BLOCK_PATHS = 8

_DIGEST = 16
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_SUMS = ("n", "kids", "leaves", "saved")
_PATH_KIND = "key binary, sizes array<bigint>, lowest array<bigint>, ends array<string>, " + ", ".join(f"{c} array<bigint>" for c in _SUMS)
_NODE_KIND = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_bytes bigint, ends_sha256 string"
_KIND = f"{_NODE_KIND}, node_key binary, parent_key binary, {_PATH_KIND}"


def turn_lists(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, and its turns as (digest of role and text, UTF-8 bytes of the text).

    Turns are in the order of ``turn``, null first; equal ones in a fixed order.
    A null role or text is an empty one, repeated rows are turns of their own,
    and rows without a conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turns = conversations.where("conv_id is not null").select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("t"))
    # One list holds 20 bytes a turn of a single conversation.
    listed = F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size")))
    return turns.groupBy("conv_id").agg(listed.alias("turns"))


@dataclass
class Block:
    """Sorted paths; the arrays have one entry for each node on each path, the root of every path included."""

    keys: list[bytes] = field(default_factory=list)
    sizes: list[np.ndarray] = field(default_factory=list)
    lowest: list[np.ndarray] = field(default_factory=list)
    sums: list[np.ndarray] = field(default_factory=list)
    ends: list[tuple[int, int, str]] = field(default_factory=list)
    turns: int = 0

    def add(self, key: bytes, sizes: np.ndarray, lowest: np.ndarray, sums: np.ndarray, ends: Iterable[tuple[int, str]]) -> None:
        self.ends += [(len(self.keys), depth, digest) for depth, digest in ends]
        self.keys.append(key)
        self.sizes.append(sizes)
        self.lowest.append(lowest)
        self.sums.append(sums)
        self.turns += len(sizes)

    @property
    def full(self) -> bool:
        return self.turns >= BLOCK_TURNS and len(self.keys) >= BLOCK_PATHS


class DoubleArray:
    """BASE and CHECK of a trie; node 0 is the root, and a free slot has CHECK -1."""

    def __init__(self, slots: int):
        self.base = np.zeros(slots, np.int64)
        self.check = np.full(slots, -1, np.int64)
        self.check[0] = 0
        # No slot before the first is free, none from the second on is taken.
        self.free = self.end = 1

    def _grow(self, slots: int) -> None:
        if slots > len(self.check):
            more = max(slots, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def insert(self, parent: np.ndarray, turn: np.ndarray) -> None:
        """Give the parents their children; equal parents are neighbours, and no parent has children yet."""
        first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
        count = np.diff(np.append(first, len(parent)))
        single = first[count == 1]
        for at, n in zip(first[count > 1], count[count > 1]):
            turns = turn[at : at + n]
            self._place(parent[at], turns)
        # An only child fits into any free slot.
        self._grow(self.free + len(single) + int((self.check[self.free :] >= 0).sum()) + 1)
        slots = self.free + np.flatnonzero(self.check[self.free :] < 0)[: len(single)]
        self.base[parent[single]] = slots - turn[single]
        self.check[slots] = parent[single]
        if len(slots):
            self.free = int(slots[-1]) + 1
            self.end = max(self.end, self.free)

    def _free_slots(self, tries: int) -> np.ndarray:
        """The next few free slots; full ones before them are never looked at again."""
        while True:
            self._grow(self.free + 16 * tries)
            found = np.flatnonzero(self.check[self.free : self.free + 16 * tries] < 0)
            if len(found):
                found = self.free + found[:tries]
                self.free = int(found[0])
                return found
            self.free += 16 * tries

    def _place(self, parent: int, turns: np.ndarray, tries: int = 16) -> None:
        lowest, highest = int(turns.min()), int(turns.max())
        for slot in self._free_slots(tries).tolist():
            self._grow(slot + highest - lowest + 1)
            if (self.check[slot - lowest + turns] < 0).all():
                break
        else:
            slot = self.end
            self._grow(slot + highest - lowest + 1)
        self.base[parent] = slot - lowest
        self.check[slot - lowest + turns] = parent
        self.end = max(self.end, slot + highest - lowest + 1)

    def step(self, node: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """Where the turn leads from each node."""
        to = self.base[node] + turn
        if (self.check[to] != node).any():
            raise LookupError("a turn isn't in the trie")
        return to


def _turn_numbers(keys: list[bytes]) -> np.ndarray:
    """Numbers from 0 for all turns of the paths; equal digests have equal numbers."""
    halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    order = np.lexsort((halves[:, 1], halves[:, 0]))
    new = (halves[order][1:] != halves[order][:-1]).any(1)
    number = np.zeros(len(halves), np.int64)
    number[order[1:]] = np.cumsum(new)
    return number


def _prefix_keys(key: bytes) -> list[bytes]:
    """A name for every node on a path, from the root on."""
    running, names = hashlib.md5(), []
    names.append(running.digest())
    for at in range(0, len(key), _DIGEST):
        running.update(key[at : at + _DIGEST])
        names.append(running.digest())
    return names


def fold(block: Block, named: bool, last: bool) -> pa.RecordBatch:
    """Put out the finished nodes of a block and, unless it is the last, its first and last path.

    ``named`` says that the nodes come from paths of an earlier block, so that
    finished children may refer to them by name.
    """
    depth = np.array([len(s) - 1 for s in block.sizes])
    offset = np.concatenate([[0], np.cumsum(depth + 1)])
    turn, turn_at = _turn_numbers(block.keys), np.concatenate([[0], np.cumsum(depth)])
    trie = DoubleArray(2 * len(turn) + 2)
    node = np.zeros(offset[-1], np.int64)
    deepest, active = int(depth.max()), np.arange(len(depth))
    for d in range(1, deepest + 1):
        active = active[depth[active] >= d]
        parent, child = node[offset[active] + d - 1], turn[turn_at[active] + d - 1]
        new = np.append(True, (parent[1:] != parent[:-1]) | (child[1:] != child[:-1]))
        trie.insert(parent[new], child[new])
        node[offset[active] + d] = trie.step(parent, child)

    slots = len(trie.check)
    level, size, ends = np.full(slots, -1), np.zeros(slots, np.int64), np.full(slots, -1)
    level[node] = np.concatenate([np.arange(d + 1) for d in depth])
    size[node] = np.concatenate(block.sizes)
    lowest = np.full(slots, np.iinfo(np.int64).max)
    np.minimum.at(lowest, node, np.concatenate(block.lowest))
    sums = np.zeros((slots, len(_SUMS)), np.int64)
    np.add.at(sums, node, np.concatenate(block.sums))
    for k, (path, d, _) in enumerate(block.ends):
        ends[node[offset[path] + d]] = k
    n, kids, leaves, saved = sums.T

    edge_paths = [] if last else [0, len(depth) - 1][: len(depth)]
    shared = np.zeros(slots, bool)
    for p in edge_paths:
        shared[node[offset[p] : offset[p + 1]]] = True
    by_level = np.argsort(level, kind="stable")
    bounds = np.searchsorted(level[by_level], np.arange(deepest + 2))
    for a, b in reversed(list(pairwise(bounds))):
        done = by_level[a:b][~shared[by_level[a:b]]]
        leaves[done] += kids[done] == 0
        saved[done] += (n[done] - 1) * size[done]
        up = done[level[done] > 0]
        np.add.at(kids, trie.check[up], 1)
        np.add.at(leaves, trie.check[up], leaves[up])
        np.add.at(saved, trie.check[up], saved[up])

    names = np.full(slots, None, object)
    for p in range(len(depth)) if named else edge_paths:
        names[node[offset[p] : offset[p + 1]]] = _prefix_keys(block.keys[p])
    digests = [digest for _, _, digest in block.ends]
    ended = lambda at: [digests[k] if k >= 0 else None for k in ends[at]]

    done = np.flatnonzero((level >= 0) & ~shared)
    above = trie.check[done]
    top = level[done] == 0
    columns = [
        pa.array(lowest[done]), pa.array(level[done]), pa.array(lowest[above], mask=top | shared[above]), pa.array(n[done]), pa.array(kids[done]),
        pa.array(leaves[done]), pa.array(saved[done]), pa.array([e or _NO_ENDS for e in ended(done)], pa.string()),
        pa.array(names[done], pa.binary()), pa.array(np.where(shared[above] & ~top, names[above], None), pa.binary()),
    ]
    finished = pa.RecordBatch.from_arrays([*columns, *(pa.nulls(len(done), f.type) for f in _PATHS)], schema=_ROWS)
    if last:
        return finished

    paths: dict[str, list] = {f.name: [] for f in _PATHS}
    given = np.zeros(slots, bool)
    for p in edge_paths:
        at = node[offset[p] : offset[p + 1]]
        fresh = ~given[at]
        given[at] = True
        paths["key"].append(block.keys[p])
        paths["sizes"].append(block.sizes[p])
        paths["lowest"].append(np.where(fresh, lowest[at], np.iinfo(np.int64).max))
        paths["ends"].append([e if f else None for e, f in zip(ended(at), fresh)])
        for name, column in zip(_SUMS, sums.T):
            paths[name].append(np.where(fresh, column[at], 0))
    rows = len(edge_paths)
    open_paths = pa.RecordBatch.from_arrays([*(pa.nulls(rows, f.type) for f in _NODES), *(pa.array(paths[f.name], f.type) for f in _PATHS)], schema=_ROWS)
    return pa.concat_batches([finished, open_paths])


_longs = pa.list_(pa.int64())
_NODES = [pa.field(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")]
_NODES += [pa.field("ends_sha256", pa.string()), pa.field("node_key", pa.binary()), pa.field("parent_key", pa.binary())]
_PATHS = [pa.field("key", pa.binary()), pa.field("sizes", _longs), pa.field("lowest", _longs), pa.field("ends", pa.list_(pa.string()))]
_PATHS += [pa.field(c, _longs) for c in _SUMS]
_ROWS = pa.schema([*_NODES, *_PATHS])


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted conversations, one row for each run of equal ones: key, sizes, first id, number, ids joined by commas."""
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key")
        new = np.append(True, pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False))
        first = np.flatnonzero(new)
        bounds = pa.array(np.append(first, batch.num_rows).astype(np.int32))
        ids = pa.ListArray.from_arrays(bounds, batch.column("conv_id").cast(pa.string()))
        at = pa.array(first)
        columns = [key.take(at), batch.column("sizes").take(at), batch.column("conv_id").take(at), pa.array(np.diff(np.append(first, batch.num_rows))), pc.binary_join(ids, ",")]
        yield pa.RecordBatch.from_arrays(columns, ["key", "sizes", "first", "n", "ids"])


def _fold_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted runs of equal conversations, the folded blocks."""
    block, key, running = Block(), None, None

    def close() -> None:
        depth = len(key) // _DIGEST
        sums = np.zeros((depth + 1, len(_SUMS)), np.int64)
        sums[:, 0] = n
        block.add(key, np.append(0, sizes).astype(np.int64), np.full(depth + 1, lowest), sums, [(depth, running.hexdigest())])

    for batch in batches:
        for now, own_sizes, first, count, ids in zip(*(c.to_pylist() if c.type != pa.list_(pa.int32()) else c for c in batch.columns)):
            if now == key:
                running.update(b"," + ids.encode())
                n += count
                continue
            if key is not None:
                close()
                if block.full:
                    yield fold(block, named=False, last=False)
                    block = Block()
            key, sizes, lowest, n, running = now, own_sizes.values.to_numpy(), first, count, hashlib.sha256(ids.encode())
    if key is not None:
        close()
        yield fold(block, named=False, last=False)


def _fold_paths(last: bool):
    """From sorted paths of earlier blocks, the folded blocks; the last fold takes all of them as one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block()
        for batch in batches:
            for row in batch.to_pylist():
                sums = np.array([row[c] for c in _SUMS], np.int64).T
                ends = [(d, digest) for d, digest in enumerate(row["ends"]) if digest]
                block.add(row["key"], np.array(row["sizes"], np.int64), np.array(row["lowest"], np.int64), sums, ends)
                if block.full and not last:
                    yield fold(block, named=True, last=False)
                    block = Block()
        if block.keys:
            yield fold(block, named=True, last=last)

    return run


def prefix_trie(lists: DataFrame) -> DataFrame:
    """One row for each node, that is each distinct beginning of a conversation, the empty one included.

    Takes rows as :func:`turn_lists` gives them, one for each conversation.
    Returns conv_id, the smallest conversation that begins so; depth, its
    number of turns; parent_conv_id, the same of the node above (null at the
    root); n_convs, the conversations that begin so; n_children; n_leaves, the
    nodes without children in the subtree, itself included; saved_bytes, what
    the subtree saves if each shared text is handled once; and ends_sha256, a
    digest of the ids of the conversations that end here.

    A conversation without turns ends at the root, a null list counts as none,
    an empty table gives no node, and other columns are ignored.  Ids are whole numbers.
    """
    spark = lists.sparkSession
    save = lambda df, name: write_table(df, run_path(spark, name))

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column("turns")
            bounds = turns.offsets.to_numpy()
            digests, sizes = turns.values.field(0), turns.values.field(1)
            data = b"".join(digests.slice(bounds[0], bounds[-1] - bounds[0]).to_pylist())
            places = pa.py_buffer(((bounds - bounds[0]) * _DIGEST).astype(np.int64))
            key = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(turns), [None, places, pa.py_buffer(data)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), key, pa.ListArray.from_arrays(turns.offsets, sizes)], ["conv_id", "key", "sizes"])

    none = F.array().cast("array<struct<digest:binary,size:int>>")
    rows = lists.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.coalesce("turns", none).alias("turns"))
    rows = save(rows.mapInArrow(keyed, "conv_id bigint, key binary, sizes array<int>"), "trie_keys")
    rows = rows.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    runs = save(rows.mapInArrow(_packed, "key binary, sizes array<int>, first bigint, n bigint, ids string"), "trie_runs")
    runs = runs.repartitionByRange("key").sortWithinPartitions("key", "first")
    levels = [save(runs.mapInArrow(_fold_runs, _KIND), "trie_nodes")]
    last = False
    while not last:
        paths = levels[-1].where("key is not null").select(*(f.name for f in _PATHS))
        n, turns = paths.agg(F.count("*"), F.coalesce(F.sum(F.size("sizes")), F.lit(0))).first()
        # Every fold leaves a quarter of the paths at most, until one block can take them all.
        last = turns <= BLOCK_TURNS or n <= BLOCK_PATHS
        parts = 1 if last else turns // BLOCK_TURNS + 1
        paths = paths.repartitionByRange(parts, "key").sortWithinPartitions("key")
        levels.append(save(paths.mapInArrow(_fold_paths(last), _KIND), "trie_nodes"))
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.union(level)
    nodes = nodes.where("conv_id is not null")
    upper = nodes.where("node_key is not null").select(F.col("node_key").alias("of"), F.col("conv_id").alias("upper_conv_id"))
    found = nodes.join(upper, F.col("parent_key") == F.col("of"), "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper_conv_id"))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")
