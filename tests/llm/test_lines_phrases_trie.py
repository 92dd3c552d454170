"""Common lines, collocations and the conversation trie against plain versions of their definitions.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from reelrank.llm import conversation_trie
from reelrank.llm.boilerplate_lines import drop_common_lines
from reelrank.llm.collocations import collocations
from reelrank.llm.conversation_trie import prefix_trie, turn_lists

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_lines(rows, min_chars=20, min_docs=3):
    key = lambda line: line.strip(WHITE).translate(LOWER)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        rank = -1 if doc is None else doc
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == rank]
        out.append((rank, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_common_lines_stay_in_the_last_document_only(spark):
    share, accent = "Subscribe to our newsletter", "ÉCRIVEZ-NOUS POUR EN SAVOIR PLUS"
    rng = random.Random(3)
    pool = [share, f"\t {share.upper()}  ", accent, accent.lower(), "short", "", "x" * 20, "x" * 19, " own line \r"]
    rows = [(k, "\n".join(rng.choice(pool) for _ in range(rng.randrange(140)))) for k in range(40)]
    rows += [(None, share), (None, None), (50, None), (51, ""), (52, f"{share}\n" * 200), rows[3], (3, share), (53, f"é{share}")]
    docs = spark.createDataFrame([(*r, "a", 1) for r in rows], "doc_id long, text string, n_dropped string, line int").repartition(5)
    out = drop_common_lines(docs)
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.n_lines, r.n_dropped, r.text) for r in out.collect())
    assert found == plain_lines(rows)
    assert out.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]


def test_common_lines_of_an_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_collocations(rows, least, top):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                found[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        common = {p: a for p, a in f.items() if a >= least}
        inside = {p[i:j] for p in common for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and common[p] >= common[p[i:j]]}
        scored = []
        for p, a in common.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n, p.decode(), -a, l, r, total[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_match_a_plain_count(spark):
    rng = random.Random(5)
    words = ["New", "york", "é", "of", "the", "a", "b", "bank", "...", "b,", "\t", "\n"]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choice(words) for _ in range(rng.randrange(60)))) for _ in range(120)]
    # One text is longer than what is counted at once, and parts of it hold no end of a piece.
    rows += [("en", None), ("en", ""), (None, "new york new york"), ("en", "new york bank " * 120_000), ("de", "the bank, of a. " * 90_000), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    for top in (5, 2000):
        found = sorted(tuple(r) for r in collocations(docs, min_count=12, top=top).collect())
        assert found == plain_collocations(rows, 12, top)
    assert collocations(docs.limit(0)).count() == 0


def plain_trie(paths):
    """Nodes of conversations given as id: tuple of (role, text)."""
    members, kids, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members[paths[c][:d]].append(c)
    for p in sorted(members, key=len, reverse=True):
        leaves[p] += not kids[p]
        if p:
            saved[p] += (len(members[p]) - 1) * len(p[-1][1].encode())
            kids[p[:-1]] += 1
            leaves[p[:-1]] += leaves[p]
            saved[p[:-1]] += saved[p]
    ends = lambda p: hashlib.sha256(",".join(str(c) for c in members[p] if len(paths[c]) == len(p)).encode()).hexdigest()
    return sorted((m[0], len(p), members[p[:-1]][0] if p else -1, len(m), kids[p], leaves[p], saved[p], ends(p)) for p, m in members.items())


def some_conversations(n, seed=7):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["hi", "hello", "é", "", "bye"]))
    paths = {c: tuple(turn() for _ in range(rng.randrange(1, 6))) for c in range(n)}
    paths |= {n + c: paths[0] for c in range(n)}
    paths[5 * n] = tuple(turn() for _ in range(300))
    return paths


def test_trie_matches_a_plain_one(spark):
    paths = some_conversations(150)
    rows = [(c, k, role or None, text or None, "x") for c, turns in paths.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "nobody's", "x"))
    lists = turn_lists(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(7))
    # Conversations without a turn end at the root.
    lists = lists.unionByName(spark.createDataFrame([(9000, None), (9001, [])], "conv_id long, turns array<struct<digest:binary,size:int>>"))
    found = sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie(lists).collect())
    assert found == plain_trie(paths | {9000: (), 9001: ()})
    assert prefix_trie(lists.limit(0)).count() == 0


@pytest.mark.parametrize("blocks", [8, 20])
def test_trie_folded_over_many_rounds(monkeypatch, blocks):
    """Folding small blocks again and again gives the sums of one large block."""
    import pyarrow as pa

    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", 1)
    monkeypatch.setattr(conversation_trie, "BLOCK_PATHS", blocks)
    paths = some_conversations(100)
    digest = lambda turn: hashlib.md5(repr(turn).encode()).digest()
    groups = defaultdict(list)
    for c, turns in paths.items():
        groups[b"".join(map(digest, turns))].append(c)
    runs = [(key, [len(t.encode()) for _, t in paths[ids[0]]], min(ids), len(ids), ",".join(map(str, sorted(ids)))) for key, ids in sorted(groups.items())]
    kind = pa.schema([("key", pa.binary()), ("sizes", pa.list_(pa.int32())), ("first", pa.int64()), ("n", pa.int64()), ("ids", pa.string())])
    table = pa.Table.from_batches(conversation_trie._fold_runs([pa.RecordBatch.from_pylist([dict(zip(kind.names, r)) for r in runs], kind)]))
    nodes, last = [], False
    while True:
        rows = table.to_pylist()
        nodes += [r for r in rows if r["conv_id"] is not None]
        left = sorted((r for r in rows if r["key"] is not None), key=lambda r: r["key"])
        if last:
            break
        last = len(left) <= blocks
        batch = pa.RecordBatch.from_pylist(left, table.schema)
        table = pa.Table.from_batches(conversation_trie._fold_paths(last)([batch]))
    names = {r["node_key"]: r["conv_id"] for r in nodes if r["node_key"]}
    parent = lambda r: -1 if r["depth"] == 0 else names[r["parent_key"]] if r["parent_key"] else r["parent_conv_id"]
    figures = ("n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")
    assert sorted((r["conv_id"], r["depth"], parent(r), *(r[c] for c in figures)) for r in nodes) == plain_trie(paths)
