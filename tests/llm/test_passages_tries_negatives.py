"""Repeated passages, conversation tries and hard negatives, as queries over small made-up tables."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakemart.llm import conversation_trie, hard_negatives, queries, suffix_dedup

PICK = random.Random(11)


def stored(spark, scratch, name, rows, schema):
    """The rows as a table of a data folder, over several files."""
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def passages(alphabet: str, documents: int) -> list[tuple]:
    """Documents (made up) that share stretches of one text, some broken up by numbers."""
    source = "".join(PICK.choice(alphabet) for _ in range(900))
    rows = []
    for doc in range(documents):
        parts = []
        for _ in range(PICK.randrange(5)):
            start = PICK.randrange(800)
            parts.append(source[start:start + PICK.randrange(20, 400)] + PICK.choice(["", str(PICK.random())]))
        rows.append((doc * 3, "".join(parts)))
    return rows


def without_earlier(rows, length):
    """Brute force: every window of the texts, remembered in order."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        spans = sum(flag and not before for flag, before in zip(gone, b"\0" + gone))
        kept = bytes(byte for byte, flag in zip(data, gone) if not flag)
        out[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_match_brute_force(spark, scratch):
    rows = passages("abcdefgh ", 40) + passages("ãé\n", 10)[1:] + [
        (1, None), (4, ""), (7, "x" * 99), (10, "x" * 100), (13, "x" * 250), (16, "so it goes, " * 3_000)]
    rows = [(doc, text, "clash") for doc, text in dict(rows).items()]
    stored(spark, scratch, "documents", rows, "doc_id long, text string, block string")
    found = queries.repeated_passages(spark, scratch).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == without_earlier([row[:2] for row in rows], 100)
    assert len(found) == len(rows)


@pytest.mark.parametrize("length, block, crowd", [(100, 1_500, 50_000), (40, 900, 2), (32, 700, 0)])
def test_passages_do_not_depend_on_how_work_is_dealt(spark, length, block, crowd):
    rows = passages("ab", 30)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = suffix_dedup.without_repeats(documents, length, block, crowd).collect()
    assert {row.doc_id: (*row[1:4], hashlib.sha256(row.kept).hexdigest()) for row in found} \
        == without_earlier(rows, length)


def test_of_repeated_rows_one_stays_whole(spark):
    text = "".join(PICK.choice("abcdef") for _ in range(300))
    rows = [(5, text), (5, text), (None, text[:200]), (6, text[100:]), (6, "short")]
    found = suffix_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.n_removed) for row in found) == [(0, 0), (5, 200), (5, 300), (6, 0), (6, 200)]


@pytest.mark.parametrize("suffixes", [40, 1 << 20])
def test_suffixes_come_in_order(monkeypatch, suffixes):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES", suffixes)
    text = "".join(row[1] for row in passages("ab", 8)).encode()
    at, same = suffix_dedup.SuffixText(text, 100).sort(np.arange(len(text) - 99))
    windows = [text[i:i + 100] for i in at]
    assert windows == sorted(windows)
    assert same.tolist() == [False] + [a == b for a, b in zip(windows, windows[1:])]
    first = suffix_dedup.SuffixText(text, 100).first_windows(np.arange(len(text) - 99))
    assert first.sum() == len(set(windows))


def trie_by_hand(rows):
    """Brute force: every prefix of every rebuilt conversation, as a list of its turns."""
    own, nodes, ends = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [turn[2:] for turn in sorted(found)] for conv, found in own.items()}
    for conv in turns:
        heads = zlib.crc32(str(conv).encode()) % 6
        rebuilt = turns.get(conv - conv % 100, [])[:heads] + turns[conv][heads:]
        for depth in range(len(rebuilt) + 1):
            nodes[tuple(rebuilt[:depth])].append(conv)
        ends[tuple(rebuilt)].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in nodes:
        children[node[:-1]] += bool(node)
    for node, members in nodes.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children.get(node)
            saved[node[:depth]] += (len(members) - 1) * len(node[-1][1]) if node else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(members), len(node), min(nodes[node[:-1]]) if node else -1, len(members), children.get(node, 0),
                   leaves[node], saved[node], digest(ends.get(node, []))) for node, members in nodes.items())


def test_conversation_trie_matches_brute_force(spark, scratch):
    ids = [None, 0, 1, 2, 3, 100, 101, 102, 305, 306, 307]
    rows = [(PICK.choice(ids), PICK.choice([None, *range(8)]), PICK.choice(["user", "assistant", None]),
             PICK.choice(["yes", "no, thanks", "", None]), "clash") for _ in range(90)]
    rows += [(400, turn, "user", "again" * (turn % 2), None) for turn in range(70)] + rows[:5]
    stored(spark, scratch, "conversations", rows, "conv_id long, turn long, role string, text string, node string")
    found = queries.shared_prefixes(spark, scratch).collect()
    assert sorted(tuple(-1 if x is None else x for x in row) for row in found) == trie_by_hand([r[:4] for r in rows])


def test_runs_of_turns_join_like_their_texts():
    turns = [(PICK.randrange(1, 10**30), PICK.randrange(50)) for _ in range(12)]
    whole = conversation_trie.Chain.of(turns)
    for cut in range(13):
        parts = [conversation_trie.Chain.of(part) for part in (turns[:cut], turns[cut:])]
        assert parts[0].then(parts[1]) == whole
        if cut < conversation_trie.HEADS:
            assert whole.after(cut).mark == parts[1].mark and whole.first(cut) == parts[0]


def negatives_by_hand(rows):
    rows = [(i, (label + 1) % 10 if i % 7 == 0 else label, np.floor(256 * np.array(vector, float)))
            for i, label, vector in rows if None not in (i, label, vector) and None not in vector
            and np.isfinite(np.array(vector, float)).all()]
    out = []
    for anchor, label, vector in rows:
        if anchor % 100 == 0:
            scored = sorted((-int(vector @ other), i, own) for i, own, other in rows if i != anchor)
            for score, positive, _ in [row for row in scored if row[2] == label][:5]:
                close = [row for row in scored if row[2] != label and 80 * score >= 100 * row[0] >= 100 * score]
                out += [(anchor, positive, rank, row[1], -score, -row[0]) for rank, row in enumerate(close[:5], 1)]
    return sorted(out)


def made_up_vectors() -> list[tuple]:
    """Vectors around a few centres, with ties, nulls and undefined components."""
    noise = np.random.default_rng(3)
    centres = noise.normal(size=(6, 8))
    rows = [(i, int(i % 4), np.round(centres[i % 6] + noise.normal(size=8) / 4, 1).tolist()) for i in range(1_200)]
    rows[200], rows[300] = (200, None, rows[200][2]), (300, 1, None)
    rows[5], rows[6] = (5, 1, [float("nan")] * 8), (6, 2, [None] * 8)
    return rows


@pytest.mark.parametrize("anchors, others", [(16_384, 16_384), (7, 350)])
def test_hard_negatives_match_brute_force(spark, scratch, monkeypatch, anchors, others):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "ROWS", others)
    rows = made_up_vectors()
    stored(spark, scratch, "embeddings", rows, "vec_id long, label int, embedding array<float>")
    found = queries.close_negatives(spark, scratch).collect()
    assert sorted(map(tuple, found)) == negatives_by_hand(
        [(i, label, None if vector is None else [None if x is None else float(np.float32(x)) for x in vector])
         for i, label, vector in rows])


def test_small_trees_find_the_same_positives(monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE", 4)
    monkeypatch.setattr(hard_negatives, "_SLICE", 100)
    points = np.floor(np.random.default_rng(2).normal(size=(450, 6)) * 40)
    rows = pa.table({"vec_id": np.arange(450), "label": np.arange(450) % 3, "point": points.tolist()})
    anchors = hard_negatives._trees(rows.slice(0, 30).rename_columns(["anchor", "label", "point"]))
    found = defaultdict(list)
    for anchor, vec_id, score in zip(*hard_negatives._positives(5)(anchors, rows).to_pydict().values()):
        found[anchor].append((-score, vec_id))
    for anchor in range(30):
        scores = sorted((-int(points[anchor] @ points[i]), i) for i in range(anchor % 3, 450, 3) if i != anchor)
        assert sorted(found[anchor])[:5] == scores[:5]


def test_empty_tables_give_empty_results(spark):
    assert suffix_dedup.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.conversation_trie(empty).count() == 0
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0
