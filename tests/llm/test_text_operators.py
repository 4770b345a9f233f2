"""Language model, deduplication and quality operators against brute force on small made-up corpora."""

import functools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemart.llm import katz, line_dedup, near_dedup, quality
from lakemart.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, lang string, n_lines string"
ODD = [(901, None, None, None, "x"), (902, "", "a", "en", None), (903, "  \n\t ", "a", None, "y"),
       (904, "one", "b", "en", "z"), (None, "no id at all\nin this row", "b", "en", "z"),
       (905, "word " * 30_000, "c", "en", "long")]


def made_up_corpus(seed: int = 5, size: int = 60) -> list[tuple]:
    """Random words with exact copies, light edits and shared lines (made up for the tests)."""
    pick, rows = random.Random(seed), []
    words = [f"w{i}" for i in range(400)]
    shared = "This notice stands at the end of many texts."
    for doc in range(size):
        text = [pick.choice(words) for _ in range(pick.randint(60, 120))]
        if doc % 3 == 1:
            text = rows[-1][1].replace("\n", " ").split(" ")
            for _ in range(doc % 4):
                text[pick.randrange(len(text))] = "edited"
        lines = " ".join(text[:40]), " ".join(text[40:])
        rows.append((doc, "\n".join([*lines, shared] if doc % 5 == 0 else lines), f"s{doc % 4}", "en", "kept"))
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    rows = made_up_corpus()
    return rows + rows[:2] + ODD, spark.createDataFrame(rows + rows[:2] + ODD, SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [500, 4])
def test_near_duplicates_match_all_pairs(corpus, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rows, documents = corpus
    sets = {row[0]: shingles(row[1]) for row in rows if row[0] is not None}
    roots = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((roots[a], roots[b]))
                roots = {doc: low if root == high else root for doc, root in roots.items()}
    found = near_dedup.near_duplicates(documents, 85).where("doc is not null").collect()
    assert {row["doc"]: (row["size"], row["component"]) for row in found} == {
        doc: (len(sets[doc]), roots[doc]) for doc in sets}
    assert len(found) == len(rows) - 1
    assert sum(row["kept"] for row in found) < len(found) - 5


def test_one_document_of_each_group_stays_as_it_is(corpus):
    rows, documents = corpus
    left = near_dedup.drop_near_duplicates(documents, 85)
    assert left.columns == documents.columns
    groups = near_dedup.near_duplicates(documents, 85).where("kept and doc is not null").select("doc").distinct()
    assert left.where("doc_id is not null").count() == groups.count()
    assert {tuple(row) for row in left.collect()} <= set(rows)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(row) for row in found} == {(i, 0) for i in range(1, 41)} | {(100 + i, 100) for i in range(1, 30)}


def test_shared_lines_match_a_plain_count(corpus, monkeypatch):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 20)
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 3)
    rows, documents = corpus
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    holders = {}
    for doc, text, *_ in rows:
        for line in {key(x) for x in (text or "").split("\n")} if doc is not None else ():
            holders.setdefault(line, []).append(doc)
    gone = {line: max(docs) for line, docs in holders.items() if len(docs) >= 3 and len(line) >= 20}
    assert gone
    expected = Counter()
    for doc, text, *rest in rows:
        lines = [x for x in (text or "").split("\n") if doc is None or gone.get(key(x), doc) == doc]
        expected[doc, None if text is None else "\n".join(lines), *rest] += 1
    assert Counter(map(tuple, line_dedup.drop_shared_lines(documents).collect())) == expected


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = line_dedup.mix(line_dedup.np.arange(5_000, dtype="u8"))
    assert sorted(line_dedup.PerfectHash(keys).slots(keys)) == list(range(5_000))


@pytest.mark.parametrize("keys", [[7, 0, 7, 3], [], [2**62, 5, 2**62, 2**62 - 1], [2**40 + 1, 2**40, 2**40 + 1]])
@pytest.mark.parametrize("kind", [np.int64, np.uint64])
def test_keys_are_numbered_in_ascending_order(keys, kind):
    known, places = katz._numbered(np.array(keys, kind))
    assert known.tolist() == sorted(set(keys))
    assert known[places].tolist() == keys
    assert katz._order(np.array(keys, kind)).tolist() == sorted(range(len(keys)), key=keys.__getitem__)


def test_katz_scores_match_the_textbook_formula(corpus, monkeypatch):
    monkeypatch.setattr(katz, "BLOCK", 900)
    monkeypatch.setattr(katz, "ENTRIES_PER_TABLE", 700)
    rows, documents = corpus
    learns = lambda doc: doc is not None and doc % 4 != 1
    texts = [(doc, re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + [None]) for doc, text, *_ in rows]
    grams = lambda text, n: [tuple(([None] + text)[i:i + n]) for i in range(len(text) + 2 - n)]
    words = Counter(word for doc, text in texts if learns(doc) for word in text)
    total = sum(words.values())
    less_words = katz.Discounts.of([sum(n == k for n in words.values()) for k in range(1, 7)]).factors
    freed = total - sum(n * less_words[min(n, 6)] for n in words.values())
    less, after = {}, {}
    for size in (2, 3):
        counts = Counter(gram for doc, text in texts if learns(doc) for gram in grams(text, size))
        less[size - 1] = katz.Discounts.of([sum(n == k for n in counts.values()) for k in range(1, 7)]).factors
        for (*context, word), n in counts.items():
            after.setdefault(tuple(context), {})[word] = n

    @functools.cache
    def backoff(context):
        seen, factors = after[context], less[len(context)]
        left = sum(n * (1 - factors[min(n, 6)]) for n in seen.values())
        whole = sum(seen.values()) + (left < 1e-12)
        return whole, (left if left > 1e-12 else 1) / whole / (1 - sum(probability(context[1:], w) for w in seen))

    def probability(context, word):
        if not context:
            return (words[word] * less_words[min(words[word], 6)] or freed) / total
        if context not in after:
            return probability(context[1:], word)
        if n := after[context].get(word):
            return n * less[len(context)][min(n, 6)] / backoff(context)[0]
        return backoff(context)[1] * probability(context[1:], word)

    follows = next(context for context, seen in after.items() if len(context) == 2 and len(seen) > 1)
    for context in ((None,), ("w1",), ("never seen",), ("word",), ("word", "word"), follows, ("never seen", "w1")):
        assert sum(probability(context, word) for word in [*words, "unknown"]) == pytest.approx(1)
    found = katz.katz_scores(documents, F.col("doc_id") % 4 != 1).collect()
    score = lambda text: sum(math.log10(probability(tuple(([None] + text)[max(0, i - 1):i + 1]), word))
                             for i, word in enumerate(text))
    expected = sorted((str(doc), len(text), sum(words[w] > 0 for w in text), round(score(text), 6))
                      for doc, text in texts)
    assert sorted((str(row["doc_id"]), row["n_tokens"], row["n_known"], round(row["score"], 6))
                  for row in found) == expected
    assert {row["train_tokens"] for row in found} == {total}


def test_quality_measures_and_verdict(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    texts = {1: clean, 2: "same words again " * 40, 3: " ".join(f"w{i}***" for i in range(80)), 4: None,
             5: clean + "\nédit édit\n\n \nédit édit", 6: "short text"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row["doc_id"]: row["q"] for row in rows.select("doc_id", quality.quality("text").alias("q")).collect()}
    assert {doc for doc, q in found.items() if q["kept"]} == {1, 5}
    assert {doc for doc, q in found.items() if q["base_failed"]} == {2, 4, 6}
    assert found[2]["n_repeat_words"] == 120 and found[3]["n_symbols"] == 240
    assert (found[5]["n_words"], found[5]["n_dup_lines"]) == (84, 1)
    assert found[5]["word_chars"] == found[1]["word_chars"] + 16
    assert quality.keep_good(rows).count() == 2


def test_pasted_passages_are_rejected_below_the_base_rule():
    words = [f"word{i:03}" for i in range(200)]
    verdict = lambda words, between=" ": dict(zip(quality._SCHEMA, quality.measure(between.join(words))))
    for pasted, kept in ((40, False), (28, False), (24, True)):  # 28 per cent is too much for long passages only
        found = verdict(words[:200 - pasted] + words[:pasted])
        assert (found["base_failed"], found["kept"]) == (False, kept)


def test_operators_take_an_empty_table(spark, corpus):
    empty = corpus[1].limit(0)
    assert near_dedup.near_duplicates(empty).count() == 0
    assert line_dedup.drop_shared_lines(empty).count() == 0
    assert katz.katz_scores(empty, F.lit(True)).count() == 0
    assert quality.keep_good(empty).count() == 0


def test_texts_that_share_an_id_are_not_lost(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text), (2, text + " more"), (2, "a text of its own, under the same id"), (2, None), (3, "alone"),
            (3, "alone"), (None, text)]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(
        [(*row, "x", "y") for row in rows], "doc_id long, text string, key string, hash string")).collect()
    texts = sorted((row.doc_id or 0, row.text or "") for row in kept)
    assert len([t for _, t in texts if t.startswith("word0")]) == 2  # one of the group, and the row without an id
    assert [t for t in texts if not t[1].startswith("word0")] == [
        (2, ""), (2, "a text of its own, under the same id"), (3, "alone")]
