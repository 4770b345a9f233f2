"""Packing, mixing, sharding, search and file operators on small made-up tables."""

import io
import os
import zipfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakemart.llm import bit_slices, mixing, packing, sharding, token_store, warc
from lakemart.llm.tokens import Encoder, tokenizer_definition
from tests.llm.test_text_operators import ODD, SCHEMA, made_up_corpus

ODD_TEXTS = ["a  b", "a \n b ", "\n\n x", "x\t y z\xa0 w", "don't 'll 12 !!\x1c! a", "<|endoftext|> q", "", " ",
             "a_.b, .c ,, 1.2 é. x́,b", "a \x01 b\n\x01\n", None]


@pytest.fixture(scope="module")
def documents(spark):
    rows = made_up_corpus()
    return spark.createDataFrame(rows + rows[:2] + ODD, SCHEMA)


def token_ids(name, text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_store.TOKENIZER])
def test_cut_pieces_give_the_ids_of_whole_texts(name):
    encoder = Encoder(tokenizer_definition(name))
    assert [ids.tolist() for ids in encoder.encode(ODD_TEXTS)] == [token_ids(name, text) for text in ODD_TEXTS]


def test_packed_pieces_fill_sequences_without_gaps(documents):
    pieces = packing.pack_documents(documents).collect()
    at = {}
    for piece in sorted(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])):
        assert piece["offset"] == at.get(piece["sequence_id"], 0)
        at[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert max(at.values()) <= packing.TOKENS
    assert len(at) <= 1.1 * sum(at.values()) / packing.TOKENS + 1
    texts = {row["doc_id"]: row["text"] for row in documents.collect()}
    for doc in (3, 901, 905):
        ids = np.array(token_ids(packing.TOKENIZER, texts[doc]) + [packing.END], "<u4")
        own = sorted((p["piece"], p["start"], p["length"], p["ids_crc32"]) for p in pieces if p["doc_id"] == doc)
        assert own == [(i, start, len(ids[start:start + 4096]), zlib.crc32(ids[start:start + 4096].tobytes()))
                       for i, start in enumerate(range(0, len(ids), 4096))]


def test_sequences_follow_the_stored_order(spark, scratch):
    rows = [(i % 150, f"text {i % 150} " * (200 + 100 * (i % 3))) for i in range(300)]  # each document comes twice
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(3).write.parquet(f"{scratch}/mixed")
    ordered = packing.stored_order(spark.read.parquet(f"{scratch}/mixed"))
    places = {row["position"]: row["doc_id"] for row in ordered.collect()}
    assert [places[i] for i in range(300)] == [doc for doc, _ in rows]
    found = packing.pack_documents(ordered, position="position").collect()
    sequences = sorted({piece["sequence_id"] for piece in found})
    assert sequences == list(range(len(sequences))) and len(found) == 300
    of_doc = {}
    for piece in found:
        of_doc.setdefault(piece["doc_id"], []).append(piece["sequence_id"])
    apart = [max(own) - min(own) for own in of_doc.values()]
    assert np.mean(apart) > len(sequences) / 3
    firsts = [min(of_doc[doc]) for doc in range(150)]
    assert np.corrcoef(firsts, range(150))[0, 1] > 0.8


def test_fitted_repeats_solve_a_small_problem():
    patterns = np.array([[1.0, 0.0, 1.0], [0.0, 1.0, 1.0]])
    assert patterns @ packing.fit_repeats(patterns, np.array([5.0, 3.0])) == pytest.approx([5, 3])
    assert packing.fit_repeats(np.array([[1.0], [-1.0]]), np.array([-1.0, 1.0])) == pytest.approx([0])


def test_mix_meets_targets_and_orders_training(documents):
    plan = mixing.mix_plan(documents).collect()
    total = sum(row["size"] for row in plan)
    targets = {row["source"]: row["target"] for row in plan}
    assert sum(targets.values()) == pytest.approx(total)
    for source in targets:
        own = [row for row in plan if row["source"] == source]
        taken = sum(row["size"] * len(row["positions"]) for row in own)
        assert abs(taken - targets[source]) <= max(row["size"] for row in own) / 2 + 1e-6
        assert targets[source] <= 3 * sum(row["size"] for row in own) + 1e-6
    assert all(0 <= x <= 1 for row in plan for x in row["positions"])
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert set(map(tuple, mixed.collect())) <= set(map(tuple, documents.collect()))


def test_position_inverts_the_integral_of_the_schedule(spark):
    row = spark.range(1).select(*(mixing.position(F.lit(q), F.lit(a), F.lit(b)).alias(f"p{i}") for i, (q, a, b)
                                  in enumerate([(0.5, 1.0, 1.0), (0.625, 1.5, 0.5), (0.375, 0.5, 1.5)]))).head()
    assert list(row) == pytest.approx([0.5, 0.5, 0.5])


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, f"text {i // 2} " * (20 + i % 7), f"s{i % 5}", "en", "") for i in range(2_000)]
    found = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes, slots, of_text = Counter(), {}, {}
    for row in found:
        sizes[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
        of_text.setdefault(rows[row["doc_id"]][1], set()).add(row["shard"])
    assert len(sizes) == 40 and max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(len(shards) == 1 for shards in of_text.values())


def test_long_null_and_much_copied_texts_leave_shards_even(spark):
    rows = [(i, None if i % 50 == 0 else f"{i} " * (1 + (i * i) % 900), f"s{i % 3}", None, "") for i in range(1_500)]
    fair = sum(len(row[1] or "") + 16 for row in rows) / 30
    rows += [(2_000 + i, "long " * int(fair * share / 5), "s0", "en", "") for i, share in enumerate((0.9, 0.6, 0.5, 0.4))]
    rows += [(3_000 + i, "copied " * int(fair * 0.1 / 7), "s1", "en", "") for i in range(8)]  # together most of a shard
    rows += [(4_000 + i, "everywhere " * 2, "s2", "en", "") for i in range(int(fair / 25))]  # more than one
    found = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    sizes, shards_of = Counter(), {}
    text_of = {row[0]: row[1] for row in rows}
    for row in found:
        sizes[row["shard"]] += row["size"]
        shards_of.setdefault(text_of[row["doc_id"]], set()).add(row["shard"])
    assert len(sizes) == 40 and max(sizes.values()) < 1.04 * sum(sizes.values()) / 40 < 1.08 * min(sizes.values())
    assert [text[:10] for text, shards in shards_of.items() if len(shards) > 1] == ["everywhere"]


def test_search_matches_brute_force_with_ties_and_odd_vectors(spark):
    values = np.random.default_rng(3).normal(0, 0.3, (300, 9))
    values[50:90] = values[50]
    rows = [(i, x.tolist()) for i, x in enumerate(values)]
    odd = [(300, None), (301, [None] * 9), (302, [float("nan")] * 9), (303, [float("inf")] * 9), (None, [1.0] * 9)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    scores = (whole := np.floor(64 * values).astype(int)) @ whole.T
    expected = [(q, rank + 1, int(i), int(scores[q, i])) for q in range(0, 300, 20) for rank, i in enumerate(
        [i for i in np.lexsort((np.arange(300), -scores[q])) if i != q][:20])]
    found = bit_slices.top_products(vectors, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == expected


def test_token_files_round_trip(spark, documents, scratch, monkeypatch):
    token_store.write_tokens(documents, f"{scratch}/tokens")
    found = sorted(token_store.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda row: row["start"])
    assert [row["doc_id"] for row in found] == sorted((row["doc_id"] for row in documents.collect()),
                                                      key=lambda doc: (doc is not None, doc))
    texts, at = {row["doc_id"]: row["text"] for row in documents.collect()}, 0
    for row in found:
        ids = np.array(token_ids(token_store.TOKENIZER, texts[row["doc_id"]]) + [token_store.END], "<u4")
        assert tuple(row)[1:] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_a_block_decodes_from_any_checkpoint():
    ids = np.random.default_rng(1).zipf(1.3, 900_000).clip(0, 50_000).astype("<u4")
    table = token_store.FrequencyTable(np.bincount(ids))
    block = token_store.encode_block(ids, table)
    assert (token_store.decode_block(block, table) == ids).all()
    span = token_store.CHECKPOINT * token_store.LANES
    assert (token_store.decode_block(block, table, 1, 2) == ids[span:2 * span]).all()
    block.words[5] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        token_store.decode_block(block, table)


def test_archived_pages_come_back(spark):
    pages = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, None, None), (4, "http://a b", ""),
             (5, "u", "x" * 200_000), (5, "u", "x" * 200_000), (None, "u", "no id")]
    found = warc.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    kinds = Counter((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in found)
    assert kinds == Counter({(1, 9, "revisit", 2): 1, (2, 9, "response", None): 1, (3, 0, "revisit", 4): 1,
                             (4, 0, "response", None): 1, (5, 200_000, "response", None): 2,
                             (None, 5, "response", None): 1})
    assert {r["payload_digest"] for r in found if r["page_id"] in (3, 4)} == {"3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"}


def test_members_of_a_large_package_are_found(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)  # writes the wide directory for small files too
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    record = warc.make_record(7, "http://a", b"payload")
    (headers, block), = warc.read_records(io.BytesIO(warc.package([("http://a", record)])))
    assert headers["WARC-Record-ID"] == "<urn:page:7>" and block.endswith(b"payload")


def test_operators_take_an_empty_table(spark, documents):
    empty = documents.limit(0)
    assert packing.pack_documents(empty).count() == 0
    assert mixing.mix_documents(empty).count() == 0
    assert sharding.shard_documents(empty).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert bit_slices.top_products(vectors, F.lit(True)).count() == 0
    assert warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
