"""Analyses over small made-up silver tables, and the warehouse's stages, SQL names and date layouts."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import pytest

from lakemart import cli, jobs
from lakemart.functions import coerce_timestamp
from lakemart.plans import analysis, refresh
from lakemart.plans.silver import SilverTables
from lakemart.sources.raw import RawTables
from lakemart.sources.store import TableStore
from tests.conftest import data_dir


def test_payments_are_compared_with_items_and_freight(spark):
    items = spark.createDataFrame([("even", 10.0, 1.1), ("even", 5.0, 0.2), ("over", 1.0, 0.0), ("under", 1.0, 0.01),
                                   ("no freight", 1.0, None), ("free", 2.0, 0.0)],
                                  "order_id string, price double, freight_value double")
    payments = spark.createDataFrame([("even", 6.0), ("even", 6.3), ("even", 4.0), ("over", 1.01), ("under", 1.0),
                                      ("no freight", 1.0), ("gift", 3.0), ("gift", None)],
                                     "order_id string, payment_value double")
    rows = {r[0]: tuple(r)[1:] for r in analysis.payment_reconciliation(items, payments).collect()}
    assert rows == {"even": (16.3, 16.3, 0.0, "settled"), "over": (1.0, 1.01, 0.01, "overpaid"),
                    "under": (1.01, 1.0, -0.01, "underpaid"), "no freight": (None, 1.0, None, "unknown"),
                    "free": (2.0, None, None, "no_payments"), "gift": (None, None, None, "no_items")}


def test_product_pairs_match_a_count_by_hand(spark):
    rows = [tuple(r) for r in SilverTables(RawTables(spark, data_dir("sf0.001"))).items
            .select("order_id", "product_id").collect()]
    rows += [("o1", "é"), ("o1", "z"), ("o1", "z"), ("o2", "é"), ("o2", "z"), ("o2", "Z")]
    baskets = defaultdict(set)
    for order, product in rows:
        baskets[order].add(product)
    sold = Counter(p for basket in baskets.values() for p in basket)
    pairs = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    found = analysis.products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string"))
    assert {(r[0], r[1]): (r[2], pytest.approx(r[3])) for r in found.collect()} == {
        pair: (n, n * len(baskets) / (sold[pair[0]] * sold[pair[1]])) for pair, n in pairs.items()}


def test_complaint_words_ignore_case_accents_and_repeats(spark):
    reviews = [("Péssimo, PESSIMO! não 2x", 1), ("pessimo_bom", 5), ("bom ٣ 👍", 4), (None, 1), ("", 2)]
    found = analysis.review_complaint_words(spark.createDataFrame(
        reviews, "review_comment_message string, review_score long"))
    fold = lambda text: "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).lower()
    words, low = Counter(), Counter()
    for text, score in reviews:
        for word in set(re.findall(r"[^\W_]+", fold(text or ""))):
            words[word] += 1
            low[word] += score <= 2
    assert {r[0]: (r[1], r[2], pytest.approx(r[3])) for r in found.collect()} == {
        word: (n, low[word], low[word] / n / 0.5) for word, n in words.items()}


def test_lanes_count_every_shipment_once(spark):
    s = SilverTables(RawTables(spark, data_dir("sf0.001")))
    lanes = jobs.delivery_lanes(spark, data_dir("sf0.001")).collect()
    assert sum(r["shipments"] for r in lanes) == s.items.select("order_id", "seller_id").distinct().count()
    assert len({(r["seller_state"], r["customer_state"]) for r in lanes}) == len(lanes)
    assert all(0 <= r["mean_km"] < math.pi * analysis.EARTH_RADIUS_KM for r in lanes if r["mean_km"] is not None)


def test_distance_along_a_quarter_of_the_equator(spark):
    row = spark.sql("SELECT 0D AS a, 0D AS b, 0D AS c, 90D AS d, CAST(NULL AS DOUBLE) AS e")
    km = analysis.great_circle_km
    found = row.select(km(row.a, row.b, row.c, row.d), km(row.d, row.b, row.d, row.b), km(row.a, row.b, row.c, row.e))
    assert tuple(found.head()) == (pytest.approx(6371 * math.pi / 2), 0.0, None)


def test_dates_in_a_named_layout(spark):
    values = ["03/04/2022 05:06:07", " 29/02/2024 23:59:59\n", "29/02/2023 00:00:00", "2022-04-03 05:06:07",
              "3/4/2022 05:06:07", "03/04/2022", "-", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in rows.select(coerce_timestamp("v", "DD/MM/YYYY HH:MM:SS")).collect()] == [
        datetime(2022, 4, 3, 5, 6, 7), datetime(2024, 2, 29, 23, 59, 59), *[None] * 6]
    assert rows.select(coerce_timestamp("v", "MM/DD/YYYY")).collect()[5][0] == datetime(2022, 3, 4)
    with pytest.raises(ValueError, match="date layout"):
        coerce_timestamp("v", "DD/MM")


def test_stages_run_alone_and_sql_names_their_tables(spark, scratch, capsys):
    store, raw = TableStore(spark, scratch), RawTables(spark, data_dir("sf0.001"))
    with pytest.raises(refresh.RefreshError, match="dw_silver"):
        refresh.stage_refresh(store, "gold")
    assert not any(store.tables(layer) for layer in ("dw_bronze", "dw_silver", "dw_gold"))
    for name in refresh.RECIPES:
        store.replace("dw_bronze", name, raw.table(name))
    refresh.stage_refresh(store, "silver")
    refresh.stage_refresh(store, "gold", as_of="2024-04-01")
    assert refresh.stored_tables(store).count() == 19
    TableStore(spark, scratch).register_views()
    mart = store.read("dw_gold", refresh.MART_TABLE)
    assert spark.table(f"dw_gold.{refresh.MART_TABLE}").count() == mart.count()
    store.append("dw_bronze", "category_names", raw.table("category_names"))
    assert cli.main(["sql", "SELECT count(*) AS names FROM dw_bronze.category_names", "--warehouse", scratch], spark) == 0
    assert str(2 * raw.table("category_names").count()) in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["stage", "copper", "--warehouse", scratch], spark)


def test_a_failed_table_stops_those_not_begun(spark, scratch):
    class Broken(RawTables):
        def table(self, name):
            if name == "shoppers":
                raise OSError("unreadable")
            return super().table(name)

    store = TableStore(spark, scratch)
    with pytest.raises(refresh.RefreshError, match="shoppers"):
        refresh.silver_layer_refresh(store, Broken(spark, data_dir("sf0.001")), parallel_tables=2)
    assert not store.exists("dw_silver", "category_names")
