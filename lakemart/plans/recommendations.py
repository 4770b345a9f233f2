"""Products to suggest to a buyer, from what others bought together with their past products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.ranking import top_n_per_group

SUGGESTIONS = 10


def _band(position):
    """Number of the band that a position from 1 lies in; band b ends at position 2 ** b."""
    return F.ceil(F.log2(position)).cast("int")


def bought_products(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct ``(customer_unique_id, product_id)`` over all accounts and orders of a person."""
    accounts = customers.select("customer_id", "customer_unique_id").distinct()
    baskets = items.select("order_id", "product_id").where("product_id is not null").distinct()
    return (orders.select("order_id", "customer_id").distinct().join(accounts, "customer_id")
            .join(baskets, "order_id").select("customer_unique_id", "product_id").distinct())


def product_recommendations(bought: DataFrame, items: DataFrame, pairs: DataFrame,
                            suggestions: int = SUGGESTIONS) -> DataFrame:
    """Per person up to ``suggestions`` products they have not bought, with the reason for each.

    ``pairs`` comes from ``analysis.products_bought_together``. A product is as
    strong as its most frequent pair with something the person bought
    (``because_of``); ties go to the product in more orders, then to the first id.

    A product's partners are ranked once. Whoever bought m products can only be
    offered one of the first ``suggestions + m`` partners of each: of those ahead
    of any later one, m at most are bought already, and the others win. So a
    person meets a short list per product, however many partners a hot product
    has. The lists are cut into bands of doubling length, which the join is on; what
    the last band holds beyond that length is left out. All offers to a person, and
    what they bought, meet in one place, so that offers travel only once.
    """
    sold = items.select("order_id", "product_id").distinct().groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sold"))
    partners = (pairs.select(F.explode(F.array(
        F.struct(F.col("product_a").alias("because_of"), F.col("product_b").alias("product_id"), "orders"),
        F.struct(F.col("product_b").alias("because_of"), F.col("product_a").alias("product_id"), "orders"))).alias("p"))
        .select("p.*").join(sold, "product_id"))
    by_strength = Window.partitionBy("because_of").orderBy(F.desc("orders"), F.desc("sold"), "product_id")
    partners = partners.withColumn("position", F.row_number().over(by_strength)).withColumn("band", _band(F.col("position")))
    sizes = bought.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("m"))
    reached = F.sequence(F.lit(0), _band(F.col("m") + suggestions))
    wanted = bought.join(sizes, "customer_unique_id").select(
        "customer_unique_id", F.col("product_id").alias("because_of"), "m", F.explode(reached).alias("band"))
    best = F.min(F.struct((-F.col("orders")).alias("weakness"), "because_of"))
    offered = wanted.join(partners, ["because_of", "band"]).where(F.col("position") <= F.col("m") + suggestions)
    owned = bought.select("customer_unique_id", "product_id", *(
        F.lit(None).cast(offered.schema[name].dataType).alias(name) for name in ("orders", "because_of", "sold")))
    offers = (offered.select(*owned.columns).unionByName(owned).repartition("customer_unique_id")
              .groupBy("customer_unique_id", "product_id")
              .agg(best.alias("best"), F.max("sold").alias("sold"), F.count_if(F.col("orders").isNull()).alias("owned"))
              .where("owned = 0")
              .select("customer_unique_id", "product_id", "sold", (-F.col("best.weakness")).alias("strength"),
                      "best.because_of"))
    order = [F.desc("strength"), F.desc("sold"), F.col("product_id")]
    return top_n_per_group(offers, ["customer_unique_id"], order, suggestions, "rank").select(
        "customer_unique_id", F.col("rank").cast("long").alias("rank"), "product_id", "strength", "because_of")
