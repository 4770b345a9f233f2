"""Joins over keys that hold a large share of the rows."""

from lakemart.operators.frequent import frequent_keys, join_spread


def test_frequent_keys_join_like_all_others(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(60)] + [(f"k{i}", i) for i in range(30)] + [(None, -1)],
                                 "product string, line long")
    lookup = spark.createDataFrame([("hot", "toys"), ("k3", "books"), ("unused", "art"), (None, "none")],
                                   "product string, category string")
    assert [row[0] for row in frequent_keys(rows, ["product"], 0.5).collect()] == ["hot"]
    for how in ("left", "inner"):
        expected = sorted(map(str, rows.join(lookup, "product", how).collect()))
        for share in (0.5, 0.001, 1.0):
            assert sorted(map(str, join_spread(rows, lookup, ["product"], how, share).collect())) == expected


def test_rows_of_a_frequent_key_are_not_shuffled(spark, scratch):
    """A key whose rows are all alike takes so little room in a shuffle that its size alone would not give it away."""
    spark.range(20_000).selectExpr("if(id % 3 = 0, 'hot', cast(id as string)) as product").write.parquet(f"{scratch}/r")
    rows = spark.read.parquet(f"{scratch}/r")
    lookup = rows.distinct().selectExpr("product", "length(product) as size")
    joined = join_spread(rows, lookup, ["product"])
    spread = joined.where("product = 'hot'").selectExpr("spark_partition_id() as part").distinct().count()
    assert spread == rows.selectExpr("spark_partition_id() as part").distinct().count()
    assert joined.count() == 20_000
