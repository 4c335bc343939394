from sessionflow.config import scale_settings


def test_scale_settings_grow_with_input():
    small = scale_settings(10 * 1024 ** 3, 8, 10)
    big = scale_settings(100 * 1024 ** 4, 8, 1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 160
    assert int(big["spark.sql.shuffle.partitions"]) == 81920
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(big["spark.sql.files.maxPartitionBytes"]) <= 128 * 1024 * 1024


def test_spread_only_small_inputs(spark):
    from sessionflow.sources.tables import spread

    one = spark.range(1000).coalesce(1)
    assert spread(one, 8).rdd.getNumPartitions() == 8
    many = spark.range(1000).repartition(100)
    assert spread(many, 8).rdd.getNumPartitions() == 100
    assert spread(many, 10_000).rdd.getNumPartitions() == 100


def test_apply_sets_runtime_settings(spark):
    from sessionflow.config import apply

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        apply(spark, {"spark.sql.shuffle.partitions": "24"})
        assert spark.conf.get("spark.sql.shuffle.partitions") == "24"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
