"""Session helpers: shared work folder and data-sized settings."""

import os

from revbridge.session import checkpoint_root, fresh_folder, pin_table, sizing_conf


def test_sizing_conf_keeps_partitions_at_the_target_size():
    tb, mb = 1024 ** 4, 1024 ** 2
    assert sizing_conf(100 * tb, 8000)["spark.sql.shuffle.partitions"] == str(100 * tb // (128 * mb))
    assert sizing_conf(47 * mb, 8)["spark.sql.shuffle.partitions"] == "16"
    assert sizing_conf(1 * tb, 1000)["spark.sql.shuffle.partitions"] == str(8192)
    assert sizing_conf(1 * tb, 1000)["spark.sql.files.maxPartitionBytes"] == str(128 * mb)


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert first != second and first.startswith(root) and second.startswith(root)


def test_pin_table_round_trips(spark):
    df = spark.range(5).selectExpr("id", "cast(id as decimal(18,2)) AS amount")
    pinned = pin_table(df, "pin-test")
    assert pinned.schema.simpleString() == df.schema.simpleString()
    assert sorted(pinned.collect()) == sorted(df.collect())
    assert os.path.isdir(pinned.inputFiles()[0].replace("file:", "").rsplit("/", 1)[0])
