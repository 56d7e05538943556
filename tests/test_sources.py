"""Reading the landed tables: declared schemas, and spreading of single-split scans."""

import os

from wordtide.sources.tables import SCHEMAS, read_table, spread


def test_tables_read_with_declared_schemas(spark, sf01):
    for name, schema in SCHEMAS.items():
        if os.path.exists(os.path.join(sf01, f"{name}.parquet")):
            assert read_table(spark, sf01, name).schema == schema, name


def test_spread_widens_only_narrow_inputs(spark):
    slots = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == slots
    wide = spark.range(100).repartition(slots * 2)
    assert spread(wide) is wide
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(100))
