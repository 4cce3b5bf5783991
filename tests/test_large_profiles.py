"""Tests for profiling tables that are too large to broadcast."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from landfall.profiling.columns import profile_fields
from landfall.profiling.values import count_values
from landfall.retail import PRODUCTS, read_staged
from tests.support import assert_rows_equal, physical_plan, session_with


def test_sample_values_are_prefiltered_before_sorting_and_remain_exact(
    shuffling_spark, tmp_path
):
    exprs = [
        "string(99999 - id) product_id",
        "if(id = 7, ' rare ', 'usual') category",
        "id _source_row",
    ]
    shuffling_spark.range(20_000).select(*map(F.expr, exprs)).write.parquet(
        f"{tmp_path}/stg_products.parquet"
    )
    profile = profile_fields(
        count_values({PRODUCTS: read_staged(shuffling_spark, str(tmp_path), PRODUCTS)})
    )
    actual = {
        row.column_name: (row.distinct_values, row.sample_values)
        for row in profile.collect()
    }
    assert actual == dict.fromkeys(PRODUCTS.field_names, (0, "")) | {
        "product_id": (20_000, "80000, 80001, 80002, 80003, 80004"),
        "category": (2, "rare, usual"),
    }
    plan = physical_plan(profile).split("== Initial Plan ==")[0]
    assert re.search(
        r"WindowGroupLimit .* Partial\n.*Sort .*\n(.*Project .*\n)?.*Filter .*<= _ceiling",
        plan,
    )
    assert plan.count("FileScan parquet [product_id") == 1


def test_count_values_parallelism_scales_with_input_regardless_of_shuffle_partitions(
    spark, tmp_path
):
    session = session_with(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "1",
        },
    )
    exprs = [
        "concat(if(id % 7 = 0, ' ', ''), id % 60000) product_id",
        "if(id % 2 = 0, ' ', null) category",
    ]
    spark.range(1_800_000, numPartitions=1).selectExpr(*exprs).write.parquet(
        f"{tmp_path}/stg_products.parquet"
    )
    counts = count_values(
        {PRODUCTS: read_staged(session, str(tmp_path), PRODUCTS)}
    ).counts
    assert (
        max(
            size for _, size in counts.groupBy(F.spark_partition_id()).count().collect()
        )
        < 10_000
    )
    actual = counts.groupBy(F.isnull("value"), "records").count()
    assert_rows_equal(actual, [(False, 30, 60_000), (True, 1_800_000, 6)])
