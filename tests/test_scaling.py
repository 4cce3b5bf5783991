"""Query plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.loading.targets import build_target, conform, store_targets, target_rows
from landfall.operators.numbering import number_rows
from landfall.plans.queries import REVENUE_BY_SEGMENT_AND_CATEGORY
from landfall.profiling.columns import profile_fields
from landfall.profiling.values import count_values
from landfall.retail import CUTOVER_RUN, ORDERS, PRODUCTS, read_staged, read_staging
from landfall.sources.csv_records import read_lines, to_records
from landfall.sources.scratch import materialize
from landfall.validation.rules import check_staged_entity
from landfall.validation.screening import find_unknown_keys, build_bloom_filter
from tests.support import (
    assert_rows_equal,
    measured_work,
    physical_plan,
    recorded_plans,
    find_scalability_issues,
    session_with,
    staged,
    write_files,
)

# The JVM does not JIT-compile methods with more bytecode than this.
MAX_JIT_METHOD_BYTES = 8_000


def final_physical_plan(df: DataFrame) -> str:
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def test_deduplication_partially_aggregates_before_single_shuffle_and_prunes_columns(
    sample,
):
    plan = physical_plan(target_rows(read_staged(*sample, ORDERS), ORDERS, ["status"]))
    _, before_shuffle = plan.split("Exchange")
    assert "partial_max" in before_shuffle
    assert "unit_price" not in plan


def test_all_rules_share_one_orders_scan(sample):
    plan = physical_plan(
        check_staged_entity(
            read_staging(*sample), ORDERS, CUTOVER_RUN.today
        ).violations()
    )
    assert len(re.findall(r"FileScan parquet \[order_id", plan)) == 1


def test_profiling_shuffles_values_once_and_limits_samples_per_partition(sample):
    plan = final_physical_plan(profile_fields(count_values(read_staging(*sample))))
    assert plan.count("FileScan") == 3
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_scalability_issues_are_detected_in_materialized_plans(spark):
    with recorded_plans() as plans:
        materialize(
            spark.range(3)
            .repartition(2)
            .selectExpr("row_number() OVER (ORDER BY id) AS place")
        ).collect()
    assert len(find_scalability_issues(plans)) == 1


def test_csv_text_is_scanned_once_and_numbered_without_a_shuffle(spark, tmp_path):
    with recorded_plans() as plans:
        to_records(
            read_lines(spark, write_files(tmp_path, {"a.csv": "x\n1\n"}))
        ).collect()
    (scan_plan,) = (plan for plan in plans if "FileScan text" in plan)
    assert scan_plan.count("FileScan") == 1 and "Exchange" not in scan_plan
    assert re.findall(r"hashpartitioning\((\w+)#\d+, (\w+)", plans[-1]) == [
        ("file_name", "record_no")
    ]


def test_target_is_deduplicated_once_and_written_once(sample, warehouse):
    with recorded_plans() as plans:
        store_targets(warehouse, {ORDERS: read_staged(*sample, ORDERS)}, CUTOVER_RUN)
    assert sum("unit_price" in plan for plan in plans) == 1
    plan = final_physical_plan(
        build_target(read_staged(*sample, ORDERS), ORDERS, CUTOVER_RUN)
    )
    assert plan.count("FileScan") == 1 and plan.count("functions=[max(") == 1


def test_foreign_key_checks_without_broadcast_join_distinct_keys_and_shuffle_only_candidate_orphans(
    awkward,
):
    duplicated_rules = [
        *ORDERS.rules,
        *(replace(rule, rule_id="again") for rule in ORDERS.rules),
    ]
    with recorded_plans() as plans:
        checked = check_staged_entity(
            read_staging(*awkward), ORDERS, CUTOVER_RUN.today, rules=duplicated_rules
        )
    lookup_plans = [plan for plan in plans if "LeftAnti" in plan]
    assert len(lookup_plans) == 2 and all(
        "partial_count" in plan and "unit_price" not in plan for plan in lookup_plans
    )
    plan = final_physical_plan(checked.violations())
    assert len(re.findall(r"FileScan parquet \[order_id", plan)) == 1
    assert re.search(
        r"hashpartitioning\(customer_id.*Filter[^\n]*_bits.*FileScan parquet \[order_id",
        plan,
        re.S,
    )


def test_screening_shuffles_only_keys_absent_from_bloom_filter(sample, warehouse):
    orders = read_staged(*sample, ORDERS)
    bloom_df = warehouse.write(
        "summary", build_bloom_filter(orders.select("customer_id"))
    )
    _, before_shuffle = physical_plan(
        find_unknown_keys(orders, "customer_id", bloom_df)
    ).split("Exchange hashpartitioning")
    assert re.search(r"Filter .*word_0", before_shuffle)


def test_conform_codegen_for_orders_stays_under_jit_limit(sample, capsys):
    session = session_with(sample.spark, {"spark.sql.adaptive.enabled": False})
    conform(read_staged(session, sample.folder, ORDERS), ORDERS).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_JIT_METHOD_BYTES
    )


def test_row_numbers_do_not_depend_on_partitioning(spark, shuffling_spark):
    def collect_numbered_rows(session, num_partitions: int) -> set:
        return set(
            number_rows(
                session.range(1_000).repartition(num_partitions),
                [F.xxhash64("id")],
                "number",
            ).collect()
        )

    assert collect_numbered_rows(spark, 1) == collect_numbered_rows(shuffling_spark, 7)


def test_ranks_and_offsets_reuse_one_shuffle(shuffling_spark):
    df = shuffling_spark.range(1_000).withColumn("payload", F.create_map("id", "id"))
    plan = final_physical_plan(number_rows(df, [-F.col("id")], "number"))
    assert plan.count("Range (0, 1000") == 1


def test_revenue_query_salts_skewed_product_join(spark, warehouse):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    key = "string(id)"
    skewed_key = "string(if(id < 19000, 0, id))"
    tables = {
        "fact_orders": f"{key} order_id, 'C' customer_id, {skewed_key} product_id, 'COMPLETED' status, id net_amount",
        "dim_products": f"{key} product_id, 'Toys' category, 'USD' currency",
        "dim_customers": f"{key} customer_id, 'SMB' segment",
        "exceptions": f"{key} natural_key, 'orders' entity, 'ERROR' severity, 'O-FK-01' rule_id",
    }
    for name, columns in tables.items():
        warehouse.write(name, spark.sql(f"SELECT {columns} FROM range(20000)"))
        session.read.parquet(warehouse.path(name)).createTempView(name)
    revenue = session.sql(REVENUE_BY_SEGMENT_AND_CATEGORY)
    assert_rows_equal(
        revenue, [(None, "Toys", "USD", 20_000, 1, 20_000, sum(range(20_000)))]
    )
    assert re.findall(
        r"SortMergeJoin \[product_id#\d+(, slice)?", final_physical_plan(revenue)
    ) == [", slice"]


def test_input_partition_size_does_not_grow_with_staging_table(spark, tmp_path):
    session = spark.newSession()
    split_size_key = "spark.sql.files.maxPartitionBytes"
    session.conf.unset(split_size_key)

    def get_max_partition_rows(num_files: int) -> int:
        df = spark.range(0, num_files, 1, num_files).selectExpr(
            "string(id) AS order_id"
        )
        df.write.parquet(f"{tmp_path}/{num_files}/stg_orders.parquet")
        orders = read_staged(session, f"{tmp_path}/{num_files}", ORDERS)
        return max(
            size for _, size in orders.groupBy(F.spark_partition_id()).count().collect()
        )

    assert get_max_partition_rows(20) == get_max_partition_rows(60)
    session.conf.set(split_size_key, "1g")
    assert get_max_partition_rows(40) >= 10


def test_build_target_shuffles_records_with_unique_keys_once(shuffling_spark):
    records = [
        {"product_id": f" {i % 4_990}", "category": str(i)} for i in range(5_000)
    ]
    expected = [
        (key + 1, str(key), str(key + 4_990 * (key < 10))) for key in range(4_990)
    ]
    with measured_work(shuffling_spark) as metrics:
        target = build_target(
            staged(shuffling_spark, PRODUCTS, [*records, {}]), PRODUCTS, CUTOVER_RUN
        )
        assert_rows_equal(
            target.toArrow().select(["product_key", "product_id", "category"]), expected
        )
    assert 0 < metrics["shuffled"] < 6_000


def test_value_counts_are_not_coalesced_into_one_large_partition(spark, tmp_path):
    session = session_with(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": False}
    )
    session.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    orders = spark.range(300_000).selectExpr("sha2(string(id), 512) AS order_id")
    orders.write.parquet(f"{tmp_path}/stg_orders.parquet")
    counts = count_values({ORDERS: read_staged(session, str(tmp_path), ORDERS)}).counts
    assert (
        max(
            size for _, size in counts.groupBy(F.spark_partition_id()).count().collect()
        )
        < 160_000
    )


def test_quantity_is_parsed_once(sample):
    assert (
        physical_plan(
            conform(read_staged(*sample, ORDERS).select("quantity"), ORDERS)
        ).count("RLIKE")
        == 1
    )


def test_read_staged_sets_huge_method_limit_on_external_session(sample):
    session = sample.spark.newSession()
    method_limit_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.unset(method_limit_key)
    read_staged(session, sample.folder, ORDERS)
    assert int(session.conf.get(method_limit_key)) == MAX_JIT_METHOD_BYTES
