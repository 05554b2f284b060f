"""The published five-table build, the drill-down and the shape of the plans."""

import os

import pytest
from pyspark.sql import functions as F

from logmill.operators.layers import cleansed_rows, curated_layer, raw_columns
from logmill.operators.rollups import agg_per_device
from logmill.plans.batch import Publication, build_layers, drilldown_report, row_counts, run_batch_layers
from logmill.plans.mock import mock_load
from logmill.schemas import LAYER_TABLES
from logmill.sinks.outputs import Warehouse
from logmill.sources.logs import read_topic, scan_access_log, scan_lines
from tests import brute


def publication(out_dir, database="log"):
    return Publication(csv_root=os.path.join(out_dir, "csv"), database=database,
                       warehouse=Warehouse(root=os.path.join(out_dir, "warehouse")))


@pytest.fixture(scope="module")
def odd_log(test_data_dir):
    return os.path.join(test_data_dir, "odd", "access_log.parquet")


def test_build_publishes_same_rows_everywhere_and_reruns(spark, odd_log, out_dir):
    out = publication(out_dir)
    build_layers(scan_access_log(spark, odd_log), out)
    counts = {r.table_name: r.row_count for r in row_counts(spark, out).collect()}
    assert list(counts) == LAYER_TABLES
    lines = spark.read.parquet(odd_log).collect()
    assert counts["raw_log_details"] == sum(1 for r in lines if brute.parse(r.line) is not None)
    assert counts["cleansed_log_details"] == counts["curated_log_details"] <= counts["raw_log_details"]
    assert counts["log_agg_per_device"] >= counts["log_agg_across_device"]
    for name in LAYER_TABLES:
        saved = spark.table(f"log.{name}")
        assert counts[name] == saved.count()
        warehouse = out.warehouse.read(spark, name)
        assert brute.multiset(warehouse.collect()) == brute.multiset(saved.collect())
        csv = spark.read.option("header", True).csv(os.path.join(out_dir, "csv", name))
        assert csv.count() == saved.count()
    per_device_files = [f for f in os.listdir(os.path.join(out_dir, "csv", "log_agg_per_device"))
                        if f.endswith(".csv")]
    assert len(per_device_files) == 1
    again = {r.table_name: r.row_count for r in run_batch_layers(scan_access_log(spark, odd_log), out).collect()}
    assert again == counts


def test_drilldown_matches_rule(spark, odd_log, out_dir):
    out = publication(out_dir, database="drill")
    tables = build_layers(scan_access_log(spark, odd_log), out)
    cleansed, per_device = tables["cleansed_log_details"], tables["log_agg_per_device"]
    got = drilldown_report(cleansed, per_device, 10, out.warehouse).collect()
    keys = {r.client_ip for r in per_device.where(F.col("row_id") < 10).collect() if r.client_ip is not None}
    expected = [r for r in cleansed.collect() if r.client_ip in keys]
    assert brute.multiset(got) == brute.multiset(expected)


def test_mock_load_laws(spark, test_data_dir, out_dir):
    seed = scan_lines(spark.read.parquet(os.path.join(test_data_dir, "sf0.001", "seed_log.parquet"))
                      .select("line_no", "line"))
    n, pct = 600, 15
    counts = {r.table_name: r.row_count for r in
              mock_load(seed, n, pct, 9, out_dir, publication(out_dir, database="mock")).collect()}
    assert counts["raw_log_details"] == n
    assert counts["cleansed_log_details"] == counts["curated_log_details"] <= n - n * pct // 100
    assert counts["cleansed_log_details"] >= counts["log_agg_per_device"] >= counts["log_agg_across_device"]
    hours = spark.table("mock.cleansed_log_details").where(F.col("datetime").isNotNull()) \
        .select(F.substring_index("datetime", ":", 1)).distinct().count()
    assert counts["log_agg_across_device"] == hours


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune_columns(spark, test_data_dir):
    path = os.path.join(test_data_dir, "sf0.001", "access_log.parquet")
    per_device = agg_per_device(curated_layer(cleansed_rows(raw_columns(scan_access_log(spark, path)))))
    text = plan_text(per_device)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    topic = read_topic(spark, os.path.join(test_data_dir, "sf0.001", "log_topic.parquet"))
    scan = topic.select("partition", "value")._jdf.queryExecution().executedPlan().toString()
    assert "timestamp" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_results_do_not_depend_on_partition_counts(spark, test_data_dir):
    path = os.path.join(test_data_dir, "odd", "access_log.parquet")
    answers = []
    for partitions in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        lines = spark.read.parquet(path).repartition(int(partitions))
        per_device = agg_per_device(curated_layer(cleansed_rows(raw_columns(scan_lines(lines)))))
        answers.append(sorted(map(tuple, per_device.collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert answers[0] == answers[1]


def test_csv_exports_read_back_with_declared_schemas(spark, odd_log, out_dir):
    from logmill.sources.layers import read_layer_csv, read_layer_table
    out = publication(out_dir, database="csvcheck")
    build_layers(scan_access_log(spark, odd_log), out)
    for name in LAYER_TABLES:
        saved = read_layer_table(spark, "csvcheck", name)
        back = read_layer_csv(spark, os.path.join(out_dir, "csv", name), name)
        assert back.columns == saved.columns
        assert back.count() == saved.count()
    per_device = read_layer_csv(spark, os.path.join(out_dir, "csv", "log_agg_per_device"), "log_agg_per_device")
    assert brute.multiset(per_device.collect()) == brute.multiset(read_layer_table(spark, "csvcheck", "log_agg_per_device").collect())


def test_log_text_files_scan_like_the_table(spark, odd_log, out_dir):
    from logmill.sources.logs import read_log_files
    text = os.path.join(out_dir, "text")
    spark.read.parquet(odd_log).select("line").write.text(text)
    got = scan_lines(read_log_files(spark, text)).drop("file_name")
    expected = scan_access_log(spark, odd_log).drop("file_name", "line_no")
    assert brute.multiset(got.collect()) == brute.multiset(expected.collect())


def test_dense_ids_never_window_over_detail_rows(spark, test_data_dir):
    from logmill.operators.layers import cleansed_layer, raw_layer
    path = os.path.join(test_data_dir, "sf0.001", "access_log.parquet")
    cleansed = cleansed_layer(raw_layer(scan_access_log(spark, path)))
    windows = [line for line in plan_text(cleansed).splitlines() if "Window" in line]
    assert windows and all("_n" in line and "client_ip" not in line for line in windows)


def test_save_table_overwrites_files_the_catalog_forgot(spark):
    from logmill.sinks.outputs import save_table
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    save_table(first, "forgetful", "t")
    spark.sql("DROP TABLE forgetful.t")
    second = spark.createDataFrame([(3, "c")], "id long, v string")
    assert [tuple(r) for r in save_table(second, "forgetful", "t").collect()] == [(3, "c")]


def test_earlier_versions_of_a_table_stay_readable(spark):
    from logmill.sinks.outputs import save_table

    first = save_table(spark.createDataFrame([(1, " a ")], "row_id long, v string"), "versions", "t")
    by_name = spark.table("versions.t")
    save_table(spark.createDataFrame([(2, "b")], "row_id long, v string"), "versions", "t")
    assert [tuple(r) for r in first.collect()] == [tuple(r) for r in by_name.collect()] == [(1, " a ")]
    assert [tuple(r) for r in spark.table("versions.t").collect()] == [(2, "b")]


def test_builds_at_the_same_time_keep_their_own_rows(spark):
    from concurrent.futures import ThreadPoolExecutor

    from logmill.sinks.outputs import save_table

    save = lambda n: save_table(spark.range(n).withColumnRenamed("id", "row_id"), "versions", "shared").count()
    with ThreadPoolExecutor(3) as pool:
        assert list(pool.map(save, [10, 200, 3000])) == [10, 200, 3000]


def test_csv_copies_keep_edge_spaces_and_order(spark, out_dir):
    from logmill.sinks.outputs import write_csv

    rows = [(i, f" v{i}\t") for i in range(50)]
    write_csv(spark.createDataFrame(rows[::-1], "row_id long, v string").repartition(4), f"{out_dir}/c", single_file=True)
    back = spark.read.csv(f"{out_dir}/c", header=True, schema="row_id long, v string")
    assert [tuple(r) for r in back.collect()] == rows


def test_ranges_sorted_apart_become_one_ordered_partition(spark):
    from logmill.sinks.outputs import in_one_partition

    rows = spark.range(20_000).select(F.col("id").alias("row_id"), F.col("id").cast("string").alias("v")).orderBy(F.xxhash64("row_id"))
    ordered = in_one_partition(rows, "row_id")
    assert [r.row_id for r in ordered.collect()] == list(range(20_000)) and ordered.rdd.getNumPartitions() == 1
