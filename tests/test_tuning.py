import logging
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.plans.tuning import layouts, queries, sql, statistics, synthetic, variants
from farelake.session import session_settings
from farelake.sources import catalog, formats
from farelake.sources.inline import create_inline_table
from farelake.sources.tables import get_table_path
from tests.support import SampleData, arrow_rows, query_name, collect_sorted_rows


@pytest.fixture(scope="module")
def sample(data_dir):
    return SampleData(data_dir)


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.hot_keys, sql.HOT_KEYS),
        (queries.join_forecasts, sql.JOIN_FORECASTS),
        (queries.trips_joined_by_statistics, sql.LOCATED_TRIPS),
        (queries.review_formats, sql.REVIEW_FORMATS),
        (queries.skewed_review_dates, sql.SKEWED_REVIEW_DATES),
    ],
    ids=query_name,
)
def test_query_matches_sql(spark, sample, query, expected):
    sample.check(query(spark, sample.folder), expected)


def test_join_key_statistics_match_source_tables(spark, sample):
    key_stats = collect_sorted_rows(
        queries.collect_join_key_statistics(spark, sample.folder)
    )
    assert len(key_stats) == 5
    for table, key, *exact_stats, approx_distinct in key_stats:
        min_max_sql = (
            "NULL AS low, NULL AS high"
            if key == "business_id"
            else f"min({key}), max({key})"
        )
        aggregates_sql = (
            f"count(*), count(*) - count({key}), {min_max_sql}, count(DISTINCT {key})"
        )
        [(*expected, distinct_count)] = arrow_rows(
            sample.query(f"SELECT {aggregates_sql} FROM {table}")
        )
        assert exact_stats == expected and approx_distinct == pytest.approx(
            distinct_count, rel=0.1
        )


def test_compare_formats_detects_lossy_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(formats.WRITE_OPTIONS, "csv", {"header": "true"})
    df = create_inline_table(spark, [(" padded ",), ("plain",)], "text string")
    report_df = layouts.compare_formats(
        df, ["csv", "json"], str(tmp_path), queries.TEXT_METRICS
    )
    assert collect_sorted_rows(report_df.select("file_format", "differing_rows")) == [
        ("csv", 2),
        ("json", 0),
    ]


def test_file_statistics_match_files_on_disk(spark, tmp_path):
    path = get_table_path(tmp_path, "trips")
    formats.write_table(spark.range(10, numPartitions=3).toDF("pulocationid"), path)
    file_sizes = [file.stat().st_size for file in Path(path).glob("*.parquet")]
    file_stats = collect_sorted_rows(
        queries.describe_table_files(spark, str(tmp_path), ["trips"])
    )
    assert file_stats == [("trips", 3, 3, sum(file_sizes), max(file_sizes), 10, 4)]


def test_file_statistics_include_empty_files(spark, tmp_path):
    for i in range(10):
        pq.write_table(pa.table({"id": [1]})[: i == 4], tmp_path / f"part {i}.parquet")
    file_stats_df = layouts.describe_files(spark, str(tmp_path))
    assert collect_sorted_rows(
        file_stats_df.select("file_count", "small_files", "row_count")
    ) == [(10, 10, 1)]


def test_catalog_statistics_change_join_strategy_but_not_results(spark, sample, lake):
    table_names = [
        catalog.register_folder(
            spark, "planned", table, get_table_path(sample.folder, table)
        )
        for table in ("trips", "zones")
    ]
    # The zones file just fits the broadcast threshold, but its row-based size estimate does not.
    file_bytes = Path(get_table_path(sample.folder, "zones")).stat().st_size
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(file_bytes)}
    ):
        without_stats = statistics.join_with_cbo(spark, *table_names, lake)
        sample.check(without_stats.table, sql.LOCATED_TRIPS)
        catalog.collect_statistics(
            spark, dict(zip(table_names, queries.JOIN_KEYS.values()))
        )
        with_stats = statistics.join_with_cbo(spark, *table_names, lake)
    sample.check(with_stats.table, sql.LOCATED_TRIPS)
    assert without_stats[1:] == (["broadcast"] * 2, None)
    assert with_stats.strategies == ["sort_merge"] * 2
    assert with_stats.expected_rows == pytest.approx(with_stats.table.count(), rel=0.1)


def test_flat_and_partitioned_layouts_have_same_row_and_lookup_counts(spark, tmp_path):
    trips = [{"pulocationid": zone_id} for zone_id in (None, None, None, 7, 7, 8)]
    data = SampleData.of(tmp_path, trips=trips)
    layout_stats = collect_sorted_rows(queries.compare_trip_layouts(spark, data.folder))
    assert layout_stats == [("flat", 1, 1, 6, 2), ("partitioned", 3, 3, 6, 2)]


def test_review_partitions_are_balanced(spark, sample):
    total_rows = len(sample.records("reviews"))
    partition_sizes = collect_sorted_rows(
        queries.measure_review_partitions(spark, sample.folder)
    )
    for name, num_partitions in (("spread", 24), ("merged", 12)):
        counts = [count for layout, _, count in partition_sizes if layout == name]
        assert sum(counts) == total_rows and counts == pytest.approx(
            [total_rows / num_partitions] * num_partitions, abs=2
        )


def test_join_variants_return_same_result_with_different_shuffle_costs(spark, sample):
    metrics = {
        row.variant: row
        for row in queries.benchmark_join_variants(spark, sample.folder).collect()
    }
    totals_sql = "SELECT count(*), sum(r.stars) FROM reviews r JOIN businesses USING (business_id)"
    results = {(row.pair_count, row.stars_sum) for row in metrics.values()}
    assert results == set(arrow_rows(sample.query(totals_sql)))
    for strategy in ("broadcast", "sort_merge", "shuffle_hash"):
        assert metrics[strategy].join_used == strategy
    for shuffle_variant in ("sort_merge", "kept_in_memory"):
        assert (
            metrics[shuffle_variant].shuffle_bytes
            > 10 * metrics["broadcast"].shuffle_bytes
        )
    baseline = metrics["sort_merge"]
    salted = metrics["salted_fixed_partitions"]
    assert metrics["kept_on_disk"].shuffle_bytes == pytest.approx(
        baseline.shuffle_bytes, rel=0.005
    )
    assert (
        salted.shuffle_rows
        > baseline.shuffle_rows + len(sample.records("businesses")) / 2
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_benchmark_skips_broadcast_variant_above_size_limit(spark, sample):
    tables = queries.load_reviews_and_businesses(spark, sample.folder)
    metrics_df = variants.benchmark_variants(
        *tables, variants.STANDARD_VARIANTS[:1], broadcast_bytes=9
    )
    assert collect_sorted_rows(metrics_df.select("join_used", "first_seconds")) == [
        ("not_applicable", None)
    ]


def test_star_schema_join_matches_written_tables(spark, lake):
    joined_rows = collect_sorted_rows(
        synthetic.build_transaction_star_schema(spark, 250, lake)
    )
    amounts = dict(
        collect_sorted_rows(lake.read(spark, "transactions").select("id", "amount"))
    )
    stores = {
        store_id: store
        for store_id, *store in collect_sorted_rows(
            lake.read(spark, "stores").drop("country_id")
        )
    }
    assert joined_rows == [
        (i, amounts[i], synthetic.COUNTRIES[i % 10], *stores.get(i % 100, (None, None)))
        for i in range(250)
    ]
    assert all(0 <= amount == round(amount, 2) <= 10_000 for amount in amounts.values())
    assert all(employees in range(101) for employees, _ in stores.values())
    assert len({name for _, name in stores.values()}) == 99 and 99 not in stores
    assert lake.read(spark, "countries").count() == 12


def test_synthetic_tables_match_trip_row_count(spark, sample, caplog):
    trip_count = sample.query("FROM trips").num_rows
    assert (
        queries.generate_transaction_star_schema(spark, sample.folder).count()
        == trip_count
    )
    with caplog.at_level(logging.INFO, "farelake"):
        readings_df = queries.sensor_readings(spark, sample.folder)
    timestamps, ids, values = zip(*collect_sorted_rows(readings_df))
    expected_timestamps = (
        datetime.fromtimestamp(synthetic.READINGS_START_EPOCH_SECONDS + i, UTC)
        for i in range(trip_count)
    )
    assert list(timestamps) == [
        f"{timestamp:%Y-%m-%d %H:%M:%S}" for timestamp in expected_timestamps
    ]
    assert ids[3] == 519220707 and 0 <= min(values) < max(values) < 1
    assert len({Path(path).parent for path in readings_df.inputFiles()}) == 1
    assert repr(values[3]) in caplog.text and "mean of 2500 readings" in caplog.text
