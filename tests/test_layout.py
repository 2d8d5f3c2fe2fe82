"""Z-order clustering and compaction."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from gradelake.plans.gold.queries import gold_lookup_layout
from gradelake.plans.layout.queries import zorder_fact_write
from gradelake.sinks.layout import compact, write_z_ordered
from gradelake.sinks.segments import SegmentedTable
from tests.builders import rows


def read_input_files(df):
    return [pq.read_table(path) for path in df.inputFiles()]


def assert_clustered(df, columns):
    """Assert at most 16 balanced files, with single-column lookups averaging at most 9 files."""
    files = read_input_files(df)
    row_counts = [file.num_rows for file in files]
    assert len(files) <= 16 and max(row_counts) <= sum(row_counts) / 8
    for column in columns:
        file_values = [file[column].drop_null().to_pylist() for file in files]
        ranges = [(min(values), max(values)) for values in file_values if values]
        files_scanned = [
            sum(low <= v <= high for low, high in ranges)
            for values in file_values
            for v in values
        ]
        assert sum(files_scanned) / len(files_scanned) <= 9


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_attempts_are_clustered_on_exam_and_student(spark, data_dir, scale):
    assert_clustered(
        zorder_fact_write(spark, str(data_dir / scale)), ["test_id", "student_id"]
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("hash(id) % 500", "hash(id, 1) % 500"),
        ("4611686018427387904 + id % 300", "-4611686018427387904 + hash(id) % 50"),
        (
            "if(id % 5 = 0, 7, hash(id) % 90)",
            "if(id % 5 = 0, 7, nullif(hash(id, 1) % 9, 3))",
        ),
        ("nullif(id % 5, 0)", "nullif(id div 5 % 5, 0)"),
    ],
    ids=["even", "huge ids", "hot pair", "five values"],
)
def test_z_order_enables_file_skipping_on_either_column(spark, tmp_path, first, second):
    source_df = spark.range(4000).selectExpr("id", f"{first} AS a", f"{second} AS b")
    clustered_df = write_z_ordered(
        source_df, str(tmp_path / "table"), ["a", "b"], 16, "id"
    )
    assert rows(clustered_df) == rows(source_df)
    assert_clustered(clustered_df, ["a", "b"])


def test_clustered_fact_lookups_scan_at_most_half_the_rows_on_average(spark, data_dir):
    layout_pdf = (
        gold_lookup_layout(spark, str(data_dir / "sf0.01")).toArrow().to_pandas()
    )
    for _, fact_pdf in layout_pdf.groupby("table_name"):
        for column in ("test_id", "submission_id"):
            file_stats = fact_pdf.groupby("file_name")[column].agg(
                ["min", "max", "size"]
            )
            rows_scanned = sum(
                size * fact_pdf[column].between(low, high).sum()
                for low, high, size in file_stats.values
            )
            assert file_stats["size"].max() <= len(fact_pdf) / 8
            assert rows_scanned / fact_pdf[column].count() <= len(fact_pdf) / 2


def test_compaction_preserves_rows_and_limits_file_size_and_count(spark, tmp_path):
    spark.range(950, numPartitions=40).selectExpr("id % 7 AS n").write.parquet(
        f"{tmp_path}/small"
    )
    source_df = spark.read.parquet(f"{tmp_path}/small")
    target = SegmentedTable(spark, f"{tmp_path}/large")
    report = compact(source_df, target, rows_per_file=200)
    row_counts = [file.num_rows for file in read_input_files(target.read())]
    assert (report.rows, report.files_before, report.files_after) == (
        950,
        40,
        len(row_counts),
    )
    assert max(row_counts) <= 200 and len(row_counts) <= 10
    compact(target.read(), target)
    assert rows(target.read()) == rows(source_df)
