"""Jobs give the same answer again: in another session, after new data, in another layout."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from staylens.plans import warehouse
from staylens.sources.tables import publish_table, read_stage, write_stage
from staylens.streaming.incremental import latest_totals

SESSION = """
import sys
from staylens.session import build_session
from staylens.plans import warehouse
spark = build_session("local[2]", 2, sys.argv[1], **{"spark.staylens.stageDir": sys.argv[1] + "/stages"})
for job in (warehouse.dim_host, warehouse.build_star_schema):
    print("rows", job(spark, sys.argv[2]).count())
"""


def test_star_tables_can_be_published_by_a_second_session(data_dir, tmp_path):
    runs = [subprocess.run([sys.executable, "-c", SESSION, str(tmp_path), f"{data_dir}/sf0.001"], capture_output=True, text=True, timeout=600)
            for _ in range(2)]
    assert runs[1].returncode == 0, runs[1].stderr[-2000:]
    assert runs[0].stdout == runs[1].stdout != ""


def test_a_table_replaces_files_left_by_a_stopped_run(spark):
    publish_table(spark.range(3), "half_done")
    spark.sql("DROP TABLE half_done")  # external: the files stay
    assert publish_table(spark.range(5), "half_done").count() == 5
    assert publish_table(spark.range(2), "half_done").count() == 2


def test_replaced_raw_data_changes_the_next_result(spark, data_dir, tmp_path):
    listings = spark.read.parquet(f"{data_dir}/sf0.001/listings.parquet")
    totals = []
    for more in (0, 100):
        listings.withColumn("beds", F.col("beds") + more).write.mode("overwrite").parquet(f"{tmp_path}/listings.parquet")
        totals.append(warehouse.clean_listings(spark, str(tmp_path)).agg(F.sum("beds")).first()[0])
    assert totals[1] == totals[0] + 100 * listings.count()


def test_results_of_two_snapshots_stay_readable(spark, data_dir):
    first = warehouse.calendar_occupancy(spark, f"{data_dir}/sf0.001")
    n = first.count()
    warehouse.calendar_occupancy(spark, f"{data_dir}/odd")
    assert first.count() == n


def test_a_stage_is_read_in_its_latest_complete_version(spark):
    for n in (3, 5):
        write_stage(spark.range(n), spark, "versions_test", "x")
    failing = spark.range(9).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_stage(failing, spark, "versions_test", "x")
    assert read_stage(spark, "versions_test", "x").count() == 5


def test_a_damaged_update_folder_is_an_error(spark, tmp_path):
    assert latest_totals(spark, str(tmp_path), "k", "k string, n long").count() == 0
    (tmp_path / "updates" / "batch_id=0").mkdir(parents=True)
    (tmp_path / "updates" / "batch_id=0" / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception):
        latest_totals(spark, str(tmp_path), "k", "k string, n long").count()


def test_a_merged_update_is_not_read_again(spark, tmp_path):
    def update(batch, rows):
        spark.createDataFrame(rows, "k string, n long").write.mode("overwrite").parquet(f"{tmp_path}/updates/batch_id={batch}")

    def totals():
        return {r["k"]: r["n"] for r in latest_totals(spark, str(tmp_path), "k", "k string, n long").collect()}

    update(0, [("a", 1), ("b", 1)])
    update(1, [("a", 2)])
    assert totals() == totals() == {"a": 2, "b": 1}
    update(0, [("a", 100), ("b", 100)])  # only a read of merged updates would notice
    update(2, [("c", 5), ("a", 3)])
    assert totals() == {"a": 3, "b": 1, "c": 5}
