from __future__ import annotations

import gzip
import re
import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staylens.llm.storage import new_folder
from staylens.llm.warc_store import file_system, read_archive, read_manifest, write_archive
from tests.llm.rows import TEXTS


def pages_of(spark, texts=TEXTS):
    rows = [(i, f"http://a.example/{i} \r\nx" if i % 3 else None, t, "x") for i, t in enumerate([*texts, *texts])]
    return spark.createDataFrame(rows and [*rows, (None, None, TEXTS[10], "x")], "page_id long, url string, html string, payload string")


def files(spark, folder):
    system, path = file_system(folder)
    return {r["file"]: system.open_input_stream(f"{path}/{r['file']}", compression=None).read() for r in read_manifest(spark, folder).collect()}


def test_round_trip_with_revisits(spark):
    pages = pages_of(spark)
    folder = new_folder(spark, "warc-test")
    write_archive(pages, folder)
    same = defaultdict(list)
    for r in pages.collect():
        same[r["html"] or ""].append(r["page_id"])
    stored = {r["record_id"]: r for r in read_archive(spark, folder).collect()}
    assert len(stored) == pages.count()
    for text, ids in same.items():
        data = text.encode()
        first = max(i for i in ids if i is not None)
        for i in ids:
            r = stored[i]
            again = len(data) >= 1_000 and i not in (first, None)
            assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
            assert (r["record_type"], r["refers_to"]) == (("revisit", first) if again else ("response", None))
            assert r["payload"] == (None if again else data)


def test_files_do_not_depend_on_partitioning_and_roll_over(spark):
    pages = pages_of(spark).where("page_id is not null")
    one, two = new_folder(spark, "warc-test"), new_folder(spark, "warc-test")
    write_archive(pages, one, shard_bytes=200_000, file_bytes=2_000)
    write_archive(pages.repartition(5), two, shard_bytes=200_000, file_bytes=2_000)
    found = files(spark, one)
    assert found == files(spark, two) and len(found) > 3
    text = gzip.decompress(found[min(found)]).decode()
    assert text.startswith("WARC/1.1\r\nWARC-Type: ") and "\r\nWARC-Date: " in text


def test_compressed_size_ends_files_by_default(spark):
    pages = spark.range(24, numPartitions=4).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.array_join(
        F.transform(F.sequence(F.lit(1), F.lit(16_000)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256)), "").alias("html"))
    folder = new_folder(spark, "warc-test")
    found = write_archive(pages.unionByName(pages.withColumn("page_id", F.col("page_id") + 24).withColumn("html", F.reverse("html"))), folder).collect()
    assert {r["shard"] for r in found} == {0} and len(found) == 2 and sum(r["records"] for r in found) == 48


def test_empty_table_and_damage(spark):
    folder = new_folder(spark, "warc-test")
    assert write_archive(pages_of(spark, []), folder).count() == 0 and read_archive(spark, folder).count() == 0
    folder = new_folder(spark, "warc-test")
    write_archive(pages_of(spark), folder)
    system, path = file_system(folder)
    name, data = next(iter(files(spark, folder).items()))
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(data[:-100])
    with pytest.raises(Exception, match="ends within a record"):
        read_archive(spark, folder).count()


def test_unevenly_spread_ids_take_several_shards(spark):
    rows = [(None if i % 3 == 0 else i % 150, f"http://a.example/{i}", f"{i} " * 300) for i in range(300)] + [(1 << 60, "far", "away")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_folder(spark, "warc-test")
    shards = write_archive(pages, folder, shard_bytes=20_000).groupBy("shard").sum("records").collect()
    assert len(shards) > 10 and max(r[1] for r in shards) < 60 and sum(r[1] for r in shards) == 301
    assert sorted(r["payload"].decode() for r in read_archive(spark, folder).collect()) == sorted(r[2] for r in rows)


def test_shards_hold_separate_id_ranges_where_ids_lie_close_together(spark):
    rows = [(i, f"http://a.example/{i}", f"{i} " * 300) for i in range(600)] + [(1 << 60, "far", "away")]
    folder = new_folder(spark, "warc-test")
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), folder, shard_bytes=40_000)
    ids = {}
    for name, data in files(spark, folder).items():
        found = re.findall(r"WARC-Record-ID: <urn:x-record:(\d+)>", gzip.decompress(data).decode())
        ids.setdefault(name.split("-")[1], []).extend(map(int, found))
    assert len(ids) > 10
    assert [i for shard in sorted(ids) for i in ids[shard]] == [r[0] for r in rows]
