"""Tables that are changed a part at a time, and tables that are read a page at a time."""

import glob
import os

from duesight.plans import jobs
from duesight.sources.keyed_table import KeyedTable
from duesight.sources.paged_table import PagedTable


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "k long, v string")


def test_an_upsert_writes_only_the_parts_it_changes(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/keyed", ["k"], parts=8)
    assert table.read() is None and table.upsert(_rows(spark)).collect() == []
    table.upsert(_rows(spark, *[(i, "a") for i in range(200)], (None, "none")))
    assert len(table.part_versions()) == 8
    table.upsert(_rows(spark, (7, "b")))
    assert sorted(table.part_versions().values()) == [1] * 7 + [2]
    for same in ([(7, "b")], [(i, "a") for i in range(7)]):  # rows that are there already change nothing
        table.upsert(_rows(spark, *same))
        assert table.versions() == [1, 2]
    table.upsert(_rows(spark, (None, "null"), (500, "new")))
    found = {r.k: r.v for r in table.read().collect()}
    assert found == {i: "a" for i in range(200)} | {7: "b", None: "null", 500: "new"}
    assert table.read().count() == 202 and table.read(before=2).where("k = 7").first().v == "a"


def test_an_unfinished_write_is_not_read(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/unfinished", ["k"], parts=2)
    table.upsert(_rows(spark, (1, "a"), (2, "a")))
    table.upsert(_rows(spark, (1, "b")))
    os.remove(f"{scratch_dir}/unfinished/v=00000002/_SUCCESS")
    assert {r.v for r in table.read().collect()} == {"a"}
    table.upsert(_rows(spark, (1, "c")))
    assert sorted(r.v for r in table.read().collect()) == ["a", "c"]


def test_loading_allocations_again_writes_nothing(spark, data_dir, scratch_dir):
    for job in (jobs.allocation_merge, jobs.allocation_history):
        place = f"{scratch_dir}/again_{job.__name__}"
        first = sorted(map(tuple, job(spark, f"{data_dir}/sf0.001", table_dir=place).collect()), key=repr)
        files = sorted(glob.glob(f"{place}/**/*.parquet", recursive=True))
        assert first == sorted(map(tuple, job(spark, f"{data_dir}/sf0.001", table_dir=place).collect()), key=repr)
        assert files and files == sorted(glob.glob(f"{place}/**/*.parquet", recursive=True))


def test_pages_read_only_their_ranges(spark, scratch_dir):
    rows = spark.range(1000).selectExpr("lpad(cast((id * 7919) % 1000 as string), 4, '0') as account", "id").repartition(5)
    pages = PagedTable(spark, f"{scratch_dir}/pages", "account")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pages.store(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for page in (1, 3, 34):
        own = pages.read(page, 30)
        assert [r.account for r in own.collect()] == [f"{i:04d}" for i in range(1000)][(page - 1) * 30 : page * 30]
        assert len({f.split("range=")[1].split("/")[0] for f in own.select("account").inputFiles()}) == 8
    assert pages.read(35, 30).collect() == []
    assert spark.read.parquet(f"{scratch_dir}/pages/ranges").count() == 8
