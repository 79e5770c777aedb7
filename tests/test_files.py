"""File parsing and writing: small made-up files covering the awkward cases."""

import os

from pyspark.sql import functions as F

from tagweave.operators.annotate import spread_by
from tagweave.plans import files as FJ


def test_annotate_files_on_storage(spark, scratch):
    from tagweave.operators.extractors import PatternExtractor
    from tagweave.sources.files import read_file_set

    os.makedirs(scratch + "/in")
    # Made-up files: a semicolon file, a file without a text column and an empty one.
    with open(scratch + "/in/one.csv", "wb") as f:
        f.write("id;text\n1;mail a@b.co now\n2;\n".encode("utf-8"))
    with open(scratch + "/in/two.csv", "wb") as f:
        f.write(b"id,body\n1,a@b.co\n")
    with open(scratch + "/in/three.csv", "wb") as f:
        f.write(b"")
    with open(scratch + "/in/four.csv", "wb") as f:
        f.write(b"id,text\n")
    ext = PatternExtractor([(1, "email", r"[a-z]+@[a-z]+\.[a-z]+", 0.9)])
    out = FJ.annotate_files(read_file_set(spark, scratch + "/in"), ext, ["email"], 0.3, scratch + "/out")
    rows = sorted((r.file_name, r.row_index, r.text, r.email) for r in out.collect())
    assert rows == [("one.csv", 1, "mail a@b.co now", "a@b.co"), ("one.csv", 2, None, "")]
    status = {r.file_name: (r.status, r.reason) for r in spark.read.parquet(scratch + "/out/_status").collect()}
    assert status == {"one.csv": ("ok", None), "two.csv": ("failed", "no text column"),
                      "three.csv": ("failed", "empty file"), "four.csv": ("ok", None)}
    assert sorted(d for d in os.listdir(scratch + "/out") if d.endswith("_output")) == [
        "four_entities_output", "one_entities_output"]


def test_encoding_and_delimiter_of_a_path(spark, scratch):
    from tagweave.sources.files import read_path

    # Made-up tables in several encodings and with several delimiters.
    for i, (content, rows) in enumerate([
        ("id;text\n1;café, x\n".encode("latin-1"), [("1", "café, x")]),
        ("id|text\n1|café\n".encode(), [("1", "café")]),
        (b"id text\n1 a\n2 b\n", [("1", "a"), ("2", "b")]),
        (b"text\nhello big world\n", [("hello big world",)]),
        (b"some text\nhello big world\n", [("hello big world",)]),
    ]):
        path = f"{scratch}/{i}.csv"
        with open(path, "wb") as f:
            f.write(content)
        assert [tuple(r) for r in read_path(spark, path, policy="strings").collect()] == rows


def test_uploads_are_parsed_once(spark, tiny_dir):
    plan = FJ.read_upload_tables(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("_parse_udf(") == 1 and "Join" not in plan


def test_unreadable_workbooks_are_reported(spark):
    from sample_tables import data_root

    d = os.path.join(data_root(), "sf0.1")
    bad = {r.upload_id for r in FJ.unreadable_workbooks(spark, d).collect()}
    status = {r.upload_id for r in FJ.upload_file_status(spark, d).collect() if r.reason == "unreadable workbook"}
    assert bad == status


def test_a_task_meets_few_files(spark):
    """300 small files and a large one: files have about one task each, and no task has most of the rows."""
    rows = spark.range(12_000).select("id", F.when(F.col("id") % 2 == 0, "large.csv").otherwise(
        F.concat((F.col("id") % 600).cast("string"), F.lit(".csv"))).alias("file")).coalesce(1)
    placed = spread_by(rows, "file", "id").withColumn("task", F.spark_partition_id())
    tasks = placed.select("task").distinct().count()
    assert tasks >= 4
    assert placed.select("task", "file").distinct().count() <= 301 + tasks
    assert placed.groupBy("task").count().agg(F.max("count")).first()[0] < 3_000
