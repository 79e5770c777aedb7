"""Stream jobs give the same result whatever the arrival order, batch sizes and restarts."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sample_tables import data_root
from tagweave.operators import spans as S
from tagweave.operators.annotate import annotate
from tagweave.plans import streams as ST
from tagweave.plans.annotation import DEFAULT_THRESHOLD, PATTERN_LABELS, pattern_extractor
from tagweave.sources.tables import read_table
from tagweave.streaming import jobs as J

FOLDER = "odd"


def _split_into_files(df, folder, parts, seed):
    """Write ``df`` as ``parts`` Parquet files in a shuffled order, one per write."""
    shuffled = df.withColumn("_part", (F.abs(F.xxhash64(F.lit(seed), *df.columns)) % parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p:03d}")
    return [f"{folder}/part{p:03d}" for p in range(parts)]


def _staged_source(spark, df, parts, seed):
    """A source folder that the stream reads file by file."""
    base = tempfile.mkdtemp(prefix="tagweave-stream-src-")
    dirs = _split_into_files(df, base + "/split", parts, seed)
    src = base + "/source"
    os.makedirs(src)
    files = []
    for d in dirs:
        files += [os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet")]
    return src, files


def _feed(src, files):
    for i, f in enumerate(files):
        os.link(f, os.path.join(src, f"{len(os.listdir(src)):04d}-{i}.parquet"))


@pytest.fixture(scope="module")
def posts(spark):
    return read_table(spark, os.path.join(data_root(), FOLDER), "posts")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts,seed,restart", [(1, 1, False), (5, 2, False), (7, 3, True)])
def test_post_stream_law(spark, posts, parts, seed, restart):
    d = os.path.join(data_root(), FOLDER)
    ext = pattern_extractor(spark, d)
    src, files = _staged_source(spark, posts, parts, seed)
    out = tempfile.mkdtemp(prefix="tagweave-stream-out-")
    stream = lambda: J.read_stream(spark, src, posts.schema, max_files_per_trigger=2)
    if restart:
        _feed(src, files[:3])
        J.annotate_stream_once(stream(), ext, PATTERN_LABELS, DEFAULT_THRESHOLD, out + "/sink", out + "/ckpt")
        _feed(src, files[3:])
    else:
        _feed(src, files)
    J.annotate_stream_once(stream(), ext, PATTERN_LABELS, DEFAULT_THRESHOLD, out + "/sink", out + "/ckpt")
    got = J.annotated_versions(spark, out + "/sink", PATTERN_LABELS)
    want = annotate(posts.dropDuplicates(["post_id", "ingested_at"]), "text", PATTERN_LABELS, ext, DEFAULT_THRESHOLD)
    assert _rows(got) == _rows(want.select(*got.columns))


@pytest.mark.parametrize("parts,seed", [(1, 4), (6, 5)])
def test_window_counts_law(spark, posts, parts, seed):
    d = os.path.join(data_root(), FOLDER)
    ext = pattern_extractor(spark, d)
    src, files = _staged_source(spark, posts, parts, seed)
    _feed(src, files)
    out = tempfile.mkdtemp(prefix="tagweave-stream-out-")
    J.window_counts_stream(J.read_stream(spark, src, posts.schema, max_files_per_trigger=1), ext, PATTERN_LABELS,
                           DEFAULT_THRESHOLD, out + "/sink", out + "/ckpt")
    got = _rows(J.window_counts(spark, out + "/sink"))
    base = ST.label_counts_stream_windowed(spark, d)
    assert got == _rows(base)
    assert all(r[2] >= r[3] >= 1 for r in got)


@pytest.mark.parametrize("parts,seed", [(1, 6), (5, 7)])
def test_run_log_and_span_streams_law(spark, parts, seed):
    d = os.path.join(data_root(), FOLDER)
    run_rows = read_table(spark, d, "run_rows")
    src, files = _staged_source(spark, run_rows, parts, seed)
    _feed(src, files)
    out = tempfile.mkdtemp(prefix="tagweave-stream-out-")
    J.run_log_stream(J.read_stream(spark, src, run_rows.schema, max_files_per_trigger=1), out + "/log",
                     out + "/counts", out + "/ckpt")
    assert _rows(J.read_run_counts(spark, out + "/counts")) == _rows(J.run_counts(run_rows))
    spans = read_table(spark, d, "spans")
    src, files = _staged_source(spark, spans, parts, seed)
    _feed(src, files)
    J.span_dedupe_stream(J.read_stream(spark, src, spans.schema, max_files_per_trigger=1), out + "/sink",
                         out + "/ckpt2")
    assert _rows(J.read_deduped_spans(spark, out + "/sink")) == _rows(S.dedupe_retries(spans))


def test_restartable_table(spark, posts):
    d = os.path.join(data_root(), FOLDER)
    ext = pattern_extractor(spark, d)
    src, files = _staged_source(spark, posts, 4, 8)
    out = tempfile.mkdtemp(prefix="tagweave-restart-")
    _feed(src, files[:2])
    J.annotate_to_table(spark, src, posts.schema, ext, PATTERN_LABELS, DEFAULT_THRESHOLD, out + "/t", out + "/c",
                        max_files_per_trigger=1)
    _feed(src, files[2:])
    got = J.annotate_to_table(spark, src, posts.schema, ext, PATTERN_LABELS, DEFAULT_THRESHOLD, out + "/t",
                              out + "/c", max_files_per_trigger=1)
    want = annotate(posts.select("post_id", "ingested_at", "text"), "text", PATTERN_LABELS, ext, DEFAULT_THRESHOLD)
    assert _rows(got) == _rows(want)


def test_incremental_upsert_rerun_is_harmless(spark, posts):
    d = os.path.join(data_root(), FOLDER)
    target = tempfile.mkdtemp(prefix="tagweave-upsert-") + "/t"
    first = _rows(ST.annotate_incremental_upsert(spark, d, target=target))
    again = _rows(ST.annotate_incremental_upsert(spark, d, target=target))
    assert first == again
    latest = posts.groupBy("post_id").agg(F.max("ingested_at").alias("ingested_at"))
    assert {(r[0], r[1]) for r in first} == {(r.post_id, r.ingested_at) for r in latest.collect()}


def test_span_stream_resumes_after_restart(spark):
    d = os.path.join(data_root(), FOLDER)
    spans = read_table(spark, d, "spans")
    src, files = _staged_source(spark, spans, 6, 9)
    out = tempfile.mkdtemp(prefix="tagweave-stream-out-")
    _feed(src, files[:2])
    J.span_dedupe_stream(J.read_stream(spark, src, spans.schema, max_files_per_trigger=1), out + "/sink", out + "/c")
    _feed(src, files[2:])
    J.span_dedupe_stream(J.read_stream(spark, src, spans.schema, max_files_per_trigger=2), out + "/sink", out + "/c")
    assert _rows(J.read_deduped_spans(spark, out + "/sink")) == _rows(S.dedupe_retries(spans))


def test_run_log_stream_resumes_after_restart(spark):
    d = os.path.join(data_root(), FOLDER)
    run_rows = read_table(spark, d, "run_rows")
    src, files = _staged_source(spark, run_rows, 5, 10)
    out = tempfile.mkdtemp(prefix="tagweave-stream-out-")
    _feed(src, files[:2])
    J.run_log_stream(J.read_stream(spark, src, run_rows.schema, max_files_per_trigger=1), out + "/p", out + "/n",
                     out + "/c")
    _feed(src, files[2:])
    J.run_log_stream(J.read_stream(spark, src, run_rows.schema, max_files_per_trigger=1), out + "/p", out + "/n",
                     out + "/c")
    assert _rows(J.read_run_counts(spark, out + "/n")) == _rows(J.run_counts(run_rows))
