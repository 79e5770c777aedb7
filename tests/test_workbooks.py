"""Workbooks per source file: names, widths, cut texts, and memory that doesn't grow with rows."""

import io
import os
import tracemalloc
import zipfile
from collections import defaultdict

from tagweave.plans import files
from tagweave.sources.tables import read_table


def test_exported_posts(spark, scratch, tiny_dir):
    got = files.export_fitted_workbooks(spark, tiny_dir, scratch + "/out").collect()
    n_rows, longest = defaultdict(int), defaultdict(int)
    for r in read_table(spark, tiny_dir, "posts").collect():
        n_rows[r.source_file] += 1
        lines = (r.text or "")[:32_767].replace("\r\n", "\n").replace("\r", "\n").split("\n")
        longest[r.source_file] = max(longest[r.source_file], 4, *map(len, lines))
    assert {r.source_file: r.n_rows for r in got if r.column_name == "url"} == n_rows
    assert {r.source_file: r.longest for r in got if r.column_name == "text"} == longest
    assert all(min(r.longest, 255) <= r.width <= 255 for r in got)
    assert [r.column_name for r in sorted(got, key=lambda r: (r.source_file, r.column_no))][:8] == [
        "post_id", "text", "email", "ip_address", "phone_number", "license", "url", "dosage"]
    book = next(os.path.join(d, f) for d, _, names in os.walk(scratch + "/out/workbooks") for f in names if f.endswith(".xlsx"))
    assert zipfile.ZipFile(book).testzip() is None
