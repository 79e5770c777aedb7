"""Archives whose payloads changed are refused."""

import glob
import gzip

import pytest
from pyspark.errors import PythonException

from tagweave.llm.warc import read_warc, write_warc
from tagweave.session import scratch_path


def test_changed_payload_is_found(spark):
    """The page is made up, and its archive is changed on purpose."""
    folder = scratch_path(spark, "warc")
    write_warc(spark.createDataFrame([(1, None, "stone " * 40)], "page_id long, url string, html string"), folder).collect()
    assert read_warc(spark, folder).count() == 1
    (path,) = glob.glob(f"{folder}/*.warc.gz")
    with open(path, "rb") as archive:
        record = gzip.decompress(archive.read())
    with open(path, "wb") as archive:
        archive.write(gzip.compress(record.replace(b"stone", b"stove", 1)))
    with pytest.raises(PythonException, match="differs from its headers"):
        read_warc(spark, folder).collect()
