"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

from souk.__main__ import main
from tests.conftest import tables_dir


def test_job_result_is_written(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="souk-cli-"), "first-match")
    main(["first_match", tables_dir("sf0.001"), "--out", out])
    products = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "products.parquet"))
    assert spark.read.parquet(out).count() == products.select("product_id").distinct().count()
