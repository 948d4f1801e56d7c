"""The command-line entry runs a job and stores its result."""

import os
import tempfile

from tillroll.__main__ import main
from tillroll.session import settings_for


def test_cli_stores_a_job_result(spark, small_dir):
    keys = list(settings_for(0))
    before = {k: spark.conf.get(k, None) for k in keys}
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "audit")
    try:
        main(["sales.cleaning_audit", small_dir, "--out", out, "--size-to-input"])
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    row = spark.read.parquet(out).first()
    assert row.RawRows >= row.CleanRows > 0
