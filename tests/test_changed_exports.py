"""Jobs of one session follow changes of the exports."""

from __future__ import annotations

import glob
import os
import shutil

import pyarrow.parquet as pq

from stagehand import jobs


def test_changed_exports_are_loaded_again(spark, data_dir, scratch_dir):
    folder = f"{scratch_dir}/exports"
    os.mkdir(folder)
    for path in glob.glob(f"{data_dir}/odd/*.parquet"):
        shutil.copyfile(path, f"{folder}/{os.path.basename(path)}")
    jobs.load_products(spark, folder).count()
    before = jobs.log_off_hours(spark, folder).count()
    for name in ("raw_products", "statement_log"):
        rows = pq.read_table(f"{folder}/{name}.parquet").slice(0, 5)
        pq.write_table(rows, f"{scratch_dir}/{name}.parquet")
        shutil.copyfile(f"{scratch_dir}/{name}.parquet", f"{scratch_dir}/new.parquet")
        shutil.move(f"{scratch_dir}/new.parquet", f"{folder}/{name}.parquet")
    assert jobs.load_products(spark, folder).count() <= 5
    assert jobs.log_off_hours(spark, folder).count() <= min(5, before)
