"""The command line: listing reports, a refused strict load and a report run."""

from __future__ import annotations

import tempfile

from decimal import Decimal

import pytest

from stagehand import jobs
from stagehand.__main__ import job_parameters, main, report_names


def test_list_names_reports(capsys):
    assert main(["list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert "orders_by_city" in listed and "core_load" not in listed
    assert listed == report_names()


def test_strict_load_of_dirty_exports_exits_with_status_two(spark, data_dir):
    target = tempfile.mkdtemp(prefix="stagehand-cli-")
    assert main(["load", "--exports", f"{data_dir}/sf0.001", "--target", target]) == 2


def test_report_to_parquet(spark, data_dir):
    out = tempfile.mkdtemp(prefix="stagehand-cli-") + "/report"
    assert main(["report", "orders_by_city", "--exports", f"{data_dir}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).distinct().count()


def test_report_with_parameter(spark, data_dir, capsys):
    # made-up address: the lookup must run and find nothing
    assert main(["report", "customer_by_email", "--exports", f"{data_dir}/sf0.001",
                 "--param", "email=nobody@example.com"]) == 0
    assert "customer_id" in capsys.readouterr().out


def test_parameters_take_the_type_of_their_default():
    assert job_parameters(jobs.zero_payments, ["include_negative=false"]) == {"include_negative": False}
    assert job_parameters(jobs.stale_order_status, ["statuses=created, paid"]) == {"statuses": ("created", "paid")}
    assert job_parameters(jobs.log_off_hours, ["start=7", "zone=Asia/Tokyo"]) == {"start": 7, "zone": "Asia/Tokyo"}
    assert job_parameters(jobs.large_lines, ["threshold=12.50"]) == {"threshold": Decimal("12.50")}


@pytest.mark.parametrize("name, param", [
    ("zero_payments", "include_negative=maybe"), ("log_off_hours", "start=early"), ("large_lines", "threshold=NaN"),
    ("large_lines", "limit=3"), ("manifest_check", "manifest=x")])
def test_unreadable_parameters_end_the_command(name, param):
    with pytest.raises(SystemExit) as ended:
        main(["report", name, "--exports", "unused", "--param", param])
    assert ended.value.code == 2
