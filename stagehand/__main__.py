"""Command line: run a load, a report or a log ingest against a folder of exports.

    python -m stagehand list
    python -m stagehand load --exports DIR --target DIR [--lenient] [--format csv]
    python -m stagehand deliver --exports DIR --target DIR [--name NAME] [--format csv]
    python -m stagehand audit --target DIR
    python -m stagehand report NAME {--exports DIR | --core DIR} [--param NAME=VALUE ...] [--output DIR] [--rows N]
    python -m stagehand ingest-log --exports DIR --target DIR
    python -m stagehand layout {key,filter} --exports DIR --target DIR

A strict ``load`` that finds rule breaks prints the per-table report, publishes
nothing and exits with status 2. Reports are written as Parquet to ``--output`` or
shown on the terminal.
"""

from __future__ import annotations

import argparse
import inspect
import math
import sys
from decimal import Decimal

from . import jobs
from .plans.audits import LoadRefused
from .plans.published import PublishedCore
from .session import build_session

# Jobs that need a target folder rather than returning a report only.
_WRITING = {"stage_refresh", "core_load", "run_core_load", "core_load_quarantine",
            "csv_core_load", "core_audit_run", "audit_published_core", "load_delivery", "core_change_report",
            "csv_stage_round_trip", "write_key_layout", "write_filter_layout",
            "statement_log_ingest", "customer_merge_new_export", "stream_customer_load",
            "stream_log_alerts", "stream_status_history_ingest", "statement_log_lines",
            "order_records", "core_analyst_copy"}


def report_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name in _WRITING:
            continue
        names.append(name)
    return sorted(names)


def _value(text: str, default):
    """``text`` as the type of a parameter's default; lists are separated by commas."""
    if isinstance(default, bool):
        if text.lower() not in ("true", "false"):
            raise ValueError("expected true or false")
        return text.lower() == "true"
    if isinstance(default, (int, float, Decimal)):
        number = type(default)(text)
        if not math.isfinite(number):
            raise ValueError("expected a finite number")
        return number
    if isinstance(default, tuple):
        return tuple(part.strip() for part in text.split(","))
    if isinstance(default, str) or default is inspect.Parameter.empty:
        return text
    raise ValueError("cannot be given on the command line")


def job_parameters(job, texts: list[str]) -> dict:
    """The parameters of ``job`` from NAME=VALUE texts; raises ValueError on any it cannot take."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    values = {}
    for name, _, text in (t.partition("=") for t in texts):
        if name not in known:
            raise ValueError(f"unknown parameter {name!r}; there are: {', '.join(known) or 'none'}")
        try:
            values[name] = _value(text, known[name].default)
        except (ValueError, ArithmeticError) as error:
            raise ValueError(f"parameter {name}={text}: {error}") from error
    missing = [n for n, p in known.items() if p.default is inspect.Parameter.empty and n not in values]
    if missing:
        raise ValueError(f"missing parameter: {', '.join(missing)}")
    return values


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stagehand", description=__doc__.split("\n\n")[0])
    p.add_argument("--master", default=None, help="Spark master; default: from the environment")
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    load = sub.add_parser("load", help="stage and load the exports")
    load.add_argument("--exports", required=True)
    load.add_argument("--target", required=True)
    load.add_argument("--lenient", action="store_true", help="publish passing rows, quarantine the rest")
    load.add_argument("--format", choices=["parquet", "csv"], default="parquet",
                      help="export format (csv: one folder per table, source dialect)")
    deliver = sub.add_parser("deliver", help="bring the core up to date with one more delivery")
    deliver.add_argument("--exports", required=True)
    deliver.add_argument("--target", required=True)
    deliver.add_argument("--name", default=None, help="refuse the delivery if one of this name was loaded")
    deliver.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    audit = sub.add_parser("audit", help="run all lookups and checks over the published core")
    audit.add_argument("--target", required=True)
    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name", choices=report_names())
    source = rep.add_mutually_exclusive_group(required=True)
    source.add_argument("--exports")
    source.add_argument("--core", metavar="DIR", help="read the newest core published under a load's target")
    rep.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                     help="a report parameter, e.g. --param email=a@example.com")
    rep.add_argument("--output", default=None)
    rep.add_argument("--rows", type=int, default=20)
    ing = sub.add_parser("ingest-log", help="append new statement-log lines to a day-split table")
    ing.add_argument("--exports", required=True)
    ing.add_argument("--target", required=True)
    lay = sub.add_parser("layout", help="write the key or filter layout of the core tables")
    lay.add_argument("kind", choices=["key", "filter"])
    lay.add_argument("--exports", required=True)
    lay.add_argument("--target", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in report_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.command == "report":
        try:
            params = job_parameters(getattr(jobs, args.name), args.param)
        except ValueError as error:
            parser.error(str(error))
    spark = build_session(args.master)
    if args.command == "load":
        if args.lenient:
            jobs.core_load_quarantine(spark, args.exports, args.target, args.format).show(truncate=False)
            return 0
        try:
            jobs.run_core_load(spark, args.exports, args.target, args.format).show(truncate=False)
        except LoadRefused as refused:
            print(refused, file=sys.stderr)
            return 2
        return 0
    if args.command == "deliver":
        jobs.load_delivery(spark, args.exports, args.target, args.name, args.format).show(truncate=False)
        return 0
    if args.command == "audit":
        jobs.audit_published_core(spark, args.target).show(truncate=False)
        return 0
    if args.command == "report":
        df = getattr(jobs, args.name)(spark, PublishedCore(spark, args.core) if args.core else args.exports, **params)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.rows, truncate=False)
        return 0
    if args.command == "ingest-log":
        print(jobs.statement_log_ingest(spark, args.exports, args.target).count(), "lines in the table")
        return 0
    if args.command == "layout":
        job = jobs.write_key_layout if args.kind == "key" else jobs.write_filter_layout
        job(spark, args.exports, args.target).show(truncate=False)
        return 0
    return 1


if __name__ == "__main__":
    sys.exit(main())
