"""Command line: run one job over a folder of input tables.

    python -m starmart refresh --files FOLDER --zones FILE --as-of YYYY-MM --warehouse PATH
    python -m starmart run JOB --root PATH [--show N]

``refresh`` is the scheduled full refresh as one Spark application: choose the
newest monthly file of ``--files`` not after ``--as-of``, build the six
star-schema tables with the zone lookup (Parquet or CSV) and publish them in the
folder ``--warehouse``, where later processes find them. ``run`` executes any job of
:mod:`starmart.jobs` and prints its first rows.
"""

from __future__ import annotations

import argparse
import datetime as dt

from starmart import jobs
from starmart.plans import refresh
from starmart.session import build_session, work_dir
from starmart.sources import scan_csv_lookup, scan_zone_lookup


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="choose, stage, build and publish the star schema")
    r.add_argument("--files", required=True)
    r.add_argument("--zones", required=True)
    r.add_argument("--as-of", default=dt.datetime.now(dt.timezone.utc).strftime("%Y-%m"))
    r.add_argument("--warehouse", required=True)
    r.add_argument("--master", default=None)
    j = sub.add_parser("run", help="run one job and show its first rows")
    j.add_argument("job")
    j.add_argument("--root", required=True)
    j.add_argument("--show", type=int, default=20)
    j.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    if args.command == "refresh":
        csv = args.zones.endswith(".csv")
        zones = scan_csv_lookup(spark, args.zones) if csv else scan_zone_lookup(spark.read.parquet(args.zones))
        refresh.refresh_from_files(spark, args.files, zones, args.as_of, work_dir(spark, "refresh"), args.warehouse).show(truncate=False)
    else:
        getattr(jobs, args.job)(spark, args.root).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
