"""Run one job from the command line and write its result as Parquet.

    python -m kwledger monthly_refresh /data/ledger --out /out/master --arg batch=2026-12
    spark-submit --py-files kwledger.zip kwledger/__main__.py volume_by_bank_month /data/ledger --out /out/v

Without --out the first rows are printed. `--master local[8]` creates a local
session; otherwise the session comes from spark-submit's configuration.
"""

from __future__ import annotations

import argparse
import inspect

from kwledger import jobs


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def _parse_value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="kwledger", description="Run one keyword-ledger job.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("data_dir", help="folder holding the input tables as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet (fails if it exists)")
    parser.add_argument("--arg", action="append", default=[], help="extra job parameter, name=value")
    parser.add_argument("--master", help="Spark master for a session created here, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.master:
        from kwledger.session import build_session

        spark = build_session(master=args.master)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"kwledger {args.job}").getOrCreate()
    params = dict(item.split("=", 1) for item in args.arg)
    df = getattr(jobs, args.job)(spark, args.data_dir, **{k: _parse_value(v) for k, v in params.items()})
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
