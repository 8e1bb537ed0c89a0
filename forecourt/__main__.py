"""Command line: run a job over a folder of landed tables, or a streaming ingestion.

    python -m forecourt list
    python -m forecourt run registrations_typed_view --base /data/landing --out /data/out/typed
    python -m forecourt run load_marketing --base /data/landing --show 20
    python -m forecourt stream client-ingest --landing /data/arrivals/clients \\
        --state /data/state/clients --checkpoint /data/checkpoints/clients

Jobs read the Parquet tables under ``--base``. With ``--out`` the result is written
as Parquet (the folder must not exist); otherwise the first ``--show`` rows print.
Streams read Parquet files as they arrive in ``--landing`` (one delivery per file),
run until no new file is left, and can be started again at any time.
"""

from __future__ import annotations

import argparse
import sys

from forecourt import streaming
from forecourt.plans import analytics, catalogue, clients, landing, marketing, quality, recommend, registrations, segments, warehouse
from forecourt.session import builder

MODULES = [registrations, catalogue, clients, marketing, landing, analytics, quality, recommend, segments, warehouse]

STREAMS = {
    "client-ingest": (streaming.start_client_ingest, streaming.client_ingest_table, "lines"),
    "registration-files": (streaming.start_registration_files, streaming.registration_files_table, "lines"),
    "registrations-per-model": (streaming.start_registrations_per_model, streaming.registrations_per_model_table, "lines"),
}


def jobs() -> dict:
    """Every batch job of the plans: public functions of ``(spark, base)``."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and hasattr(fn, "__wrapped__"):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job")
    run.add_argument("--base", required=True, help="folder holding the landed Parquet tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    stream = sub.add_parser("stream", help="run a streaming ingestion until no new file is left")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--landing", required=True)
    stream.add_argument("--state", required=True)
    stream.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs().items():
            doc = (fn.__doc__ or "").strip()
            print(f"{name}: {doc.splitlines()[0] if doc else ''}")
        return 0

    spark = builder().getOrCreate()
    if args.command == "run":
        table = jobs().get(args.job)
        if table is None:
            print(f"unknown job {args.job}; see `python -m forecourt list`", file=sys.stderr)
            return 2
        df = table(spark, args.base)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0

    start, result, _ = STREAMS[args.name]
    schema = spark.read.parquet(args.landing).schema
    source = streaming.landed_files(spark, schema, args.landing)
    start(spark, source, args.state, args.checkpoint).awaitTermination()
    result(spark, args.state).show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
