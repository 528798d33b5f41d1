"""Command line: ``python -m marquee <command> ...``.

    pipeline --input-ratings PATH --input-movies PATH --store DIR
        raw rating and catalogue text files to refreshed tables
    refresh TABLES_DIR [--mode additive|batch|recompute] [--cached] [--udf]
        apply the staged batches of a tables folder to its stored tables
    top DIR [--k 50]
        the best movies of a store's current movie table

Options: --m sets the smoothing weight (default 1000), --show the number
of rows printed.
"""

from __future__ import annotations

import argparse

from marquee.functions.scoring import DEFAULT_PRIOR_WEIGHT
from marquee.plans import refresh, stored
from marquee.session import local_session
from marquee.sources import tables
from marquee.sources.store import TableStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee")
    parser.add_argument("--m", type=float, default=DEFAULT_PRIOR_WEIGHT)
    parser.add_argument("--show", type=int, default=50)
    commands = parser.add_subparsers(dest="command", required=True)

    pipeline = commands.add_parser("pipeline")
    pipeline.add_argument("--input-ratings", required=True)
    pipeline.add_argument("--input-movies", required=True)
    pipeline.add_argument("--store", required=True)
    pipeline.add_argument("--cached", action="store_true")

    load = commands.add_parser("refresh")
    load.add_argument("tables_dir")
    load.add_argument("--mode", choices=refresh.MODES, default="additive")
    load.add_argument("--cached", action="store_true")
    load.add_argument("--udf", action="store_true")
    load.add_argument("--store")

    top = commands.add_parser("top")
    top.add_argument("store")
    top.add_argument("--k", type=int, default=stored.TOP_K)

    args = parser.parse_args(argv)
    spark = local_session() if not _has_active_session() else _active_session()
    if args.command == "pipeline":
        movies = refresh.load_raw_files(spark, args.input_ratings, args.input_movies,
                                        args.store, m=args.m, cached=args.cached)
    elif args.command == "refresh":
        if args.store:
            store = TableStore(spark, args.store)
        else:
            store = refresh.start_store(spark, args.tables_dir, f"refresh-{args.mode}",
                                        with_movies=args.mode != "batch")
        movies = refresh.load_batches(
            store, tables.staged_ratings(spark, args.tables_dir),
            tables.catalogue_rows(spark, args.tables_dir), args.mode, args.m,
            args.cached, args.udf, quarantine_dir=f"{store.root}/quarantine")
        print(f"tables written under {store.root}")
    else:
        movies = TableStore(spark, args.store).read("movies")
    stored.top_by_score(movies, getattr(args, "k", stored.TOP_K)).show(args.show, False)


def _has_active_session() -> bool:
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession() is not None


def _active_session():
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession()


if __name__ == "__main__":
    main()
