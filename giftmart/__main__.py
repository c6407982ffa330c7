"""Command line: run one job over a data folder and show (or save) its result.

    python -m giftmart list
    python -m giftmart run refresh_marts --data /data/shop --out /lake/marts
    python -m giftmart run top_products_by_sales --data /data/shop --save /lake/top10
    python -m giftmart stream --dump /data/log --reviews /lake/static_reviews --out /lake/streams --every "30 seconds"
"""

from __future__ import annotations

import argparse
import inspect
import sys

from giftmart.plans import analytics, dashboard, enrichment, exchange, incremental, modelling
from giftmart.session import build_session
from giftmart.schemas import REVIEWS_TOPIC, TRANSACTIONS_TOPIC
from giftmart.sources.topics import TopicSource
from giftmart.streaming import aggregates, compaction, enrich, ingest, reviews, supervisor

MODULES = (enrichment, analytics, dashboard, exchange, modelling, incremental, ingest, enrich, aggregates, compaction, reviews, supervisor)


def jobs() -> dict:
    """Every ``run_<name>`` job of the library, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[4:]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="giftmart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder with the shop's Parquet tables")
    run.add_argument("--out", help="where the job writes its tables (jobs that write)")
    run.add_argument("--save", help="also save the result as Parquet here")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    run.add_argument("--rows", type=int, default=20, help="rows to show")
    stream = sub.add_parser("stream", help="run the continuous streams side by side until stopped")
    place = stream.add_mutually_exclusive_group(required=True)
    place.add_argument("--dump", help="folder that receives message-log files")
    place.add_argument("--kafka", help="Kafka bootstrap servers")
    stream.add_argument("--transactions", default=TRANSACTIONS_TOPIC, help="topic of transaction messages")
    stream.add_argument("--reviews-topic", default=REVIEWS_TOPIC, help="topic of review messages")
    stream.add_argument("--reviews", required=True, help="static review table that transactions are joined to")
    stream.add_argument("--out", required=True, help="where tables and checkpoints are kept; the same place resumes them")
    stream.add_argument("--every", default="1 minute", help="time between micro-batches")
    stream.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "stream":
        spark = build_session(app_name="giftmart-streams", master=args.master)
        source = TopicSource(dump_dir=args.dump, kafka_servers=args.kafka, transactions=args.transactions, reviews=args.reviews_topic)
        supervisor.keep_running(spark, source, enrich.review_table(spark, args.reviews), args.out, args.every)
        return 0
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    fn = available[args.job]
    spark = build_session(app_name=f"giftmart-{args.job}", master=args.master)
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    result.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
