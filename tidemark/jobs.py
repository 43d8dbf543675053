"""Command-line entry points of the whole jobs.

    python -m tidemark.jobs hot-items INPUT OUTPUT --size "60 minutes" --slide "5 minutes" --top 3
    python -m tidemark.jobs year-ranking INPUT OUTPUT --url JDBC_URL --table TABLE --user USER
    python -m tidemark.jobs decode-events BROKERS TOPIC OUTPUT --from latest
    python -m tidemark.jobs consume-group BROKERS GROUP PATTERN OUTPUT --commits POSITIONS
    python -m tidemark.jobs user-sessions INPUT OUTPUT --pause 1800
    python -m tidemark.jobs compact INPUT OUTPUT KEY --partition-by event_date

``INPUT`` is a folder of raw CSV files, for ``user-sessions`` a behaviour log in Parquet and
for ``compact`` a table of repeated loads. ``OUTPUT`` is a new folder, but ``decode-events``
and ``consume-group`` resume from the one they are given. ``POSITIONS`` is a Parquet table of
what consumer groups have read before (``group_id``, ``topic``, ``partition``,
``committed_offset``). The database password is
read from the environment variable ``JDBC_PASSWORD``, never from the arguments.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.ingest import rank_release_years, report_hot_items
from tidemark.plans.visits import PAUSE, sessions
from tidemark.session import apply_conventions
from tidemark.sinks import jdbc
from tidemark.sinks.tables import compact
from tidemark.sources.csv_lines import read_lines
from tidemark.sources.topics import kafka_options, read_kafka_stream
from tidemark.streaming.topics import EventDecodeStream, GroupTail


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description="Run one of the whole jobs.")
    jobs = parser.add_subparsers(dest="job", required=True)
    hot = jobs.add_parser("hot-items", help="report the most viewed items of every sliding window of a behaviour log")
    years = jobs.add_parser("year-ranking", help="rank release years and append the ranking to a database table")
    for job in (hot, years):
        job.add_argument("input")
        job.add_argument("output")
    hot.add_argument("--size", default="60 minutes")
    hot.add_argument("--slide", default="5 minutes")
    hot.add_argument("--top", type=int, default=3)
    years.add_argument("--url", required=True)
    years.add_argument("--table", required=True)
    years.add_argument("--user", required=True)
    years.add_argument("--driver")
    events = jobs.add_parser("decode-events", help="decode the JSON security events of a topic, for good")
    events.add_argument("brokers")
    events.add_argument("topic")
    events.add_argument("output")
    events.add_argument("--from", dest="start", choices=["latest", "earliest"], default="latest", help="where the first run starts")
    group = jobs.add_parser("consume-group", help="deliver what a consumer group has not read of all matching topics, for good")
    for name in ("brokers", "group", "pattern", "output"):
        group.add_argument(name)
    group.add_argument("--commits", help="the positions of consumer groups before the first run")
    visits = jobs.add_parser("user-sessions", help="write the visits that users' actions make up")
    compacted = jobs.add_parser("compact", help="copy a table of repeated loads without its replaced rows")
    for job in (visits, compacted):
        job.add_argument("input")
        job.add_argument("output")
    visits.add_argument("--pause", type=int, default=PAUSE, help="seconds without any action that a visit survives")
    compacted.add_argument("key", help="the column whose values the loads replace")
    compacted.add_argument("--partition-by", nargs="*", default=[])
    return parser


def group_commits(spark: SparkSession, group: str, path: str | None) -> DataFrame:
    """The positions of ``group`` in the table at ``path``; none without one."""
    if path is None:
        return spark.createDataFrame([], "topic string, partition int, committed_offset long")
    return spark.read.parquet(path).where(F.col("group_id") == group)


def main(argv: list[str] | None = None) -> None:
    args = arguments().parse_args(argv)
    spark = SparkSession.builder.appName(args.job).getOrCreate()
    apply_conventions(spark)
    if args.job == "hot-items":
        report_hot_items(read_lines(spark, args.input), args.output, args.size, args.slide, args.top)
    elif args.job == "year-ranking":
        login = {"user": args.user, "password": os.environ["JDBC_PASSWORD"]} | ({"driver": args.driver} if args.driver else {})
        rank_release_years(
            read_lines(spark, args.input), args.output, lambda ranked: jdbc.append_by_position(ranked, args.url, args.table, login)
        )
    elif args.job == "decode-events":
        records = read_kafka_stream(spark, kafka_options(args.brokers, topic=args.topic, starting=args.start))
        EventDecodeStream(spark, args.output, [args.topic]).start(records).awaitTermination()
    elif args.job == "user-sessions":
        sessions(spark.read.parquet(args.input), args.pause).write.parquet(args.output)
    elif args.job == "compact":
        compact(spark, args.input, args.output, args.key, args.partition_by)
    else:
        records = read_kafka_stream(spark, kafka_options(args.brokers, pattern=args.pattern, group_id_prefix=args.group))
        GroupTail(spark, args.output, args.pattern, group_commits(spark, args.group, args.commits)).start(records).awaitTermination()


if __name__ == "__main__":
    main()
