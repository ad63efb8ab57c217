"""Run a streaming job as a standalone application until it is stopped.

    python -m contrail.streaming.cli JOB --out FOLDER
        (--kafka HOST:PORT [--topic flights] | --messages FOLDER | --files FOLDER)
        [--served TABLE] [--once] [--publish FORMAT --publish-option KEY=VALUE ...]

JOB is one of the names in JOBS.  State, checkpoints and outputs live under
--out; restarting with the same --out resumes where the job stopped.  Jobs
trigger every 10 seconds (route mean delay every 30 seconds); --once processes
what is available and exits.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from contrail.sources.messages import kafka_stream, message_file_stream, message_lines
from contrail.streaming import jobs
from contrail.streaming.queries import flight_text_stream
from contrail.streaming.sinks import format_writer

# Job name -> (input kind, start function).  "lines" jobs take split lines; "messages"
# jobs take raw messages; "served" jobs also take the current serving table.
JOBS = {
    "busiest_airports": ("lines", lambda src, out, t, served: jobs.start_busiest_airports(src, out, t)),
    "carrier_rank": ("lines", lambda src, out, t, served: jobs.start_carrier_rank(src, out, t)),
    "carriers_by_airport": ("lines", lambda src, out, t, served, pub=None: jobs.start_rankings_by_airport(
        src, "carrier", out, served, t, publish=pub)),
    "destinations_by_airport": ("lines", lambda src, out, t, served, pub=None: jobs.start_rankings_by_airport(
        src, "destination", out, served, t, publish=pub)),
    "route_mean_delay": ("lines", lambda src, out, t, served, pub=None: jobs.start_route_mean_delay(
        src, out, served, t, publish=pub)),
    "route_delay_totals": ("lines", lambda src, out, t, served: jobs.start_route_delay_totals(src, out, t)),
    "airport_traffic": ("lines", lambda src, out, t, served: jobs.start_airport_traffic(src, out, t)),
    "daily_airport_departures": ("lines", lambda src, out, t, served: jobs.start_daily_airport_departures(
        src, out, t)),
    "airport_heavy_hitters": ("lines", lambda src, out, t, served: jobs.start_heavy_hitters(src, out, t)),
    "dedup_messages": ("messages", lambda src, out, t, served: jobs.start_dedup_messages(src, out, t)),
    "current_flights": ("messages", lambda src, out, t, served: jobs.start_current_flights(src, out, t)),
    "ingest": ("messages", lambda src, out, t, served: jobs.start_ingest(src, out, t)),
}


SERVING_JOBS = {"carriers_by_airport", "destinations_by_airport", "route_mean_delay"}


def _source(spark: SparkSession, args) -> tuple[DataFrame, bool]:
    """The input stream and whether it is a message stream (else text lines)."""
    if args.kafka:
        return kafka_stream(spark, args.kafka, args.topic), True
    if args.messages:
        return message_file_stream(spark, args.messages), True
    return flight_text_stream(spark, args.files), False


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--out", required=True, help="folder for results, serving versions and checkpoints")
    src = parser.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="Kafka bootstrap servers")
    src.add_argument("--messages", help="folder of stored message-log Parquet files")
    src.add_argument("--files", help="folder of flight text files")
    parser.add_argument("--topic", default="flights")
    parser.add_argument("--served", help="Parquet serving table to start from")
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    parser.add_argument("--publish", help="also write each batch's serving rows with this data source format")
    parser.add_argument("--publish-option", action="append", default=[], metavar="KEY=VALUE",
                        help="option of the publishing data source (repeatable)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"contrail-{args.job}").getOrCreate()
    kind, start = JOBS[args.job]
    stream, is_messages = _source(spark, args)
    if kind == "messages" and not is_messages:
        parser.error(f"{args.job} reads a message stream (--kafka or --messages)")
    if kind == "lines":
        stream = message_lines(stream) if is_messages else stream
    served = spark.read.parquet(args.served) if args.served else None
    if args.once:
        trigger = jobs.ONCE
    elif args.job == "route_mean_delay":
        trigger = jobs.EVERY_30_SECONDS
    else:
        trigger = jobs.EVERY_10_SECONDS
    if args.publish:
        if args.job not in SERVING_JOBS:
            parser.error(f"--publish applies to {sorted(SERVING_JOBS)}")
        options = dict(opt.split("=", 1) for opt in args.publish_option)
        query = start(stream, args.out, trigger, served, format_writer(args.publish, **options))
    else:
        query = start(stream, args.out, trigger, served)
    query.awaitTermination()


if __name__ == "__main__":
    main()
