"""Run the service's jobs from the command line.

    python -m staycast --list
    python -m staycast <job> <data_dir> <output_path> [--master local[8]]
    python -m staycast compact-topic --source-topic T --target-topic U (--servers S | --source-log P --target-log Q)
    python -m staycast hotel-stays --bookings PATH --topic U (--servers S | --log Q) --work-dir DIR

The first form writes a report over a folder of tables as Parquet.
``compact-topic`` keeps the latest weather message per key in a topic of its
own. ``hotel-stays`` saves the baseline of one year and streams the next
year's bookings into it; started again, it resumes.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from staycast.plans import bookings, demand, hotels, jobs, places, profiles, streams, travel, updates, weather
from staycast.session import build_session
from staycast.sources.tables import HotelSources

_MODULES = (profiles, weather, bookings, demand, hotels, places, travel, updates, jobs, streams)


def jobs_by_name() -> dict:
    """Every public ``(spark, data_dir)`` job of the plan modules, by function name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def compact_topic(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="staycast compact-topic")
    parser.add_argument("--source-topic", required=True)
    parser.add_argument("--target-topic", required=True)
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--source-log", help="Parquet log to read instead of Kafka")
    parser.add_argument("--target-log", help="Parquet log to write instead of Kafka")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    if (args.servers is None) == (args.source_log is None) or (args.source_log is None) != (args.target_log is None):
        parser.error("give --servers, or both --source-log and --target-log")
    jobs.compact_topic(build_session(args.master), args.source_topic, args.target_topic, servers=args.servers,
                       source_path=args.source_log, target_path=args.target_log)


def hotel_stays(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="staycast hotel-stays")
    parser.add_argument("--bookings", required=True, help="folder of booking files")
    parser.add_argument("--format", default="avro", help="their file format")
    parser.add_argument("--topic", required=True, help="weather topic, best a compacted one")
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--log", help="Parquet log to read instead of Kafka")
    parser.add_argument("--work-dir", required=True, help="shared folder for baseline, checkpoint and profiles")
    parser.add_argument("--baseline-year", type=int, default=2016)
    parser.add_argument("--update-year", type=int, default=2017)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    if (args.servers is None) == (args.log is None):
        parser.error("give either --servers or --log")
    spark = build_session(args.master)
    sources = HotelSources(spark, args.bookings, args.format, args.topic, args.servers, args.log)
    jobs.run_hotel_stay_job(spark, sources, args.work_dir, args.baseline_year, args.update_year)


SERVICE_JOBS = {"compact-topic": compact_topic, "hotel-stays": hotel_stays}


def main(argv: list[str] | None = None) -> None:
    words = sys.argv[1:] if argv is None else argv
    if words and words[0] in SERVICE_JOBS:
        SERVICE_JOBS[words[0]](words[1:])
        return
    parser = argparse.ArgumentParser(prog="staycast", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(words)
    available = jobs_by_name()
    if args.list or not args.job:
        for name in sorted(available):
            print(f"{name:38s} {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("give a job from --list, a data folder and an output path")
    spark = build_session(args.master)
    available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
