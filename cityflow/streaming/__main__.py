"""Run a streaming ride or score job: ``python -m cityflow.streaming JOB ...``."""

from __future__ import annotations

import argparse

from cityflow.operators.windows import popular_place_lines
from cityflow.session import build_session
from cityflow.sources.ride_payload import TOPIC
from cityflow.streaming import rides, scores, topic_jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cityflow.streaming", description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, places, about in (
            ("publish", ["source", "servers"], "cleanse arriving ride files and send them to the topic"),
            ("places-from-topic", ["servers", "out"], "popular places of the rides on the topic"),
            ("files-to-places", ["source", "servers", "out", "rejects"], "publish ride CSV files, then report popular places from the topic"),
            ("long-rides", ["servers", "out"], "alerts for rides on the topic that have not ended in two hours"),
            ("trips", ["servers", "out", "lines"], "start and end events of the topic's rides joined into trips"),
            ("places", ["source", "out"], "popular places of arriving ride files"),
            ("score-averages", ["source", "out"], "running means of arriving scores")):
        job = jobs.add_parser(name, help=about)
        for place in places:
            job.add_argument(place)
        job.add_argument("checkpoint")
        if "servers" in places:
            job.add_argument("--topic", default=TOPIC)
        if name in ("places", "places-from-topic"):
            job.add_argument("--lines", action="store_true", help="write text lines instead of Parquet")
        job.add_argument("--every", help="time between micro-batches, such as '1 second' (default: handle what is there and stop)")
    args = parser.parse_args(argv)

    spark = build_session(args.job)
    if args.job == "publish":
        query = topic_jobs.start_publish(spark, args.source, args.servers, args.checkpoint, args.topic, args.every)
    elif args.job == "places-from-topic":
        query = topic_jobs.start_popular_places(spark, args.servers, args.out, args.checkpoint, args.topic, args.every, args.lines)
    elif args.job == "files-to-places":
        topic_jobs.ride_files_to_popular_places(spark, args.source, args.servers, args.out, args.rejects, args.checkpoint, args.topic, args.every)
        return
    elif args.job == "long-rides":
        query = topic_jobs.start_long_ride_alerts(spark, args.servers, args.out, args.checkpoint, args.topic, args.every)
    elif args.job == "trips":
        query = topic_jobs.start_completed_trips(spark, args.servers, args.out, args.lines, args.checkpoint, args.topic, args.every)
    elif args.job == "places":
        found = rides.popular_places_stream(rides.read_ride_events(spark, args.source))
        query = rides.start_append(popular_place_lines(found) if args.lines else found, args.out, args.checkpoint,
                                   args.every is None, args.every, "text" if args.lines else "parquet")
    else:
        query = scores.start_score_averages(scores.read_scores(spark, args.source), args.out, args.checkpoint, args.every is None, args.every)
    query.awaitTermination()


if __name__ == "__main__":
    main()
