"""Run a batch job from the command line and store its result.

    python -m cityflow.plans JOB DATA_DIR OUT_DIR [--format parquet|text|csv]

``DATA_DIR`` holds the raw Parquet tables. Jobs whose result is a single ``line`` column
(``word_count_lines``, ``popular_place_lines``, ``score_lines``) are written as text by
default, the others as Parquet.
"""

from __future__ import annotations

import argparse

from cityflow.plans import cabs, feed, rides, scores, topic, trips, words
from cityflow.session import build_session

JOBS = {
    "ride_file_scan": feed.ride_file_scan,
    "ride_feed_rejects": feed.ride_feed_rejects,
    "ride_payload_decode": topic.ride_payload_decode,
    "ride_payload_rejects": topic.ride_payload_rejects,
    "ride_payload_roundtrip": topic.ride_payload_roundtrip,
    "ride_message_dedupe": topic.ride_message_dedupe,
    "late_ride_messages": topic.late_ride_messages,
    "ride_cleansing": rides.ride_cleansing,
    "cleanse_and_publish": topic.cleanse_and_publish,
    "region_flags": rides.region_flags,
    "ride_cells": rides.ride_cells,
    "ride_terminals": rides.ride_terminals,
    "cell_centres": rides.cell_centres,
    "sliding_counts": rides.sliding_counts,
    "tumbling_place_counts": rides.tumbling_place_counts,
    "terminal_counts_per_cell": rides.terminal_counts_per_cell,
    "popular_places": rides.popular_places,
    "popular_place_lines": rides.popular_place_lines,
    "popular_places_from_topic": topic.popular_places_from_topic,
    "popular_places_exactly_once": topic.popular_places_exactly_once,
    "ride_files_to_popular_places": topic.ride_files_to_popular_places,
    "popular_periods": rides.popular_periods,
    "busy_areas": rides.busy_areas,
    "cab_shifts": cabs.cab_shifts,
    "rides_under_way": cabs.rides_under_way,
    "cab_idle_times": cabs.cab_idle_times,
    "round_trips": cabs.round_trips,
    "cabs_per_cell": cabs.cabs_per_cell,
    "corrected_end_events": trips.corrected_end_events,
    "ride_routes": trips.ride_routes,
    "taxi_activity": trips.taxi_activity,
    "busiest_cells": rides.busiest_cells,
    "ride_durations": rides.ride_durations,
    "late_ride_events": rides.late_ride_events,
    "score_averages": scores.score_averages,
    "score_lines": scores.score_lines,
    "user_final_means": scores.user_final_means,
    "score_summary": scores.score_summary,
    "tokens": words.tokens,
    "batch_word_count": words.batch_word_count,
    "word_count_lines": words.word_count_lines,
    "word_count_by_source": words.word_count_by_source,
    "word_phrases": words.word_phrases,
    "running_word_count": words.running_word_count,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cityflow.plans", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--format", choices=["parquet", "text", "csv"], default=None)
    args = parser.parse_args(argv)

    spark = build_session(f"cityflow-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    fmt = args.format or ("text" if "line" in result.columns else "parquet")
    if fmt == "text":
        result = result.select("line")
    writer = result.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(args.out_dir)


if __name__ == "__main__":
    main()
