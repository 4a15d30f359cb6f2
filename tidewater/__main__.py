"""Command-line entry points for the jobs that read and write named locations.

    python -m tidewater word-count-report --input 'texts/*.txt' --output reports/words --header 'Words'
    python -m tidewater convert --schema schema.json --input 'people/*.json' --input-format json \\
        --output out/people --output-format parquet --dead-letter out/rejected
    python -m tidewater sensor-monitor --subscription topics --error-topic topics/errors \\
        --output-table sensor_means --checkpoint /shared/checkpoints/monitor \\
        --dead-letter topics/rejected

The Spark session comes from the environment (``spark-submit`` or a default
local session).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tidewater")
    sub = p.add_subparsers(dest="command", required=True)

    wc = sub.add_parser("word-count-report", help="labelled word counts as headed text shards")
    wc.add_argument("--input", required=True)
    wc.add_argument("--output", required=True)
    wc.add_argument("--header", default=None)
    wc.add_argument("--shards", type=int, default=None)

    cv = sub.add_parser("convert", help="validate, tokenize and convert person files")
    cv.add_argument("--schema", required=True)
    cv.add_argument("--input", required=True)
    cv.add_argument("--input-format", required=True)
    cv.add_argument("--output", required=True)
    cv.add_argument("--output-format", required=True)
    cv.add_argument("--dead-letter", required=True)

    sm = sub.add_parser("sensor-monitor", help="run the sensor monitor stream")
    sm.add_argument("--subscription", required=True, help="folder holding sensor_lines files")
    sm.add_argument("--error-topic", required=True)
    sm.add_argument("--output-table", required=True)
    sm.add_argument("--checkpoint", required=True)
    sm.add_argument("--dead-letter", required=True)
    sm.add_argument("--once", action="store_true", help="process what is there and stop")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tidewater-{args.command}").getOrCreate()
    if args.command == "word-count-report":
        from tidewater.plans.text import run_word_count_report

        run_word_count_report(spark, args.input, args.output, args.header, args.shards)
    elif args.command == "convert":
        from tidewater.plans.persons import convert_and_tokenize

        counts = convert_and_tokenize(spark, args.schema, args.input, args.input_format, args.output,
                                      args.output_format, dead_letter_dir=args.dead_letter)
        print(counts)
    elif args.command == "sensor-monitor":
        from tidewater.streaming import jobs

        queries = jobs.run_sensor_monitor(spark, args.subscription, args.error_topic, args.output_table,
                                          args.checkpoint, dead_letter_dir=args.dead_letter,
                                          available_now=args.once)
        jobs.await_all(queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
