"""Command line: ``spark-submit -m textsift <mode> <input> <id> [options]``.

Modes, compared exactly as in ``dispatch_job_requests``:

* ``train`` — read ``label TAB message`` text files from <input>, quarantine
  malformed lines, fit the classifier, publish it to ``--model`` and append
  the metric row (id, accuracy, '0') to ``--metrics``. With ``--versions``
  the model is saved under a path of its own in that folder instead. With
  ``--half-width`` full-width spellings count as half-width ones.
* ``run`` — score every line of the text files at <input> with the model at
  ``--model`` and append one alert per flagged line, under job <id>, to
  ``--alerts``; with ``--export`` also write the flagged messages as one CSV
  file in that folder and append its path to ``--registry``.
* ``segment`` — turn the Chinese text lines at <input> into space-joined
  words with ``--lexicon`` and ``--stop-words`` (word-list text files) and
  write them to ``--output``.

``--metrics``, ``--alerts`` and ``--registry`` name a Parquet folder,
``catalog:<table>``, ``versions:<folder>`` or ``<JDBC address>#<table>``; user,
password and driver of a database come from the JSON file
``--database-properties``.

Any other mode, or a missing argument, prints the usage and exits with 1.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import functions as F

USAGE = "usage: textsift {train|run|segment} <input> <id> [--model PATH] [--metrics PATH] [--alerts PATH] ..."


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="textsift", usage=USAGE, add_help=True)
    p.add_argument("mode")
    p.add_argument("input")
    p.add_argument("id", type=int)
    p.add_argument("--model")
    p.add_argument("--metrics")
    p.add_argument("--alerts")
    p.add_argument("--quarantine")
    p.add_argument("--lexicon")
    p.add_argument("--stop-words")
    p.add_argument("--output")
    p.add_argument("--flagged-label", default="spam")
    p.add_argument("--versions")
    p.add_argument("--half-width", action="store_true")
    p.add_argument("--export")
    p.add_argument("--registry")
    p.add_argument("--database-properties")
    return p


def main(argv: list[str] | None = None) -> int:
    try:
        args = _parser().parse_args(argv)
    except SystemExit:
        print(USAGE, file=sys.stderr)
        return 1
    needs = {"train": ["versions" if args.versions else "model"], "run": ["model", "alerts"], "segment": ["lexicon", "stop_words", "output"]}
    if args.mode not in needs or not args.input or any(not getattr(args, a) for a in needs[args.mode]):
        print(USAGE, file=sys.stderr)
        return 1

    from textsift.session import build_session
    from textsift.sinks.tables import table_target
    from textsift.sources.tables import read_lines

    properties = {}
    if args.database_properties:
        with open(args.database_properties, encoding="utf-8") as f:
            properties = json.load(f)
    metrics, alerts, registry = (table_target(x, properties) for x in (args.metrics, args.alerts, args.registry))
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark = build_session()
    if args.mode == "train":
        from textsift.plans.training import publish_versioned_model, train_and_publish_model

        lines = read_lines(spark, args.input).select(
            F.monotonically_increasing_id().alias("line_id"), F.col("value")
        )
        if args.versions:
            at = (run_time - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
            row = publish_versioned_model(
                lines, args.versions, args.id, at, metrics, quarantine_path=args.quarantine, half_width=args.half_width
            ).first()
            print(f"model saved at {row.model_path}")
        else:
            row = train_and_publish_model(
                lines, args.id, args.model, metrics, args.quarantine, half_width=args.half_width
            ).first()
        print(f"Testing Accuracy is {row.accuracy * 100:.4f}%" if row.accuracy is not None else "no held-out lines")
    elif args.mode == "run":
        from textsift.plans.scoring import export_flagged_messages, score_and_raise_alerts
        from textsift.session import fresh_folder

        lines = read_lines(spark, args.input).select(
            F.monotonically_increasing_id().alias("line_id"), F.lit(args.id).cast("bigint").alias("job_id"), "value"
        )
        out = score_and_raise_alerts(
            lines, args.id, args.model, run_time, fresh_folder(spark, "scoring_runs"), alerts, args.flagged_label
        )
        if args.export:
            export_flagged_messages(lines, args.id, args.model, args.export, registry, args.flagged_label)
        print(f"{out.count()} alerts for job {args.id}")
    else:
        from textsift.plans.segmentation import prepare_segmented_corpus

        texts = read_lines(spark, args.input).select(F.monotonically_increasing_id().alias("line_id"), "value")
        words = read_lines(spark, args.lexicon).select(F.col("value").alias("word"))
        stops = read_lines(spark, args.stop_words).select(F.col("value").alias("word"))
        prepare_segmented_corpus(texts, words, stops, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
