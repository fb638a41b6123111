"""Command-line entry points.

    python -m tickerforge train  --input DIR --output DIR
    python -m tickerforge train  --csv PRICES FUNDAMENTALS SECURITIES --output DIR
    python -m tickerforge fit-signals --input DIR --output DIR
    python -m tickerforge signals --input DIR --output DIR [--model DIR]

``train`` runs the whole training job (split outputs, model bundle,
evaluation, return profile), from stored tables or three CSV files. ``fit-signals`` trains the signal model and saves
it at the output. ``signals`` answers every request of the request log (index
charts, baskets and signals, each written to its own output), with the saved
model of ``--model`` or, without it, one trained first. Inputs are the folder holding the raw tables.
"""

from __future__ import annotations

import argparse
import logging


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickerforge")
    parser.add_argument("job", choices=["train", "fit-signals", "signals"])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder holding the raw input tables")
    source.add_argument("--csv", nargs=3, metavar=("PRICES", "FUNDAMENTALS", "SECURITIES"),
                        help="CSV files to train from")
    parser.add_argument("--output", required=True, help="folder for the job's outputs")
    parser.add_argument("--model", default=None, help="folder of a saved signal model")
    parser.add_argument("--master", default=None, help="Spark master (default: the cluster's)")
    args = parser.parse_args(argv)
    if args.csv and args.job != "train":
        parser.error("--csv is for the train job")
    logging.basicConfig(level=logging.INFO)

    from tickerforge.session import build_session

    spark = build_session(args.master)
    if args.csv:
        from tickerforge.plans.training import run_csv_training
        run_csv_training(spark, *args.csv, args.output).show(truncate=False)
    elif args.job == "train":
        from tickerforge.plans.training import run_training
        run_training(spark, args.input, args.output).show(truncate=False)
    elif args.job == "fit-signals":
        from tickerforge.plans.signals import train_signal_model
        train_signal_model(spark, args.input, args.output)
    else:
        from tickerforge.plans.signals import dashboard_batch
        dashboard_batch(spark, args.input, args.output, args.model).show(truncate=False)


if __name__ == "__main__":
    main()
