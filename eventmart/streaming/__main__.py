"""Run the live dashboard: ``python -m eventmart.streaming --output O --checkpoint C [--array A] [--lines L]``.

Starts staging and every live figure over the landing folders (array-layout
files in one, lines-layout files in the other) and keeps them running until
stopped; ``--once`` processes the files already there and exits.  Restarting
with the same output and checkpoint folders resumes every query.
"""

from __future__ import annotations

import argparse

from eventmart import session
from eventmart.streaming.live import start_live_dashboard


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventmart.streaming", description=__doc__)
    parser.add_argument("--output", required=True, help="folder for the published figures")
    parser.add_argument("--checkpoint", required=True, help="folder for the streams' checkpoints")
    parser.add_argument("--array", help="landing folder of array-layout files")
    parser.add_argument("--lines", help="landing folder of lines-layout files")
    parser.add_argument("--once", action="store_true", help="process the files already landed, then stop")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if not (args.array or args.lines):
        parser.error("give --array, --lines or both")
    spark = session.build_session(args.master)
    board = start_live_dashboard(spark, args.output, args.checkpoint, args.array, args.lines)
    try:
        if args.once:
            board.process_all_available()
        else:
            spark.streams.awaitAnyTermination()
    finally:
        board.stop()


if __name__ == "__main__":
    main()
