"""Run one of the streaming pipelines over a folder of arriving Parquet files.

    spark-submit textlens/jobs/stream.py clean --source IN_DIR --output OUT --checkpoint CKPT
    spark-submit textlens/jobs/stream.py clean-full --source IN_DIR --output OUT --checkpoint CKPT --stop-words SW
    spark-submit textlens/jobs/stream.py score --source IN_DIR --output OUT --checkpoint CKPT --weights W
    spark-submit textlens/jobs/stream.py hourly --source IN_DIR --output OUT --checkpoint CKPT --weights W

By default the job keeps running and picks up new files every 10 seconds;
``--once`` processes the files present and stops. Restarting with the same
checkpoint resumes where the last committed batch ended.
"""

from __future__ import annotations

import argparse
import sys

from textlens.jobs.common import read_words, session
from textlens.operators.scoring import LinearScorer
from textlens.schemas import SCORER_WEIGHTS
from textlens.streaming import jobs as J


def main(argv=None) -> None:
    p = argparse.ArgumentParser(description="Streaming pipelines")
    p.add_argument("pipeline", choices=["clean", "clean-full", "score", "hourly"])
    p.add_argument("--source", required=True, help="folder that receives Parquet files")
    p.add_argument("--glob", default=None, help="only files whose names match this pattern")
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--stop-words", default=None)
    p.add_argument("--weights", default=None)
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--once", action="store_true")
    args = p.parse_args(argv)
    spark = session(f"stream-{args.pipeline}")
    common = dict(file_glob=args.glob, available_now=args.once, wait=True,
                  max_files_per_trigger=args.max_files_per_trigger)
    if args.pipeline == "clean":
        query = J.clean_stream(spark, args.source, args.output, args.checkpoint, **common)
    elif args.pipeline == "clean-full":
        query = J.clean_full_stream(spark, args.source, args.output, args.checkpoint,
                                    read_words(spark, args.stop_words), **common)
    else:
        if not args.weights:
            p.error("--weights is required for scoring pipelines")
        scorer = LinearScorer(spark.read.schema(SCORER_WEIGHTS).parquet(args.weights))
        run = J.score_stream if args.pipeline == "score" else J.hourly_sentiment_stream
        query = run(spark, args.source, args.output, args.checkpoint, scorer, **common)
    if not args.once:
        query.awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1:])
