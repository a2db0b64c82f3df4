"""Score a table of requests, once per request_id, and write the scored table.

    spark-submit textlens/jobs/score_requests.py --input REQ --output OUT (--weights W | --model MODEL)

With --weights, the fixed linear scorer (masking, logits, named scores);
with --model, a saved classifier whose preparation masks mentions and links.
"""

from __future__ import annotations

import sys

from textlens.jobs.common import parser, read_input, session
from textlens.operators import models as M
from textlens.operators import scoring as SC
from textlens.schemas import SCORE_REQUESTS, SCORER_WEIGHTS


def main(argv=None) -> None:
    p = parser("Score requests")
    p.add_argument("--output", required=True)
    group = p.add_mutually_exclusive_group(required=True)
    group.add_argument("--weights")
    group.add_argument("--model")
    args = p.parse_args(argv)
    spark = session("score-requests")
    requests = SC.unique_requests(read_input(spark, args.input, args.input_format, SCORE_REQUESTS))
    if args.weights:
        scorer = SC.LinearScorer(spark.read.schema(SCORER_WEIGHTS).parquet(args.weights))
        scored = SC.score_texts(requests, scorer).select(
            "request_id", "client_id", "masked", "logits", "scores", "predicted")
    else:
        scored = M.score_texts(M.load(args.model), requests, ["request_id", "client_id"])
    scored.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
