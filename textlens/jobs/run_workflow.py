"""Run the whole workflow: profile, clean and split a labelled corpus, train and evaluate a classifier, score requests.

    spark-submit textlens/jobs/run_workflow.py --input CORPUS --requests REQ --output OUT

A job that was stopped goes on with the first unfinished step when it is
started again with the same arguments. Prints the rows of every table and
where its files lie.
"""

from __future__ import annotations

import sys

from textlens.jobs.common import parser, read_input, session
from textlens.operators.workflow import run_workflow
from textlens.schemas import LABELLED_TWEETS, SCORE_REQUESTS
from textlens.steps import Steps


def main(argv=None) -> None:
    p = parser("Run the sentiment workflow")
    p.add_argument("--requests", required=True, help="Parquet table of the texts to score")
    p.add_argument("--output", required=True, help="folder for all tables and the model")
    args = p.parse_args(argv)
    spark = session("workflow")
    raw = read_input(spark, args.input, args.input_format, LABELLED_TWEETS)
    requests = spark.read.schema(SCORE_REQUESTS).parquet(args.requests)
    for name, table in run_workflow(Steps(spark, args.output), raw, requests).items():
        folder = table.inputFiles()[0].rpartition("/")[0] if table.inputFiles() else "-"
        print(name, table.count(), folder, sep="\t")


if __name__ == "__main__":
    main(sys.argv[1:])
