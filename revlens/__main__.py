"""Command line: ``python -m revlens <job> [options]`` (run under spark-submit on a cluster)."""

from __future__ import annotations

import argparse
import json
from itertools import product

from revlens import jobs
from revlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="revlens")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("clean", help="raw reviews -> cleaned Parquet table")
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--format", default="parquet", choices=("parquet", "json"))
    p.add_argument("--files", type=int, default=100)
    p.add_argument("--rel-err", type=float, default=0.0, help="0 for the exact cap, 0.05 for the sketch cap")

    p.add_argument("--versioned", action="store_true", help="publish a version that upsert can build on")

    p = sub.add_parser("profile", help="profile a raw review table")
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--format", default="parquet", choices=("parquet", "json"))

    p = sub.add_parser("preview", help="print the first rows of a stored table")
    p.add_argument("--table", required=True)
    p.add_argument("--rows", type=int, default=10)

    p = sub.add_parser("ingest", help="land delivered files unchanged")
    p.add_argument("--lines", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--manifest", required=True, help="table to write, one row per file")

    p = sub.add_parser("clean-lines", help="parse and clean a JSON delivery")
    p.add_argument("--lines", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--quarantine", required=True)

    p = sub.add_parser("upsert", help="merge a delivery into the versioned cleaned table")
    p.add_argument("--table", required=True)
    p.add_argument("--lines", required=True)

    p = sub.add_parser("predict", help="fit the rating model and score held-out reviews")
    p.add_argument("--cleaned", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--fraction", type=float, default=0.05)
    p.add_argument("--vocab-sizes", type=int, nargs="+", default=[1000], help="several are compared on held-out rows")
    p.add_argument("--trees", type=int, nargs="+", default=[20], help="forest sizes to compare")

    p = sub.add_parser("segment", help="segment reviewers, choosing k by silhouette")
    p.add_argument("--cleaned", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("forecast", help="fit the monthly rating forecast")
    p.add_argument("--cleaned", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--tuned", action="store_true")

    p = sub.add_parser("score-lines", help="score a delivery with a saved rating model")
    p.add_argument("--lines", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("sort", help="store cleaned reviews in numbered order by business and date")
    p.add_argument("--cleaned", required=True)
    p.add_argument("--target", required=True)

    p = sub.add_parser("clean-businesses", help="raw businesses -> typed table")
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)

    p = sub.add_parser("enrich", help="join cleaned reviews to businesses and reviewers, one folder per year")
    p.add_argument("--cleaned", required=True)
    p.add_argument("--businesses", required=True)
    p.add_argument("--reviewers", required=True)
    p.add_argument("--target", required=True)

    p = sub.add_parser("publish-months", help="bring the versioned table up to date month by month")
    p.add_argument("--source", required=True, help="raw reviews, for the first version")
    p.add_argument("--lines", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--keep", type=int, default=3, help="versions of this run to keep")

    p = sub.add_parser("forecast-next", help="forecast every business's rating for the coming month")
    p.add_argument("--cleaned", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("recommend", help="recommend open businesses to every reviewer")
    p.add_argument("--cleaned", required=True)
    p.add_argument("--businesses", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("history", help="record of each review's business and author before it was written")
    p.add_argument("--cleaned", required=True)
    p.add_argument("--target", required=True)

    p = sub.add_parser("highlights", help="words that set each business's reviews apart")
    p.add_argument("--cleaned", required=True)
    p.add_argument("--target", required=True)

    p = sub.add_parser("topics", help="find themes of review text and their share per business")
    p.add_argument("--cleaned", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--topics", type=int, default=10)

    args = parser.parse_args(argv)
    spark = build_session(f"revlens-{args.job}")
    if args.job == "clean":
        result = jobs.clean_reviews_job(spark, args.source, args.target, args.format, args.files, args.rel_err,
                                        args.versioned)
    elif args.job == "profile":
        result = jobs.profile_job(spark, args.source, args.target, args.format)
    elif args.job == "preview":
        result = [r.asDict() for r in jobs.preview(spark, args.table, args.rows).collect()]
    elif args.job == "ingest":
        result = jobs.ingest_review_files_job(spark, args.lines, args.target, args.manifest)
    elif args.job == "clean-lines":
        result = jobs.clean_review_lines_job(spark, args.lines, args.target, args.quarantine).__dict__
    elif args.job == "upsert":
        result = jobs.upsert_review_delivery_job(spark, args.table, args.lines)
    elif args.job == "predict":
        grid = [{"vocab_size": v, "num_trees": t} for v, t in product(args.vocab_sizes, args.trees)]
        result = jobs.predict_ratings_job(spark, args.cleaned, args.model, args.output, args.fraction, grid)
    elif args.job == "segment":
        result = jobs.segment_users_job(spark, args.cleaned, args.model, args.output)
    elif args.job == "forecast":
        result = jobs.forecast_ratings_job(spark, args.cleaned, args.model, args.output, args.tuned)
    elif args.job == "sort":
        result = jobs.sort_reviews_job(spark, args.cleaned, args.target)
    elif args.job == "clean-businesses":
        result = jobs.clean_businesses_job(spark, args.source, args.target)
    elif args.job == "enrich":
        result = jobs.enrich_reviews_job(spark, args.cleaned, args.businesses, args.reviewers, args.target)
    elif args.job == "publish-months":
        result = jobs.publish_review_versions_job(spark, args.source, args.lines, args.table, args.keep)
    elif args.job == "forecast-next":
        result = jobs.forecast_next_month_job(spark, args.cleaned, args.model, args.output)
    elif args.job == "recommend":
        result = jobs.recommend_businesses_job(spark, args.cleaned, args.businesses, args.model, args.output)
    elif args.job == "history":
        result = jobs.review_history_job(spark, args.cleaned, args.target)
    elif args.job == "highlights":
        result = jobs.highlights_job(spark, args.cleaned, args.target)
    elif args.job == "topics":
        result = jobs.review_topics_job(spark, args.cleaned, args.model, args.output, args.topics)
    else:
        result = jobs.score_review_lines_job(spark, args.lines, args.model, args.output)
    print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()
