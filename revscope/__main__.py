"""Command line: run one job over an input folder.

    python -m revscope --list
    python -m revscope brand_stats /data/reviews --show 20
    python -m revscope monthly_reviews /data/reviews --output /data/out/monthly
    python -m revscope publish_review_tables /data/reviews --output /data/published
    python -m revscope publish_delivered_files --files reviews.jsonl products.csv feed.csv lexicon.parquet \\
        --output /data/published
    python -m revscope --published /data/published
    python -m revscope --published /data/published --query "SELECT * FROM brand_stats LIMIT 5"

Works the same under ``spark-submit``; cluster settings come from the
submission.  ``publish_review_tables`` with ``--output`` publishes there; other
jobs write their result to ``--output`` (a new path) in the chosen format.
``publish_delivered_files`` does the same from the files as they are delivered; a
rerun into the same folder replaces what readers see.  ``--published`` lists or
queries the tables that an earlier run published, without publishing them again.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from revscope.plans import jobs, publish


def available_jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base_dir"]:
            out[name] = fn
    return out


def _deliver(result: DataFrame, args: argparse.Namespace) -> None:
    """Write a result to the output path, or print its first rows."""
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=80)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revscope", description="Run a review analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("input", nargs="?", help="folder holding the input tables")
    parser.add_argument("--files", nargs=4, metavar=("REVIEWS", "PRODUCTS", "FEED", "LEXICON"),
                        help="delivered files for publish_delivered_files")
    parser.add_argument("--published", metavar="FOLDER", help="read the tables published there: list them, or --query them")
    parser.add_argument("--query", metavar="SQL", help="query over the published tables, by their names")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.query and not args.published:
        parser.error("--query needs --published")
    if args.published:
        spark = SparkSession.builder.appName("revscope-published").getOrCreate()
        if args.query:
            _deliver(publish.query_published(spark, args.published, args.query), args)
        else:
            _deliver(publish.published_catalog(spark, args.published), args)
        return 0

    catalog = available_jobs()
    if args.list or not args.job:
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job == "publish_delivered_files":
        if not (args.files and args.output):
            parser.error("publish_delivered_files needs --files and --output")
        spark = SparkSession.builder.appName("revscope-publish_delivered_files").getOrCreate()
        *paths, lexicon = args.files
        publish.publish_delivered_files(spark, *paths, spark.read.parquet(lexicon), args.output).show(truncate=False)
        return 0
    if args.job not in catalog:
        parser.error(f"unknown job {args.job}")
    if not args.input:
        parser.error("an input folder is required")

    spark = SparkSession.builder.appName(f"revscope-{args.job}").getOrCreate()
    if args.job == "publish_review_tables" and args.output:
        publish.publish_review_tables(spark, args.input, args.output).show(truncate=False)
        return 0
    _deliver(catalog[args.job](spark, args.input), args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
