"""Command line: enrich a study folder against catalogue tables.

    python -m spinmatch --export hdfs:///study/export --output hdfs:///study/output \\
        --catalog hdfs:///music/catalogue [--folder main] [--no-features] [--no-artists]

The session is built from the Spark defaults (spark-defaults.conf or
PYSPARK_SUBMIT_ARGS); ``spark.checkpoint.dir`` must name a folder shared by
the cluster.  The run picks per-person or pooled mode from
the folder's file names, skips people whose entry exists, and prints one
summary line.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from .plans.study import enrich_study
from .session import apply_recommended_conf
from .tables import Catalog


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spinmatch", description=__doc__.splitlines()[0])
    parser.add_argument("--export", required=True, help="export root holding the study folders")
    parser.add_argument("--output", required=True, help="output folder for the per-person entries")
    parser.add_argument("--catalog", required=True, help="folder of the catalogue Parquet tables")
    parser.add_argument("--folder", default="main", help="study folder under the export root")
    parser.add_argument("--no-features", action="store_true", help="leave out the audio features")
    parser.add_argument("--no-artists", action="store_true", help="leave out artist attributes")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("spinmatch").getOrCreate()
    apply_recommended_conf(spark)
    run = enrich_study(
        spark,
        args.export,
        args.output,
        Catalog.load(spark, args.catalog),
        folder=args.folder,
        features=not args.no_features,
        artists=not args.no_artists,
    )
    print(f"mode={run.mode} written={len(run.written)} ignored_files={run.n_ignored_files}")


if __name__ == "__main__":
    main()
