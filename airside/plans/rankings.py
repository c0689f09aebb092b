"""The yearly top-100 airline rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    when,
)

from airside.operators import pages
from airside.operators.carriers import with_carrier_code
from airside.operators.joins import join_lookup
from airside.sources import files, folders
from airside.sources.scratch import materialize, scratch_path
from airside.sources.sinks import rebalance_for_write, replace_partitions, write
from airside.sources.tables import read_landed_files, read_output, read_table

__all__ = [
    "ranking_pages_extract",
    "ranking_pages_folder_extract",
    "airline_ranking_load",
    "ranking_incomplete_rows",
    "ranking_yearly_refresh",
]

RANKING_COLUMNS = ("year", "rank", "airline", "unique_carrier")


def read_rankings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read the entries of the landed ranking files, or of those under ``folder``, and add carrier codes."""
    if folder:
        ranking_files = files.read_files(spark, folder, "*.json")
    else:
        ranking_files = read_landed_files(spark, data_dir, "ranking_json", spread=False)
    entries = pages.parse_ranking_files(
        ranking_files.filter(col("path").endswith(".json"))
    )
    enriched_df = with_carrier_code(
        entries, read_table(spark, data_dir, "carriers"), "airline", "left"
    )
    return enriched_df.withColumnRenamed("code", "unique_carrier").select(
        "file_id", *RANKING_COLUMNS
    )


def ranking_pages_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the rankings from the landed award pages, and write a ranking file per page.

    Each file is a JSON array of ``[year, rank, airline]`` arrays, the format ``airline_ranking_load`` expects.
    """
    award_pages = read_landed_files(spark, data_dir, "ranking_page")
    return _extract_rankings(
        award_pages, output or scratch_path(spark, "ranking-files")
    )


def ranking_pages_folder_extract(
    spark: SparkSession, folder: str, output: str
) -> DataFrame:
    """Extract the rankings from a folder of award pages whose file names end in ``<year>.html``."""
    award_pages = files.read_files(spark, folder, "*.html")
    return _extract_rankings(
        award_pages.withColumn("path", regexp_replace("path", r"\.html\z", "")), output
    )


def _extract_rankings(award_pages: DataFrame, output: str) -> DataFrame:
    spark = award_pages.sparkSession
    rankings = materialize(pages.parse_award_pages(award_pages), "rankings")
    entry_json = to_json(
        array(*[col(name).cast("variant") for name in ("year", "rank", "airline")])
    )
    sorted_entries = sort_array(
        collect_list(struct("rank", entry_json.alias("entry")))
    )["entry"]
    json_per_page = rankings.groupBy("file_id").agg(
        concat(lit("["), array_join(sorted_entries, ","), lit("]"))
    )
    json_per_page.drop("file_id").write.mode("overwrite").option(
        "maxRecordsPerFile", 1
    ).text(output, compression="none")
    # Rename to .json: Spark's JSON writer only writes objects, and its text writer always uses the .txt extension.
    for name in folders.children(spark, output):
        if name.endswith(".txt"):
            folders.rename(
                spark, f"{output}/{name}", f"{output}/{name.removesuffix('.txt')}.json"
            )
    return rankings


def airline_ranking_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load the landed ranking files, or those under ``folder``, add carrier codes, and write CSV."""
    rankings = read_rankings(spark, data_dir, folder)
    write(
        rankings.select(*RANKING_COLUMNS),
        output or scratch_path(spark, "rankings"),
        "csv",
    )
    return rankings


def ranking_incomplete_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the ranking rows with a missing value or carrier code, so that the aliases can be fixed."""
    rankings = read_rankings(spark, data_dir, folder).replace("", None)
    missing_columns = concat_ws(
        ",", *[when(col(name).isNull(), name) for name in RANKING_COLUMNS]
    )
    return rankings.withColumn("missing", missing_columns).filter(col("missing") != "")


def ranking_yearly_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Refresh the stored table from incoming ranking files, overwriting only the year partitions they contain.

    Only the latest file's rows are written for each year, which is equivalent to applying the files in order.
    """
    table_path = output or scratch_path(spark, "ranking-table")
    incoming_df = read_rankings(spark, data_dir, folder).filter(col("year").isNotNull())
    latest_files = incoming_df.groupBy("year").agg(F.max("file_id").alias("file_id"))
    latest_rankings = join_lookup(
        incoming_df, latest_files, ["year", "file_id"], "left_semi"
    )
    replace_partitions(
        rebalance_for_write(latest_rankings, ["year"]), table_path, "parquet", ["year"]
    )
    return read_output(spark, table_path, dict(incoming_df.dtypes))
