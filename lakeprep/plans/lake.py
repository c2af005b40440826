"""The lake's flow: check, stage, clean, catalog, query, load and publish.

Every job that writes is safe to rerun: staged files and published pages
are written by key, cleaned rows, catalog tables and query results go to a
new committed version folder, and the database load replaces its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators import checks, pages, reshape, saved_queries, staging
from lakeprep.plans import catalog as catalog_jobs
from lakeprep.plans import cleaning
from lakeprep.plans import queries as query_jobs
from lakeprep.session import source_lake
from lakeprep.sinks.jdbc import EMBEDDED_URL, read_jdbc, replace_table
from lakeprep.sinks.objects import copy_objects, list_objects, object_digests, write_line_files, write_objects
from lakeprep.sinks.versioned import current_version, hadoop_fs, new_version_path, path_exists, read_text_file, write_text_file, write_versioned
from lakeprep.sources.files import read_export_lines
from lakeprep.sources.tables import export_lines, read_table

DATABASE = catalog_jobs.DEFAULT_DATABASE
PREVIEW_DATASET = "population_data"
DATABASE_TABLE = "indicator_values"


def _root(spark: SparkSession, lake: str | None, tables_dir: str) -> str:
    return (lake or source_lake(spark, tables_dir)).rstrip("/")


# -- staging -----------------------------------------------------------------

def stage(spark: SparkSession, manifest: DataFrame, lines: DataFrame, lake: str) -> DataFrame:
    """Write each staged file to ``<lake>/datasets/<dataset>/<file_name>``."""
    plan = staging.stage_plan(manifest, lines)
    staged = plan.where(F.col("status") == "staged").select("file_name", "dataset", "received_at")
    to_write = lines.select("file_name", "received_at", "line_no", "text").join(staged, ["file_name", "received_at"]).select(
        F.concat_ws("/", F.col("dataset"), F.col("file_name")).alias("key"), "line_no", "text"
    )
    written = write_line_files(to_write, f"{lake}/datasets")
    # The report is stored once, so the write runs once.
    report = plan.join(
        written.select(F.col("key"), F.col("n_lines").alias("_written")),
        F.concat_ws("/", plan["dataset"], plan["file_name"]) == F.col("key"),
        "left",
    ).select("file_name", "dataset", "status", "n_lines", "_written")
    version = write_versioned(spark, f"{lake}/_reports/stage", lambda p: report.write.parquet(p))
    stored = spark.read.parquet(version)
    return stored.select("file_name", "dataset", "status", "n_lines")


def stage_files(spark: SparkSession, manifest: DataFrame, source: str, lake: str) -> DataFrame:
    """Stage export files found under ``source`` as the manifest routes them.

    ``manifest`` has the manifest table's columns (entry_id, file_name,
    dataset, listed_at); the files are read into lines and staged as
    delivered lines are.
    """
    return stage(spark, manifest, read_export_lines(spark, source), lake)


def stage_source_files(spark: SparkSession, manifest: DataFrame, source: str, lake: str) -> DataFrame:
    """Copy the files of folder ``source`` to ``<lake>/datasets/<dataset>/<path>`` as the manifest says.

    ``manifest`` has entry_id, path, dataset and perhaps listed_at.  Bytes stay as
    they are.  Where two files have one target, the one listed last is copied.
    Returns one row per entry: status ("refused" for an empty, absolute or
    climbing path or dataset, "missing", "empty" or "staged"), the target
    below ``lake``, and the copy's length and SHA-256.
    """
    listed = staging.source_routes(manifest, list_objects(spark, source))
    last = staging.last_listed(listed).select("target", "source")
    copied = copy_objects(last, source, lake).drop("source")
    status = (
        F.when(F.col("target").isNull(), "refused").when(F.col("size").isNull(), "missing")
        .when(F.col("size") == 0, "empty").otherwise("staged")
    )
    report = listed.join(copied, "target", "left").select(
        "entry_id", "path", "dataset", status.alias("status"),
        F.when(F.col("size").isNotNull(), F.col("target")).alias("target"), "n_bytes", "sha256",
    )
    # The report is stored once, so the files are copied once.
    return spark.read.parquet(write_versioned(spark, f"{lake}/_reports/source_files", lambda p: report.write.parquet(p)))


def stage_exports(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Land every listed export file in its dataset folder; report each file."""
    manifest = read_table(spark, tables_dir, "file_manifest")
    return stage(spark, manifest, export_lines(spark, tables_dir), _root(spark, lake, tables_dir))


def clean_staged_files(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Stage the listed export files, then clean the files the lake holds.

    This is the lake's read path for raw files: each staged file under
    ``<lake>/datasets/<dataset>/`` is read back from storage, its preamble
    and header recovered from the bytes, and its body cleaned to long rows
    as delivered lines are.  dataset is the folder the file was staged to.
    """
    root = _root(spark, lake, tables_dir)
    report = stage(spark, read_table(spark, tables_dir, "file_manifest"), export_lines(spark, tables_dir), root)
    # Other jobs may keep files under the same folder.
    staged = report.where("status = 'staged'").select(F.concat_ws("/", "dataset", "file_name").alias("file_name"))
    lines = read_export_lines(spark, f"{root}/datasets", full_names=True).join(staged, "file_name", "left_semi")
    rows, _ = reshape.clean_exports(lines)
    return rows.withColumn("file_name", F.substring_index("file_name", "/", -1)).select(*reshape.CLEAN_COLUMNS)


# -- schema and catalog --------------------------------------------------------

def infer_export_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_jobs.infer_export_schema(export_lines(spark, tables_dir))


def catalog(spark: SparkSession, clean_rows: DataFrame, manifest: DataFrame, lake: str) -> DataFrame:
    return catalog_jobs.register_datasets(spark, clean_rows, manifest, f"{lake}/catalog", DATABASE)


def catalog_datasets(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Create the indicator database and one table per dataset."""
    rows, _ = reshape.clean_exports(export_lines(spark, tables_dir))
    report = catalog(spark, rows, read_table(spark, tables_dir, "file_manifest"), _root(spark, lake, tables_dir))
    return report.select("table_name", "dataset", "row_count", "n_columns")


def preview_table_name(report: DataFrame, dataset: str = PREVIEW_DATASET) -> str | None:
    found = report.where(F.col("dataset") == dataset).select("table_name").limit(1).collect()
    return f"{DATABASE}.{found[0]['table_name']}" if found else None


def preview_cataloged_table(spark: SparkSession, tables_dir: str, n: int = 10, lake: str | None = None) -> DataFrame:
    """First ``n`` rows of the population table in a fixed order."""
    rows, _ = reshape.clean_exports(export_lines(spark, tables_dir))
    report = catalog(spark, rows, read_table(spark, tables_dir, "file_manifest"), _root(spark, lake, tables_dir))
    table = preview_table_name(report)
    if table is None:
        return spark.createDataFrame([], "country_name string, country_code string, year int, value double")
    return query_jobs.preview(spark, table, n, query_jobs.preview_order())


# -- saved queries ---------------------------------------------------------------

def dedupe_saved_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved_queries.dedupe_saved_queries(read_table(spark, tables_dir, "saved_queries"))


def run_saved_queries(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Catalog the datasets, then run every saved query and store its result."""
    root = _root(spark, lake, tables_dir)
    rows, _ = reshape.clean_exports(export_lines(spark, tables_dir))
    catalog(spark, rows, read_table(spark, tables_dir, "file_manifest"), root)
    report = query_jobs.run_saved_queries(spark, read_table(spark, tables_dir, "saved_queries"), f"{root}/results")
    return report.select("query_id", "query_name", "status", "row_count", "error")


# -- database load --------------------------------------------------------------

def load_clean_to_database(
    spark: SparkSession, tables_dir: str, url: str = EMBEDDED_URL, table: str = DATABASE_TABLE
) -> DataFrame:
    """Replace the database table with the cleaned rows and read it back."""
    rows, _ = reshape.clean_exports(export_lines(spark, tables_dir))
    public = rows.select(*reshape.CLEAN_COLUMNS)
    stored = write_versioned(spark, f"{source_lake(spark, tables_dir)}/database", lambda p: public.write.parquet(p))
    replace_table(spark.read.parquet(stored), url, table)
    back = read_jdbc(spark, url, table, split_by="line_no")
    return back.select(
        *[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c) for c in reshape.CLEAN_COLUMNS]
    )


# -- publishing ------------------------------------------------------------------

def address_site_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.address_pages(read_table(spark, tables_dir, "site_pages"))


def publish(spark: SparkSession, site_pages: DataFrame, store: str, reports: str) -> DataFrame:
    plan = pages.publish_plan(site_pages)
    published = plan.where(F.col("status") == "published")
    written = write_objects(published, store).select("key", F.col("written"), F.col("error"))
    report = plan.drop("content").join(written, "key", "left").select(
        "doc_id",
        "key",
        "content_type",
        F.when((F.col("status") == "published") & ~F.col("written"), F.lit("failed"))
        .otherwise(F.col("status"))
        .alias("status"),
        "n_bytes",
        F.when(F.coalesce(F.col("written"), F.lit(False)), F.col("url")).alias("url"),
    )
    version = write_versioned(spark, reports, lambda p: report.write.parquet(p))
    return spark.read.parquet(version)


def publish_site_pages(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write each page's newest version to its key; report every page row."""
    root = _root(spark, None, tables_dir)
    return publish(spark, read_table(spark, tables_dir, "site_pages"), store or f"{root}/site", f"{root}/_reports/publish")


def published_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all pages to a new store, then list what it holds, with each object's length and SHA-256."""
    root = _root(spark, None, tables_dir)
    store = new_version_path(f"{root}/stores")
    publish(spark, read_table(spark, tables_dir, "site_pages"), store, f"{root}/_reports/publish")
    return object_digests(spark, store)


# -- the whole flow -----------------------------------------------------------------

REFRESH_STEPS = ("check_manifest", "stage_exports", "clean_indicator_exports", "catalog_datasets", "run_saved_queries")


def lake_refresh(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Check the manifest, stage, clean, catalog and run the saved queries.

    Each finished step leaves a marker holding its committed output folder
    under ``<lake>/_refresh/<run>/``.  A run that was stopped is resumed: it
    skips finished steps and reuses their outputs, and ends in the same state
    as an uninterrupted one.  After a complete run the next call starts anew
    from the current input.
    """
    root = _root(spark, lake, tables_dir)
    marks = _unfinished_run(spark, f"{root}/_refresh") or new_version_path(f"{root}/_refresh")
    lines = export_lines(spark, tables_dir)
    manifest = read_table(spark, tables_dir, "file_manifest")

    def done(step: str) -> str | None:
        return read_text_file(spark, f"{marks}/{step}.done")

    def finish(step: str, output: str) -> None:
        write_text_file(spark, f"{marks}/{step}.done", output)

    if done("check_manifest") is None:
        report = checks.check_manifest(manifest, lines)
        finish("check_manifest", write_versioned(spark, f"{root}/_reports/manifest", lambda p: report.write.parquet(p)))
    if done("stage_exports") is None:
        stage(spark, manifest, lines, root)
        finish("stage_exports", f"{root}/datasets")
    clean_version = done("clean_indicator_exports")
    if clean_version is None:
        rows, rejected = reshape.clean_exports(lines)
        clean_version = cleaning.write_clean_output(spark, rows, rejected, f"{root}/clean")
        finish("clean_indicator_exports", clean_version)
    if done("catalog_datasets") is None or not _catalog_present(spark, f"{root}/catalog"):
        cleaned = cleaning.read_clean_output(spark, clean_version)
        catalog(spark, cleaned, manifest, root)
        finish("catalog_datasets", f"{root}/catalog")
    results = done("run_saved_queries")
    if results is None:
        report = query_jobs.run_saved_queries(spark, read_table(spark, tables_dir, "saved_queries"), f"{root}/results")
        results = report.inputFiles()[0].rsplit("/_log/", 1)[0]
        finish("run_saved_queries", results)
    stored = spark.read.parquet(f"{results}/_log")
    return stored.select("query_id", "query_name", "status", "row_count", "error")


def _unfinished_run(spark: SparkSession, refreshes: str) -> str | None:
    """The newest run's folder, unless its last step is done."""
    fs, path = hadoop_fs(spark, refreshes)
    runs = sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []
    if not runs or path_exists(spark, f"{refreshes}/{runs[-1]}/{REFRESH_STEPS[-1]}.done"):
        return None
    return f"{refreshes}/{runs[-1]}"


def _catalog_present(spark: SparkSession, catalog_root: str) -> bool:
    """Whether the session's catalog holds the tables of the newest version; a new session registers them again."""
    version = current_version(spark, catalog_root)
    if version is None or not spark.catalog.databaseExists(DATABASE):
        return False
    tables = [t.name for t in spark.catalog.listTables(DATABASE) if t.tableType == "EXTERNAL"]
    return any(catalog_jobs.lies_under(spark, DATABASE, name, version) for name in tables)
