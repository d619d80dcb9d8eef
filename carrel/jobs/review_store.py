"""The warehouse's review tables and the jobs that load them from export files.

- ``raw_reviews``: one complete document per book entry, with its source file and load time.
- ``broken_review_files``: quarantined malformed files that have not been repaired yet.
- ``flat_reviews``: one typed row per review and tag.
- ``current_reviews``: the latest version of each review.

The first two are views over a single table, ``review_loads``. A load's documents and its record of processed
files are therefore committed atomically and are always consistent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from carrel.errors import JobError, ReconciliationError
from carrel.functions.times import audit_timestamp
from carrel.operators.changes import replace_by_key
from carrel.plans import profiles, review_audit, reviews
from carrel.plans.review_documents import TARGET_FILE_BYTES, build_export_files
from carrel.runtime.paths import exists, move
from carrel.runtime.scratch import materialize, materialize_and_measure
from carrel.runtime.sizing import coalesce_small_partitions
from carrel.sources import landing
from carrel.sources.warehouse import ReloadableTable, Warehouse, new_load_id

RAW_REVIEWS_TABLE = "raw_reviews"
MALFORMED_FILES_TABLE = "broken_review_files"
FLAT_REVIEWS_TABLE = "flat_reviews"
CURRENT_REVIEWS_TABLE = "current_reviews"
UNMERGED_REVIEWS_TABLE = "unmerged_reviews"

MAX_BROADCAST_NAMES = 1_000_000

_LOADS_SCHEMA = (
    "file_name string, modified_at timestamp_ntz, size_bytes bigint, is_sound boolean, file_entries int, "
    "entry_index int, raw_data variant, loaded_at timestamp_ntz"
)
_IS_FIRST_ENTRY_SQL = "entry_index IS NULL OR entry_index = 0"


class MalformedFileError(JobError):
    """Raised when a strict load finds files that are not exactly one JSON array. Nothing is loaded."""

    def __init__(self, report: LoadReport):
        self.report = report
        super().__init__(
            f"{report.broken_files} of {report.files} files are not one JSON array, "
            f"the first being {report.first_broken_file}; nothing was loaded"
        )


@dataclass(frozen=True)
class LoadReport:
    """Metrics for the new files processed by one load."""

    files: int = 0
    broken_files: int = 0
    first_broken_file: str | None = None
    entries: int = 0


def to_file_listing(files: DataFrame) -> DataFrame:
    """Project archived files to the schema of a landing folder listing."""
    return files.selectExpr(
        "file_name", "bigint(octet_length(content)) AS size_bytes", "modified_at"
    )


class ReviewStore:
    """Manages a warehouse's raw and flat review tables. The raw tables are created empty on first use."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.layer = warehouse.reviews
        self._versions = ReloadableTable(self.layer, "review_loads")
        self.flat = self.layer.table(FLAT_REVIEWS_TABLE)
        if not self.layer.has(MALFORMED_FILES_TABLE):
            self._create()
        self.loads = self._versions.current()

    def documents(self) -> DataFrame:
        """Return every loaded document as ``raw_data``, with its source file, entry index and load time."""
        return self.layer.read(RAW_REVIEWS_TABLE)

    def broken_files(self) -> DataFrame:
        """Return the quarantined files that have not since loaded successfully."""
        return self.layer.read(MALFORMED_FILES_TABLE)

    def load_folder(
        self, folder: str, *, strict: bool = False, full_reload: bool = False
    ) -> LoadReport:
        """Load the files in a landing folder. See ``load``."""
        if full_reload:
            return self._land(
                landing.read_all_files(self.spark, folder),
                strict=strict,
                full_reload=True,
            )
        return self.load_listed(
            landing.list_deliveries(self.spark, folder), folder, strict=strict
        )

    def load_listed(
        self, listing: DataFrame, folder: str, *, strict: bool = False
    ) -> LoadReport:
        """Load the files in a subset of a folder's listing, opening only the new ones. See ``load``."""
        files = landing.read_listed_files(self.unseen(listing), folder)
        return LoadReport() if files is None else self._land(files, strict=strict)

    def load(
        self, files: DataFrame, *, strict: bool = False, full_reload: bool = False
    ) -> LoadReport:
        """Atomically append the documents from files that have not been processed yet.

        A malformed file is quarantined and retried once its size or modification time changes; with ``strict`` it
        raises ``MalformedFileError`` instead. ``full_reload`` reads all files and atomically replaces the loaded data.
        """
        if self.loads.has_load() and not full_reload:
            new_names = self.unseen(to_file_listing(files)).select("file_name")
            new_names, count = materialize_and_measure(
                new_names, "new-files", expr("count(*)")
            )
            if not count:
                return LoadReport()
            files = files.join(
                broadcast(new_names) if count <= MAX_BROADCAST_NAMES else new_names,
                "file_name",
                "left_semi",
            )
        return self._land(
            coalesce_small_partitions(files), strict=strict, full_reload=full_reload
        )

    def _land(
        self, files: DataFrame, *, strict: bool, full_reload: bool = False
    ) -> LoadReport:
        files = files.selectExpr(
            "file_name",
            "modified_at",
            "bigint(octet_length(content)) AS size_bytes",
            "content",
        )
        loads = self._versions.successor() if full_reload else self.loads
        observation = Observation()
        records = reviews.file_records(files, with_count=True).observe(
            observation,
            expr(f"count_if({_IS_FIRST_ENTRY_SQL}) AS files"),
            expr("count_if(NOT is_sound) AS broken_files"),
            expr("min(IF(is_sound, NULL, file_name)) AS first_broken_file"),
            expr("count(entry_index) AS entries"),
        )
        staged = loads.stage(records.withColumn("loaded_at", audit_timestamp()))
        report = LoadReport(**observation.get)
        if strict and report.broken_files:
            raise MalformedFileError(report)
        loads.publish(staged, new_load_id())
        if full_reload:
            self._versions.switch_to(loads)
            self.loads = loads
        return report

    def refresh_flat(self, *, strict: bool = False) -> int:
        """Rebuild the flat table from all raw documents and return its row count.

        With ``strict``, a value that cannot be cast fails the refresh and leaves the existing table in place.
        """
        flat_df = reviews.flatten(self.documents(), strict=strict)
        return self.flat.replace(flat_df.withColumn("flattened_at", audit_timestamp()))

    def audit(self, *, strict: bool = False) -> DataFrame:
        """Reconcile the flat table with the raw documents per batch. With ``strict``, raise on a mismatch."""
        flat_df = (
            self.flat.read()
            if self.flat.exists()
            else reviews.flatten(self.documents()).limit(0)
        )
        audit_df = materialize(
            review_audit.compare_layers(self.documents(), flat_df), "review-audit"
        )
        if strict and (
            mismatch := audit_df.filter("NOT in_sync")
            .orderBy("export_batch_id")
            .first()
        ):
            raise ReconciliationError(
                f"{FLAT_REVIEWS_TABLE} lacks {mismatch.missing_rows} rows of batch {mismatch.export_batch_id}, "
                f"and has {mismatch.surplus_rows} too many"
            )
        return audit_df

    def inventory(self) -> DataFrame:
        """Profile the columns of the raw and flat tables: data type, row count and null count."""
        return profiles.column_profile(
            self.layer,
            list(filter(self.layer.has, (RAW_REVIEWS_TABLE, FLAT_REVIEWS_TABLE))),
        )

    def entries_found(self) -> int:
        """Return the total number of entries in the loaded files, as counted at parse time."""
        return (
            self.loads.read()
            .filter(_IS_FIRST_ENTRY_SQL)
            .selectExpr("coalesce(sum(file_entries), 0)")
            .first()[0]
        )

    def unseen(self, listing: DataFrame) -> DataFrame:
        """Filter out files that are already loaded, or quarantined with the same size and modification time."""
        if not self.loads.has_load():
            return listing
        processed_files = (
            self.loads.read()
            .filter(_IS_FIRST_ENTRY_SQL)
            .selectExpr(
                "file_name AS seen_name",
                "is_sound",
                "modified_at AS seen_time",
                "size_bytes AS seen_size",
            )
        )
        is_unchanged = "size_bytes = seen_size AND timestampdiff(SECOND, modified_at, seen_time) = 0"
        return listing.join(
            processed_files,
            expr(f"file_name = seen_name AND (is_sound OR {is_unchanged})"),
            "left_anti",
        )

    def _create(self) -> None:
        if not self._versions.view.exists():
            initial_version = self._versions.successor()
            initial_version.create(StructType.fromDDL(_LOADS_SCHEMA))
            self._versions.switch_to(initial_version)
        loads_view = self._versions.view.identifier
        self.layer.create_view(
            RAW_REVIEWS_TABLE,
            f"""SELECT raw_data, file_name, entry_index, modified_at, loaded_at
                FROM {loads_view} WHERE entry_index IS NOT NULL""",
        )
        self.layer.create_view(
            MALFORMED_FILES_TABLE,
            f"""SELECT file_name, max_by(size_bytes, loaded_at) AS size_bytes, max(loaded_at) AS set_aside_at
                FROM {loads_view} WHERE {_IS_FIRST_ENTRY_SQL} GROUP BY file_name HAVING NOT bool_or(is_sound)""",
        )


def merge_current_reviews(warehouse: Warehouse, files: DataFrame) -> int:
    """Merge a delivery into ``current_reviews``, and give the number of reviews inserted or updated.

    Each stored row remembers where its version was exported, so deliveries may come in any order or twice.
    Broken files and reviews without an id are listed in the quarantine table ``unmerged_reviews``.
    """
    target = warehouse.reviews.table(CURRENT_REVIEWS_TABLE)
    quarantine_table = warehouse.quarantine.table(UNMERGED_REVIEWS_TABLE)
    delivery = materialize(
        reviews.reviews(reviews.file_records(files), keep_empty=True), "delivery"
    )

    invalid_df = delivery.filter(
        "NOT is_sound OR (review_index IS NOT NULL AND review_id IS NULL)"
    ).selectExpr(
        "file_name",
        "entry_index",
        "review_index",
        "IF(is_sound, 'missing_id', 'broken_file') AS reason",
    )
    quarantine_table.append(
        invalid_df.subtract(quarantine_table.read())
        if quarantine_table.exists()
        else invalid_df
    )

    latest_df = reviews.current_reviews(delivery.drop("is_sound"))
    if not target.exists():
        return target.replace(latest_df)
    version_sql = f"struct({', '.join(reviews.EXPORT_ORDER)})"
    existing_df = target.read()
    existing_versions = existing_df.selectExpr(
        "review_id AS stored_id", f"{version_sql} AS stored_version"
    )
    upserts = latest_df.join(
        existing_versions,
        expr(f"review_id = stored_id AND {version_sql} <= stored_version"),
        "left_anti",
    )
    upserts, count = materialize_and_measure(upserts, "newer-reviews", expr("count(*)"))
    if count:
        target.replace(
            replace_by_key(existing_df, upserts.select("review_id"), upserts)
        )
    return count


def export_reviews(
    reviews_df: DataFrame, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> str:
    """Write reviews as JSON array files to ``<folder>/current``, partitioned by batch, and return that path.

    The new export replaces the previous one only after it is fully written. The previous export is kept under
    a name prefixed with ``_``, which readers of the folder ignore.
    """
    spark = reviews_df.sparkSession
    export_id = new_load_id()
    staging_path = f"{folder}/_draft-{export_id}"
    current_path = f"{folder}/current"
    build_export_files(reviews_df, file_bytes).write.partitionBy("batch").option(
        "maxRecordsPerFile", 1
    ).text(staging_path)
    if exists(spark, current_path):
        move(spark, current_path, f"{folder}/_replaced-{export_id}")
    move(spark, staging_path, current_path)
    return current_path
