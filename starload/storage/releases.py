"""A warehouse whose tables are published atomically, as numbered releases that can be rolled back."""

from pyspark.sql import DataFrame, SparkSession

from starload.storage.files import Folder, validate_folder_name
from starload.storage.warehouse import (
    ParquetWarehouse,
    Warehouse,
    query_referenced_tables,
)

_MANIFEST_FILE = "_releases.json"


class ReleaseWarehouse(Warehouse):
    """Parquet tables under ``root``, with stable names that resolve to the current release.

    Each refresh writes to a new folder without modifying earlier ones. A single manifest update then publishes
    all its tables at once, so readers never see a fact table with dimension keys from another refresh. Tables
    that a release doesn't load are carried over. Releases are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def releases(self) -> list[dict]:
        """List each release's ``run_id``, the release it ``replaced``, and its ``tables`` mapped to their run IDs."""
        return self._record()["releases"]

    @property
    def current(self) -> int | None:
        """The number of the release currently visible to readers."""
        return self._record()["current"]

    def snapshot(self) -> Warehouse:
        """Return a read-only snapshot of the current release, unaffected by later releases."""
        manifest = self._record()
        tables = (
            {}
            if manifest["current"] is None
            else manifest["releases"][manifest["current"]]["tables"]
        )
        return _ReleaseTables(self, tables)

    def draft(self, run_id: str) -> Warehouse:
        return _ReleaseTables(
            self, self.snapshot().writers, validate_folder_name(run_id)
        )

    def publish(self, run_id: str) -> None:
        manifest = self._record()
        if all(release["run_id"] != run_id for release in manifest["releases"]):
            release = {
                "run_id": run_id,
                "replaced": manifest["current"],
                "tables": self.draft(run_id).writers,
            }
            self._save(len(manifest["releases"]), [*manifest["releases"], release])

    def roll_back(self) -> int:
        """Restore the release that the current one replaced and return its number. No table data is read."""
        manifest = self._record()
        previous = (
            None
            if manifest["current"] is None
            else manifest["releases"][manifest["current"]]["replaced"]
        )
        if previous is None:
            raise LookupError(f"{self.root} has no earlier release")
        self._save(previous, manifest["releases"])
        return previous

    def holds(self, name: str) -> bool:
        return self.snapshot().holds(name)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def query(self, sql: str) -> DataFrame:
        return self.snapshot().query(sql)

    def _replace(self, name: str, df: DataFrame, partition_by: str | None) -> int:
        run_id = f"single-{len(self.releases())}-{name}"
        row_count = self.draft(run_id).replace(name, df, partition_by)
        self.publish(run_id)
        return row_count

    def _record(self) -> dict:
        return Folder(self.spark, self.root).read_json(_MANIFEST_FILE) or {
            "current": None,
            "releases": [],
        }

    def _save(self, current: int, releases: list[dict]) -> None:
        Folder(self.spark, self.root).write_json(
            _MANIFEST_FILE, {"current": current, "releases": releases}
        )


class _ReleaseTables(Warehouse):
    """The tables of a release. In a draft, tables loaded by the draft's run override the published ones."""

    def __init__(
        self,
        warehouse: ReleaseWarehouse,
        published: dict[str, str],
        run_id: str | None = None,
    ):
        self._warehouse = warehouse
        self._published = published
        self._run_id = run_id

    @property
    def writers(self) -> dict[str, str]:
        """A mapping from each table name to the ID of the run that wrote it."""
        draft_tables = self._folder(self._run_id).names() if self._run_id else []
        return self._published | dict.fromkeys(draft_tables, self._run_id)

    def holds(self, name: str) -> bool:
        return name.upper() in self.writers

    def read(self, name: str) -> DataFrame:
        if (run_id := self.writers.get(name.upper())) is None:
            raise LookupError(f"{name} has not been published")
        return self._folder(run_id).read(name)

    def query(self, sql: str) -> DataFrame:
        return query_referenced_tables(
            self._warehouse.spark, sql, self.writers, self.read
        )

    def _replace(self, name: str, df: DataFrame, partition_by: str | None) -> int:
        if not self._run_id:
            raise ValueError("a published release cannot be changed")
        return self._folder(self._run_id).replace(name, df, partition_by)

    def _folder(self, run_id: str) -> ParquetWarehouse:
        return ParquetWarehouse(
            self._warehouse.spark, f"{self._warehouse.root}/{run_id}"
        )
