"""Storage for labelled course records, the run ledger, and quarantined rows that could not be labelled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.schema import ACADEMIC_RECORDS, COURSE_MARKS, DATA_RUNS, LONG, struct_of
from gradewatch.session import create_local_dataframe
from gradewatch.sources.journal import Journal, Table
from gradewatch.sources.tables import read_stored_columns, read_stream

RECORDS = Table("records", ACADEMIC_RECORDS)
LEDGER = Table("ledger", DATA_RUNS, key=("run_id",))
SET_ASIDE = Table("set_aside", COURSE_MARKS)
SUPERSEDED = Table(
    "superseded",
    struct_of(
        **{field.name: field.dataType for field in ACADEMIC_RECORDS}, superseded_by=LONG
    ),
)


class RecordStore:
    """A folder of tables that are updated together atomically. A missing store reads as empty."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.journal = Journal(spark, path)

    def exists(self) -> bool:
        """Return whether the store has at least one commit."""
        return self.journal.last_commit() > 0

    def require(self) -> None:
        """Raise ``FileNotFoundError`` if the store does not exist, which usually means the path is wrong."""
        if not self.exists():
            raise FileNotFoundError(f"there is no record store at {self.journal.path}")

    def records(self) -> DataFrame:
        """Return a snapshot of the course records; later commits are not visible in it."""
        return self.journal.read(RECORDS)

    def records_as_stored(self) -> DataFrame:
        """Return the course records, omitting any columns missing from an imported table."""
        parts = self.journal.parts(RECORDS.name)
        return (
            read_stored_columns(self.spark, parts, RECORDS.schema)
            if parts
            else self.records()
        )

    def next_record_id(self) -> int:
        """Return the next record ID. IDs increase across parts, so the scan stops at the latest non-empty part."""
        parts = self.journal.newest_parts(RECORDS.name)
        max_ids = (
            RECORDS.load(self.spark, part).agg(F.max("record_id")).first()[0]
            for part in parts
        )
        return (
            next((record_id for record_id in max_ids if record_id is not None), 0) + 1
        )

    def ledger(self) -> DataFrame:
        """Return the timestamp and size of each run's latest write."""
        return self.journal.read(LEDGER)

    def set_aside(self) -> DataFrame:
        """Return the input rows quarantined for a missing student ID or semester."""
        return self.journal.read(SET_ASIDE)

    def superseded(self) -> DataFrame:
        """Return the duplicate course records removed by repairs, each with the retained ``record_id``."""
        return self.journal.read(SUPERSEDED)

    def stream(self, table: Table) -> DataFrame:
        """Stream the rows written to one of the store's tables by all existing and future commits."""
        return read_stream(self.spark, self.journal.pattern(table.name), table.schema)

    def import_tables(self, records_df: DataFrame, ledger_df: DataFrame) -> None:
        """Reinitialize the store from already labelled records and their run ledger."""
        empty_df = create_local_dataframe(self.spark, [], SET_ASIDE.schema)
        self.journal.publish(
            **{
                RECORDS.name: records_df,
                LEDGER.name: ledger_df,
                SET_ASIDE.name: empty_df,
            }
        )
