"""Atomic multi-table commits to a folder of tables.

A job stages related writes in a temporary folder and then renames that folder to the next
numbered commit::

    store/00000001-baseline/records.whole/part-*.parquet     overwrites the table
    store/00000002-week_12/records.added/part-*.parquet      appends to the table

A crash therefore leaves either the old state or the new one, and readers get snapshot isolation. Each commit
has an idempotency token that lets a restarted job skip completed work. Committed rows are never modified or
deleted. A journal supports one writer at a time and requires a file system with atomic folder renames.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradewatch.session import create_local_dataframe, run_concurrently, union_all
from gradewatch.sources import files

# A keyed table is compacted once it has this many parts, which keeps reads cheap.
MAX_PARTS = 16

_COMMIT_NUMBER_DIGITS = 8
_COMMIT_NUMBER_GLOB = "[0-9]" * _COMMIT_NUMBER_DIGITS
_OPEN, _CLOSED = ".open", ".closed"


@dataclass(frozen=True)
class Table:
    """A journal table definition. If ``key`` is set, appended rows are upserted on that key."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    file_format: str = "parquet"

    def load(self, spark: SparkSession, *folders: str) -> DataFrame:
        """Read the given part folders with the table's declared schema, failing on malformed records."""
        return spark.read.load(
            list(folders), self.file_format, self.schema, mode="FAILFAST"
        )


class Journal:
    """A folder of tables updated through sequentially numbered commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        latest_path = files.find_last_path(
            self.spark, f"{self.path}/{_COMMIT_NUMBER_GLOB}-*"
        )
        return (
            int(latest_path.rpartition("/")[2][:_COMMIT_NUMBER_DIGITS])
            if latest_path
            else 0
        )

    def has(self, token: str) -> bool:
        """Return whether a commit with ``token`` exists."""
        return bool(
            files.find(
                self.spark,
                f"{self.path}/{_COMMIT_NUMBER_GLOB}-{_validate_token(token)}",
            )
        )

    def pattern(self, name: str) -> str:
        """Return a glob that matches a table's parts in all existing and future commits."""
        return f"{self.path}/{_COMMIT_NUMBER_GLOB}-*/{name}.*"

    def parts(self, name: str) -> list[str]:
        """Return the part folders in a table's current snapshot, oldest first."""
        return list(self.newest_parts(name))[::-1]

    def newest_parts(self, name: str) -> Iterator[str]:
        """Yield a table's current parts, newest first. Commits are listed lazily in pages of 100."""
        for page in range(self.last_commit() // 100, -1, -1):
            commit_glob = (
                f"{self.path}/{page:0{_COMMIT_NUMBER_DIGITS - 2}d}[0-9][0-9]-*"
            )
            for part in reversed(files.find(self.spark, f"{commit_glob}/{name}.*")):
                yield part
                if part.endswith(".whole"):
                    return

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read a table's current snapshot (empty if never written). ``keys`` optionally filters a keyed table."""
        parts = self.parts(table.name)
        if not parts:
            return create_local_dataframe(self.spark, [], table.schema)
        if not table.key:
            return table.load(self.spark, *parts)

        base_df, *update_dfs = (table.load(self.spark, part) for part in parts)
        df = (
            _upsert_rows(table, base_df, _get_latest_rows(table, update_dfs))
            if update_dfs
            else base_df
        )
        return df if keys is None else df.join(keys, list(table.key), "left_semi")

    def read_part(self, table: Table, token: str) -> DataFrame | None:
        """Read the table part committed with ``token``, or return None if it is not in the current snapshot."""
        if not self.has(token):
            return None
        parts = [
            part
            for part in self.parts(table.name)
            if part.split("/")[-2][_COMMIT_NUMBER_DIGITS:] == f"-{token}"
        ]
        return table.load(self.spark, *parts) if parts else None

    def read_commit(self, table: Table, token: str) -> DataFrame:
        """Read the latest table part committed with ``token``, even if it has since been superseded."""
        pattern = (
            f"{self.path}/{_COMMIT_NUMBER_GLOB}-{_validate_token(token)}/{table.name}.*"
        )
        return table.load(self.spark, files.find_last_path(self.spark, pattern))

    def open_notes(self) -> dict[str, str]:
        """Map each open note (a marker for pending post-commit work) to its commit token."""
        paths = (
            path.split("/")
            for path in files.find(
                self.spark, f"{self.path}/{_COMMIT_NUMBER_GLOB}-*/_*{_OPEN}"
            )
        )
        return {
            name[1:].removesuffix(_OPEN): commit[_COMMIT_NUMBER_DIGITS + 1 :]
            for *_, commit, name in paths
        }

    def close_notes(self, token: str) -> None:
        """Mark the post-commit work for ``token`` as complete."""
        for path in files.find(
            self.spark,
            f"{self.path}/{_COMMIT_NUMBER_GLOB}-{_validate_token(token)}/_*{_OPEN}",
        ):
            files.rename(self.spark, path, path.removesuffix(_OPEN) + _CLOSED)

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite the named Parquet tables in a single commit and read them back."""
        table_defs = {name: Table(name, df.schema) for name, df in tables.items()}
        with self.commit() as commit:
            run_concurrently(
                self.spark,
                [
                    partial(commit.replace, table_defs[name], tables[name])
                    for name in tables
                ],
            )
        return {name: self.read(table) for name, table in table_defs.items()}

    @contextmanager
    def commit(self, token: str | None = None) -> Iterator["Commit"]:
        """Stage writes and commit them atomically when the block exits without an error."""
        commit_number = self.last_commit() + 1
        target = f"{self.path}/{commit_number:0{_COMMIT_NUMBER_DIGITS}d}-{_validate_token(token or uuid.uuid4().hex)}"
        with files.temporary_folder(
            self.spark, "uncommitted", self.path
        ) as staging_folder:
            yield Commit(self, commit_number, staging_folder)
            if self.last_commit() >= commit_number:
                raise RuntimeError(
                    f"another job wrote to {self.path} in the meantime; run this one again"
                )
            files.rename(self.spark, staging_folder, target)


@dataclass(frozen=True)
class Commit:
    """The staged writes of one commit. Returned DataFrames are only valid inside the commit block."""

    journal: Journal
    number: int
    folder: str

    def leave_note(self, note: str) -> None:
        """Write a marker file for pending post-commit work, which a restarted job identifies by ``note``."""
        files.touch(
            self.journal.spark, f"{self.folder}/_{_validate_token(note)}{_OPEN}"
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._write(table, df, f"{self.folder}/{table.name}.whole")

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return self._write(table, df, f"{self.folder}/{table.name}.added")

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert ``df`` into a keyed table and return the written rows. Keys must be unique and non-null."""
        written_df = self.append(table, df)
        if len(self.journal.parts(table.name)) >= MAX_PARTS:
            self.replace(
                table, _upsert_rows(table, self.journal.read(table), written_df)
            )
        return written_df

    def _write(self, table: Table, df: DataFrame, folder: str) -> DataFrame:
        # Skip ``to`` when the schemas match: it still rebuilds arrays element by element, e.g. every model node.
        conformed_df = df if df.schema == table.schema else df.to(table.schema)
        conformed_df.write.format(table.file_format).save(folder)
        return table.load(self.journal.spark, folder)


def _get_latest_rows(table: Table, part_dfs: list[DataFrame]) -> DataFrame:
    if len(part_dfs) == 1:
        return part_dfs[0]
    indexed_df = union_all(
        df.withColumn("_part", F.lit(index)) for index, df in enumerate(part_dfs)
    )
    value_columns = [name for name in table.schema.names if name not in table.key]
    return indexed_df.groupBy(*table.key).agg(
        *(F.max_by(name, "_part").alias(name) for name in value_columns)
    )


def _upsert_rows(table: Table, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    return (
        base_df.join(updates_df, list(table.key), "left_anti")
        .unionByName(updates_df)
        .select(*table.schema.names)
    )


def _validate_token(token: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", token):
        raise ValueError(f"use only letters, digits, '_', '.' and '-' in {token!r}")
    return token
