"""A merge-on-read Parquet table that applies each batch of changes exactly once."""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from ordersynth.operators.joins import Dimension
from ordersynth.sources.files import StoragePath

Transform = Callable[[DataFrame], DataFrame]

# Parts replaced by compaction are retained for this many commits, so in-flight reads can finish.
GRACE_COMMITS = 100


class MergedTable:
    """A table containing the rows of all applied batches, reduced by ``merge``.

    ``merge`` must preserve the schema and give the same result however rows are split across calls,
    e.g. keeping the latest version per key or summing counts. If it merges on a single non-null
    column, passing that column as ``key`` lets reads skip the shuffle for most rows.

    Each batch is written as a new part and then recorded in a commit file, so partial writes are
    never visible and replayed batches are skipped. Older parts are compacted into the new one only
    when later changes reach half their size, so a small batch does not rewrite a large table.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transform,
        key: str | None = None,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._merge = merge
        self._key = key
        self._data = StoragePath(spark, path) / "parts"
        self._log = StoragePath(spark, path) / "commits"
        commits = self._log.names()
        self._applied = {name.partition("-")[2] for name in commits}
        self._part_sizes: dict[str, int] = (
            json.loads((self._log / commits[-1]).read_text()) if commits else {}
        )
        self._written_here: set[str] = set()
        self._absorbed_by_commit: deque[list[str]] = deque()

    def has_batch(self, batch_id: int | str) -> bool:
        """Return whether ``batch_id`` has been committed."""
        return batch_folder(batch_id) in self._applied

    def apply(self, rows: DataFrame, batch_id: int | str) -> None:
        """Merge a batch into the table. No-op if ``batch_id`` is already committed."""
        if self.has_batch(batch_id):
            return
        to_compact = self._parts_to_absorb()
        part = uuid.uuid4().hex
        self._merge(self._scan(to_compact).unionByName(rows)).write.parquet(
            str(self._data / part)
        )

        sizes = {
            name: size
            for name, size in self._part_sizes.items()
            if name not in to_compact
        }
        sizes[part] = (self._data / part).size()
        version = f"{len(self._applied):012d}"
        if (self._log / f"{version}-*").has_match():
            raise RuntimeError(
                f"another writer has committed to {self._log}; open the table again"
            )
        self._log.publish_text(f"{version}-{batch_folder(batch_id)}", json.dumps(sizes))
        self._part_sizes = sizes
        self._applied.add(batch_folder(batch_id))
        self._written_here.add(part)
        self._retire(to_compact)

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Read the table. ``key_filter`` runs before merging and must keep or drop entire keys."""
        parts = list(self._part_sizes)
        base_df = self._scan(parts[:1])
        delta_df = self._scan(parts[1:])
        if key_filter:
            base_df = key_filter(base_df)
            delta_df = key_filter(delta_df)
        if len(parts) < 2:
            return base_df
        if self._key and self._parts_to_absorb() != parts:
            changed_keys = Dimension(
                delta_df.select(self._key), [self._key], transient=True
            )
            if changed_keys.is_small:
                merged_df = self._merge(
                    changed_keys.lookup(base_df, "semi").union(delta_df)
                )
                return changed_keys.lookup(base_df, "anti").unionByName(merged_df)
        return self._merge(base_df.union(delta_df))

    def unused_parts(self) -> list[str]:
        """List superseded or uncommitted part paths for a retention job to delete between writes."""
        unused = (name for name in self._data.names() if name not in self._part_sizes)
        return [str(self._data / name) for name in unused]

    def _scan(self, parts: list[str]) -> DataFrame:
        paths = [str(self._data / part) for part in parts]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _retire(self, superseded_parts: list[str]) -> None:
        """Delete superseded parts after the grace period, but only those this writer created."""
        self._absorbed_by_commit.append(superseded_parts)
        if len(self._absorbed_by_commit) > GRACE_COMMITS:
            for part in self._written_here.intersection(
                self._absorbed_by_commit.popleft()
            ):
                (self._data / part).remove()

    def _parts_to_absorb(self) -> list[str]:
        parts = list(self._part_sizes)
        sizes = list(self._part_sizes.values())
        for index, size in enumerate(sizes):
            if size <= 2 * sum(sizes[index + 1 :]):
                return parts[index:]
        return []


def batch_folder(batch_id: int | str) -> str:
    """Return the URL-encoded path segment for a batch ID."""
    return f"batch={quote(str(batch_id), safe='')}"
