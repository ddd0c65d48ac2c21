"""Exactly-once file ingestion from a landing directory, with crash recovery."""

import heapq
import json
import posixpath
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.schemas import LONG, STRING, schema
from tripyard.sources.storage import Storage, generate_unique_name

CLAIM_SETTING = "spark.tripyard.filesPerClaim"
DEFAULT_FILES_PER_CLAIM = 5_000

# Number of claims, at the initial claim size, covered by one listing of the landing directory.
_CLAIMS_PER_LISTING = 40
# Factor by which the claim size grows after each full claim while draining a backlog.
_CLAIM_GROWTH = 4
_MANIFEST_SCHEMA = schema(file_id=LONG, delivery=STRING)
# Characters that Hadoop may interpret as URI or glob syntax.
_UNSAFE_CHARS = re.compile(r"[^\w.-]", re.ASCII)
_MAX_NAME_LENGTH = 200


@dataclass(frozen=True)
class Claim:
    """An immutable batch of files to be loaded together.

    ``tag`` is stable across retries of the load. ``folder`` contains the files, and ``files``
    lists the ``file_id`` and ``file_name`` of each delivery.
    """

    tag: str
    folder: str
    files: DataFrame


class Inbox:
    """Moves files from ``<root>/consume`` to ``claimed`` to load, then to ``done`` or ``failed``.

    Only paths that fully match ``pattern`` are claimed. Claimed files are renamed to
    ``<file_id>_<part>_<name>``. With ``renumber``, ids continue from the previous claim in path
    order, and the files in a directory named ``*.csv`` or ``*.parquet`` are parts of one delivery.
    Otherwise each file name must start with a sender-assigned id. Files are archived as
    ``done/<tag>/<original path>``, with ``archive_prefix`` prepended to the file name, so names can
    be reused. Manifests of completed claims are kept in ``ledger``, grouped by day.

    A claim ends with the delivery that brings it to ``spark.tripyard.filesPerClaim`` files. If that
    is unset, claims grow while there is a backlog, because every load is compared with the stored
    history. A claim never exceeds one listing, which limits the paths held and moved at once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        pattern: str,
        renumber: bool = True,
        archive_prefix: str = "",
    ):
        self._spark = spark
        self._root = root
        self._pattern = re.compile(pattern, re.DOTALL)
        self._renumber = renumber
        self._archive_prefix = archive_prefix
        self._storage = Storage(spark, root)
        configured_size = spark.conf.get(CLAIM_SETTING, None)
        self._claim_size = int(configured_size or DEFAULT_FILES_PER_CLAIM)
        self._growth = 1 if configured_size else _CLAIM_GROWTH
        self.claimed_dir = f"{root}/claimed"

    def unfinished(self) -> list[str]:
        """Return the tags of claims that have not been archived yet, oldest first."""
        tags = self._storage.names(self.claimed_dir)
        return [
            tag
            for tag in tags
            if self._storage.exists(f"{self.claimed_dir}/{tag}/files.json")
        ]

    def claims(self) -> Iterator[Claim]:
        """Yield ``unfinished`` claims, then new ones in delivery order until no files remain."""
        yield from map(self._collect, self.unfinished())
        claim_size = self._claim_size
        while deliveries := self._waiting():
            batch, file_count = [], 0
            for parts in deliveries:
                batch.append(parts)
                file_count += len(parts)
                if file_count >= claim_size or parts is deliveries[-1]:
                    yield self._claim(batch)
                    claim_size *= self._growth if file_count >= claim_size else 1
                    batch, file_count = [], 0

    def archive(self, claim: Claim, failed_ids: Collection[int] = ()) -> None:
        """Archive a claim, moving files in ``failed_ids`` to ``failed`` and others to ``done``."""
        claim_dir = f"{self.claimed_dir}/{claim.tag}"
        claimed_names = set(self._storage.names(claim.folder))
        moves = []
        for entry in self._read_list(claim_dir):
            if entry["claimed_name"] in claimed_names:
                archive_dir = f"{self._root}/{'failed' if entry['file_id'] in failed_ids else 'done'}"
                target = (
                    f"{archive_dir}/{claim.tag}/{self._archive_name(entry['path'])}"
                )
                moves.append((f"{claim.folder}/{entry['claimed_name']}", target))
        self._storage.move_all(moves)
        self._storage.move(
            claim_dir, f"{self._root}/ledger/{claim.tag.partition('T')[0]}/{claim.tag}"
        )

    def _waiting(self) -> list[list[str]]:
        """Return the next pending paths grouped by delivery, never truncating a delivery."""

        def list_pending() -> Iterator[tuple[str | int, str]]:
            paths = filter(
                self._pattern.fullmatch, self._storage.walk(f"{self._root}/consume")
            )
            return (
                (_delivery_path(p) if self._renumber else _sender_id(p), p)
                for p in paths
            )

        limit = self._claim_size * _CLAIMS_PER_LISTING
        page = heapq.nsmallest(limit, list_pending())
        if len(page) == limit:
            last = page[-1]
            page += sorted(
                item for item in list_pending() if item[0] == last[0] and item > last
            )
        return [
            [path for _, path in parts]
            for _, parts in groupby(page, lambda item: item[0])
        ]

    def _claim(self, deliveries: list[list[str]]) -> Claim:
        tag, entries = generate_unique_name(), []
        for delivery_id, parts in enumerate(deliveries, self._last_id() + 1):
            for part_index, path in enumerate(parts):
                file_id = delivery_id if self._renumber else _sender_id(path)
                safe_name = _UNSAFE_CHARS.sub(
                    "_", posixpath.basename(_delivery_path(path))
                )[-_MAX_NAME_LENGTH:]
                entry = {
                    "file_id": file_id,
                    "delivery": _delivery_path(path),
                    "path": path,
                }
                entry["claimed_name"] = f"{file_id}_{part_index:06d}_{safe_name}"
                entries.append(json.dumps(entry))
        # Write the manifest first so that a crash while moving files is recoverable.
        self._storage.publish_text(
            f"{self.claimed_dir}/{tag}/files.json", "\n".join(entries)
        )
        return self._collect(tag)

    def _collect(self, tag: str) -> Claim:
        """Move the manifest's files into the claim, skipping those already claimed or archived."""
        claim_dir = f"{self.claimed_dir}/{tag}"
        claimed_names = set(self._storage.names(f"{claim_dir}/files"))
        archive_dirs = (f"{self._root}/{status}/{tag}" for status in ("done", "failed"))
        archived_names = {
            name for folder in archive_dirs for name in self._storage.walk(folder)
        }
        self._storage.move_all(
            (
                f"{self._root}/consume/{entry['path']}",
                f"{claim_dir}/files/{entry['claimed_name']}",
            )
            for entry in self._read_list(claim_dir)
            if entry["claimed_name"] not in claimed_names
            and self._archive_name(entry["path"]) not in archived_names
        )
        manifest_df = (
            self._spark.read.schema(_MANIFEST_SCHEMA)
            .json(f"{claim_dir}/files.json")
            .coalesce(1)
        )
        files_df = manifest_df.groupBy("file_id").agg(
            F.min("delivery").alias("file_name")
        )
        return Claim(tag, f"{claim_dir}/files", files_df)

    def _last_id(self) -> int:
        if tags := self.unfinished():
            return self._read_list(f"{self.claimed_dir}/{tags[-1]}")[-1]["file_id"]
        for day in reversed(self._storage.names(f"{self._root}/ledger")):
            if tag := self._storage.last_name(f"{self._root}/ledger/{day}"):
                return self._read_list(f"{self._root}/ledger/{day}/{tag}")[-1][
                    "file_id"
                ]
        return 0

    def _read_list(self, claim_dir: str) -> list[dict]:
        return list(
            map(
                json.loads,
                self._storage.read_text(f"{claim_dir}/files.json").splitlines(),
            )
        )

    def _archive_name(self, path: str) -> str:
        parent, separator, name = path.rpartition("/")
        return f"{parent}{separator}{self._archive_prefix}{name}"


def _delivery_path(path: str) -> str:
    folder = posixpath.dirname(path)
    extension = posixpath.splitext(folder)[1]
    return (
        folder
        if extension in (".csv", ".parquet") and path.endswith(extension)
        else path
    )


def _sender_id(path: str) -> int:
    return int(posixpath.basename(path).partition("_")[0])
