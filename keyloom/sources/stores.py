"""Listing, reading and writing a store of plain files from inside tasks, a bounded share of it at a time.

A listing starts from one open entry, which stands for the whole store. Expanding an open entry gives files and further
open entries: the names in a folder, or ranges of keys. A task expands these too until it has done its share, and leaves
the rest to other tasks.
"""

from __future__ import annotations

import os
import re
import stat
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import NamedTuple

from pyarrow import fs

# The entries that a task finds below an open one before it leaves work to others, and the most ranges that it leaves.
SHARE_ENTRIES = 20_000
MAX_RANGES = 64

_CHECKSUM_NAME = re.compile(r"\.(.+)\.crc", re.DOTALL)
_CHECKSUM_MARK = b"crc\0"


class ListingEntry(NamedTuple):
    """A file with its time in microseconds. Without a size it is open: a path, or the keys after it up to ``until``."""

    file_path: str
    size: int | None = None
    modified: int | None = None
    until: str | None = None


class FileStore:
    """The files below ``root`` in any of Arrow's file systems, which list a whole folder at once."""

    def __init__(self, system: fs.FileSystem, root: str):
        self._system, self._root = system, root

    def read(self, file_path: str) -> bytes | None:
        """A file's bytes, or None if it is gone."""
        with suppress(FileNotFoundError):
            with self._system.open_input_stream(
                f"{self._root}/{file_path}", compression=None
            ) as stream:
                return stream.read()
        return None

    def write(self, file_path: str, pieces: Iterable[bytes]) -> int:
        """Write a file that appears whole or not at all, also if two attempts of a task run at once. Gives its size."""
        folder = f"{self._root}/{file_path}".rpartition("/")[0]
        self._system.create_dir(folder)
        with self._system.open_output_stream(
            draft := f"{folder}/.{uuid.uuid4().hex}", compression=None
        ) as stream:
            size = sum(map(stream.write, pieces))
        self._system.move(draft, f"{self._root}/{file_path}")
        return size

    def list_share(self, start: ListingEntry, prefix: str) -> Iterator[ListingEntry]:
        """Entries that together stand for the files of ``start`` whose path begins with ``prefix``."""
        opened, found = [self._expand(start, prefix)], 0
        while opened:
            if (entry := next(opened[-1], None)) is None:
                opened.pop()
            elif (found := found + 1) <= SHARE_ENTRIES and entry.size is None:
                opened.append(self._expand(entry, prefix))
            else:
                yield entry

    def _expand(self, entry: ListingEntry, prefix: str) -> Iterator[ListingEntry]:
        folder = prefix.rpartition("/")[0]
        if len(entry.file_path) >= len(folder):
            yield from (
                inside
                for inside in self._look_at(entry.file_path)
                if inside.file_path.startswith(prefix)
            )
        elif not {"", ".", ".."}.intersection(folder.split("/")):
            yield ListingEntry(folder)

    def _look_at(self, path: str) -> Iterable[ListingEntry]:
        """What a folder holds, but for Hadoop's checksum files."""
        folder, found = f"{self._root}/{path}".rstrip("/"), []
        with suppress(FileNotFoundError, NotADirectoryError):
            found = self._system.get_file_info(fs.FileSelector(folder))
        checksums = {f".{info.base_name}.crc" for info in found}
        return (
            ListingEntry(
                info.path[len(self._root) + 1 :],
                info.size,
                (info.mtime_ns or 0) // 1000,
            )
            for info in found
            if info.base_name not in checksums
            and info.type in (fs.FileType.File, fs.FileType.Directory)
        )


class MountedStore(FileStore):
    """A mounted file system. One task streams a folder's bare names, and looking at each is work for any task."""

    def _look_at(self, path: str) -> Iterator[ListingEntry]:
        with suppress(FileNotFoundError, NotADirectoryError):
            status = os.stat(f"{self._root}/{path}")
            if stat.S_ISREG(status.st_mode):
                yield ListingEntry(path, status.st_size, status.st_mtime_ns // 1000)
            elif stat.S_ISDIR(status.st_mode):
                with os.scandir(f"{self._root}/{path}") as children:
                    names = (
                        child.name for child in children if not self._is_checksum(child)
                    )
                    yield from (
                        ListingEntry(f"{path}/{name}".lstrip("/")) for name in names
                    )

    @staticmethod
    def _is_checksum(child: os.DirEntry) -> bool:
        if not _CHECKSUM_NAME.fullmatch(child.name) or not child.is_file():
            return False
        with suppress(FileNotFoundError), open(child, "rb") as content:
            return content.read(len(_CHECKSUM_MARK)) == _CHECKSUM_MARK
        return False


def estimate_split_keys(seen: list[str], until: str | None) -> list[str]:
    """Ascending guesses at where to part the keys that follow the ``seen`` ones. Poor guesses cost only time.

    Later keys share some start with the last one, and then have a higher character, probably one that has been seen.
    """
    last = seen[-1]
    alphabet = sorted(set("".join(seen)))
    places = range(min(len(os.path.commonprefix(seen)) + 1, len(last)))
    guesses = (
        last[:place] + character
        for place in places
        for character in alphabet
        if character > last[place]
    )
    inside = sorted(guess for guess in guesses if until is None or guess < until)
    return (
        inside[: MAX_RANGES // 2]
        + inside[MAX_RANGES // 2 :: 2 * len(inside) // MAX_RANGES + 1]
    )


class S3Store(FileStore):
    """An S3 bucket, which lists its keys in order, page by page, from any key on. So tasks list ranges side by side."""

    def __init__(self, system: fs.FileSystem, root: str, client: object):
        super().__init__(system, root)
        self._client, (self._bucket, _, self._folder) = client, f"{root}/".partition(
            "/"
        )

    def _expand(self, entry: ListingEntry, prefix: str) -> Iterator[ListingEntry]:
        after, seen = entry.file_path, []
        while len(seen) < SHARE_ENTRIES:
            bounds = {
                "Prefix": self._folder + prefix,
                "StartAfter": self._folder + after,
            }
            page = self._client.list_objects_v2(Bucket=self._bucket, **bounds)
            while page["IsTruncated"] and not page.get("Contents"):
                token = page["NextContinuationToken"]
                page = self._client.list_objects_v2(
                    Bucket=self._bucket, ContinuationToken=token, **bounds
                )
            for item in page.get("Contents", ()):
                seen.append(after := item["Key"][len(self._folder) :])
                if entry.until is not None and after > entry.until:
                    return
                if not after.endswith("/"):
                    yield ListingEntry(
                        after,
                        item["Size"],
                        round(item["LastModified"].timestamp() * 1e6),
                    )
            if not page["IsTruncated"]:
                return
        bounds = [after, *estimate_split_keys(seen, entry.until), entry.until]
        yield from (
            ListingEntry(start, until=end) for start, end in zip(bounds, bounds[1:])
        )


def open_store(uri: str) -> FileStore:
    """The store at a folder of a Hadoop file system. Listing a bucket by ranges needs ``boto3``."""
    scheme, host, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    system, root = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    root = (root.rstrip("/") + path).rstrip("/")
    if scheme == "s3":
        with suppress(ImportError):
            import boto3

            return S3Store(system, root, boto3.client("s3"))
    return MountedStore(system, root) if scheme == "file" else FileStore(system, root)
