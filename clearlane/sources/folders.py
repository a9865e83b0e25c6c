"""File system utilities that work on any file system Spark can access."""

import copy
import re
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, lru_cache
from string import punctuation
from typing import Any, TypeVar
from urllib.parse import quote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, substr, url_decode

Result = TypeVar("Result")

_MAX_CONCURRENT_CALLS = 32
_PREFETCH_FOLDERS = 256
_INITIAL_READ_BYTES = 1 << 10
_LINE_BOUNDARY_PATTERN = re.compile(rb"(?<=\n)|(?<=\r)(?=[^\r\n])")


@lru_cache(maxsize=16)
def _get_file_system(spark: SparkSession, scheme_and_host: str) -> tuple[Any, Any]:
    """Return Hadoop's Path class and a FileSystem. Cached because building the session's Hadoop config is slow."""
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    return path_cls, path_cls(f"{scheme_and_host}/").getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path, self._fs = _get_file_system(
            spark, re.match("([^:/]+:(//[^/]*)?)?", path)[0]
        )
        self._path = self._new_path(path)
        self._is_temporary = False

    def child(self, path: str) -> "Location":
        """Return the location at a path relative to this one."""
        child = copy.copy(self)
        child.address = f"{self.address}/{path}".rstrip("/")
        child._path, child._is_temporary = self._new_path(f"{child.address}/"), False
        return child

    @cached_property
    def address(self) -> str:
        """The fully qualified path for Hadoop and Spark, without a trailing slash."""
        return self._fs.makeQualified(self._path).toString().rstrip("/")

    @property
    def resolved_uri(self) -> str:
        """The resolved URI on the underlying file system. The path must exist."""
        return self._fs.resolvePath(self._path).toUri().toString()

    @property
    def absolute_path(self) -> str:
        """The path from the file system's root, without scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    @property
    def uri(self) -> str:
        """The PyArrow-compatible URI of this location. The path must exist."""
        return re.sub("^s3[an]:", "s3:", quote(self.resolved_uri, punctuation))

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def has_content(self) -> bool:
        """Return True for a file, or for a folder with at least one non-hidden entry."""
        return self.is_file() or bool(self.children())

    def size(self) -> int:
        """Return the size in bytes of this file, or of everything under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def age_seconds(self) -> float:
        return (
            time.time()
            - self._fs.getFileStatus(self._path).getModificationTime() / 1000
        )

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding those that Spark treats as hidden."""
        if not self._fs.isDirectory(self._path):
            return []
        names = self._names(self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def entries(
        self, suffix: str | tuple[str, ...]
    ) -> tuple[list[str], dict[str, int]]:
        """Return all subfolder names, and the size in bytes of each file whose name ends in `suffix`."""
        statuses = self._fs.listStatus(self._path)
        folders = []
        file_sizes = {}
        for name, status in zip(self._names(statuses), statuses):
            if status.isDirectory():
                folders.append(name)
            elif name.endswith(suffix):
                file_sizes[name] = status.getLen()
        return folders, file_sizes

    def _names(self, statuses: Sequence) -> list[str]:
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        if not len(paths):
            return []
        # Getting each name separately costs three JVM calls, so fetch one "{path,path,...}" string instead.
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        parent = paths[0].toString().rpartition("/")[0]
        return f",{listing[1:-1]}".split(f",{parent}/")[1:]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def write_text(self, text: str, replace: bool = False) -> None:
        """Write text to this file. Fails if the file already exists, unless `replace` is set."""
        stream = self._fs.create(self._path, replace)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_lines(self, max_bytes: int) -> Iterator[bytes]:
        """Lazily yield this file's lines, including their terminators (LF or bare CRs)."""
        # Hadoop cannot build the checksum path for a local file with a colon in its name.
        fs = (
            self._fs.getRawFileSystem()
            if re.fullmatch("file:.*:[^/]*", self.address)
            else self._fs
        )
        stream = fs.open(self._path)
        remainder = b""
        bytes_read = 0
        try:
            while block := stream.readNBytes(max(bytes_read, _INITIAL_READ_BYTES)):
                *lines, remainder = _LINE_BOUNDARY_PATTERN.split(remainder + block)
                yield from lines
                if (bytes_read := bytes_read + len(block)) >= max_bytes:
                    raise ValueError(
                        f"the first lines of {self.address} take over {max_bytes} bytes"
                    )
            if remainder:
                yield remainder
        finally:
            stream.close()

    def set_changed_at(self, epoch_seconds: int) -> None:
        self._fs.setTimes(self._path, epoch_seconds * 1000, -1)
        if (
            self._fs.getFileStatus(self._path).getModificationTime()
            != epoch_seconds * 1000
        ):
            raise OSError(
                f"the file system of {self.address} cannot set the times of files"
            )

    def rename(self, target: "Location") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self._path} to {target._path}")

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not exist yet, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(str(self._path))
        self.make_folder()
        self._fs.deleteOnExit(self._path)
        self._is_temporary = True

    def discard(self) -> None:
        """Delete the temporary folder created by this instance, without waiting for application exit."""
        if not self._is_temporary:
            raise PermissionError(f"{self._path} is not a temporary folder of this run")
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class OutputFolderTracker:
    """Tracks the output folders committed by a run, which are the only ones it may delete.

    Folders are tracked only if `will_remove` is set, to avoid unbounded growth in a long-running job.
    """

    def __init__(self, will_remove: bool = True):
        self._will_remove = will_remove
        self._folders: set[str] = set()

    def __contains__(self, folder: str) -> bool:
        return folder in self._folders

    def add(self, folders: Iterable[str]) -> None:
        if self._will_remove:
            self._folders.update(folders)

    def remove(self, spark: SparkSession, folder: str) -> None:
        if folder not in self:
            raise PermissionError(f"{folder} was not written by this run")
        location = Location(spark, folder)
        location._fs.delete(location._path, True)
        self._folders.remove(folder)


@dataclass(frozen=True)
class FileTree:
    """A file listing that maps paths relative to `root` to sizes in bytes."""

    root: Location
    sizes: Mapping[str, int]


def list_tree(
    spark: SparkSession, path: str, suffix: str | tuple[str, ...] = ""
) -> FileTree:
    """Recursively list the files ending in `suffix`, including hidden ones. `path` may also be a single file."""
    listings = list(walk_tree(spark, path, suffix))
    return FileTree(
        listings[0].root,
        dict(sorted(entry for listing in listings for entry in listing.sizes.items())),
    )


def walk_tree(
    spark: SparkSession, path: str, suffix: str | tuple[str, ...] = ""
) -> Iterator[FileTree]:
    """Yield the same files as `list_tree`, one folder at a time, prefetching a bounded number of listings."""
    root, pending = Location(spark, path), [""]
    if root.is_file():
        parent, _, name = root.address.rpartition("/")
        yield FileTree(
            Location(spark, f"{parent}/"),
            {name: root.size()} if name.endswith(suffix) else {},
        )
        return
    while pending:
        batch = [pending.pop() for _ in pending[-_PREFETCH_FOLDERS:]]
        for folder, (subdirs, sizes) in zip(
            batch,
            map_paths_concurrently(
                batch, lambda name: root.child(name).entries(suffix)
            ),
        ):
            pending += [f"{folder}{name}/" for name in sorted(subdirs, reverse=True)]
            yield FileTree(root, {folder + name: sizes[name] for name in sorted(sizes)})


def chunk_files(listings: Iterable[FileTree], max_files: int) -> Iterator[FileTree]:
    """Regroup one tree's listings into chunks of `max_files` files. The last may be smaller, but is never empty."""
    sizes = {}
    for listing in listings:
        for path, size in listing.sizes.items():
            sizes[path] = size
            if len(sizes) == max_files:
                yield FileTree(listing.root, sizes)
                sizes = {}
    if sizes:
        yield FileTree(listing.root, sizes)


def map_paths_concurrently(
    paths: Sequence[str], func: Callable[[str], Result]
) -> list[Result]:
    """Apply `func` to each path in a thread pool, since file system calls are I/O-bound."""
    if len(paths) < 2:
        return list(map(func, paths))
    with ThreadPoolExecutor(min(len(paths) // 8 + 1, _MAX_CONCURRENT_CALLS)) as pool:
        return list(pool.map(func, paths))


def commit_folder(spark: SparkSession, table: str, write: Callable[[str], str]) -> str:
    """Commit a new folder to a table. `write` populates the given staging folder and returns its final name."""
    staging_name = f"_attempt-{uuid.uuid4().hex}"
    target = f"{table}/{write(f'{table}/{staging_name}')}"
    Location(spark, f"{table}/{staging_name}").rename(Location(spark, target))
    # If the target already exists, the rename moves the staging folder inside it, where it stays hidden.
    if Location(spark, f"{target}/{staging_name}").exists():
        raise FileExistsError(f"another job wrote {target} first")
    return target


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def relative_path(uri: Column, folder: Location) -> Column:
    """Convert a file URI to a path relative to `folder`."""
    path = regexp_replace(uri, "^[^:/]+:(//[^/]*)?", "")
    decoded = url_decode(F.replace(path, lit("+"), lit("%2B")))
    return substr(decoded, lit(len(folder.absolute_path.rstrip("/")) + 2))
