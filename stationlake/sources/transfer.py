"""Single-file transfer helpers. They run inside tasks because Spark has no writer that copies files byte for byte.

Sources are ``http(s)`` URLs or any storage URL that Arrow can open; destinations must be storage URLs.
"""

import hashlib
import posixpath
import re
import time
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import unquote

from pyarrow import fs

CHUNK_BYTES = 1 << 20
TIMEOUT_SECONDS = 60
RETRY_PAUSES_SECONDS = (1, 5)
MAX_NAME_BYTES = 255

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class UnusableName(OSError):
    """Raised when a file name is invalid."""


class DownloadError(Exception):
    """Raised when a download fails. The message omits the URL, which may contain credentials."""

    def __init__(self, cause: Exception):
        status = cause.code if isinstance(cause, HTTPError) else None
        super().__init__(f"HTTP {status}" if status else type(cause).__name__)
        is_permanent = isinstance(cause, FileNotFoundError | UnusableName)
        self.may_pass = (status >= 500 or status == 429) if status else not is_permanent


def download[Result](url: str, consume: Callable[[Iterator[bytes]], Result]) -> Result:
    """Stream the content of ``url`` to ``consume`` in chunks, retrying from the start on transient errors."""
    for delay in RETRY_PAUSES_SECONDS:
        try:
            return consume(_read_source_chunks(url))
        except DownloadError as error:
            if not error.may_pass:
                raise
            time.sleep(delay)
    return consume(_read_source_chunks(url))


def is_usable_name(name: str) -> bool:
    """Return whether ``name`` is a valid file name on every storage backend."""
    return len(name.encode()) <= MAX_NAME_BYTES and not {"/", "\0"} & set(name)


def file_exists(path: str) -> bool:
    """Return whether a file, even an empty one, exists at ``path``. Storage errors are propagated."""
    filesystem, fs_path = _resolve_filesystem(path)
    return (
        is_usable_name(posixpath.basename(fs_path))
        and filesystem.get_file_info(fs_path).is_file
    )


def stored_names(folder: str, recursive: bool = False) -> Iterator[str]:
    """Yield the relative paths of the files in ``folder``, or nothing if it does not exist.

    Empty files are included; temporary ``.draft`` files are not.
    """
    filesystem, fs_path = _resolve_filesystem(folder)
    for entry in filesystem.get_file_info(
        fs.FileSelector(fs_path, allow_not_found=True, recursive=recursive)
    ):
        if entry.is_file and not re.fullmatch(
            r"\.[0-9a-f]{32}\.draft", entry.base_name
        ):
            yield entry.path[len(fs_path) :].lstrip("/")


def move(path: str, target: str) -> None:
    """Move the file at ``path`` to ``target`` on the same file system, overwriting it. A retry is a no-op."""
    if file_exists(path) or not file_exists(target):
        filesystem, fs_path = _resolve_filesystem(path)
        filesystem.move(fs_path, _resolve_filesystem(target)[1])


def get_size_and_checksum(path: str) -> dict:
    """Return the ``n_bytes`` and ``sha256`` of the file at ``path``, both ``None`` if it does not exist."""
    return (
        _checksum_chunks(stored_chunks(path))
        if file_exists(path)
        else {"n_bytes": None, "sha256": None}
    )


@contextmanager
def draft_folder(folder: str) -> Iterator[str]:
    """Create a hidden subfolder of ``folder`` for one task's temporary files, and delete it on exit.

    File systems serialise changes to a folder, so tasks sharing one for temporary files would block each other.
    """
    temp_dir = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem, fs_path = _resolve_filesystem(temp_dir)
    filesystem.create_dir(fs_path)
    try:
        yield temp_dir
    finally:
        filesystem.delete_dir(fs_path)


def store(
    path: str,
    chunks: Iterable[bytes],
    unless_sha256: str | None = None,
    drafts: str | None = None,
) -> dict:
    """Write ``chunks`` to ``path`` atomically and return their size and checksum.

    The data goes to a hidden temporary file first, so an interrupted or retried task never leaves a partial file.
    The temporary file is created next to ``path``, or in ``drafts`` (see :func:`draft_folder`), and is discarded
    if its checksum equals ``unless_sha256``.
    """
    filesystem, fs_path = _resolve_filesystem(path)
    folder, name = posixpath.split(fs_path)
    if not is_usable_name(name):
        raise DownloadError(UnusableName())
    if filesystem.get_file_info(folder).type != fs.FileType.Directory:
        filesystem.create_dir(folder)
    temp_path = f"{_resolve_filesystem(drafts)[1] if drafts else folder}/.{uuid.uuid4().hex}.draft"
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as target:
            metadata = _checksum_chunks(chunks, target.write)
    except DownloadError:
        filesystem.delete_file(temp_path)
        raise
    if metadata["sha256"] == unless_sha256:
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, fs_path)
    return metadata


def _checksum_chunks(
    chunks: Iterable[bytes], sink: Callable[[bytes], object] = len
) -> dict:
    length, digest = 0, hashlib.sha256()
    for chunk in chunks:
        sink(chunk)
        digest.update(chunk)
        length += len(chunk)
    return {"n_bytes": length, "sha256": digest.hexdigest()}


def _read_source_chunks(url: str) -> Iterator[bytes]:
    try:
        if not url.startswith(("http://", "https://")):
            yield from stored_chunks(_decode_url_path(url))
            return
        with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            yield from iter(partial(response.read, CHUNK_BYTES), b"")
            if response.length:
                raise ConnectionAbortedError("The response is shorter than announced.")
    except (OSError, HTTPException) as error:
        raise DownloadError(error) from error


def _decode_url_path(url: str) -> str:
    """Percent-decode and validate each segment separately to prevent path traversal through an encoded slash."""
    segments = [unquote(segment) for segment in url.split("/")]
    if not all(map(is_usable_name, segments)):
        raise UnusableName
    return "/".join(segments)


def stored_chunks(path: str) -> Iterator[bytes]:
    """Yield the content of the file at ``path`` in chunks."""
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_stream(fs_path, compression=None) as source:
        yield from iter(partial(source.read, CHUNK_BYTES), b"")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, uri_path = re.fullmatch(
        r"(?:(\w+):)?(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), uri_path
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + uri_path
