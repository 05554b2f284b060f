"""Binary files in the shared folder, written and read inside Spark tasks."""

from __future__ import annotations

from pyarrow import fs

# Schemes that Spark's connectors use for stores which pyarrow knows by another one.
SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Where clusters that know this scheme mount its files.
MOUNTED = {"dbfs": "/dbfs"}


def store_address(folder: str) -> str:
    """The address of ``folder``, an absolute path or a URI as Spark takes it, in the form that pyarrow takes."""
    scheme, colon, rest = folder.partition(":")
    if not colon or "/" in scheme:
        return folder
    if scheme in MOUNTED:
        return MOUNTED[scheme] + "/" + rest.lstrip("/")
    return f"{SCHEMES.get(scheme, scheme)}:{rest}"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system of ``folder`` and the path in it."""
    return fs.FileSystem.from_uri(store_address(folder))
