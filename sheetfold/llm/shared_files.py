"""Files of our own formats in the cluster's shared folder, opened from inside tasks.

pyarrow opens local paths, S3, GCS and HDFS by their URI (HDFS needs libhdfs on the executors).
Every task attempt writes files under new names and returns rows that name them. A failed or
repeated attempt can so leave an unused file behind, but never damages one that is in use.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a URI or a plain local path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def new_file(folder: str, ending: str) -> str:
    """The URI of a file that no other task attempt writes."""
    store, path = locate(folder)
    store.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{ending}"
