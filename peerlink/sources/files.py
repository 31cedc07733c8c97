"""Files opened inside tasks, on any storage that the executors reach."""

from __future__ import annotations


def open_file(path: str):
    """A binary file that can seek: a local path, or a URI that pyarrow knows (``file:``, ``hdfs:``, ``s3:``, ``gs:``)."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    storage, name = fs.FileSystem.from_uri(path)
    return storage.open_input_file(name)
