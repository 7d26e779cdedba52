"""Plain files in the cluster's shared folder, opened inside tasks."""

from __future__ import annotations

import os
from contextlib import contextmanager
from urllib.parse import urlparse


@contextmanager
def open_shared(path: str, mode: str):
    """Open ``path`` for ``"rb"`` or ``"wb"``: a mounted folder directly, a store by its address.

    ``file:`` addresses and bare paths are opened as mounted folders; others (s3, gs, hdfs)
    through Arrow's file systems. Missing folders are made when writing.
    """
    parts = urlparse(path)
    if parts.scheme in ("", "file"):
        if mode == "wb":
            os.makedirs(os.path.dirname(parts.path), exist_ok=True)
        with open(parts.path, mode) as file:
            yield file
        return
    from pyarrow import fs

    store, inner = fs.FileSystem.from_uri(path)
    if mode == "wb":
        store.create_dir(os.path.dirname(inner), recursive=True)
    with (store.open_output_stream(inner) if mode == "wb" else store.open_input_stream(inner)) as file:
        yield file
