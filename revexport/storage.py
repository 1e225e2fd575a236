"""Filesystem access shared by executor-side writers and driver-side metadata checks."""

from __future__ import annotations

import json
import os
import re

from pyarrow import fs as pafs


def arrow_address(root: str) -> str:
    """``root`` as pyarrow spells it: Spark's ``s3a`` and ``s3n`` schemes become ``s3``, ``scheme:/path``
    becomes ``scheme:///path``, and local paths stay."""
    found = re.match(r"([A-Za-z][A-Za-z0-9+.-]+):(/.*)", root)
    if not found:
        return root
    scheme, rest = found.groups()
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return f"{scheme}:{rest}" if rest.startswith("//") else f"{scheme}://{rest}"


def resolve_root(root: str):
    """``(filesystem, base path)`` for a local path or any address that Spark takes and pyarrow can open.

    Names in a local address are taken as they are, with ``%`` and spaces.
    """
    address = arrow_address(root)
    if address.startswith("file:///"):
        address = address[len("file://") :]
    if "://" in address:
        return pafs.FileSystem.from_uri(address)
    return pafs.LocalFileSystem(), os.path.abspath(address)


def pinned_layout(root: str, proposed: dict) -> dict:
    """The layout stored in ``<root>/_layout.json``, written from ``proposed`` on first use.

    Hash-bucketed data stays readable only with the bucket counts it was written with, so once a
    layout is stored, later runs use it whatever they propose.
    """
    fs, base = resolve_root(root)
    path = f"{base}/_layout.json"
    try:
        with fs.open_input_stream(path) as f:
            return json.loads(f.read().decode("utf-8"))
    except FileNotFoundError:
        fs.create_dir(base, recursive=True)
        with fs.open_output_stream(path) as out:
            out.write(json.dumps(proposed).encode("utf-8"))
        return proposed
