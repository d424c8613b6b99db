"""Listing and writing small files on any shared file system, local paths and mounts included."""

from __future__ import annotations

import json
import uuid

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


def list_files(folder: str) -> list[tuple[str, str, int]]:
    """The files in a folder, oldest first: path, name, and when this copy was written in nanoseconds."""
    system, path = file_system(folder)
    found = system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    files = [(f"{folder.rstrip('/')}/{f.base_name}", f.base_name, f.mtime_ns) for f in found if f.type == fs.FileType.File]
    return sorted(files, key=lambda f: (f[2], f[1]))


def read_json(path: str) -> dict:
    system, at = file_system(path)
    with system.open_input_stream(at) as stream:
        return json.loads(stream.read())


def write_json(folder: str, name: str, content: dict) -> None:
    """Write a file that readers see whole or not at all."""
    system, at = file_system(folder)
    system.create_dir(at)
    partial = f"{at}/.{uuid.uuid4().hex}"
    with system.open_output_stream(partial) as stream:
        stream.write(json.dumps(content).encode())
    system.move(partial, f"{at}/{name}")
