"""Binary files in the shared folder, written and read by executors.

A task that is repeated writes a file with a new name.  Only names that finished
tasks return count, so what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession

from oalake.session import work_folder


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def new_folder(spark: SparkSession, purpose: str) -> str:
    folder = work_folder(spark, purpose)
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    return folder


def create(folder: str, suffix: str) -> tuple[str, BinaryIO]:
    """A new file of unique name: its address and a stream to write to."""
    address = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = file_system(address)
    return address, system.open_output_stream(path, compression=None)


def opened(address: str) -> BinaryIO:
    system, path = file_system(address)
    return system.open_input_file(path)
