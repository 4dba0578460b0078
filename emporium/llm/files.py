"""Files that tasks write and read themselves, in any store that pyarrow knows by its URI."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from pyarrow import fs


def new_file(folder: str, suffix: str) -> tuple[str, object]:
    """URI and output stream of a new file. Every attempt of a task writes a file of its own, so none is half overwritten."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, store.open_output_stream(path, compression=None)


def read_ranges(
    uri: str, ranges: Sequence[tuple[int, int]], gap: int = 1 << 16, most: int = 8 << 20
) -> Iterator[bytes]:
    """Bytes of each (offset, length), in order of offsets; near ranges are read together."""
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as file:
        first = 0
        while first < len(ranges):
            start, end, last = ranges[first][0], sum(ranges[first]), first + 1
            while last < len(ranges) and ranges[last][0] <= end + gap and sum(ranges[last]) - start <= most:
                end, last = max(end, sum(ranges[last])), last + 1
            data = file.read_at(end - start, start)
            for offset, length in ranges[first:last]:
                yield data[offset - start : offset - start + length]
            first = last
