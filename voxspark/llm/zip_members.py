"""Stored members of a ZIP archive, located by its directories and read by range."""

from __future__ import annotations

import struct
from typing import NamedTuple

import pyarrow as pa

END, END_64, FIND_64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"


class Member(NamedTuple):
    name: str
    start: int
    size: int


def members(file: pa.NativeFile) -> list[Member]:
    """The members with the place of their bytes in the archive; only stored ones can be read in place."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP archive: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == FIND_64:
        at, = struct.unpack_from("<Q", tail, end - 12)
        record = file.read_at(56, at)
        if record[:4] != END_64:
            raise ValueError("damaged ZIP archive: no ZIP64 end record")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, found = file.read_at(length, start), 0, []
    for _ in range(count):
        if directory[at:at + 4] != ENTRY:
            raise ValueError("damaged ZIP archive: bad directory entry")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, names, extras, comments = struct.unpack_from("<IIHHH", directory, at + 20)
        local, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + names].decode()
        extra, at = directory[at + 46 + names:at + 46 + names + extras], at + 46 + names + extras + comments
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # the 64-bit values of those fields that are full, in this order
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                local = next(values) if local == 0xFFFFFFFF else local
            extra = extra[4 + n:]
        if method:
            raise ValueError(f"{name} is compressed; only stored members can be read by range")
        head = file.read_at(30, local)
        if head[:4] != LOCAL:
            raise ValueError(f"damaged ZIP archive: no local header of {name}")
        found.append(Member(name, local + 30 + sum(struct.unpack_from("<HH", head, 26)), packed))
    return found
