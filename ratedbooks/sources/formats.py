"""File formats that preserve exact decimals, leading zeros, whitespace, and '' versus null."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the read and write options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FORMATS = {
    "parquet": FileFormat("parquet"),
    "orc": FileFormat("orc"),
    "json": FileFormat("json", {"ignoreNullFields": "false"}, {"mode": "FAILFAST"}),
    # Null is written as an empty field and '' as a quoted empty string. The reader only
    # distinguishes them if its nullValue is a sentinel that never occurs in the data.
    "csv": FileFormat(
        "csv",
        _CSV_OPTIONS,
        {
            **_CSV_OPTIONS,
            "multiLine": "true",
            "mode": "FAILFAST",
            "nullValue": uuid4().hex,
        },
    ),
}
