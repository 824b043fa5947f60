"""Text templates for detecting common licences."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies the licence ``label``. Square brackets mark required key phrases."""

    label: str
    wording: str


# Short licence mentions, which must match word for word.
MENTIONS = (
    Template("mit", "[under the MIT License]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

# Standard notices and distinctive sentences from licence texts.
NOTICES = (
    Template("agpl-3", "under the terms of the [GNU Affero General Public License]"),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template("apache-2", "[apache.org/licenses/LICENSE-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template("cc-by", "[CC BY 4.0]"),
    Template("cc-by", "[Creative Commons Attribution 4.0] International"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("gpl-2", "under the [GNU General Public License], [version 2]"),
    Template(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    Template("gpl-3", "under the [GNU General Public License], [version 3]"),
    Template(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), [to deal in] the Software "
        "without restriction",
    ),
    Template("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

# Maps each label to its SPDX identifier prefix.
_SPDX_IDENTIFIERS = {
    "agpl-3": "AGPL-3.0",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
}

SPDX_TAGS = tuple(
    Template(label, f"[SPDX-License-Identifier: {identifier}]")
    for label, identifier in _SPDX_IDENTIFIERS.items()
)

TEMPLATES = (*MENTIONS, *NOTICES, *SPDX_TAGS)
