"""Default license templates for the license scanner."""

from __future__ import annotations

import re
from typing import NamedTuple

from branchledger.llm.expressions import PLAIN_WORD_PATTERN


class Template(NamedTuple):
    """A license notice. Key phrases in square brackets are required; other words may differ."""

    label: str
    text: str

    def words(self) -> list[tuple[str, bool]]:
        """Tokenize the text into `(word, is_key)` pairs, flagging the words of key phrases."""
        parts = re.split(r"[\[\]]", self.text.encode().lower().decode())
        return [
            (word, part_index % 2 == 1)
            for part_index, part in enumerate(parts)
            for word in re.findall(PLAIN_WORD_PATTERN, part)
        ]


# Short license references that require an exact phrase match.
BASE_PHRASES = (
    Template("mit", "[under the MIT License]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

# Names and distinctive sentences of widely used public licenses.
NOTICES = (
    Template("agpl-3", "under the [GNU Affero General Public License], version 3"),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template("apache-2", "http://www.[apache.org/licenses/LICENSE-2.0]"),
    Template("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are"
        " permitted",
    ),
    Template("bsd", "[SPDX-License-Identifier: BSD]"),
    Template("cc-by", "[CC BY 4.0]"),
    Template("cc-by", "[Creative Commons Attribution 4.0] International"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("gpl-2", "under the [GNU General Public License, version 2]"),
    Template(
        "gpl-2",
        "[GNU General Public License] as published by the Free Software Foundation; either"
        " [version 2] of the License",
    ),
    Template("gpl-3", "under the [GNU General Public License, version 3]"),
    Template(
        "gpl-3",
        "[GNU General Public License] as published by the Free Software Foundation, either"
        " [version 3] of the License",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose"
        " [with or without fee] is hereby granted",
    ),
    Template("lgpl", "under the [GNU Lesser General Public License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy] of this"
        " software and associated documentation files",
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("mpl-2", "terms of the [Mozilla Public License], v. [2.0]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
