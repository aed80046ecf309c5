"""Text templates for licence detection. Phrases in square brackets are mandatory; the rest may vary."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    label: str
    text: str


# Licence family names, which match anywhere in a text regardless of context.
MENTION_TEMPLATES = (
    LicenseTemplate("gpl", "[GNU General Public License]"),
    LicenseTemplate("apache", "[Apache License]"),
    LicenseTemplate("cc-by", "[CC BY]"),
    LicenseTemplate("mit", "[MIT License]"),
)

# Standard notices and opening grant clauses of widely used licences, with labels based on their SPDX identifiers.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl-3.0", "under the terms of the [GNU Affero General Public License]"
    ),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License], [Version 2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "nor the names of its contributors may be used to [endorse or promote products] derived from this software "
        "[without specific prior written permission]",
    ),
    LicenseTemplate(
        "bsl-1.0", "Distributed under the [Boost Software License], [Version 1.0]"
    ),
    LicenseTemplate("cc-by-4.0", "[CC BY 4.0]"),
    LicenseTemplate(
        "cc-by-4.0", "[Creative Commons Attribution 4.0] International License"
    ),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc0-1.0", "[CC0 1.0] Universal"),
    LicenseTemplate("epl", "under the terms of the [Eclipse Public License]"),
    LicenseTemplate("gfdl", "under the terms of the [GNU Free Documentation License]"),
    LicenseTemplate(
        "gpl-2.0", "licensed under the [GNU General Public License], [version 2]"
    ),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation; "
        "either [version 2] of the License",
    ),
    LicenseTemplate(
        "gpl-3.0", "licensed under the [GNU General Public License], [version 3]"
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation, "
        "either [version 3] of the License",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee is hereby granted]",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the [GNU Lesser General Public License]"
    ),
    LicenseTemplate(
        "mit-grant",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

# The SPDX identifiers that source files most often declare in a one-line tag. Suffixes such as -only may follow.
_SPDX_IDS = """
    0BSD AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 EPL-2.0 GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0
    MIT MPL-2.0 Unlicense Zlib
""".split()
SPDX_TEMPLATES = tuple(
    LicenseTemplate(f"spdx:{spdx_id.lower()}", f"[SPDX-License-Identifier: {spdx_id}]")
    for spdx_id in _SPDX_IDS
)
