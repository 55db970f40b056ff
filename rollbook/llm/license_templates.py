"""Text templates for common license notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and the key phrases a text must contain to match it.

    The first key phrase anchors the match. If none is given, the full text is the key phrase.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Phrases that identify a license family on their own.
BASE_TEMPLATES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)

# Short notices and the opening words of standard license texts.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl-3.0",
        "licensed under the GNU Affero General Public License, version 3",
        ("Affero General Public License", "version 3"),
    ),
    LicenseTemplate(
        "agpl-3.0",
        "under the terms of the GNU Affero General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
        ("Affero General Public License as published", "version 3"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("Redistribution and use in source and binary forms", "are permitted"),
    ),
    LicenseTemplate("cc-by-4.0", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC 4.0", ("CC BY-NC",)),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-nd", "Licensed under CC BY-ND 4.0", ("CC BY-ND",)),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA 4.0", ("CC BY-SA",)),
    LicenseTemplate(
        "cc0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)
    ),
    LicenseTemplate(
        "gpl-2.0",
        "licensed under the GNU General Public License, version 2",
        ("GNU General Public License", "version 2"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation; either version 2 of the License",
        ("GNU General Public License as published", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("GNU General Public License", "version 3"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
        ("GNU General Public License as published", "version 3"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("distribute this software for any purpose", "with or without fee"),
    ),
    LicenseTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    LicenseTemplate("mit", "Released under the MIT License", ("MIT License",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        ("hereby granted, free of charge", "obtaining a copy of this software"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered software", "public domain"),
    ),
)

# Maps SPDX identifier prefixes to labels.
SPDX_LABELS = {
    "AGPL-3.0": "agpl-3.0",
    "Apache-2.0": "apache-2.0",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "CC-BY-4.0": "cc-by-4.0",
    "GPL-2.0": "gpl-2.0",
    "GPL-3.0": "gpl-3.0",
    "ISC": "isc",
    "LGPL": "lgpl",
    "MIT": "mit",
    "MPL-2.0": "mpl-2.0",
    "Unlicense": "unlicense",
}
SPDX_TEMPLATES = tuple(
    LicenseTemplate(label, f"SPDX-License-Identifier: {prefix}")
    for prefix, label in SPDX_LABELS.items()
)

TEMPLATES = BASE_TEMPLATES + NOTICE_TEMPLATES + SPDX_TEMPLATES
