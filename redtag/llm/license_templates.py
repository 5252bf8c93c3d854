"""Text templates for detecting common licenses."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class Template(NamedTuple):
    """One text variant of a license. Matching ignores case and punctuation but requires every number in the text."""

    license_id: str
    category: str
    text: str


# Common short notices and excerpts from the official license texts, keyed by (SPDX identifier, category).
_LICENSE_TEXTS = {
    ("CC0-1.0", "public_domain"): ("under CC0 1.0", "CC0 1.0 Universal"),
    ("Unlicense", "public_domain"): (
        "under the Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("MIT", "permissive"): (
        "under the MIT License",
        "terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("ISC", "permissive"): (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Apache-2.0", "permissive"): (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    ("BSD-2-Clause", "permissive"): (
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("BSD-3-Clause", "permissive"): (
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    ("BSL-1.0", "permissive"): ("Boost Software License, Version 1.0",),
    ("Zlib", "permissive"): (
        "under the zlib License",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely",
    ),
    ("EPL-1.0", "copyleft"): (
        "Eclipse Public License v1.0",
        "Eclipse Public License 1.0",
    ),
    ("EPL-2.0", "copyleft"): (
        "Eclipse Public License v. 2.0",
        "Eclipse Public License 2.0",
    ),
    ("ODbL-1.0", "copyleft"): (
        "Open Database License",
        "Open Data Commons Open Database License",
    ),
    ("MPL-2.0", "copyleft"): (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    ("LicenseRef-All-Rights-Reserved", "proprietary"): (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
}

# GNU license names and versions, and Creative Commons license element names.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}


def _gnu_templates() -> Iterator[Template]:
    for abbreviation, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            variants = (
                f"{name}, version {version}",
                f"{name} as published by the Free Software Foundation, either version {version} of the License",
            )
            yield from (
                Template(f"{abbreviation}-{float(version)}", "copyleft", text)
                for text in variants
            )


def _creative_commons_templates() -> Iterator[Template]:
    for code, category in _CC_LICENSES.items():
        name = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
        for version in ("3.0", "4.0"):
            variants = (f"CC {code} {version}", f"Creative Commons {name} {version}")
            yield from (
                Template(f"CC-{code}-{version}", category, text) for text in variants
            )


def _spdx_templates(notices: Iterable[Template]) -> Iterator[Template]:
    """Yield an ``SPDX-License-Identifier`` header template for each distinct license."""
    for license_id, category in dict.fromkeys(
        (notice.license_id, notice.category) for notice in notices
    ):
        yield Template(license_id, category, f"SPDX-License-Identifier: {license_id}")


_NOTICES = (
    *(
        Template(*license_and_category, text)
        for license_and_category, texts in _LICENSE_TEXTS.items()
        for text in texts
    ),
    *_gnu_templates(),
    *_creative_commons_templates(),
)
TEMPLATES = (*_NOTICES, *_spdx_templates(_NOTICES))
