"""Default notice templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and the ``label`` assigned when it matches.

    Each key phrase is a required part of ``text``. If there are none, the entire text is required.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Phrases that identify a license family wherever they appear.
FAMILY_PHRASES = (
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)

# Recommended notices or opening text of these public licenses, plus common one-line references to them.
_NOTICES = (
    LicenseTemplate("mit", "Released under the MIT License", ("mit license",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("redistribution and use", "source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee", "hereby granted", "appear in all copies"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0 Universal", ("cc0",)),
)

# GNU licenses as (identifier, name, versions), and Creative Commons variants as (code, name).
_GNU = (
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", ("3",)),
)
_CREATIVE_COMMONS_VARIANTS = (
    ("sa", "ShareAlike"),
    ("nc", "NonCommercial"),
    ("nd", "NoDerivatives"),
    ("nc-sa", "NonCommercial-ShareAlike"),
    ("nc-nd", "NonCommercial-NoDerivatives"),
)


def _build_gnu_notices(code: str, name: str, version: str) -> list[LicenseTemplate]:
    texts = (
        f"licensed under the {name}, version {version}",
        f"under the terms of the {name} as published by the Free Software Foundation, either version {version}",
    )
    return [
        LicenseTemplate(f"{code}-{float(version)}", text, (name, f"version {version}"))
        for text in texts
    ]


_LICENSES = (
    *_NOTICES,
    *(
        notice
        for code, name, versions in _GNU
        for version in versions
        for notice in _build_gnu_notices(code, name, version)
    ),
    *(
        LicenseTemplate(f"cc-by-{code}", f"CC BY-{code}")
        for code, _ in _CREATIVE_COMMONS_VARIANTS
    ),
    *(
        LicenseTemplate(f"cc-by-{code}", f"Creative Commons Attribution-{name}")
        for code, name in _CREATIVE_COMMONS_VARIANTS
    ),
)
_SPDX_TAGS = tuple(
    LicenseTemplate(label, f"SPDX-License-Identifier: {label}")
    for label in sorted({template.label for template in _LICENSES})
)

DEFAULT_TEMPLATES = (*FAMILY_PHRASES, *_LICENSES, *_SPDX_TAGS)
