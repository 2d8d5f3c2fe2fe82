"""Default notice templates for license scanning, labeled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license notice. ``terms`` is the license category, such as permissive."""

    license: str
    terms: str
    text: str


def _build_templates(license: str, terms: str, *texts: str) -> list[Template]:
    return [Template(license, terms, text) for text in texts]


def _gnu_templates(abbreviation: str, name: str, version: str) -> list[Template]:
    return _build_templates(
        f"{abbreviation}-{float(version)}",
        "copyleft",
        f"GNU {name}, version {version}",
        f"GNU {name} as published by the Free Software Foundation, either version {version} of the"
        " License, or (at your option) any later version.",
    )


def _creative_commons_templates(code: str, version: str) -> list[Template]:
    names = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
        "SA": "ShareAlike",
    }
    parts = code.split("-")
    open_terms = "copyleft" if "SA" in parts else "permissive"
    return _build_templates(
        f"CC-{code}-{version}",
        "restricted" if {"NC", "ND"} & set(parts) else open_terms,
        f"CC {code} {version}",
        f"Creative Commons {'-'.join(names[part] for part in parts)} {version}",
        f"creativecommons.org/licenses/{code}/{version}",
    )


# Templates cover standard short notices and distinctive clauses from the full license texts.
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: 1. Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)

TEMPLATES = (
    *_build_templates("All-Rights-Reserved", "restricted", "All rights reserved."),
    *_build_templates(
        "MIT",
        "permissive",
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    *_build_templates(
        "Apache-2.0",
        "permissive",
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    *_build_templates(
        "BSD-2-Clause", "permissive", "BSD 2-Clause License", _BSD_CONDITIONS
    ),
    *_build_templates(
        "BSD-3-Clause",
        "permissive",
        "BSD 3-Clause License",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its"
        " contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission.",
    ),
    *_build_templates(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    *_build_templates(
        "MPL-2.0",
        "copyleft",
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *_gnu_templates("GPL", "General Public License", "2"),
    *_gnu_templates("GPL", "General Public License", "3"),
    *_gnu_templates("LGPL", "Lesser General Public License", "2.1"),
    *_gnu_templates("LGPL", "Lesser General Public License", "3"),
    *_gnu_templates("AGPL", "Affero General Public License", "3"),
    *_build_templates("CC0-1.0", "public-domain", "CC0 1.0 Universal"),
    *_build_templates(
        "Unlicense",
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        template
        for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
        for template in _creative_commons_templates(code, version)
    ),
)
