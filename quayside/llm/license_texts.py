"""Text templates for detecting common licenses, labeled with their SPDX identifiers."""

from __future__ import annotations

import string
from importlib.resources import files
from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-Reserved"


class LicenseTemplate(NamedTuple):
    """One text variant of a license. A match must contain all ``required`` phrases, which identify the license."""

    license: str
    text: str
    required: tuple[str, ...] = ()


# The grant and conditions of short licenses and the standard file headers of long ones, as officially published.
# Warranty disclaimers are kept separate because licenses are often quoted without them.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# Licenses whose full text is in ``legal_texts``, each mapped to a phrase that distinguishes it from similar licenses.
_LEGAL_TEXTS = {
    "Apache-2.0": "Apache License",
    "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0",
    "CC0-1.0": "CC0",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "refers to version 3 of the GNU General Public License",
    "LGPL-2.1": "GNU Lesser General Public License",
    "LGPL-3.0": "version 3 of the GNU Lesser General Public License",
    "MPL-2.0": "Mozilla",
    "Unlicense": "public domain",
}

# Full names and versions of the GNU licenses.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}

# Creative Commons license names by code, and the versions in use.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")


def build_standard_templates() -> list[LicenseTemplate]:
    """Build templates for license texts, file headers, one-line notices, URLs and SPDX tags.

    The phrase "All rights reserved" is labeled `ALL_RIGHTS_RESERVED`.
    """
    templates = [
        LicenseTemplate("MIT", _MIT),
        LicenseTemplate("ISC", _ISC),
        LicenseTemplate("BSD-2-Clause", _BSD_TWO_CLAUSES),
        LicenseTemplate(
            "BSD-3-Clause",
            f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}",
            ("endorse or promote",),
        ),
        LicenseTemplate("Apache-2.0", _APACHE_HEADER, ("Apache License",)),
        LicenseTemplate("MPL-2.0", _MOZILLA_HEADER, ("Mozilla Public License",)),
        LicenseTemplate("Unlicense", _UNLICENSE),
        LicenseTemplate(
            "CC0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("CC0",)
        ),
        _build_exact_match_template(
            "CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"
        ),
        _build_exact_match_template(ALL_RIGHTS_RESERVED, "All rights reserved"),
        _build_notice_template("MIT", "the MIT License"),
        _build_notice_template("BSD-2-Clause", "the BSD 2-Clause License"),
        _build_notice_template("BSD-3-Clause", "the BSD 3-Clause License"),
        _build_notice_template("Apache-2.0", "the Apache License, Version 2.0"),
        _build_notice_template("Apache-2.0", "the Apache License 2.0"),
    ]
    templates += _build_full_text_templates()
    for code, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            license_id = f"{code}-{float(version)}"
            header = _GNU_HEADER.format(name=name, version=version)
            templates.append(
                LicenseTemplate(license_id, header, (name, f"version {version}"))
            )
            templates.append(
                _build_notice_template(license_id, f"the {name}, version {version}")
            )
    for code, name in _CREATIVE_COMMONS.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            templates.append(
                _build_notice_template(f"CC-{code}-{version}", f"CC {code} {version}")
            )
            templates.append(
                _build_notice_template(
                    f"CC-{code}-{version}", f"a Creative Commons {name} {version}"
                )
            )
            url = f"creativecommons.org/licenses/{code.lower()}/{version}"
            templates.append(_build_exact_match_template(f"CC-{code}-{version}", url))
    spdx_ids = sorted(
        {template.license for template in templates} - {ALL_RIGHTS_RESERVED}
    )
    return templates + [
        _build_exact_match_template(
            license_id, f"SPDX-License-Identifier: {license_id}"
        )
        for license_id in spdx_ids
    ]


def _build_full_text_templates() -> list[LicenseTemplate]:
    templates = [
        LicenseTemplate("MIT", f"{_MIT} {_MIT_DISCLAIMER}", ("permission notice",)),
        LicenseTemplate("ISC", f"{_ISC} {_ISC_DISCLAIMER}", ("appear in all copies",)),
        LicenseTemplate(
            "BSD-2-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}", ("in binary form",)
        ),
        LicenseTemplate(
            "BSD-3-Clause",
            f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
            ("endorse or promote",),
        ),
    ]
    for license_id, required_phrase in _LEGAL_TEXTS.items():
        text = (files(__package__) / "legal_texts" / f"{license_id}.txt").read_text(
            encoding="utf-8"
        )
        templates.append(
            LicenseTemplate(
                license_id,
                text.strip(string.whitespace + string.punctuation),
                (required_phrase,),
            )
        )
    return templates


def _build_exact_match_template(license_id: str, text: str) -> LicenseTemplate:
    return LicenseTemplate(license_id, text, (text,))


def _build_notice_template(license_id: str, name: str) -> LicenseTemplate:
    """Build a one-line notice template that matches any leading verb, e.g. licensed, released or distributed."""
    return LicenseTemplate(
        license_id,
        f"Licensed under {name}",
        (name.removeprefix("the ").removeprefix("a "),),
    )
