"""Built-in licence texts and notices used as the default reference set for licence scans."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources
from itertools import product

# (abbreviation, name prefix before "Public License", version) for each GNU licence.
_GNU_LICENCES = [
    ("GPL", "General", "1.0"),
    ("GPL", "General", "2.0"),
    ("GPL", "General", "3.0"),
    ("LGPL", "Library General", "2.0"),
    ("LGPL", "Lesser General", "2.1"),
    ("LGPL", "Lesser General", "3.0"),
    ("AGPL", "Affero General", "3.0"),
]
# Maps each SPDX identifier to its licence kind and the names used for it in notices.
LICENCES = {
    "MIT": ("permissive", ["MIT", "MIT License", "Expat License"]),
    "Apache-2.0": (
        "permissive",
        [
            "Apache 2.0",
            "Apache 2.0 License",
            "Apache License 2.0",
            "Apache License, Version 2.0",
        ],
    ),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause License", "Simplified BSD License"]),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause License", "New BSD License"]),
    "ISC": ("permissive", ["ISC License"]),
    "Zlib": ("permissive", ["zlib License"]),
    "Unlicense": ("public-domain", ["Unlicense"]),
    "CC0-1.0": ("public-domain", ["CC0", "CC0 1.0", "CC0 1.0 Universal"]),
    "MPL-2.0": ("copyleft", ["MPL 2.0", "Mozilla Public License 2.0"]),
    **{
        f"{abbrev}-{version}-only": (
            "copyleft",
            [
                f"{abbrev} {version}",
                f"{abbrev}v{version.removesuffix('.0')}",
                f"GNU {name} Public License v{version}",
                f"GNU {name} Public License, version {version.removesuffix('.0')}",
            ],
        )
        for abbrev, name, version in _GNU_LICENCES
    },
    **{
        f"CC-{abbrev}-4.0": (
            kind,
            [
                f"CC {abbrev} 4.0",
                f"CC {abbrev} 4.0 License",
                f"Creative Commons {name} 4.0 International License",
            ],
        )
        for abbrev, name, kind in [
            ("BY", "Attribution", "permissive"),
            ("BY-SA", "Attribution-ShareAlike", "copyleft"),
            ("BY-ND", "Attribution-NoDerivatives", "restricted"),
            ("BY-NC", "Attribution-NonCommercial", "restricted"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
        ]
    },
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Phrases combined to generate common one-line notices.
_NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
]
_NOTICE_VERBS = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]
_NOTICE_ARTICLES = ["", "a", "the", "the terms of the"]

# Published licence texts and standard headers, without titles or copyright lines.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
FULL_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no
event will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution.""",
}
# Template for the licence grant paragraph of a GNU file header.
_GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the GNU {name} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

OPTIONAL_MARKERS = ("<optional>", "</optional>")
_CLOSING = "END OF TERMS AND CONDITIONS"
_APPENDIX = r"(?i:Appendix:|How to Apply These Terms).*"
# Licences bundled in full in ``licence_texts``, with patterns for sections that copies may omit.
OFFICIAL_TEXTS = {
    "Apache-2.0": [r"\A.*?(?=TERMS AND CONDITIONS)", _CLOSING, _APPENDIX],
    "CC0-1.0": [
        "Creative Commons Legal Code",
        r"CREATIVE COMMONS CORPORATION.*?HEREUNDER\.",
    ],
    **dict.fromkeys(
        [
            "GPL-1.0-only",
            "GPL-2.0-only",
            "GPL-3.0-only",
            "LGPL-2.0-only",
            "LGPL-2.1-only",
        ],
        [r"\A.*?(?=Preamble)", _CLOSING, _APPENDIX],
    ),
    "LGPL-3.0-only": [r"\A.*?(?=This version)"],
    "MPL-2.0": [r"\A.*?(?=1\. Definitions)", "Exhibit A - .*"],
}


def load_official_text(licence: str) -> str:
    """Load the officially published text of a licence in ``OFFICIAL_TEXTS``."""
    return (
        resources.files(__package__) / "licence_texts" / f"{licence}.txt"
    ).read_text("utf-8")


def iter_known_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``(licence, kind, text)`` for each notice and full text, including title variants."""
    yield ALL_RIGHTS_RESERVED, "restricted", "All rights reserved."
    for abbrev, name, version in _GNU_LICENCES:
        licence = f"{abbrev}-{version}-or-later"
        number = version.removesuffix(".0")
        yield licence, "copyleft", f"SPDX-License-Identifier: {licence}"
        for work in ("program", "library", "file"):
            yield licence, "copyleft", _GNU_GRANT.format(
                work=work, name=name, version=number
            )
    for licence, (kind, names) in LICENCES.items():
        yield licence, kind, f"SPDX-License-Identifier: {licence}"
        for phrases in product(
            _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES, names
        ):
            yield licence, kind, " ".join(phrases)
        if licence in OFFICIAL_TEXTS:
            optional_re = re.compile("|".join(OFFICIAL_TEXTS[licence]), re.DOTALL)
            yield licence, kind, optional_re.sub(
                r"\g<0>".join(OPTIONAL_MARKERS), load_official_text(licence)
            )
        if licence in FULL_TEXTS:
            for title_parts in product(["", "The"], ["", *names], ["", f"({licence})"]):
                yield licence, kind, f"{' '.join(title_parts)}\n{FULL_TEXTS[licence]}"
