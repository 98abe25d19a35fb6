"""Default license templates: full texts, file headers and one-line statements.

Each template uses the license's public wording and SPDX identifier. The long texts are stored in ``license_texts``.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a ``license``. Related licenses barely differ, so a match needs every ``required`` phrase."""

    license: str
    text: str | None
    required: tuple[str, ...] = ()


# Licenses in ``license_texts``, mapped to the titles that distinguish them from related licenses.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "Artistic-1.0-Perl": 'The "Artistic License" Preamble',
    "CC0-1.0": "associating CC0 with a Work",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

# Paragraphs used to build the short license templates.
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so"
)
_MIT_PROVISO = "subject to the following conditions"
_MIT_CONDITION = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the Software."
)
_MIT_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer."
)
_BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by"
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted"
)
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
    "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
    "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_ZLIB = (
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
    "liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
    "software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
    "subject to the following restrictions: 1. The origin of this software must not be misrepresented; you must not "
    "claim that you wrote the original software. If you use this software in a product, an acknowledgment in the "
    "product documentation would be appreciated but is not required. 2. Altered source versions must be plainly "
    "marked as such, and must not be misrepresented as being the original software. 3. This notice may not be "
    "removed or altered from any source distribution."
)

# The clauses of each BSD variant, and the key phrase that identifies each clause.
_BSD_CLAUSES = {
    "BSD-2-Clause": [_BSD_BINARY],
    "BSD-3-Clause": [_BSD_BINARY, _BSD_ENDORSEMENT],
    "BSD-4-Clause": [_BSD_BINARY, _BSD_ADVERTISING, _BSD_ENDORSEMENT],
}
_CLAUSE_KEY_PHRASES = {
    _BSD_BINARY: "in binary form",
    _BSD_ADVERTISING: "advertising materials",
    _BSD_ENDORSEMENT: "endorse",
}

_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_NOTICE_PREFIX = (
    "is free software: you can redistribute it and/or modify it under the terms of the"
)

# Text that follows the license name in a GNU header, keyed by its version phrase.
_GNU_NOTICE_SUFFIXES = {
    "version {} of the License": "as published by the Free Software Foundation, either {}, or (at your option) any "
    "later version.",
    "version {}, or": "as published by the Free Software Foundation; either {} (at your option) any later version.",
    "version {} as": "{} published by the Free Software Foundation.",
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear in one-line statements.
_LICENSE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "MIT": ["the MIT License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    **{
        spdx: [f"the {name}, version {version}"]
        for spdx, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-4.0": [
            f"CC {code} 4.0",
            f"a Creative Commons {name} 4.0",
            f"the Creative Commons {name} 4.0",
        ]
        for code, name in _CREATIVE_COMMONS.items()
    },
}
_NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]

_OTHER_TEMPLATES = [
    LicenseTemplate(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        ("Apache License, Version 2.0",),
    ),
    LicenseTemplate(
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License. You may obtain a copy of the License at",
        ("Mozilla Public License Version 1.1",),
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License, v. 2.0",),
    ),
    LicenseTemplate("MIT", f"{_MIT_GRANT}, {_MIT_PROVISO}:", (_MIT_PROVISO,)),
    LicenseTemplate(
        "MIT",
        f"{_MIT_GRANT}, {_MIT_PROVISO}: {_MIT_CONDITION} {_MIT_DISCLAIMER}",
        (_MIT_PROVISO,),
    ),
    LicenseTemplate(
        "MIT-0", f"{_MIT_GRANT}. {_MIT_DISCLAIMER}", ("to do so. THE SOFTWARE",)
    ),
    LicenseTemplate(
        "ISC",
        f"{_ISC_GRANT}, {_ISC_CONDITION}",
        ("with or without fee", "granted, provided that"),
    ),
    LicenseTemplate(
        "ISC",
        f"{_ISC_GRANT}, {_ISC_CONDITION} {_ISC_DISCLAIMER}",
        ("with or without fee", "granted, provided"),
    ),
    LicenseTemplate(
        "0BSD", f"{_ISC_GRANT}. {_ISC_DISCLAIMER}", ("hereby granted. THE SOFTWARE",)
    ),
    LicenseTemplate("Zlib", _ZLIB, ("including commercial applications",)),
]

_STATEMENTS = [
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    *(
        (spdx, f"{prefix} {name}")
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
]


@cache
def standard_templates() -> tuple[LicenseTemplate, ...]:
    """Return the default templates. A one-line statement is little more than a name, so it must match in full."""
    texts_dir = files(__package__) / "license_texts"
    templates = [
        LicenseTemplate(spdx, (texts_dir / f"{spdx}.txt").read_text("utf-8"), (title,))
        for spdx, title in _TITLES.items()
    ]
    for spdx, clauses in _BSD_CLAUSES.items():
        key_phrases = tuple(_CLAUSE_KEY_PHRASES[clause] for clause in clauses)
        templates.append(
            LicenseTemplate(
                spdx, " ".join([_BSD_GRANT, *clauses, _BSD_DISCLAIMER]), key_phrases
            )
        )
    for spdx, (name, version) in _GNU_LICENSES.items():
        for phrase, suffix in _GNU_NOTICE_SUFFIXES.items():
            version_phrase = phrase.format(version)
            templates.append(
                LicenseTemplate(
                    spdx,
                    f"{_GNU_NOTICE_PREFIX} {name} {suffix.format(version_phrase)}",
                    (name, version_phrase),
                )
            )
    templates += _OTHER_TEMPLATES
    identifiers = sorted(
        {
            spdx
            for spdx, *_ in [*templates, *_STATEMENTS]
            if not spdx.startswith("LicenseRef")
        }
    )
    statements = [
        *_STATEMENTS,
        *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in identifiers),
    ]
    return (
        *templates,
        *(LicenseTemplate(spdx, text, (text,)) for spdx, text in statements),
    )
