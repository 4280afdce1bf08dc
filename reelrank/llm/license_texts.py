"""Templates for the text of common licenses and their notices.

Words in braces distinguish similar licenses and are all required for a match.
"""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Maps each SPDX identifier to the license names used in one-line notices.
_NAMES = {
    "MIT": ["the {MIT} License"],
    "ISC": ["the {ISC} License"],
    "BSD-2-Clause": ["the {BSD 2}-Clause License"],
    "BSD-3-Clause": ["the {BSD 3}-Clause License"],
    "Apache-2.0": ["the {Apache} License, Version {2}.0", "the {Apache 2}.0 License"],
    "MPL-2.0": ["the {Mozilla} Public License, version {2}.0"],
    "EPL-2.0": ["the {Eclipse} Public License, version {2}.0"],
    "GPL-2.0": ["the GNU {General} Public License, version {2}", "the {GPLv2}"],
    "GPL-3.0": ["the GNU {General} Public License, version {3}", "the {GPLv3}"],
    "LGPL-2.1": ["the GNU {Lesser} General Public License, version {2.1}"],
    "LGPL-3.0": ["the GNU {Lesser} General Public License, version {3}"],
    "AGPL-3.0": ["the GNU {Affero} General Public License, version {3}"],
    "GFDL-1.3": ["the GNU Free {Documentation} License, version {1.3}"],
    "CC0-1.0": ["{CC0} 1.0"],
}
_VERBS = ["Licensed", "Released", "Distributed"]

# Creative Commons license conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_COMBINATIONS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_ISC_DISCLAIMER = """ THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """ 3. Neither the name of the copyright holder nor the names of its
contributors may be used to {endorse} or promote products derived from this software without
specific prior written permission."""

_BSD_DISCLAIMER = """ THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE = """Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms
of the GNU %s Public License as published by the Free Software Foundation, either version {%s} of
the License, or (at your option) any later version."""

_MOZILLA = """This Source Code Form is subject to the terms of the {Mozilla} Public License,
v. {2}.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and {unencumbered} software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_UNLICENSE_REST = """ In jurisdictions that recognize copyright laws, the author or authors of this
software dedicate any and all copyright interest in the software to the public domain. We make this
dedication for the benefit of the public at large and to the detriment of our heirs and successors.
We intend this dedication to be an overt act of relinquishment in perpetuity of all present and
future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE. For more information, please refer to <https://unlicense.org/>"""

_LICENSE_TEMPLATES = [
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("ISC", _ISC + _ISC_DISCLAIMER),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-2-Clause", _BSD + _BSD_DISCLAIMER),
    Template("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE),
    Template("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER),
    Template("Apache-2.0", _APACHE),
    Template("GPL-2.0", _GNU % ("General", "2")),
    Template("GPL-3.0", _GNU % ("General", "3")),
    Template("LGPL-2.1", _GNU % ("{Lesser} General", "2.1")),
    Template("LGPL-3.0", _GNU % ("{Lesser} General", "3")),
    Template("AGPL-3.0", _GNU % ("{Affero} General", "3")),
    Template("MPL-2.0", _MOZILLA),
    Template("Unlicense", _UNLICENSE),
    Template("Unlicense", _UNLICENSE + _UNLICENSE_REST),
    Template("All-Rights-Reserved", "{All rights reserved}"),
]


def _build_creative_commons_names() -> dict[str, list[str]]:
    names = {}
    for abbreviation in _CC_COMBINATIONS:
        full_name = "-".join(
            _CC_CONDITIONS[condition] for condition in abbreviation.split("-")
        )
        for version in ("3.0", "4.0"):
            names[f"CC-{abbreviation}-{version}"] = [
                f"{{CC {abbreviation} {version}}}",
                f"a Creative Commons {{{full_name} {version}}} License",
            ]
    return names


def get_common_templates() -> list[Template]:
    """Return templates for the texts, one-line notices and SPDX tags of common licenses.

    MIT, ISC, BSD and the Unlicense are included in full. The last three also have a template for
    their opening section, which is often quoted alone. Apache, GNU and Mozilla licenses are
    represented by their file headers.
    """
    templates = list(_LICENSE_TEMPLATES)
    for spdx_id, names in (_NAMES | _build_creative_commons_names()).items():
        templates.append(Template(spdx_id, f"SPDX-License-Identifier: {{{spdx_id}}}"))
        templates += [
            Template(spdx_id, f"{verb} under {name}")
            for name in names
            for verb in _VERBS
        ]
    return templates
