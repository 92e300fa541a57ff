"""Built-in license templates keyed by SPDX identifier. Each entry holds common notices and the full license text or,
for long licenses, the title and standard header."""

from __future__ import annotations

from pathlib import Path

PROPRIETARY = "LicenseRef-Proprietary"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_REFERENCE_NOTICE = "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."

_APACHE_TITLE = (
    "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"
)

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""


def _build_templates(
    spdx_id: str, name: str, *texts: str
) -> tuple[str, tuple[str, ...]]:
    notices = (
        f"Licensed under {name}.",
        f"Released under {name}.",
        f"This work is licensed under {name}.",
    )
    return spdx_id, (f"SPDX-License-Identifier: {spdx_id}", *notices, *texts)


def _build_gnu_templates(
    spdx_id: str, name: str, version: str, date: str
) -> tuple[str, tuple[str, ...]]:
    title = f"{name} Version {version}, {date}"
    header = _GNU_HEADER.format(name=name, version=version)
    return _build_templates(spdx_id, f"the {name}, version {version}", title, header)


def _build_creative_commons_templates(
    code: str, name: str
) -> tuple[str, tuple[str, ...]]:
    return _build_templates(
        f"CC-{code}-4.0",
        f"CC {code} 4.0",
        f"Creative Commons {name} 4.0 International Public License",
    )


TEMPLATES: dict[str, tuple[str, ...]] = dict(
    [
        _build_templates("MIT", "the MIT License", _MIT),
        _build_templates("ISC", "the ISC License", _ISC),
        _build_templates(
            "BSD-2-Clause", "the BSD 2-Clause License", _BSD.format(third_clause="")
        ),
        _build_templates(
            "BSD-3-Clause",
            "the BSD 3-Clause License",
            _BSD_REFERENCE_NOTICE,
            _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
        ),
        _build_templates(
            "Apache-2.0",
            "the Apache License, Version 2.0",
            _APACHE_TITLE,
            _APACHE_HEADER,
        ),
        _build_templates(
            "MPL-1.1",
            "the Mozilla Public License 1.1",
            "Mozilla Public License Version 1.1",
        ),
        _build_templates(
            "MPL-2.0",
            "the Mozilla Public License 2.0",
            "Mozilla Public License Version 2.0",
            _MOZILLA_HEADER,
        ),
        _build_templates(
            "EPL-1.0",
            "the Eclipse Public License 1.0",
            "Eclipse Public License - v 1.0",
        ),
        _build_templates(
            "EPL-2.0",
            "the Eclipse Public License 2.0",
            "Eclipse Public License - v 2.0",
        ),
        _build_gnu_templates(
            "GPL-1.0", "GNU General Public License", "1", "February 1989"
        ),
        _build_gnu_templates("GPL-2.0", "GNU General Public License", "2", "June 1991"),
        _build_gnu_templates(
            "GPL-3.0", "GNU General Public License", "3", "29 June 2007"
        ),
        _build_gnu_templates(
            "LGPL-2.0", "GNU Library General Public License", "2", "June 1991"
        ),
        _build_gnu_templates(
            "LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"
        ),
        _build_gnu_templates(
            "LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"
        ),
        _build_gnu_templates(
            "AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"
        ),
        _build_templates("CC0-1.0", "CC0 1.0", "CC0 1.0 Universal"),
        _build_creative_commons_templates("BY", "Attribution"),
        _build_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
        _build_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
        _build_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
        _build_creative_commons_templates(
            "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
        ),
        _build_creative_commons_templates(
            "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
        ),
        (
            "Unlicense",
            (
                "This is free and unencumbered software released into the public domain.",
            ),
        ),
        (PROPRIETARY, ("All rights reserved.",)),
    ]
)


def load_templates(template_dir: str) -> dict[str, tuple[str, ...]]:
    """Merge the built-in templates with full license texts from local ``<template_dir>/<SPDX id>.txt`` files."""
    texts = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(template_dir).glob("*.txt"))
    }
    if not texts:
        raise FileNotFoundError(f"no licence text (*.txt) in {template_dir}")
    return TEMPLATES | {
        spdx_id: (*TEMPLATES.get(spdx_id, ()), text) for spdx_id, text in texts.items()
    }
