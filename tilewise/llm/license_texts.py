"""Reference data for license matching: short license texts, digests of long licenses, and common license notices."""

from __future__ import annotations

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE {providers} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE {provider} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the {} nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_APACHE_GRANT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
"""

_APACHE_HEADER = f"""{_APACHE_GRANT}
    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

_GPL_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_HOLDERS = {"providers": "COPYRIGHT HOLDERS", "provider": "COPYRIGHT HOLDER"}
_REGENTS = {"providers": "REGENTS", "provider": "REGENTS"}

# Full license texts and standard headers by SPDX identifier.
LICENSE_VARIANTS = [
    ("MIT", _MIT),
    ("BSD-2-Clause", _BSD.format(third_clause="", **_HOLDERS)),
    (
        "BSD-3-Clause",
        _BSD.format(
            third_clause=_BSD_THIRD_CLAUSE.format("copyright holder"), **_HOLDERS
        ),
    ),
    (
        "BSD-3-Clause",
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE.format("University"), **_REGENTS),
    ),
    ("ISC", _ISC.format(condition=_ISC_CONDITION)),
    ("0BSD", _ISC.format(condition="")),
    ("Apache-2.0", _APACHE_GRANT),
    ("Apache-2.0", _APACHE_HEADER),
    ("GPL-2.0-or-later", _GPL_GRANT.format(2)),
    ("GPL-3.0-or-later", _GPL_GRANT.format(3)),
    ("MPL-2.0", _MPL_HEADER),
]

# Precomputed ``licenses.license_digests`` output for the published texts of long licenses. Apache has three variants:
# with the appendix, without it, and without the closing line as well. Regenerate whenever canonicalization changes.
LONG_TEXT_DIGESTS = [
    ("3b402d6b3be7a326d51b492e27d6229ae601a77d62c88c4d71f0ade811b778f2", "Apache-2.0"),
    ("50852cad34abc1b3181f299c08091abcb05dbc0b7911f1b4305e2ce4c7671eb5", "Apache-2.0"),
    ("147d31f3af37f2cc3c56260804312320eb0b846a40145cad57ecca0067ae63f2", "Apache-2.0"),
    ("813fb8b606aab3825052093db12eb912b3937abf8a9f38d5cbca2d97b9de59eb", "CC0-1.0"),
    (
        "5ca99303a09005147854f83f3eb9b0eba212f722205ee4db41527603998a4ab4",
        "GFDL-1.3-only",
    ),
    (
        "2f1d138633450cfddca12949ef80a06e44d031e8f34d8124dc59eda4e13c990c",
        "GPL-2.0-only",
    ),
    (
        "8de095156271fdcc744e034a3de9a2a909752e9b7f00c58ae41bcc1c2f1823b1",
        "GPL-3.0-only",
    ),
    (
        "5bf5df67b257cc8d34028193f36062089f3215322c5fbf15976ede658e0085f3",
        "LGPL-2.1-only",
    ),
    (
        "eebd0e04a933f54c4a1e2b7af5991248a505ef0408815a1e80b573a2c32a3c4c",
        "LGPL-3.0-only",
    ),
    ("f51616a843d72ed8ad37f250c221ccc339072a1005a4070b9c845250ac8979eb", "MPL-2.0"),
]

# Names used for each license in titles and notices, in addition to its SPDX identifier.
_LICENSE_TITLES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-2.0-or-later": ["GNU General Public License, version 2 or later"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPLv3"],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
}

# Phrases that precede the license name in a notice.
_NOTICE_PREFIXES = [
    "License:",
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
]


def known_texts() -> list[tuple[str, str]]:
    """Return ``(license, text)`` pairs for all license variants (with and without a title), notices and SPDX tags."""
    titled_texts = [
        (license_id, f"{article}{name}\n{text}")
        for license_id, text in LICENSE_VARIANTS
        for name in _LICENSE_TITLES[license_id]
        for article in ("", "The ")
    ]
    notices = [
        (license_id, f"{prefix} {article}{name}")
        for license_id, names in _LICENSE_TITLES.items()
        for name in (license_id, *names)
        for prefix in _NOTICE_PREFIXES
        for article in ("", "a ", "the ", "the terms of the ")
        # Canonicalization strips spaces, so "a GPL" would collide with "AGPL".
        if article != "a " or name.endswith("License")
    ]
    spdx_tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in _LICENSE_TITLES
    ]
    return [*LICENSE_VARIANTS, *titled_texts, *notices, *spdx_tags]
