"""Text templates for detecting common licenses, keyed by SPDX identifier."""

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Format strings for one-line notices. The placeholder is the license name.
NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "This project is available under {}",
    "This file is distributed under the terms of {}",
)

# Creative Commons condition combinations, and the jurisdiction named in each version's title.
CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

LICENSE_NAMES = {
    f"CC-{code}-{version}": (
        f"CC {code} {version}",
        f"a Creative Commons {conditions} {version} {scope} License",
    )
    for code, conditions in CC_CONDITIONS.items()
    for version, scope in CC_VERSIONS.items()
} | {
    "AGPL-3.0": (
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL v3",
        "the AGPLv3",
    ),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "GFDL-1.3": ("the GNU Free Documentation License, Version 1.3",),
    "GPL-2.0": (
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
        "the GPLv2",
    ),
    "GPL-3.0": (
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
        "the GPLv3",
    ),
    "ISC": ("the ISC License",),
    "LGPL-2.0": ("the GNU Library General Public License, version 2",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    "MIT": ("the MIT License",),
    "MPL-1.1": ("the Mozilla Public License, Version 1.1",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
}

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {}
as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""

BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in
any way out of the use of this software, even if advised of the possibility of such damage."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Standard file headers, and the titles or grant clauses of full license texts.
LICENSE_TEXTS = {
    "AGPL-3.0": (
        GNU_HEADER.format("GNU Affero General Public License", "3"),
        "GNU Affero General Public License, Version 3, 19 November 2007",
    ),
    "Apache-2.0": (
        APACHE_HEADER,
        "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
    ),
    "BSD-2-Clause": (f"{BSD_TWO_CLAUSES} {BSD_DISCLAIMER}",),
    "BSD-3-Clause": (f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE} {BSD_DISCLAIMER}",),
    "CC0-1.0": ("Creative Commons Legal Code, CC0 1.0 Universal",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3, 3 November 2008",),
    "GPL-2.0": (
        GNU_HEADER.format("GNU General Public License", "2"),
        "GNU General Public License, Version 2, June 1991",
    ),
    "GPL-3.0": (
        GNU_HEADER.format("GNU General Public License", "3"),
        "GNU General Public License, Version 3, 29 June 2007",
    ),
    "ISC": (ISC_GRANT,),
    "LGPL-2.0": (
        GNU_HEADER.format("GNU Library General Public License", "2"),
        "GNU Library General Public License, Version 2, June 1991",
    ),
    "LGPL-2.1": (
        GNU_HEADER.format("GNU Lesser General Public License", "2.1"),
        "GNU Lesser General Public License, Version 2.1, February 1999",
    ),
    "LGPL-3.0": (
        GNU_HEADER.format("GNU Lesser General Public License", "3"),
        "GNU Lesser General Public License, Version 3, 29 June 2007",
    ),
    "MIT": (MIT_GRANT,),
    "MPL-2.0": (MOZILLA_HEADER,),
}

TEMPLATES = {
    spdx_id: (
        f"SPDX-License-Identifier: {spdx_id}",
        *(
            notice_format.format(name)
            for name in names
            for notice_format in NOTICE_FORMATS
        ),
        *LICENSE_TEXTS.get(spdx_id, ()),
    )
    for spdx_id, names in LICENSE_NAMES.items()
} | {RIGHTS_RESERVED: ("All rights reserved",)}
