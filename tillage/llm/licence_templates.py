"""Licence notices and texts by SPDX identifier, and the names that tell licences apart.

Whole texts are in the folder ``licence_texts``; notices that differ only in a
licence's name or version are made from these."""

from __future__ import annotations

from importlib.resources import files

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing,
    software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
    OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
    limitations under the License."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following
    conditions: The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software."""
_GNU = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
    License as published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version."""
_GNU_REST = """ This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
    the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} License for more
    details. You should have received a copy of the {name} License along with this {work}. If not, see
    <https://www.gnu.org/licenses/>."""

#: Name (without the word License) and version, as notices spell them.
_SPOKEN = {
    "0BSD": ("Zero-Clause BSD", ""), "AGPL-3.0": ("GNU Affero General Public", "3"), "Apache-1.1": ("Apache Software", "1.1"),
    "Apache-2.0": ("Apache", "2.0"), "Artistic-1.0-Perl": ("Artistic", "1.0"), "Artistic-2.0": ("Artistic", "2.0"),
    "BSD-2-Clause": ("BSD 2-Clause", ""), "BSD-3-Clause": ("BSD 3-Clause", ""), "BSD-4-Clause": ("BSD 4-Clause", ""),
    "BSL-1.0": ("Boost Software", "1.0"), "EPL-1.0": ("Eclipse Public", "1.0"), "EPL-2.0": ("Eclipse Public", "2.0"),
    "GFDL-1.1": ("GNU Free Documentation", "1.1"), "GFDL-1.2": ("GNU Free Documentation", "1.2"),
    "GFDL-1.3": ("GNU Free Documentation", "1.3"), "GPL-1.0": ("GNU General Public", "1"),
    "GPL-2.0": ("GNU General Public", "2"), "GPL-3.0": ("GNU General Public", "3"), "ISC": ("ISC", ""),
    "LGPL-2.0": ("GNU Library General Public", "2"), "LGPL-2.1": ("GNU Lesser General Public", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public", "3"), "MIT": ("MIT", ""), "MIT-0": ("MIT No Attribution", ""),
    "MPL-1.0": ("Mozilla Public", "1.0"), "MPL-1.1": ("Mozilla Public", "1.1"), "MPL-2.0": ("Mozilla Public", "2.0"),
    "Unlicense": ("Unlicense", ""), "Zlib": ("zlib", ""),
}
_FIRST = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", _APACHE],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License.", _MIT],
    "Unlicense": ["Released into the public domain under the Unlicense."],
}
_MORE = {
    "BSL-1.0": ["""Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or
        copy at http://www.boost.org/LICENSE_1_0.txt)"""],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""],
    "AGPL-3.0": ['"This License" refers to version 3 of the GNU Affero General Public License.'],
}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _creative_commons() -> dict[str, list[str]]:
    found = {"CC0-1.0": ["Licensed under CC0 1.0 Universal.", """To the extent possible under law, the author has waived
        all copyright and related or neighboring rights to this work."""]}
    for short, name in _CC.items():
        for version, kind in _CC_VERSIONS.items():
            found[f"CC-{short}-{version}"] = texts = [
                f"Licensed under CC {short} {version}.",
                f"This work is licensed under a Creative Commons {name} {version} {kind} License.",
                f"https://creativecommons.org/licenses/{short.lower()}/{version}/"]
            if version == "4.0":
                texts.append(f"""By exercising the Licensed Rights (defined below), You accept and agree to be bound by the
                    terms and conditions of this Creative Commons {name} 4.0 International Public License.""")
    return found


def _templates() -> dict[str, list[str]]:
    found = _creative_commons()
    for licence, (name, version) in _SPOKEN.items():
        line = f"Licensed under the {name} License" + (f", version {version}." if version else ".")
        found[licence] = texts = list(_FIRST.get(licence, [line]))
        if "General Public" in name:
            words = {"work": "library" if licence.startswith("LGPL") else "program", "name": name, "version": version}
            texts += [_GNU.format(**words), (_GNU + _GNU_REST).format(**words),
                      f"Licensed under the {licence.split('-')[0]}v{version}."]
        texts += [*_MORE.get(licence, []), f"Licensed under {licence}."]
    for licence, texts in found.items():
        texts.append(f"SPDX-License-Identifier: {licence}")
        whole = files(__package__) / "licence_texts" / f"{licence}.txt"
        if whole.is_file():
            texts.append(whole.read_text(encoding="utf-8"))
    return dict(sorted(found.items()))


def _names() -> dict[str, list[list[str]]]:
    found: dict[str, list[list[str]]] = {}
    for licence, (name, version) in _SPOKEN.items():
        found[licence] = [[name], [licence]]
        if version:
            number = version.removesuffix(".0")
            found[licence].append([f"{before}{number}" for before in ("version ", "License ", "v", "v ", f"{licence.split('-')[0]}v")])
    # The Affero text shares most of its words with this one.
    found["GPL-3.0"].append(["refers to version 3 of the GNU General Public"])
    for short, name in _CC.items():
        for version in _CC_VERSIONS:
            found[f"CC-{short}-{version}"] = [
                [f"CC {short} {version}"], [f"Commons {name} {version}"], [f"licenses {short} {version}"]]
    found["CC0-1.0"] = [["CC0"]]
    return found


#: Public licence notices and texts, by SPDX identifier.
TEMPLATES: dict[str, list[str]] = _templates()
#: Per licence, groups of spellings: where a template has one of a group, a document must too.
NAMES: dict[str, list[list[str]]] = _names()
