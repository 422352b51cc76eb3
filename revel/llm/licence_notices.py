"""Wordings of common licences by SPDX identifier, and what tells them apart.

Many licences differ from others only by a version or a clause, which hardly
shows in the likeness of two texts.  So each has patterns besides its
notices, over a statement's words in lower case with single spaces between:
those that must all occur, and those of which none may.
"""

from __future__ import annotations

from itertools import product

#: Licence of a text that reserves all rights and grants none.
RESERVED = "LicenseRef-All-Rights-Reserved"
#: Start of the names of licences whose version or clauses a text leaves open.
UNVERSIONED = "LicenseRef-Any-"

NOTICES: dict[str, list[str]] = {RESERVED: ["All rights reserved."]}
RULES: dict[str, tuple[list[str], list[str]]] = {RESERVED: ([r"\ball rights(?: are)? reserved\b"], [])}


def _add(licence: str, names: list[str], texts: list[str], needed: str | list[str],
         barred: str | list[str] = ()) -> None:
    NOTICES[licence] = [*texts, *[form.format(name) for name in names for form in (
        "{}", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.")]]
    if not licence.startswith("LicenseRef-"):
        NOTICES[licence].append(f"SPDX-License-Identifier: {licence}")
    RULES[licence] = tuple([patterns] if isinstance(patterns, str) else list(patterns) for patterns in (needed, barred))


#: What stands before a version number, as opposed to a year or an address.
_BEFORE = (r"\b(?:version|v|licen[cs]e|apache|[al]?gpl|mpl|epl|eupl|cddl|ofl|artistic|by|nc|nd|sa|attribution|"
           r"\w*commercial|\w*derivatives|\w*derivs|\w*alike|works) ?v?")


def _version(number: str) -> str:
    major, minor = number.split(".")
    return _BEFORE + major + ("(?: 0)?" if minor == "0" else f" {minor}") + r"(?! \d\b)(?!\d)"


def _add_versions(family: str, name: str, short: str, versions: str, texts: list[str],
                  named: str | list[str], barred: str | list[str] = ()) -> None:
    """A licence for each version, and one for texts that name none.  In
    ``texts``, {0} is the version and {1} the same without a final .0."""
    named, barred = ([patterns] if isinstance(patterns, str) else list(patterns) for patterns in (named, barred))
    for number in versions.split():
        brief = number.removesuffix(".0")
        _add(f"{family}-{number}", [f"{name}, version {brief}", f"{name}, Version {number}", f"{short} {number}", f"{short} v{brief}"],
             [text.format(number, brief) for text in texts], [*named, _version(number)], barred)
    _add(f"{UNVERSIONED}{family}", [name, short], [], named, [*barred, _BEFORE + r"\d"])


_GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
        "the Free Software Foundation, either version {{1}} of the License, or (at your option) any later version.")
for _family, _name, _versions, _named, _barred in (
        ("GPL", "General Public License", "1.0 2.0 3.0", r"\bgpl|gnu general public", r"\b(?:lesser|library|affero|lgpl|agpl)"),
        ("LGPL", "Lesser General Public License", "2.0 2.1 3.0", r"\blgpl|\b(?:lesser|library) general public", r"\b(?:affero|agpl)"),
        ("AGPL", "Affero General Public License", "1.0 3.0", r"\bagpl|\baffero", ())):
    _add_versions(_family, f"GNU {_name}", _family, _versions,
                  [_GNU.format("program", _name), _GNU.format("library", _name).split(", or (at")[0]], _named, _barred)

_add_versions("Apache", "Apache License", "Apache", "1.0 1.1 2.0",
              ["Licensed under the Apache License, Version {0}; you may not use this file except in compliance with the License.",
               "Licensed under the Apache License, Version {0} (the \"License\"); you may not use this file except in compliance "
               "with the License."], r"\bapache\b")
_add_versions("MPL", "Mozilla Public License", "MPL", "1.0 1.1 2.0",
              ["This Source Code Form is subject to the terms of the Mozilla Public License, v. {0}.",
               "The contents of this file are subject to the Mozilla Public License Version {0} (the \"License\"); you may not "
               "use this file except in compliance with the License."], r"\bmpl|\bmozilla public")
_add_versions("EPL", "Eclipse Public License", "EPL", "1.0 2.0",
              ["This program and the accompanying materials are made available under the terms of the Eclipse Public License "
               "v{0} which accompanies this distribution"], r"\bepl|\beclipse public")
_add_versions("EUPL", "European Union Public Licence", "EUPL", "1.1 1.2", [], r"\beupl|\beuropean union public")
_add_versions("CDDL", "Common Development and Distribution License", "CDDL", "1.0 1.1",
              ["The contents of this file are subject to the terms of the Common Development and Distribution License"],
              r"\bcddl|\bcommon development and distribution")
_add_versions("Artistic", "Artistic License", "Artistic", "1.0 2.0", [], r"\bartistic\b")
_add_versions("OFL", "SIL Open Font License", "OFL", "1.0 1.1",
              ["This Font Software is licensed under the SIL Open Font License, Version {0}."], r"\bofl|\bopen font")

_PARTS = {"NC": ("NonCommercial", r"\bnc\b|\bnon ?commercial"), "ND": ("NoDerivatives", r"\bnd\b|\bno ?deriv"),
          "SA": ("ShareAlike", r"\bsa\b|\bshare ?alike")}
for _chosen in product((False, True), repeat=3):
    _with = [part for part, chosen in zip(_PARTS, _chosen) if chosen]
    if _chosen[1] and _chosen[2]:
        continue
    _long = "-".join(["Creative Commons Attribution", *[_PARTS[part][0] for part in _with]])
    _short = "-".join(["BY", *_with])
    _add_versions(f"CC-{_short}", _long, f"CC {_short}", "1.0 2.0 2.5 3.0 4.0",
                  [_long + " {0} International License", _long + " {0} Unported License", _long + " {0} Generic License",
                   f"https://creativecommons.org/licenses/{_short.lower()}/{{0}}/"],
                  [r"\bcc by\b|\bcreative ?commons\b.*\b(?:attribution|by)\b", *[_PARTS[part][1] for part in _with]],
                  [_PARTS[part][1] for part in _PARTS if part not in _with])
_add("CC0-1.0", ["CC0 1.0", "Creative Commons Zero v1.0 Universal"], ["CC0 1.0 Universal Public Domain Dedication"],
     r"\bcc0|\bcreative commons zero")

_AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
          "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
          "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
          "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
          'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
          "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
          "persons to whom the Software is furnished to do so")
_NO_NOTICE = r"^(?!.*permission notice)permission is hereby granted.*dealings in the software"
_add("MIT", ["MIT License"],
     ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
      "associated documentation files, to deal in the Software without restriction", _GRANT,
      f"{_GRANT}, subject to the following conditions: The above copyright notice and this permission notice shall be included in "
      f"all copies or substantial portions of the Software. {_AS_IS}"],
     r"\bmit\b|\bany person obtaining a copy\b", rf"\bmit 0\b|\bno attribution\b|{_NO_NOTICE}")
_add("MIT-0", ["MIT No Attribution License", "MIT-0 License"], [f"{_GRANT}. {_AS_IS}"],
     rf"\bmit 0\b|\bmit no attribution\b|{_NO_NOTICE}", r"\bperson or organization\b")
_add("BSL-1.0", ["Boost Software License, Version 1.0"],
     ["Distributed under the Boost Software License, Version 1.0.",
      "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
      'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and '
      f"transmit the Software, and to prepare derivative works of the Software. {_AS_IS}"],
     r"\bboost software\b|\bbsl 1 0\b|\bperson or organization obtaining\b")

_FOR_ANY_USE = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                "granted{}. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
                "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY "
                "SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
                "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
                "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")
_add("ISC", ["ISC License"], [_FOR_ANY_USE.format(", provided that the above copyright notice and this permission notice appear in "
                                                  "all copies")],
     r"\bisc\b|^permission to use copy.*permission notice appear")
_add("0BSD", ["BSD Zero Clause License", "0BSD License"], [_FOR_ANY_USE.format("")],
     r"\b0bsd\b|\bzero clause\b|^permission to use copy", r"\bpermission notice\b")

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
        "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. {}"
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
        "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
        "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF "
        "USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
        "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
        "OF THE POSSIBILITY OF SUCH DAMAGE.")
_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
          "derived from this software without specific prior written permission. ")
_ADVERTS = "All advertising materials mentioning features or use of this software must display the following acknowledgement. "
_ENDORSE, _ADVERTISING = r"\bendorse or promote\b", r"\badvertising materials\b"
_add("BSD-2-Clause", ["BSD 2-Clause License", "Simplified BSD License"], [_BSD.format("")],
     r"\bbsd 2\b|\b2 clause\b|\bsimplified bsd\b|\bredistributions in binary form\b", f"{_ENDORSE}|{_ADVERTISING}|\\b[34] clause\\b")
_add("BSD-3-Clause", ["BSD 3-Clause License", "New BSD License"], [_BSD.format(_NAMES)],
     rf"\bbsd 3\b|\b3 clause\b|\bnew bsd\b|{_ENDORSE}", rf"{_ADVERTISING}|\b[24] clause\b")
_add("BSD-4-Clause", ["BSD 4-Clause License", "Original BSD License"], [_BSD.format(_ADVERTS + _NAMES)],
     rf"\bbsd 4\b|\b4 clause\b|\boriginal bsd\b|{_ADVERTISING}", r"\b[23] clause\b")
_add(f"{UNVERSIONED}BSD", ["BSD License", "BSD-style license"], [_BSD.split(": 1.")[0]],
     r"\bbsd\b|\bredistribution and use\b", r"\b\d clause\b|\bbsd \d|\b(?:new|simplified|original|zero) |\bredistributions in binary form\b")

_add("Zlib", ["zlib License"],
     ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
      "redistribute it freely, subject to the following restrictions"], r"\bzlib\b|\bpermission is granted to anyone\b")
_add("Unlicense", ["Unlicense"], ["This is free and unencumbered software released into the public domain."],
     r"\bunlicense\b|\bfree and unencumbered\b")
_add("WTFPL", ["WTFPL", "Do What The Fuck You Want To Public License"], [], r"\bwtfpl\b|\bwhat the fuck\b")
_add("PSF-2.0", ["PSF License, Version 2", "Python Software Foundation License Version 2"], [], r"\bpsf\b|\bpython software foundation\b")
_add("MS-PL", ["Microsoft Public License", "Ms-PL"], [], r"\bms pl\b|\bmicrosoft public\b")
_add("BUSL-1.1", ["Business Source License 1.1"], [], r"\bbusl\b|\bbusiness source\b")
_add("SSPL-1.0", ["Server Side Public License, version 1"], [], r"\bsspl\b|\bserver side public\b")
_add("Elastic-2.0", ["Elastic License 2.0"], [], r"\belastic\b")
