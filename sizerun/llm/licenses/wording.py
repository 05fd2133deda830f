"""Templates for the published text and standard notices of common licenses."""

# License family names mapped to labels. Any mention of a name is enough to label a document.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_LICENSE = "{license|licence}"
_LICENSED_UNDER = "{licensed|licenced|released|distributed|published|available} under [the terms of] [the|a]"
_SPDX_IDENTIFIER = "SPDX-License-Identifier:"
_PUBLISHER = "[as published by the Free Software Foundation] [either]"
_ATTRIBUTION = "{CC BY|Creative Commons Attribution|creativecommons.org/licenses/by}"
_NON_COMMERCIAL = "{NC|NonCommercial|Non-Commercial}"
_SHARE_ALIKE = "{SA|ShareAlike|Share-Alike}"
_NO_DERIVATIVES = "{ND|NoDerivatives|NoDerivs|No Derivatives|No Derivative Works}"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of <work:1-10> to deal
in the {Software|Materials} without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the {Software|Materials}
[, and to permit persons to whom the {Software is|Materials are} furnished to do so, subject to the
following conditions: [The above copyright notice and this permission notice [(including the next
paragraph)] shall be included in all copies or substantial portions of the {Software|Materials}.]]
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: <bullet:0-1> Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
<bullet:0-1> Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_NO_ENDORSEMENT = """
<bullet:0-1> {Neither the {name|names} of <holder:1-12> nor the names of {its|their} contributors
may|The {name|names} of <holder:1-12> may not} be used to endorse or promote products derived from
this software without specific prior written permission.
"""

_ISC = """
Permission to use, copy, modify, and [/or] distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will
<holder:1-8> be held liable for any damages arising from the use of this software. Permission is
granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely
"""


def _gpl_template(version: int) -> str:
    version_markup = f"{{version {version}|v{version}|v {version}|{version}}} [0]"
    return (
        f"{{GNU General Public {_LICENSE} [GPL] {_PUBLISHER} {version_markup}"
        f"|{{{_LICENSED_UNDER} [GNU]|{_SPDX_IDENTIFIER}}} {{GPL {version_markup}|GPLv{version}}}}}"
    )


NOTICES = (
    ("agpl", f"GNU Affero General Public {_LICENSE}"),
    ("agpl", f"{{{_LICENSED_UNDER}|{_SPDX_IDENTIFIER}}} {{AGPL|AGPLv3}}"),
    ("all-rights-reserved", "[{Copyright|©} <holder:1-12>] All rights reserved"),
    (
        "apache-2.0",
        f"{{{_LICENSED_UNDER}|{_SPDX_IDENTIFIER}}} Apache [Software] [{_LICENSE}] {{[version] 2|v2}} [0] "
        "[(the License); you may not use this <work:1-3> except in compliance with the License]",
    ),
    ("apache-2.0", "Apache License Version 2.0, January 2004"),
    (
        "bsd-2-clause",
        f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED [BY <holder:1-12>] AS IS",
    ),
    (
        "bsd-2-clause",
        f"{{{_LICENSED_UNDER}|{_SPDX_IDENTIFIER}}} {{BSD 2-Clause|2-Clause BSD|Simplified BSD}}",
    ),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT),
    (
        "bsd-3-clause",
        f"{{{_LICENSED_UNDER}|{_SPDX_IDENTIFIER}}} {{BSD 3-Clause|3-Clause BSD|New BSD}}",
    ),
    ("cc-by", f"{_LICENSED_UNDER} {_ATTRIBUTION}"),
    ("cc-by-nc", f"[{_LICENSED_UNDER}] {_ATTRIBUTION} {_NON_COMMERCIAL}"),
    (
        "cc-by-nc-nd",
        f"[{_LICENSED_UNDER}] {_ATTRIBUTION} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    ),
    (
        "cc-by-nc-sa",
        f"[{_LICENSED_UNDER}] {_ATTRIBUTION} {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    ),
    ("cc-by-nd", f"[{_LICENSED_UNDER}] {_ATTRIBUTION} {_NO_DERIVATIVES}"),
    ("cc-by-sa", f"[{_LICENSED_UNDER}] {_ATTRIBUTION} {_SHARE_ALIKE}"),
    (
        "cc0",
        f"{{{{{_LICENSED_UNDER}|{_SPDX_IDENTIFIER}}} [Creative Commons] CC0|CC0 1.0|Creative Commons Zero}}",
    ),
    ("epl", f"{{{_LICENSED_UNDER} Eclipse Public {_LICENSE}|{_SPDX_IDENTIFIER} EPL}}"),
    ("gfdl", f"[{_LICENSED_UNDER}] GNU Free Documentation {_LICENSE}"),
    (
        "gpl",
        f"{{{_LICENSED_UNDER}|is free software: you can redistribute it and/or modify it under the terms of "
        f"the}} {{GNU General Public {_LICENSE}|[GNU] GPL}}",
    ),
    ("gpl-2.0", _gpl_template(2)),
    ("gpl-3.0", _gpl_template(3)),
    ("isc", _ISC),
    ("isc", f"{{{_LICENSED_UNDER} ISC {_LICENSE}|{_SPDX_IDENTIFIER} ISC}}"),
    (
        "lgpl",
        f"{{GNU {{Lesser|Library}} General Public {_LICENSE}|{_SPDX_IDENTIFIER} LGPL}}",
    ),
    ("mit", _MIT),
    ("mit", f"{{{_LICENSED_UNDER} MIT {_LICENSE}|{_SPDX_IDENTIFIER} MIT}}"),
    (
        "mpl-2.0",
        f"{{Mozilla Public {_LICENSE} [v|version]|{_SPDX_IDENTIFIER} MPL}} 2.0",
    ),
    (
        "public-domain",
        "{dedicated to|released into|released to|placed in} the public domain",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("zlib", _ZLIB),
)
