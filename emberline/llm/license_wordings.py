"""The wordings in which licenses are granted: short forms, file headers and whole texts."""

from __future__ import annotations

from importlib import resources
from itertools import product

# Names of each license, and identifiers that mean it only beside the word license.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License v2",
                   "Apache License, Version 2", "Apache 2.0 License", "Apache-2.0 License", "Apache 2.0", "Apache-2.0",
                   "Apache Software License 2.0", "Apache Software License, Version 2.0", "Apache 2 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause License", "BSD-2-Clause",
                     "Simplified BSD License", "BSD 2-Clause Simplified License", "Two-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause License", "BSD-3-Clause",
                     "New BSD License", "Modified BSD License", "Revised BSD License", "Three-Clause BSD License",
                     "BSD 3-Clause New or Revised License"],
    "MIT": ["MIT License", "MIT/Expat License", "Expat License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0",
                "Mozilla Public License v2.0", "MPL 2.0", "MPL-2.0", "MPL v2.0", "MPLv2"],
}
IDENTIFIERS = {"MIT": ["MIT"]}
for _part, _name in (("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-SA", "Attribution-ShareAlike")):
    NAMES[f"CC-{_part}-4.0"] = [
        f"CC {_part} 4.0", f"CC-{_part} 4.0", f"CC-{_part}-4.0", f"Creative Commons {_name} 4.0",
        f"Creative Commons {_name} 4.0 License", f"Creative Commons {_name} 4.0 International",
        f"Creative Commons {_name} 4.0 International License", f"Creative Commons {_name} 4.0 International Public License"]

# The GNU licenses share their wording, so those beside the wanted ones must be known to be told apart.
GNU = [("GPL", "General Public License", "2"), ("GPL", "General Public License", "3"),
       ("LGPL", "Library General Public License", "2"), ("LGPL", "Lesser General Public License", "2.1"),
       ("LGPL", "Lesser General Public License", "3"), ("AGPL", "Affero General Public License", "3")]
GNU_HEADERS = [
    "{kind} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation; either version {v} of the License, or (at your option) any later version",
    "{kind} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation; version {v} of the License",
    "{kind} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} version {v} as "
    "published by the Free Software Foundation",
    "under the terms of the GNU {name} as published by the Free Software Foundation; either version {v} of the License, "
    "or (at your option) any later version",
    "under the terms of the GNU {name} as published by the Free Software Foundation; version {v} of the License",
]
HEADERS = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"],
}
for _short, _name, _v in GNU:
    _license = f"{_short}-{_v if '.' in _v else _v + '.0'}"
    _dotted = _license.removeprefix(f"{_short}-")
    NAMES[_license] = [
        *[f"{whole}{joint}{v}" for whole in (f"GNU {_name}", f"GNU {_short}", _short)
          for joint in (", version ", " v", " ") for v in dict.fromkeys((_v, _dotted))],
        *[f"{gnu}{_short}v{v}" for gnu in ("GNU ", "") for v in dict.fromkeys((_v, _dotted))],
        *[f"{_short}-{_dotted}{end}" for end in ("", "-only", "-or-later")], f"version {_v} of the GNU {_name}"]
    _kind = "This program" if _short in ("GPL", "AGPL") else "This library"
    HEADERS[_license] = [h.format(kind=_kind, name=_name, v=_v) for h in GNU_HEADERS]

GRANTS = ("", "licensed ", "released ", "distributed ", "available ", "published ")
ARTICLES = ("", "the ", "a ", "the terms of the ", "either the ", "either of ", "both the ")
NAMED_BESIDE = ("SPDX-License-Identifier: ", "License: ", "Licensed under ", "Licensed under the ", "Released under ")
# An ellipsis marks what counts only as the rest of a list of licenses.
LISTED_AS = ("… ", "… the ", "… or ", "… or the ", "… and ", "… and the ")


def wordings() -> dict[str, list[str]]:
    """Every known wording by license."""
    found = {}
    for license, names in NAMES.items():
        beside = names + IDENTIFIERS.get(license, [])
        found[license] = [
            *[f"{grant}under {article}{name}" for grant, article, name in product(GRANTS, ARTICLES, names)],
            *[f"{before}{name}" for before, name in product(NAMED_BESIDE + LISTED_AS, beside)],
            *HEADERS.get(license, [])]
    for file in resources.files(__package__).joinpath("license_texts").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return found
