"""Training data for the licence classifier: public names and notices of common licences, plus hard negatives."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    names: tuple[str, ...]
    """Licence names as they appear within a sentence."""
    notices: tuple[str, ...] = ()
    """Standalone phrases that identify the family without a surrounding sentence."""


LICENSE_FAMILIES = {
    "apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache Software License",
            "Apache-2.0",
            "Apache 2.0",
        ),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "mit": LicenseFamily(
        ("MIT License", "Expat License"),
        (
            "SPDX-License-Identifier: MIT",
            "License: MIT",
            "Licensed under MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy",
        ),
    ),
    "bsd": LicenseFamily(
        (
            "BSD License",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "BSD 3-Clause License",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification",
        ),
    ),
    "isc": LicenseFamily(
        ("ISC License",),
        (
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any",
        ),
    ),
    "gpl": LicenseFamily(
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
            "GPL license",
        )
    ),
    "lgpl": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
        )
    ),
    "agpl": LicenseFamily(
        ("GNU Affero General Public License", "AGPL", "AGPL-3.0", "AGPLv3")
    ),
    "mpl": LicenseFamily(("Mozilla Public License", "MPL-2.0", "MPL 2.0")),
    "cc-by": LicenseFamily(
        ("CC BY 4.0", "CC BY 3.0", "CC-BY", "CC-BY-4.0", "Creative Commons Attribution")
    ),
    "cc-by-sa": LicenseFamily(
        (
            "CC BY-SA",
            "CC BY-SA 4.0",
            "CC-BY-SA-4.0",
            "Creative Commons Attribution-ShareAlike",
        )
    ),
    "cc-by-nd": LicenseFamily(
        (
            "CC BY-ND",
            "CC BY-ND 4.0",
            "CC-BY-ND-4.0",
            "Creative Commons Attribution-NoDerivatives",
        )
    ),
    "cc-by-nc": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC-BY-NC-4.0",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
        )
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0-1.0", "Unlicense"),
        ("released into the public domain", "dedicated to the public domain"),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "Proprietary and confidential",
        ),
    ),
}

# Sentence templates with a placeholder for the licence name.
SENTENCE_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}, version 2.",
    "This work is licensed under a {}.",
    "Text is available under the {}; additional terms may apply.",
    "You can redistribute it and/or modify it under the terms of the {}, either version 3 or any later version.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
)

# Fictional licence names, so the model learns that a sentence template alone does not identify a family.
UNKNOWN_LICENSE_NAMES = (
    "Harbour License",
    "Harbour License, Version 2.0",
    "Meadow Public License",
    "Meadow General License 3.0",
    "Orchard Software License",
    "Village Commons 4.0",
    "same terms as the software",
)

# Synthetic sentences that share vocabulary with the notices but do not declare a licence.
HARD_NEGATIVES = (
    "She studied at MIT and later taught there.",
    "Wir fahren mit dem Zug und alle kommen mit.",
    "The Apache web server 2.0 answers on that port.",
    "The museum and its library are open to the general public.",
    "A driving license is required for any person.",
    "All seats are reserved and all rights of way remain.",
    "Tous les droits de douane sont payés.",
    "Todos los derechos humanos son iguales.",
    "The engine has 250 cc and is cooled by air, as in version 3.0 and 4.0.",
    "GNU tools and Mozilla browsers also run on BSD.",
    "The animals were released into the wild, far from the public.",
    "This domain is dedicated to the creative use of the commons, with attribution.",
    "Permission is granted to park free of charge.",
    "You may obtain a copy of the form at the desk, with or without a confidential source.",
)
