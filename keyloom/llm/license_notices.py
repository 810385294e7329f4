"""Standard notices of common licences, used as matching templates and to generate labelled training paragraphs."""

from __future__ import annotations

import random
from typing import NamedTuple

UNKNOWN = "unknown"
ALL_RIGHTS_RESERVED = "all-rights-reserved"


class LicenseFamily(NamedTuple):
    names: list[str]
    versions: list[str]
    spdx_ids: list[str]
    passages: list[str]


# Creative Commons condition names by code, in current English, legacy English, German, French and Spanish.
CC_CONDITIONS = {
    "BY": ["Attribution", "Attribution", "Namensnennung", "Attribution", "Atribución"],
    "NC": [
        "NonCommercial",
        "Non-Commercial",
        "Nicht kommerziell",
        "Pas d'Utilisation Commerciale",
        "NoComercial",
    ],
    "ND": [
        "NoDerivatives",
        "No Derivative Works",
        "Keine Bearbeitungen",
        "Pas de Modification",
        "SinDerivadas",
    ],
    "SA": [
        "ShareAlike",
        "Share Alike",
        "Weitergabe unter gleichen Bedingungen",
        "Partage dans les Mêmes Conditions",
        "CompartirIgual",
    ],
}


def _build_cc_family(*codes: str) -> LicenseFamily:
    long_names = dict.fromkeys(
        "-".join(words)
        for code in codes
        for words in zip(*map(CC_CONDITIONS.get, code.split("-")))
    )
    names = [f"CC {code}" for code in codes] * 3 + [
        f"Creative Commons {variant}" for variant in [*codes, *long_names]
    ]
    versions = ["2.0", "2.5", "3.0", "3.0 Unported", "4.0", "4.0 International"]
    deed_urls = [f"creativecommons.org/licenses/{code.lower()}/4.0/" for code in codes]
    return LicenseFamily(
        names, versions, [f"CC-{code}-4.0" for code in codes], deed_urls
    )


# Names, versions and SPDX identifiers of each family, plus passages unique to its licence text.
FAMILIES = {
    "MIT": LicenseFamily(
        ["MIT License", "Expat License", "MIT"],
        [],
        ["MIT"],
        [
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
        ],
    ),
    "Apache": LicenseFamily(
        ["Apache License", "Apache Software License", "Apache"],
        ["1.1", "2.0"],
        ["Apache-2.0"],
        [
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements."
        ],
    ),
    "BSD": LicenseFamily(
        [
            "BSD License",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "3-clause BSD License",
            "New BSD License",
        ],
        [],
        ["BSD-2-Clause", "BSD-3-Clause"],
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Use of this source code is governed by a BSD-style license",
        ],
    ),
    "ISC": LicenseFamily(
        ["ISC License"],
        [],
        ["ISC"],
        [
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        ],
    ),
    "GPL": LicenseFamily(
        [
            "GNU General Public License",
            "General Public License",
            "GNU GPL",
            "GPL",
            "GPLv2",
            "GPLv3",
        ],
        ["2", "3", "2.0", "3.0"],
        ["GPL-2.0", "GPL-2.0-only", "GPL-3.0-or-later"],
        [
            "you can redistribute it and/or modify it under the terms of the GNU General Public License"
        ],
    ),
    "LGPL": LicenseFamily(
        [
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL",
            "LGPLv3",
        ],
        ["2.1", "3", "3.0"],
        ["LGPL-2.1", "LGPL-2.1-only", "LGPL-3.0-or-later"],
        [
            "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
        ],
    ),
    "AGPL": LicenseFamily(
        ["GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"],
        ["3", "3.0"],
        ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"],
        [
            "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"
        ],
    ),
    "GFDL": LicenseFamily(
        ["GNU Free Documentation License", "GFDL"],
        ["1.2", "1.3"],
        ["GFDL-1.3-only"],
        [],
    ),
    "MPL": LicenseFamily(
        ["Mozilla Public License", "MPL"],
        ["1.1", "2.0"],
        ["MPL-2.0"],
        ["This Source Code Form is subject to the terms of the Mozilla Public License"],
    ),
    "CC-BY": _build_cc_family("BY"),
    "CC-BY-SA": _build_cc_family("BY-SA"),
    "CC-BY-ND": _build_cc_family("BY-ND"),
    "CC-BY-NC": _build_cc_family("BY-NC", "BY-NC-SA", "BY-NC-ND"),
    "public-domain": LicenseFamily(
        ["CC0", "Creative Commons Zero", "Unlicense"],
        ["1.0", "1.0 Universal"],
        ["CC0-1.0", "Unlicense"],
        [
            "released into the public domain",
            "dedicated to the public domain",
            "This work is in the public domain.",
            "creativecommons.org/publicdomain/zero/1.0/",
        ],
    ),
    ALL_RIGHTS_RESERVED: LicenseFamily(
        [],
        [],
        [],
        [
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
        ],
    ),
}

# Licence grant phrases; {} is the placeholder for the licence name.
GRANTS = [
    "under {}",
    "under the terms of {}",
    "License: {}",
    "{} licensed",
    "subject to {}",
]
FOREIGN_GRANTS = {
    "de": ["unter {}", "unter der Lizenz {}", "unter den Bedingungen der {}"],
    "fr": ["sous {}", "sous licence {}", "selon les termes de la licence {}"],
    "es": ["bajo {}", "bajo la licencia {}", "bajo los términos de la {}"],
}

# The remaining lists hold synthetic text used to augment the training paragraphs.
_FOREIGN_SENTENCES = {
    "de": [
        "Dieses Werk steht {}.",
        "Der Text ist {} verfügbar.",
        "Lizenziert {}.",
        "Veröffentlicht {}",
    ],
    "fr": [
        "Cette œuvre est mise à disposition {}.",
        "Le texte est disponible {}.",
        "Publié {}",
    ],
    "es": ["Esta obra está {}.", "El texto está disponible {}.", "Publicado {}"],
}
_NEGATED_GRANTS = [
    "This work is not licensed under {}.",
    "The images are not available under {}.",
    "The software is no longer distributed under {}.",
    "It was never released under {}.",
    "Unlike the original, which is released under {}, this edition is proprietary.",
    "Unlike projects published under {}, ours is closed.",
    "Dieses Werk steht nicht unter {}.",
    "Ce texte n'est pas sous licence {}.",
    "Esta obra no está bajo la licencia {}.",
]
_URL_PREFIXES = [
    "",
    "https://",
    "http://",
    "See https://",
    "To view a copy of this license, visit http://",
]
_SUBJECTS = [
    "",
    "",
    "This work is",
    "This software is",
    "The code is",
    "Text is",
    "Content on this site is",
    "It is",
]
_VERBS = [
    "licensed",
    "licensed",
    "released",
    "distributed",
    "available",
    "published",
    "provided",
    "made available",
]
_NOTICE_SUFFIXES = [
    ".",
    ".",
    "",
    " License.",
    " or later.",
    "; see the LICENSE file for details.",
    " unless noted otherwise.",
]
_HEADINGS = ["{}", "The {}", "# {}", "{} 2.0", "{} Version 3"]
_COPYRIGHT_LINES = [
    "Copyright (c) 2019 Example Ltd.",
    "© 2008-2024 The Authors.",
    "Copyright 2021 Example, Inc.",
]
_OTHER_LICENSES = [
    "Eclipse Public License",
    "European Union Public License",
    "Artistic License",
    "Boost Software License",
    "Open Database License",
    "Open Government License",
    "SIL Open Font License",
    "zlib License",
    "a commercial license",
    "the same terms as the original",
]
_MENTIONS = [
    "We discussed {} at the meeting.",
    "What is the difference between {} and other licenses?",
    "A short history of {}",
    "Many people have never read {}.",
    "Critics of {} say that it is hard to understand.",
]
_PROSE = [
    "She renewed her hunting license last week.",
    "The pub is licensed to sell wine under the new act.",
    "He studied at MIT under a well-known professor.",
    "The Apache helicopter was released from service.",
    "Version 2.0 of the Apache server was released under pressure.",
    "All seats are reserved for the general public.",
    "We respect the rights of all people.",
    "The album was released under a different name in 2003.",
    "Please cc me by Friday, and send 3 or 4 copies.",
    "This work is part of a creative project on the commons.",
    "You can use this software to modify and distribute images for free.",
    "The source of the river is in a public park, with or without a permit.",
    "Register the domain and read the documentation of the library.",
    "It was agreed by the board that the terms of the offer are to be kept as is.",
    "Die Rechte der Kinder sind für alle wichtig.",
    "Sie fährt mit dem Zug in die Stadt.",
    "Tous les élèves ont des droits et des devoirs.",
    "Todos los días hablamos de los derechos de la gente.",
]


def notice_templates() -> dict[str, list[str]]:
    """Return the notice templates of each family. A paragraph must match one for a prediction to be confirmed."""
    return {
        label: [
            grant.format(name)
            for name in family.names
            for grant in sum(FOREIGN_GRANTS.values(), GRANTS)
        ]
        + [f"SPDX-License-Identifier: {spdx_id}" for spdx_id in family.spdx_ids]
        + family.passages
        for label, family in FAMILIES.items()
    }


def license_titles() -> dict[str, list[str]]:
    """Return the full names of each family. A paragraph containing only such a name is that licence's heading."""
    return {
        label: [name for name in family.names if name.endswith("License")]
        for label, family in FAMILIES.items()
    }


def _notice(family: LicenseFamily, rng: random.Random) -> str:
    format_selector = rng.random()
    if family.passages and (format_selector < 0.2 or not family.names):
        passage = rng.choice(family.passages)
        return rng.choice(_URL_PREFIXES) + passage if ".org/" in passage else passage
    if family.spdx_ids and format_selector > 0.9:
        return f"SPDX-License-Identifier: {rng.choice(family.spdx_ids)}"
    name = rng.choice(family.names)
    if family.versions and rng.random() < 0.7:
        name += rng.choice([" ", " ", ", version ", " v"]) + rng.choice(family.versions)
    if format_selector > 0.7:
        language = rng.choice(list(FOREIGN_GRANTS))
        return rng.choice(_FOREIGN_SENTENCES[language]).format(
            rng.choice(FOREIGN_GRANTS[language]).format(name)
        )
    grant = rng.choice([GRANTS[0]] * 3 + GRANTS).format(name)
    prefix = (
        f"{rng.choice(_SUBJECTS)} {rng.choice(_VERBS)} "
        if grant.startswith(("under", "subject"))
        else ""
    )
    return (prefix + grant + rng.choice(_NOTICE_SUFFIXES)).strip()


def generate_training_paragraphs(
    samples_per_family: int = 300, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate synthetic licence notices as ``(text, family)`` training examples.

    Unsupported licences, negated grants, passing mentions and similar-looking prose are labelled ``unknown``.
    """
    rng = random.Random(seed)

    def add_context(text: str, may_reserve_rights: bool) -> str:
        sentences = [text, *rng.sample(_PROSE, rng.choice([0, 0, 0, 1, 2, 6]))]
        if rng.random() < 0.3:
            # Copyright lines often include "All rights reserved" as boilerplate; an open licence takes precedence.
            reservation = (
                FAMILIES[ALL_RIGHTS_RESERVED].passages[:1]
                if may_reserve_rights and rng.random() < 0.6
                else []
            )
            sentences.append(" ".join([rng.choice(_COPYRIGHT_LINES), *reservation]))
        rng.shuffle(sentences)
        return " ".join(sentences)

    unknown_family = LicenseFamily(
        _OTHER_LICENSES,
        ["1.0", "1.1", "2.0", "3"],
        ["EPL-2.0", "Zlib", "BSL-1.0", "OFL-1.1"],
        [],
    )
    names = [name for family in FAMILIES.values() for name in family.names]
    words = " ".join(names + _PROSE).replace("-", " ").split()
    labelled_titles = [
        *license_titles().items(),
        (UNKNOWN, [*_OTHER_LICENSES, "License"]),
    ]
    paragraphs = [
        (heading.format(title), label)
        for label, titles in labelled_titles
        for title in titles
        for heading in _HEADINGS
    ]
    for _ in range(samples_per_family):
        paragraphs += [
            (add_context(_notice(family, rng), True), label)
            for label, family in FAMILIES.items()
        ]
        mentions = [rng.choice(_MENTIONS).format(rng.choice(names)) for _ in range(2)]
        # Licence keywords also occur in ordinary text, but separated by other words.
        noise_texts = [
            " other ".join(rng.sample(words, rng.randrange(word_limit)))
            for word_limit in (3, 8, 20)
        ]
        negated_grant = rng.choice(_NEGATED_GRANTS).format(rng.choice(names))
        rights_notice = _notice(FAMILIES[ALL_RIGHTS_RESERVED], rng)
        paragraphs.append((f"{negated_grant} {rights_notice}", ALL_RIGHTS_RESERVED))
        negative_examples = [
            _notice(unknown_family, rng),
            negated_grant,
            *mentions,
            rng.choice(_PROSE),
            *noise_texts,
        ]
        paragraphs += [
            (add_context(text, False), UNKNOWN) for text in negative_examples
        ]
    return paragraphs
