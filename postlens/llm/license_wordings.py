"""Training phrases for the license scanner: family names, standard notices and negative examples."""

# Names and aliases used in notices, by license family.
NAMES = {
    "AGPL": [
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
        "AGPL",
    ],
    "Apache": [
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache-2.0",
    ],
    "BSD": [
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "BSD",
    ],
    "CC-BY": [
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ],
    "CC-BY-NC": [
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ],
    "CC-BY-ND": [
        "Creative Commons Attribution-NoDerivatives",
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
    ],
    "CC-BY-SA": [
        "Creative Commons Attribution-ShareAlike",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ],
    "EPL": ["Eclipse Public License", "EPL-2.0", "EPL-1.0"],
    "GFDL": ["GNU Free Documentation License", "GFDL-1.3"],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
        "GPL",
    ],
    "ISC": ["ISC License", "ISC"],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
        "LGPLv3",
        "LGPL",
    ],
    "MIT": ["MIT License", "Expat License", "MIT"],
    "MPL": [
        "Mozilla Public License",
        "Mozilla Public License, v. 2.0",
        "MPL-2.0",
        "MPL",
    ],
    "public-domain": [
        "CC0 1.0 Universal Public Domain Dedication",
        "CC0 1.0 Universal",
        "CC0-1.0",
        "CC0",
        "Unlicense",
    ],
}

# Excerpts from the published license texts and their recommended file headers.
NOTICES = {
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ],
    "GFDL": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "This work is in the public domain.",
    ],
}

# A license grant is a subject plus a verb phrase. Inserting a negation between them produces a negative example.
SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "Use of this source code is",
    "Text is",
    "All files are",
]
VERB_PHRASES = [
    "licensed under {}.",
    "licensed under a {}.",
    "licensed under the {}.",
    "released under the {}.",
    "published under the {}.",
    "available under the {}.",
    "provided under the {}.",
    "distributed under the terms of the {}.",
    "governed by the {}.",
    "covered by the {}.",
    "subject to the {}.",
]
NEGATIONS = ["not", "no longer", "never"]

# Other ways to declare a license, including headings.
GRANTS = [
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]
HEADINGS = ["{}", "The {}"]

# Spelling variants, all normalized to the first entry.
LICENSE_SPELLINGS = [
    "license",
    "licence",
    "licensed",
    "licenced",
    "licenses",
    "licences",
]

# Sentences that mention a license without granting it.
MENTIONS = [
    "What is the difference between this and the {}?",
    "The {} is popular among developers.",
    "We talked about the history of the {} yesterday.",
    "Many companies avoid the {}.",
    "I have never read the {}.",
    "Should I choose the {} for my next project?",
]

# Negative examples: licenses outside the known families, and unrelated uses of license keywords.
OTHER_NAMES = [
    "Artistic License 2.0",
    "Boost Software License",
    "Open Government Licence",
    "Open Font License, Version 1.1",
    "Server Side Public License",
    "zlib License",
    "same terms as the original",
    "end user license agreement",
]
HARD_NEGATIVES = [
    "She renewed her fishing license last week.",
    "The general public is welcome to attend.",
    "All human beings are born free and equal in dignity and rights.",
    "All seats are reserved.",
    "They studied software engineering at MIT.",
    "The site runs on an Apache server, version 2.4.",
    "Permission was granted to use the hall free of charge.",
    "The album was released under a new name.",
]
