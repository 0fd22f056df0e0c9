"""License names and notice templates for training the license classifier."""

# Common names and aliases for each license family.
LICENSE_NAMES = {
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache-2.0",
    ),
    "BSD": ("BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-style license"),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial 4.0 License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives 4.0 License",
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike 4.0 License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "ISC": ("ISC License",),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
    "MIT": ("MIT License", "MIT Licence", "Expat License"),
    "MPL": ("Mozilla Public License", "MPL-2.0"),
    "public-domain": ("CC0 1.0 Universal", "CC0", "Unlicense"),
    "proprietary": (),
}

# Distinctive sentences from each family's license text or standard header.
LICENSE_TEXTS = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " Affero General Public License as published by the Free Software Foundation",
    ),
    "Apache": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the"
        " License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        " distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and"
        " the following disclaimer",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU"
        " Lesser General Public License as published by the Free Software Foundation",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of"
        " the MPL was not distributed with this file, You can obtain one",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
}

# Notice sentences with a placeholder for the license name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}, version 2.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is distributed under the terms of the {}, version 3 or later.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Licenses outside the known families, used to train and calibrate the `unknown` class.
OTHER_LICENSE_NAMES = (
    "Academic Free License",
    "Artistic License 2.0",
    "Boost Software License",
    "Business Source License",
    "Common Development and Distribution License",
    "Eclipse Public License",
    "Educational Community License, Version 2.0",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "Open Database License",
    "Open Government Licence",
    "Open Software License 3.0",
    "SIL Open Font License",
    "Server Side Public License",
    "Universal Permissive License",
    "zlib License",
)

# Sentences that share vocabulary with license notices but are not notices.
HARD_NEGATIVES = (
    "She lost her driving license and had to take the bus to work.",
    "A fishing licence is available from the town hall for a fee.",
    "The pub is licensed to sell wine, and the doctor is licensed to practise in this state.",
    "The general public may not use the library without permission.",
    "They studied at MIT and later released a study of free software.",
    "The Apache server can be found in version 2 of the project.",
    "All seats are reserved, and human rights are protected by law.",
    "The prisoner was released under the terms of an agreement.",
    "This work is a creative copy of the source, published by the foundation.",
    "You can obtain the code and modify the file provided that the conditions are met.",
)
