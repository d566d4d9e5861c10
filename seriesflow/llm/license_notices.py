"""Training and reference texts for the licence classifier."""

# Published notices, key clauses and common short forms for each licence family.
TEMPLATES = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
        "licensed under the GNU Affero General Public License",
        "released under the GNU AGPL",
        "SPDX-License-Identifier: AGPL",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
        "licensed under the Apache License",
        "SPDX-License-Identifier: Apache",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "distributed under the BSD License",
        "SPDX-License-Identifier: BSD",
    ),
    "CC-BY": (
        "licensed under a Creative Commons Attribution 4.0 International License",
        "distributed under the terms of the Creative Commons Attribution License",
        "licensed under CC BY",
    ),
    "CC-BY-NC": (
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License",
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "licensed under CC BY-NC",
        "licensed under CC BY-NC-SA",
        "licensed under CC BY-NC-ND",
    ),
    "CC-BY-ND": (
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "licensed under CC BY-ND",
    ),
    "CC-BY-SA": (
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "available under the Creative Commons Attribution-ShareAlike License",
        "licensed under CC BY-SA",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        "licensed under the GNU General Public License",
        "released under the GNU GPL",
        "SPDX-License-Identifier: GPL",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "licensed under the ISC License",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
        "licensed under the GNU Lesser General Public License",
        "released under the GNU LGPL",
        "SPDX-License-Identifier: LGPL",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        "licensed under the MIT License",
        "distributed under the terms of the MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "licensed under the Mozilla Public License",
        "SPDX-License-Identifier: MPL",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "dedicated to the public domain",
        "marked with CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0",
    ),
}

# Examples of the unknown class that resemble a notice: other licences and incidental mentions.
HARD_NEGATIVES = (
    "Licensed under the Eclipse Public License, Version 2.0.",
    "Licensed under the European Union Public Licence.",
    "Licensed under the Open Government Licence.",
    "Licensed under the Business Source License.",
    "This work is licensed under the Open Database License.",
    "This font is licensed under the SIL Open Font License, Version 1.1.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Distributed under the terms of the Common Development and Distribution License.",
    "Released under the Artistic License.",
    "Released under the GNU Free Documentation License.",
    "Available under the zlib License.",
    "SPDX-License-Identifier: EPL-2.0",
    "SPDX-License-Identifier: Zlib",
    "SPDX-License-Identifier: OFL-1.1",
    "The restaurant is licensed under the state liquor act.",
    "You may not drive on a public road without a license.",
    "The terms of the agreement were published by the foundation.",
    "Permission is granted to any person with a ticket, free of charge.",
    "All seats are reserved, and the rights were sold in the spring.",
    "The general public is welcome at the MIT open day.",
    "The Apache web server is free software, and version 2.0 was released long ago.",
    "Creative Commons is an international organisation.",
    "Mozilla released the source code of its browser to the public.",
    "The GNU project and the BSD systems share some of their software.",
    "Much of this work concerns the public domain and copyright law.",
    "Copy this file, modify it and use it with any program.",
)

# Phrases that co-occur with notices of every licence family and so have no predictive value.
NEUTRAL_PHRASES = (
    "Copyright (c) 2020 The Authors.",
    "This work is",
    "This software is released",
    "The source code is available",
    "This project is distributed",
    "version 3",
    "Version 2.0",
    "4.0 International",
    "or any later version",
    "See the LICENSE file for the terms.",
)
