"""Short licence notices by family, and paragraphs that only sound like one.

The notices are the usual wordings with which a work names its licence.
"""

NOTICES = {
    "gpl": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Released under the GPLv3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
        "Released under the AGPLv3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction.',
        'The software is provided "as is", without warranty of any kind, express or implied, including but not limited to '
        "the warranties of merchantability, fitness for a particular purpose and noninfringement.",
        "SPDX-License-Identifier: MIT",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        'The software is provided "as is" and the author disclaims all warranties with regard to this software including '
        "all implied warranties of merchantability and fitness.",
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        'This software is provided by the copyright holders and contributors "as is" and any express or implied warranties, '
        "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are "
        "disclaimed.",
        "This software is released under the 3-clause BSD License.",
        "Licensed under the BSD license.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License, version 1.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "boost": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Licensed under the Boost Software License 1.0.",
        "SPDX-License-Identifier: BSL-1.0",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Text is available under the Creative Commons Attribution License.",
    ),
    "cc-by-sa": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "Available under the Creative Commons Attribution-NonCommercial License.",
    ),
    "cc-by-nd": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ),
    "cc-by-nc-sa": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ),
    "cc-by-nc-nd": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work (CC0).",
        "This work is in the public domain.",
    ),
}

OTHER_PARAGRAPHS = (
    "You need a driving license to rent a car in most countries.",
    "The restaurant lost its license after the inspection and was closed for a month.",
    "The new version of the software was released in May and is free for schools.",
    "The general public is invited to the opening of the library on Friday.",
    "Under the terms of the contract, the work has to be finished by the end of the year.",
    "He works at the institute and wrote his first program at the age of ten.",
    "The foundation gives grants to people who study the history of the town.",
    "She was granted permission to build a house on the land of her parents.",
    "The source of the river lies in the mountains, and its binary star is seen above them.",
    "All rights of way across this field are closed during the harvest.",
    "The attribution of the painting to his pupil is still not certain.",
    "Copies of the report are available from the office free of charge.",
)
