"""License signatures: what each rule finds, how strong it is, and its keyword.

Patterns run over lower-cased words with one blank between them, so "Apache
License, Version 2.0" reads "apache license version 2 0".  A line holds a label, a
keyword that every match contains, and a regular expression, in which ``%`` stands
for the words between a name and its version.
"""

from __future__ import annotations

from typing import NamedTuple

# What stands between a license's name and its version number.
VERSION = r" licen[cs]e(?: v| version| ver)?"

# Every match has one of these, before or after words are set apart, or "cc by".
OPENERS = ("licen", "gpl", "spdx", "cc0", "creative", "clause", "domain", "reserved", "granted",
           "redistribution", "warranty", "confidential", "commercial", "openrail", "wtfpl", "attribution")

# Grants that name a license by its identifier; nothing overrides them.
TAGS = """
apache-2.0 | spdx | spdx license identifier apache 2 0
mit | spdx | spdx license identifier mit
mit-0 | spdx | spdx license identifier mit 0
isc | spdx | spdx license identifier isc
0bsd | spdx | spdx license identifier 0bsd
bsd-2-clause | spdx | spdx license identifier bsd 2 clause
bsd-3-clause | spdx | spdx license identifier bsd 3 clause
bsd-4-clause | spdx | spdx license identifier bsd 4 clause
gpl-2.0-only | spdx | spdx license identifier gpl 2 0(?: only)?
gpl-2.0-or-later | spdx | spdx license identifier gpl 2 0 or later
gpl-3.0-only | spdx | spdx license identifier gpl 3 0(?: only)?
gpl-3.0-or-later | spdx | spdx license identifier gpl 3 0 or later
lgpl-2.1-only | spdx | spdx license identifier lgpl 2 1(?: only)?
lgpl-2.1-or-later | spdx | spdx license identifier lgpl 2 1 or later
lgpl-3.0-only | spdx | spdx license identifier lgpl 3 0(?: only)?
lgpl-3.0-or-later | spdx | spdx license identifier lgpl 3 0 or later
agpl-3.0-only | spdx | spdx license identifier agpl 3 0(?: only)?
agpl-3.0-or-later | spdx | spdx license identifier agpl 3 0 or later
mpl-2.0 | spdx | spdx license identifier mpl 2 0
epl-1.0 | spdx | spdx license identifier epl 1 0
epl-2.0 | spdx | spdx license identifier epl 2 0
eupl-1.2 | spdx | spdx license identifier eupl 1 2
cddl-1.0 | spdx | spdx license identifier cddl 1 0
cddl-1.1 | spdx | spdx license identifier cddl 1 1
bsl-1.0 | spdx | spdx license identifier bsl 1 0
busl-1.1 | spdx | spdx license identifier busl 1 1
zlib | spdx | spdx license identifier zlib
unlicense | spdx | spdx license identifier unlicense
wtfpl | spdx | spdx license identifier wtfpl
artistic-2.0 | spdx | spdx license identifier artistic 2 0
postgresql | spdx | spdx license identifier postgresql
psf-2.0 | spdx | spdx license identifier (?:psf|python) 2 0
ofl-1.1 | spdx | spdx license identifier ofl 1 1
cc0-1.0 | spdx | spdx license identifier cc0 1 0
cc-by-3.0 | spdx | spdx license identifier cc by 3 0
cc-by-4.0 | spdx | spdx license identifier cc by 4 0
cc-by-sa-3.0 | spdx | spdx license identifier cc by sa 3 0
cc-by-sa-4.0 | spdx | spdx license identifier cc by sa 4 0
cc-by-nc-4.0 | spdx | spdx license identifier cc by nc 4 0
cc-by-nd-4.0 | spdx | spdx license identifier cc by nd 4 0
cc-by-nc-sa-4.0 | spdx | spdx license identifier cc by nc sa 4 0
cc-by-nc-nd-4.0 | spdx | spdx license identifier cc by nc nd 4 0
"""

# A license's full name with its version, or a sentence only its text has.
VERSIONED = """
apache-1.0 | apache | apache% 1 0
apache-1.1 | apache | apache(?: software)?% 1 1
apache-2.0 | apache | apache(?: software)?% 2(?: 0)?
apache-2.0 | apache | www apache org licenses license 2 0
apache-2.0 | apache | apache 2(?: 0)? licen[cs]ed?
gpl-1.0 | general | gnu general public% 1(?: 0)?
gpl-2.0-only | general | gnu general public% 2(?: 0)?(?: only)?
gpl-2.0-or-later | general | gnu general public% 2(?: 0)? or (?:at your option )?(?:any )?later(?: version)?
gpl-2.0-or-later | general | gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-2.0-only | gplv2 | (?:gnu )?gplv2(?: licen[cs]e)?
gpl-2.0-or-later | gpl | (?:gnu )?gpl 2 0 or later
gpl-3.0-only | general | gnu general public% 3(?: 0)?(?: only)?
gpl-3.0-or-later | general | gnu general public% 3(?: 0)? or (?:at your option )?(?:any )?later(?: version)?
gpl-3.0-or-later | general | gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-3.0-only | gplv3 | (?:gnu )?gplv3(?: licen[cs]e)?
gpl-3.0-or-later | gpl | (?:gnu )?gpl 3 0 or later
lgpl-2.0 | library | gnu library general public% 2(?: 0)?
lgpl-2.1-only | lesser | gnu lesser general public% 2 1(?: only)?
lgpl-2.1-or-later | lesser | gnu lesser general public% 2 1 or (?:any )?later(?: version)?
lgpl-2.1-only | lgplv2 | (?:gnu )?lgplv2(?: 1)?
lgpl-3.0-only | lesser | gnu lesser general public% 3(?: 0)?(?: only)?
lgpl-3.0-or-later | lesser | gnu lesser general public% 3(?: 0)? or (?:any )?later(?: version)?
lgpl-3.0-only | lgplv3 | (?:gnu )?lgplv3
agpl-1.0 | affero | affero general public% 1(?: 0)?
agpl-3.0-only | affero | (?:gnu )?affero general public% 3(?: 0)?(?: only)?
agpl-3.0-or-later | affero | (?:gnu )?affero general public% 3(?: 0)? or (?:any )?later(?: version)?
agpl-3.0-only | agplv3 | (?:gnu )?agplv3
gfdl-1.1 | documentation | gnu free documentation% 1 1
gfdl-1.2 | documentation | gnu free documentation% 1 2
gfdl-1.3 | documentation | gnu free documentation% 1 3
mpl-1.0 | mozilla | mozilla public% 1 0
mpl-1.1 | mozilla | mozilla public% 1 1
mpl-2.0 | mozilla | mozilla public% 2 0
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
epl-1.0 | eclipse | eclipse public% 1 0
epl-2.0 | eclipse | eclipse public% 2 0
edl-1.0 | eclipse | eclipse distribution% 1 0
eupl-1.1 | european | european union public% 1 1
eupl-1.2 | european | european union public% 1 2
cddl-1.0 | development | common development and distribution% 1 0
cddl-1.1 | development | common development and distribution% 1 1
cpl-1.0 | common | common public% 1 0
ipl-1.0 | ibm | ibm public% 1 0
bsl-1.0 | boost | boost software% 1 0
busl-1.1 | business | business source% 1 1
sspl-1.0 | server | server side public% 1
elastic-2.0 | elastic | elastic% 2(?: 0)?
osl-3.0 | open | open software% 3 0
afl-3.0 | academic | academic free% 3 0
afl-2.1 | academic | academic free% 2 1
apsl-2.0 | apple | apple public source% 2 0
artistic-1.0 | artistic | artistic% 1 0
artistic-2.0 | artistic | artistic% 2 0
ofl-1.0 | font | sil open font% 1 0
ofl-1.1 | font | sil open font% 1 1
php-3.01 | php | php% 3 01
zpl-2.1 | zope | zope public% 2 1
psf-2.0 | python | python software foundation% 2
lppl-1.3c | latex | latex project public% 1 3c?
odbl-1.0 | database | open database% 1 0
odc-by-1.0 | commons | open data commons attribution% 1 0
pddl-1.0 | commons | open data commons public domain dedication and license
ms-pl | microsoft | microsoft public license(?: ms pl)?
ms-rl | microsoft | microsoft reciprocal license(?: ms rl)?
cecill-2.1 | cecill | cecill% 2 1
cecill-b | cecill | cecill b license
cecill-c | cecill | cecill c license
ogl-uk-3.0 | government | open government% 3 0
openrail-m | responsible | (?:open )?responsible ai license
llama2 | llama | llama 2 community license
llama3 | llama | llama 3 community license
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | creative | creative commons zero(?: v)?(?: 1 0)?(?: universal)?
cc-by-1.0 | cc | cc by 1 0
cc-by-2.0 | cc | cc by 2 0
cc-by-2.5 | cc | cc by 2 5
cc-by-3.0 | cc | cc by 3 0(?: unported)?
cc-by-4.0 | cc | cc by 4 0(?: international)?
cc-by-sa-2.0 | cc | cc by sa 2 0
cc-by-sa-2.5 | cc | cc by sa 2 5
cc-by-sa-3.0 | cc | cc by sa 3 0(?: unported)?
cc-by-sa-4.0 | cc | cc by sa 4 0(?: international)?
cc-by-nc-2.0 | cc | cc by nc 2 0
cc-by-nc-3.0 | cc | cc by nc 3 0(?: unported)?
cc-by-nc-4.0 | cc | cc by nc 4 0(?: international)?
cc-by-nd-3.0 | cc | cc by nd 3 0(?: unported)?
cc-by-nd-4.0 | cc | cc by nd 4 0(?: international)?
cc-by-nc-sa-3.0 | cc | cc by nc sa 3 0(?: unported)?
cc-by-nc-sa-4.0 | cc | cc by nc sa 4 0(?: international)?
cc-by-nc-nd-3.0 | cc | cc by nc nd 3 0(?: unported)?
cc-by-nc-nd-4.0 | cc | cc by nc nd 4 0(?: international)?
cc-by-3.0 | attribution | creative commons attribution 3 0(?: unported)?(?: licen[cs]e)?
cc-by-4.0 | attribution | creative commons attribution 4 0(?: international)?(?: public)?(?: licen[cs]e)?
cc-by-sa-3.0 | sharealike | creative commons attribution sharealike 3 0(?: unported)?(?: licen[cs]e)?
cc-by-sa-4.0 | sharealike | creative commons attribution sharealike 4 0(?: international)?(?: public)?(?: licen[cs]e)?
cc-by-nc-3.0 | noncommercial | creative commons attribution noncommercial 3 0(?: unported)?(?: licen[cs]e)?
cc-by-nc-4.0 | noncommercial | creative commons attribution noncommercial 4 0(?: international)?(?: public)?(?: licen[cs]e)?
cc-by-nd-4.0 | noderivatives | creative commons attribution noderivatives 4 0(?: international)?(?: public)?(?: licen[cs]e)?
cc-by-nc-sa-4.0 | noncommercial | creative commons attribution noncommercial sharealike 4 0(?: international)?(?: public)?(?: licen[cs]e)?
cc-by-nc-nd-4.0 | noncommercial | creative commons attribution noncommercial noderivatives 4 0(?: international)?(?: public)?(?: licen[cs]e)?
cc-by-4.0 | creativecommons | creativecommons org licenses by 4 0
cc-by-3.0 | creativecommons | creativecommons org licenses by 3 0
cc-by-sa-4.0 | creativecommons | creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | creativecommons | creativecommons org licenses by sa 3 0
cc-by-nc-4.0 | creativecommons | creativecommons org licenses by nc 4 0
cc-by-nd-4.0 | creativecommons | creativecommons org licenses by nd 4 0
cc-by-nc-sa-4.0 | creativecommons | creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-4.0 | creativecommons | creativecommons org licenses by nc nd 4 0
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
bsd-2-clause | clause | (?:2|two) clause bsd(?: license)?
bsd-2-clause | simplified | simplified bsd license
bsd-2-clause | freebsd | freebsd license
bsd-3-clause | clause | (?:3|three) clause bsd(?: license)?
bsd-3-clause | bsd | (?:new|modified|revised) or (?:new|modified|revised) bsd license
bsd-3-clause | revised | revised bsd license
bsd-3-clause | modified | modified bsd license
bsd-4-clause | clause | (?:4|four) clause bsd(?: license)?
bsd-4-clause | original | original bsd license
0bsd | zero | zero clause bsd(?: license)?
mit | granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
isc | granted | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
unlicense | unencumbered | free and unencumbered software released into the public domain
zlib | warranty | this software is provided as is without any express or implied warranty in no event will the authors be held liable
wtfpl | want | do what the fuck you want to public license
"""

# A license's name without a version.
NAMED = """
mit-0 | attribution | mit no attribution(?: license)?
mit | expat | expat license
mit | licensed | licensed under (?:the )?mit
x11 | x11 | x11 license
isc | isc | isc license
apache | apache | apache software license
apache | apache | apache licensed
bsd | bsd | bsd(?: style)? licen[cs]ed?
bsd | berkeley | berkeley software distribution license
gpl | gpl | (?:gnu )?gpl licen[cs]ed?
gpl | gpl | (?:under|of) the (?:gnu )?gpl
gpl | general | gnu general public licence
lgpl | lesser | (?:gnu )?lesser general public licen[cs]e
lgpl | library | (?:gnu )?library general public licen[cs]e
lgpl | lgpl | (?:gnu )?lgpl(?: licen[cs]ed?)?
agpl | affero | (?:gnu )?affero general public licen[cs]e
agpl | agpl | (?:gnu )?agpl(?: licen[cs]ed?)?
gfdl | documentation | gnu free documentation licen[cs]e
mpl | mozilla | mozilla public licen[cs]e
epl | eclipse | eclipse public licen[cs]e
eupl | european | european union public licen[cs]e
cddl | development | common development and distribution licen[cs]e
cpl | common | common public licen[cs]e
bsl | boost | boost software licen[cs]e
busl | business | business source licen[cs]e
sspl | server | server side public licen[cs]e
elastic | elastic | elastic licen[cs]e
osl | open | open software licen[cs]e
afl | academic | academic free licen[cs]e
apsl | apple | apple public source licen[cs]e
artistic | artistic | (?:perl )?artistic licen[cs]e
ofl | font | (?:sil )?open font licen[cs]e
php | php | php licen[cs]e
psf | python | python (?:software foundation )?licen[cs]e
ruby | ruby | ruby licen[cs]e
zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e
openssl | openssl | openssl licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
curl | curl | curl licen[cs]e
ncsa | illinois | university of illinois ncsa open source licen[cs]e
vim | vim | vim licen[cs]e
zpl | zope | zope public licen[cs]e
lppl | latex | latex project public licen[cs]e
w3c | w3c | w3c software(?: notice and)? licen[cs]e
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl(?: licen[cs]e)?
beerware | beer | beer ?ware licen[cs]e
json | json | json licen[cs]e
odbl | database | open database licen[cs]e
ogl | government | open government licen[cs]e
cecill | cecill | cecill licen[cs]e
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?(?: licen[cs]e)?
cc-by-sa | cc | cc by sa
cc-by-nc | cc | cc by nc
cc-by-nd | cc | cc by nd
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc-nd | cc | cc by nc nd
cc-by | attribution | creative commons attribution(?: licen[cs]e)?
cc-by-sa | alike | creative commons attribution share ?alike(?: licen[cs]e)?
cc-by-nc | commercial | creative commons attribution non ?commercial(?: licen[cs]e)?
cc-by-nd | deriv | creative commons attribution no ?deriv(?:ative)?s?(?: licen[cs]e)?
"""

# Signs of terms that name no license.
HINTS = """
creative-commons | creative | creative commons(?: licen[cs]e)?
public-domain | domain | (?:in|into|to) the public domain
public-domain | dedicated | dedicated to the public domain
proprietary | reserved | all rights reserved
proprietary | proprietary | proprietary licen[cs]e
proprietary | confidential | confidential and proprietary
commercial | commercial | commercial licen[cs]e
non-commercial | commercial | for non commercial use only
copyleft | copyleft | copyleft licen[cs]e
open-source | source | open source licen[cs]e
free-software | free | free software licen[cs]e
dual | dual | dual licensed
license-file | license | see (?:the )?license(?: file)? for details
license-notice | licensed | licensed under(?: the)?
"""

# Phrases counted on their own, wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


class Rule(NamedTuple):
    priority: int  # 1 is the strongest
    label: str
    keyword: str
    pattern: str
    phrase: bool


PRIORITIES = 4


def rules() -> list[Rule]:
    """All rules, the strongest first."""
    found = []
    for priority, lines in enumerate((TAGS, VERSIONED, NAMED, HINTS), 1):
        for line in lines.strip().splitlines():
            label, keyword, pattern = (part.strip() for part in line.split(" | "))
            found.append(Rule(priority, label, keyword, pattern.replace("%", VERSION), False))
        if priority == 3:
            found += [Rule(3, label, phrase.split()[0], phrase, True) for phrase, label in PHRASES.items()]
    return found
