"""Signatures of software, data and content licences, in order of precedence.

A line holds a label, a keyword and a regular expression over lower-case words that are separated by one
space; every match holds the keyword. Within a tier, earlier lines outrank later ones. Labels follow the usual
short names, without a version where the terms hardly differ between versions.
"""

#: Phrases that are counted wherever they stand and that nothing suppresses.
PHRASES = r"""
mit            mit      under the mit license
apache-2       apache   apache license version 2
cc-by-nc       nc       cc by nc
"""

#: Sentences that only the licence itself contains.
TEXTS = r"""
mit-0          sublicense     permission is hereby granted free of charge to any person obtaining a copy of this software (?:\S+ ){20,45}?sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
json           evil           the software shall be used for good not evil
mit            sublicense     (?:permission is hereby granted free of charge (?:\S+ ){10,60}?)?to use copy modify merge publish distribute sublicense and or sell copies of the software
x11            advertising    except as contained in this notice the name of the x consortium shall not be used in advertising
curl           copyright      except as contained in this notice the name of a copyright holder shall not be used
ncsa           with           deal with the software without restriction including without limitation the rights to use
isc            fee            permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided
0bsd           fee            permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
hpnd           fee            permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?without fee is hereby granted
postgresql     fee            permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
bsd-4-clause   advertising    all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause   endorse        neither the names? of (?:\S+ ){1,12}?may be used to endorse or promote products derived from this software
bsd-2-clause   redistributions  redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation
bsd-2-clause   redistribution   redistribution and use in source and binary forms with or without modification are permitted
apache-2       perpetual      each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-2       compliance     you may not use this file except in compliance with the license
apache-1.1     apache         this product includes software developed by the apache software foundation
agpl-3.0       interacting    all users interacting with it remotely through a computer network
gpl-3.0        tivoization    protecting users (?:\S+ ){0,6}?tivoization
gpl-3.0        copyleft       the gnu general public license is a free copyleft license for software and other kinds of works
gpl-2.0        freedom        the licenses for most software are designed to take away your freedom to share and change it
lgpl-2.1       lesser         this is the first released version of the lesser gpl
lgpl-2.1       library        a work that uses the library in isolation is not a derivative work of the library
mpl-2.0        obtain         if a copy of the mpl was not distributed with this file you can obtain one
mpl-2.0        subject        this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1        subject        the contents of this file are subject to the mozilla public license version 1 1
epl-2.0        accompanying   the accompanying program is provided under the terms of this eclipse public license
cddl-1.0       subject        the contents of this file are subject to the terms of the common development and distribution license
unlicense      unencumbered   this is free and unencumbered software released into the public domain
unlicense      unencumbered   free and unencumbered software
wtfpl          want           you just do what the fuck you want to
zlib           misrepresented   the origin of this software must not be misrepresented you must not claim that you wrote the original software
libpng         png            the png reference library is supplied as is
bsl-1.0        accompanying   obtaining a copy of the software and accompanying documentation covered by this license
artistic-2.0   establishes    this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed
psf-2.0        psf            psf hereby grants licensee a nonexclusive royalty free world wide license
openssl        openssl        this product includes software developed by the openssl project
ijg            jpeg           this software is based in part on the work of the independent jpeg group
ftl            freetype       portions of this software are copyright (?:\S+ ){0,4}?the freetype project
icu            icu            icu license icu 1 8 1 and later
ofl-1.1        font           the font software may be modified altered or added to
gfdl           invariant      with no invariant sections no front cover texts and no back cover texts
odbl-1.0       database       any rights in individual contents of the database are licensed under the database contents license
cc0            waives         affirmer hereby overtly fully permanently irrevocably and unconditionally waives
cc-by          creative       creative commons attribution 4 0 international public license
sspl-1.0       service        making the functionality of the program or modified version available to third parties as a service
busl-1.1       change         on the change date or the fourth anniversary of the first publicly available distribution
elastic-2.0    managed        you may not provide the software to third parties as a hosted or managed service
commons-clause   sell           the grant of rights under the license will not include and the license does not grant to you the right to sell the software
openrail       behavioral     use based restrictions (?:\S+ ){0,40}?behavioral
beerware       beer           you can buy me a beer in return
upl-1.0        piece          any piece of software and or hardware listed in the larger ?works txt file
blueoak-1.0.0  contributor    each contributor licenses you to do everything with this software that would otherwise infringe
ecl-2.0        educational    educational community license version 2 0 (?:\S+ ){0,40}?you may not use this file
lppl-1.3       latex          this work may be distributed and or modified under the conditions of the latex project public license
vim            vim            there are no restrictions on distributing unmodified copies of vim
ruby           ruby           ruby is copyrighted free software
bzip2          misrepresented   the origin of this software must not be misrepresented (?:\S+ ){10,30}?if you use this software in a product an acknowledgment
unicode        unicode        unicode data files include all data files under the directories
w3c            w3c            by obtaining using and or copying this work you (?:\S+ ){20,60}?w3c
"""

#: Machine-readable tags.
TAGS = r"""
agpl-3.0       spdx     spdx license identifier agpl 3 0(?: only| or later)?
lgpl-3.0       spdx     spdx license identifier lgpl 3 0(?: only| or later)?
lgpl-2.1       spdx     spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-2.0       spdx     spdx license identifier lgpl 2 0(?: only| or later)?
gpl-3.0        spdx     spdx license identifier gpl 3 0(?: only| or later)?
gpl-2.0        spdx     spdx license identifier gpl 2 0(?: only| or later)?
mit-0          spdx     spdx license identifier mit 0
mit            spdx     spdx license identifier mit
apache-2       spdx     spdx license identifier apache 2 0
apache-1.1     spdx     spdx license identifier apache 1 1
bsd-2-clause   spdx     spdx license identifier bsd 2 clause
bsd-3-clause   spdx     spdx license identifier bsd 3 clause
bsd-4-clause   spdx     spdx license identifier bsd 4 clause
0bsd           spdx     spdx license identifier 0bsd
isc            spdx     spdx license identifier isc
mpl-2.0        spdx     spdx license identifier mpl 2 0
mpl-1.1        spdx     spdx license identifier mpl 1 1
epl-2.0        spdx     spdx license identifier epl 2 0
epl-1.0        spdx     spdx license identifier epl 1 0
cddl-1.0       spdx     spdx license identifier cddl 1 [01]
cc0            spdx     spdx license identifier cc0 1 0
cc-by-nc-sa    spdx     spdx license identifier cc by nc sa \d \d
cc-by-nc-nd    spdx     spdx license identifier cc by nc nd \d \d
cc-by-nc       spdx     spdx license identifier cc by nc \d \d
cc-by-sa       spdx     spdx license identifier cc by sa \d \d
cc-by-nd       spdx     spdx license identifier cc by nd \d \d
cc-by          spdx     spdx license identifier cc by \d \d
unlicense      spdx     spdx license identifier unlicense
wtfpl          spdx     spdx license identifier wtfpl
zlib           spdx     spdx license identifier zlib
bsl-1.0        spdx     spdx license identifier bsl 1 0
busl-1.1       spdx     spdx license identifier busl 1 1
artistic-2.0   spdx     spdx license identifier artistic 2 0
postgresql     spdx     spdx license identifier postgresql
ofl-1.1        spdx     spdx license identifier ofl 1 1
eupl-1.2       spdx     spdx license identifier eupl 1 2
"""

#: Grants and full names with their version.
TITLES = r"""
agpl-3.0       affero     (?:gnu )?affero general public license(?: as published by the free software foundation)?(?: either)?(?: version | v ?| )3(?: 0)?
lgpl-3.0       lesser     (?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)?(?: version | v ?| )3(?: 0)?
lgpl-2.1       lesser     (?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)?(?: version | v ?| )2 1
lgpl-2.0       library    (?:gnu )?library general public license(?: as published by the free software foundation)?(?: either)?(?: version | v ?| )2(?: 0)?
gpl-3.0        general    (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)?(?: version | v ?| )3(?: 0)?
gpl-2.0        general    (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)?(?: version | v ?| )2(?: 0)?
gpl-1.0        general    (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)?(?: version | v ?| )1(?: 0)?
agpl-3.0       agpl       (?:gnu )?agpl(?: version | v ?| )3(?: 0)?
lgpl-3.0       lgpl       (?:gnu )?lgpl(?: version | v ?| )3(?: 0)?
lgpl-2.1       lgpl       (?:gnu )?lgpl(?: version | v ?| )2 1
gpl-3.0        gpl        (?:gnu )?gpl(?: version | v ?| )3(?: 0)?
gpl-2.0        gpl        (?:gnu )?gpl(?: version | v ?| )2(?: 0)?
mpl-2.0        mpl        mpl(?: version | v ?| )2 0
gfdl           documentation  (?:gnu )?free documentation license(?: version | v ?| )1 [123]
apache-2       apache     (?:(?:licensed|released|distributed|available) under the )?apache (?:software )?licen[cs]e(?: version | v ?| )2(?: 0)?
apache-2       apache     (?:(?:licensed|released|distributed|available) under )?apache 2 0
apache-1.1     apache     apache (?:software )?licen[cs]e(?: version | v ?| )1 1
mit-0          attribution    mit no attribution
mit            mit        (?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?mit(?: licen[cs]e)?
mit            expat      (?:the )?expat licen[cs]e
bsd-2-clause   bsd        (?:the )?(?:simplified|2 clause|two clause|freebsd) bsd(?: style)?(?: licen[cs]e)?
bsd-2-clause   clause     bsd (?:2|two) clause(?: licen[cs]e)?
bsd-3-clause   bsd        (?:the )?(?:new|modified|revised|3 clause|three clause) bsd(?: style)?(?: licen[cs]e)?
bsd-3-clause   clause     bsd (?:3|three) clause(?: licen[cs]e)?
bsd-4-clause   bsd        (?:the )?(?:original|old|4 clause|four clause) bsd(?: licen[cs]e)?
bsd-4-clause   clause     bsd (?:4|four) clause(?: licen[cs]e)?
0bsd           clause     zero clause bsd(?: licen[cs]e)?
mpl-2.0        mozilla    mozilla public licen[cs]e(?: version | v ?| )2(?: 0)?
mpl-1.1        mozilla    mozilla public licen[cs]e(?: version | v ?| )1 1
mpl-1.0        mozilla    mozilla public licen[cs]e(?: version | v ?| )1 0
epl-2.0        eclipse    eclipse public licen[cs]e(?: version | v ?| )2(?: 0)?
epl-1.0        eclipse    eclipse public licen[cs]e(?: version | v ?| )1(?: 0)?
edl-1.0        eclipse    eclipse distribution licen[cs]e(?: version | v ?| )1(?: 0)?
cddl-1.1       development    common development and distribution licen[cs]e(?: cddl)?(?: version | v ?| )1 1
cddl-1.0       development    common development and distribution licen[cs]e(?: cddl)?(?: version | v ?| )1 0
cpl-1.0        common     common public licen[cs]e(?: version | v ?| )1 0
ipl-1.0        ibm        ibm public licen[cs]e(?: version | v ?| )1 0
cpal-1.0       attribution    common public attribution licen[cs]e(?: version | v ?| )1 0
eupl-1.2       european   european union public licen[cs]e(?: version | v ?| )1 2
eupl-1.1       european   european union public licen[cs]e(?: version | v ?| )1 1
cecill-2.1     cecill     cecill(?: free software licen[cs]e)?(?: agreement)?(?: version | v ?| )2 1
cecill-b       cecill     cecill b
cecill-c       cecill     cecill c
osl-3.0        open       open software licen[cs]e(?: version | v ?| )3 0
afl-3.0        academic   academic free licen[cs]e(?: version | v ?| )3 0
afl-2.1        academic   academic free licen[cs]e(?: version | v ?| )2 1
artistic-2.0   artistic   artistic licen[cs]e(?: version | v ?| )2(?: 0)?
artistic-1.0   artistic   artistic licen[cs]e(?: version | v ?| )1(?: 0)?
bsl-1.0        boost      boost software licen[cs]e(?: version | v ?| )1(?: 0)?
busl-1.1       business   business source licen[cs]e(?: version | v ?| )1 1
sspl-1.0       server     server side public licen[cs]e(?: version | v ?| )1
elastic-2.0    elastic    elastic licen[cs]e(?: version | v ?| )2(?: 0)?
upl-1.0        universal  universal permissive licen[cs]e(?: version | v ?| )1 0
zpl-2.1        zope       zope public licen[cs]e(?: version | v ?| )2 1
php-3.01       php        php licen[cs]e(?: version | v ?| )3 01
python-2.0     python     python(?: software foundation)? licen[cs]e(?: version | v ?| )2
lppl-1.3       latex      latex project public licen[cs]e(?: version | v ?| )1 3c?
ofl-1.1        sil        sil open font licen[cs]e(?: version | v ?| )1 1
ecl-2.0        educational    educational community licen[cs]e(?: version | v ?| )2 0
mulanpsl-2.0   mulan      mulan psl v2
blueoak-1.0.0  oak        blue oak model licen[cs]e(?: 1 0 0)?
rpl-1.5        reciprocal     reciprocal public licen[cs]e(?: version | v ?| )1 5
apsl-2.0       apple      apple public source licen[cs]e(?: version | v ?| )2 0
nasa-1.3       nasa       nasa open source agreement(?: version | v ?| )1 3
ms-pl          microsoft  microsoft public licen[cs]e(?: ms pl)?
ms-rl          microsoft  microsoft reciprocal licen[cs]e(?: ms rl)?
odbl-1.0       database   open (?:data commons open )?database licen[cs]e(?: odbl)?(?:(?: version | v ?| )1 0)?
odc-by-1.0     commons    open data commons attribution licen[cs]e(?:(?: version | v ?| )1 0)?
pddl-1.0       dedication public domain dedication and licen[cs]e(?: pddl)?(?:(?: version | v ?| )1 0)?
ogl-uk-3.0     government open government licen[cs]e(?: version | v ?| )3(?: 0)?
cc0            cc0        (?:creative commons )?(?:cc )?cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc-by-nc-sa    nc         cc by nc sa(?: \d \d)?
cc-by-nc-nd    nc         cc by nc nd(?: \d \d)?
cc-by-nc       nc         cc by nc(?: \d \d)?
cc-by-sa       sa         cc by sa(?: \d \d)?
cc-by-nd       nd         cc by nd(?: \d \d)?
cc-by          cc         cc by(?: \d \d)
cc-by-nc-sa    noncommercial  (?:creative commons )?attribution noncommercial share ?alike(?: \d \d)?(?: (?:international|unported))?
cc-by-nc-nd    noncommercial  (?:creative commons )?attribution noncommercial no ?deriv(?:ative)?s(?: \d \d)?(?: (?:international|unported))?
cc-by-nc       noncommercial  (?:creative commons )?attribution noncommercial(?: \d \d)?(?: (?:international|unported))?
cc-by-nc       commercial     (?:creative commons )?attribution non commercial(?: \d \d)?(?: (?:international|unported))?
cc-by-sa       attribution    (?:creative commons )?attribution share ?alike(?: \d \d)?(?: (?:international|unported))?
cc-by-nd       attribution    (?:creative commons )?attribution no ?deriv(?:ative)?s(?: \d \d)?(?: (?:international|unported))?
cc-by          creative       creative commons attribution(?: \d \d)?(?: (?:international|unported))?
cc-by-nc-sa    creativecommons    creativecommons org licenses by nc sa(?: \d \d)?
cc-by-nc-nd    creativecommons    creativecommons org licenses by nc nd(?: \d \d)?
cc-by-nc       creativecommons    creativecommons org licenses by nc(?: \d \d)?
cc-by-sa       creativecommons    creativecommons org licenses by sa(?: \d \d)?
cc-by-nd       creativecommons    creativecommons org licenses by nd(?: \d \d)?
cc-by          creativecommons    creativecommons org licenses by(?: \d \d)?
cc0            creativecommons    creativecommons org publicdomain zero(?: \d \d)?
llama          llama      llama \d(?: \d)? community licen[cs]e(?: agreement)?
openrail       openrail   (?:creativeml |bigscience )?openrail(?: m)?(?: licen[cs]e)?
openrail       rail       (?:creativeml |bigscience )?open rail(?: m)?(?: licen[cs]e)?
gemma          gemma      gemma terms of use
polyform-nc    polyform   polyform noncommercial licen[cs]e(?: 1 0 0)?
polyform-sb    polyform   polyform small business licen[cs]e(?: 1 0 0)?
"""

#: Names without a version, short forms and web addresses.
NAMES = r"""
agpl           affero     (?:gnu )?affero general public licen[cs]e
lgpl           lesser     (?:gnu )?lesser general public licen[cs]e
lgpl           library    (?:gnu )?library general public licen[cs]e
gpl            general    (?:gnu )?general public licen[cs]e
agpl-3.0       agplv3     agplv3
lgpl-3.0       lgplv3     lgplv3
gpl-3.0        gplv3      gplv3
gpl-2.0        gplv2      gplv2
agpl           agpl       (?:gnu )?agpl
lgpl           lgpl       (?:gnu )?lgpl
gpl            gpl        (?:gnu )?gpl
gfdl           gfdl       (?:gnu )?gfdl
gpl            gnu        gnu org licenses gpl(?: html| txt)?
apache-2       apache     apache org licenses license 2 0(?: html| txt)?
mit            opensource     opensource org licenses mit(?: license)?(?: php| html)?
bsd            opensource     opensource org licenses bsd(?: license)?(?: php| html)?
mpl-2.0        mozilla    mozilla org (?:en us )?mpl 2 0
mit            mit        (?:the )?mit licen[cs]ed?
x11            x11        (?:the )?x11 licen[cs]e
apache         apache     (?:the )?apache (?:software )?licen[cs]ed?
bsd            bsd        (?:the )?bsd(?: style)? licen[cs]ed?
isc            isc        (?:the )?isc licen[cs]ed?
mpl            mozilla    (?:the )?mozilla public licen[cs]e
epl            eclipse    (?:the )?eclipse public licen[cs]e
cddl           cddl       cddl
eupl           eupl       eupl
artistic       artistic   (?:the )?artistic licen[cs]e
zlib           zlib       (?:the )?zlib(?: libpng)? licen[cs]e
bsl-1.0        boost      (?:the )?boost software licen[cs]e
psf-2.0        python     (?:the )?python software foundation licen[cs]e
php            php        (?:the )?php licen[cs]e
postgresql     postgresql     (?:the )?postgresql licen[cs]e
openssl        openssl    (?:the )?openssl licen[cs]e
vim            vim        (?:the )?vim licen[cs]e
ruby           ruby       (?:the )?ruby licen[cs]e
ofl            font       (?:the )?(?:sil )?open font licen[cs]e
odbl           odbl       odbl
wtfpl          wtfpl      wtfpl
unlicense      unlicense  (?:the )?unlicense
beerware       beerware   beerware(?: licen[cs]e)?
sleepycat      sleepycat  (?:the )?sleepycat licen[cs]e
qpl            public     q public licen[cs]e
ogl            government (?:the )?open government licen[cs]e
creative-commons  creative    creative commons(?: licen[cs]ed?)?
"""

#: Statements about rights that name no licence.
NOTICES = r"""
public-domain  domain     (?:released|placed|dedicated|donated)(?: in)?(?: to)? the public domain
public-domain  domain     (?:this|the) (?:work|file|code|software|text) is (?:in )?(?:the )?public domain
proprietary    reserved   (?:copyright (?:\S+ ){1,8}?)?all rights reserved
proprietary    reproduced no part of this (?:\S+ ){1,4}?may be reproduced
proprietary    proprietary    (?:confidential and proprietary|proprietary and confidential)
proprietary    redistribute   (?:do not|you may not) (?:copy or )?redistribute
other          license    see (?:the )?(?:accompanying |attached )?license(?: file| txt| md)? for (?:details|more information|the full text|licensing)
other          licensed   licensed under (?:the )?(?:same )?(?:terms|license)
"""

#: Tiers in order of precedence, with how sure a match of each makes a licence.
TIERS = [("phrase", 0.9, PHRASES), ("text", 1.0, TEXTS), ("tag", 1.0, TAGS), ("title", 0.8, TITLES), ("name", 0.6, NAMES), ("notice", 0.3, NOTICES)]
