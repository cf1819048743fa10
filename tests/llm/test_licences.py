from shoplake.llm import licences


def test_sentences_and_rules(spark):
    mit = ("The above copyright notice and this permission notice shall be included in all\n"
           "copies or substantial portions of the Software.")
    texts = {
        1: "Words.\nLicensed under the Apache License, Version 2.0.",
        2: "A table without a stop\nReleased under the MIT License.\nMore.",
        3: "Licensed under CC BY-NC 4.0. Then: ALL RIGHTS RESERVED!",
        4: "This work is licensed under the GNU General Public License, version 3; or (at your "
           "option) any later version.",
        5: mit,
        6: "The word licence alone, all rights reserved by someone.",
        7: None, 8: "", 9: "w " * 100_000 + ". Licensed under CC BY 4.0",
        10: "Released under the MIT License. Released under the MIT License.",
        11: "Licensed under the Apache License, Version 2.0.\nYou may not use this file except in "
            "compliance with the License.",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()],
                                 "doc_id long, text string, rest string")
    got = {r.doc_id: r for r in licences.licences(docs).collect()}
    assert {i: r.licences for i, r in got.items()} == {
        1: ["Apache-2.0"], 2: ["MIT"], 3: ["CC-BY-NC-4.0", "All rights reserved"],
        4: ["GPL-3.0-or-later"], 5: [], 6: [], 7: [], 8: [], 9: ["CC-BY-4.0"], 10: ["MIT"],
        11: ["Apache-2.0"]}
    assert got[5].unmatched == ["mit-notice"] and got[11].unmatched == []
    assert got[10].sentences == ["mit-ref", "mit-ref"]


def test_every_rule_has_its_sentences(spark):
    known = set(licences.SENTENCES.values())
    assert all(set(ids) <= known for _, ids in licences.RULES)
    assert licences.licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_standard_notices(spark):
    gnu = ("# This program is free software{0} you can redistribute it and/or modify\n"
           "# it under the terms of the GNU {1}General Public License as published by\n"
           "# the Free Software Foundation{2} either version {3} of the License, or\n"
           "# (at your option) any later version.\n#\n# This program is distributed in the hope")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are "
           "permitted provided that the following conditions are met:\n\n"
           "1. Redistributions of source code must retain the above copyright notice, this\n"
           "   list of conditions and the following disclaimer.\n\n"
           "2. Redistributions in binary form must reproduce the above copyright notice,\n"
           "   this list of conditions and the following disclaimer in the documentation\n"
           "   and/or other materials provided with the distribution.\n\n")
    name = ("3. Neither the name of {} nor the names of its\n   contributors may be used to endorse "
            "or promote products derived from\n   this software without specific prior written "
            "permission.\n")
    notices = [
        (gnu.format(":", "", ",", 3), "GPL-3.0-or-later"),
        (gnu.format(";", "", ";", 2), "GPL-2.0-or-later"),
        (gnu.format(";", "Lesser ", ";", "2.1"), "LGPL-2.1-or-later"),
        (gnu.format(":", "Lesser ", ",", 3), "LGPL-3.0-or-later"),
        (gnu.format(":", "Affero ", ",", 3), "AGPL-3.0-or-later"),
        ("This program is free software; you can redistribute it and/or modify\nit under the terms "
         "of the GNU General Public License version 2 as\npublished by the Free Software "
         "Foundation.", "GPL-2.0-only"),
        (bsd, "BSD-2-Clause"),
        (bsd + name.format("the copyright holder"), "BSD-3-Clause"),
        (bsd + name.format("the University").replace("3. ", "3) "), "BSD-3-Clause"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If "
         "a copy of the MPL was not distributed with this\nfile, You can obtain one at "
         "https://mozilla.org/MPL/2.0/.", "MPL-2.0"),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or "
         "without fee is hereby granted, provided that the above\ncopyright notice and this "
         "permission notice appear in all copies.", "ISC"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
         "License.", "CC-BY-SA-4.0"),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(notices)],
                                 "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.licences(docs).collect()}
    assert [got[i] for i in range(len(notices))] == [[name] for _, name in notices]


def test_whole_licence_files(spark):
    mit = ("MIT License\n\nCopyright (c) 2020 Some One\n\nPermission is hereby granted, free of charge, "
           "to any person obtaining a copy\nof this software and associated documentation files (the "
           "\"Software\"), to deal\nin the Software without restriction, including without limitation "
           "the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
           "copies of the Software, and to permit persons to whom the Software is\nfurnished to do so, "
           "subject to the following conditions:\n\nThe above copyright notice and this permission "
           "notice shall be included in all\ncopies or substantial portions of the Software.\n")
    isc = ("ISC License\n\nCopyright (c) 2020, Some One\n\nPermission to use, copy, modify, and/or "
           "distribute this software for any\npurpose with or without fee is hereby granted, provided "
           "that the above\ncopyright notice and this permission notice appear in all copies.\n")
    padded = "   \n" + "Released under the" + " " * 5000 + "MIT License."
    commented = "".join(f" * {line}\n" for line in mit.splitlines())
    docs = spark.createDataFrame(list(enumerate([mit, isc, padded, commented])),
                                 "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.licences(docs).collect()}
    assert got == {0: ["MIT"], 1: ["ISC"], 2: ["MIT"], 3: ["MIT"]}
