"""Neighbouring licences are told apart, in lines of their own and within longer ones."""

from ordercraft.llm import license_scan
from tests.llm.samples import odd_rows, prose

LONG = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
        "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
NOTICES = [
    ("GPL-2.0-or-later", LONG.format("General Public License", "2")), ("GPL-3.0-or-later", LONG.format("General Public License", "3")),
    ("AGPL-3.0-or-later", LONG.format("Affero General Public License", "3")), ("LGPL-2.1-or-later", LONG.format("Lesser General Public License", "2.1")),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-2.1-only", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("GPL-3.0-or-later", "This work is licensed under the GNU General Public License, version 3 or later."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."), ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."), ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
]
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"


def test_neighbouring_licences(spark):
    rows = [(k, f"{notice}\nmore") for k, (_, notice) in enumerate(NOTICES)]
    rows += [(100 + k, " ".join([*prose(k, 40), notice, *prose(50 + k, 40)])) for k, (_, notice) in enumerate(NOTICES)]
    rows += [(200, BSD), (201, BSD + "3. Neither the name of the author nor others may be used."), (202, "Licensed under CC BY 3.0."), (203, None)]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(k + at, name) for at in (0, 100) for k, (name, _) in enumerate(NOTICES)]
    assert sorted((r["doc_id"], r["license"]) for r in found) == expected + [(200, "BSD-2-Clause"), (201, "BSD-3-Clause")]
    assert license_scan.scan(odd_rows(spark).limit(0)).count() == 0
