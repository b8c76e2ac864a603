"""Licences that differ in a few words are told apart. The surrounding prose is made up."""

from __future__ import annotations

import textwrap

import pytest

from mimeaccord.llm import licence_scan
from tests.llm.conftest import prose

GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
TEXTS = {
    GNU.format("General Public License", "3"): "gpl-3.0",
    GNU.format("General Public License", "2"): "gpl-2.0",
    GNU.format("Affero General Public License", "3"): "agpl-3.0",
    GNU.format("Lesser General Public License", "3"): "lgpl-3.0",
    GNU.format("Lesser General Public License", "2.1"): "lgpl-2.1",
    GNU.format("General Public License", "1"): None,
    "Licensed under the Apache License, Version 2.0 (the \"License\");": "apache-2.0",
    "The Apache Software License, Version 1.1": "apache-1.1",
    "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");": "mpl-1.1",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 3.0.": None,
}
SPDX = {f"// SPDX-License-Identifier: {name}": family for family, names in licence_scan.IDENTIFIERS.items() for name in names.split()}


@pytest.fixture(scope="module")
def model():
    return licence_scan.fit([prose(i, 12) for i in range(300)])


@pytest.mark.parametrize("width", [40, 72, 1000])
def test_no_licence_is_confirmed_as_another(model, width):
    for text, family in (TEXTS | SPDX).items():
        for around in ("{}", prose(1, 24) + "\n\n{}\n\n" + prose(2, 24)):
            lines = textwrap.fill(text, width, break_on_hyphens=False, break_long_words=False)
            found = {name for _, name, _, share in model.notices(around.format(lines)) if share >= licence_scan.MATCHED}
            assert found == ({family} if family else set()), text
