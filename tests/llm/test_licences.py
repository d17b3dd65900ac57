from textwrap import wrap

from tablecheck.llm.licences import NOTICES, find_licences, fit_licences


def test_families_paragraphs_and_unknown(documents):
    prose = "This paragraph is about the version of a work that people use under the trees."
    texts = [None, "", "\n\n", prose, "license", prose * 300]
    texts += [f"{prose}\n\n{notice}\n{prose}" for own in NOTICES.values() for notice in own]
    texts += [f"{prose} {NOTICES['mit'][0]} {prose}", "Released under the Sunshine License of 1999."]
    plain = [(1000 + i, f"{prose} Number {i} has words of its own and the usual ones.") for i in range(100)]
    docs = documents([*enumerate(texts), *plain])
    found = {r.row.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in find_licences(docs, fit_licences(docs)).collect()}
    families = [family for family, own in NOTICES.items() for _ in own]
    assert [found[i] for i in (0, 1, 2, 3, 5)] == [[]] * 5
    assert [found[6 + i] for i in range(len(families))] == [[(2, family)] for family in families]
    assert found[len(texts) - 2] == [(0, "mit")]
    assert found[len(texts) - 1] == [(0, "unknown")]
    assert not any(found[i] for i, _ in plain)


def test_notices_over_several_lines(documents):
    prose = "This line is about the version of a work that people use under the trees."
    plain = [(1000 + i, f"{prose} Number {i} has words of its own and the usual ones.") for i in range(100)]
    notices = [(family, notice) for family, own in NOTICES.items() for notice in own if len(notice) > 75]
    texts = {(k, width, mark): f"{prose}\n{mark}\n" + "\n".join(mark + line for line in wrap(notice, width)) + f".\n{prose}\n{prose}" for k, (_, notice) in enumerate(notices) for width in (30, 72, 80) for mark in ("", " * ", "# ")}
    header = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    docs = documents([*enumerate([*texts.values(), header]), *plain])
    found = {r.row.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in find_licences(docs, fit_licences(docs)).collect()}
    assert {key: found[i] for i, key in enumerate(texts)} == {key: [(2, notices[key[0]][0])] for key in texts}
    assert found[len(texts)] == [(0, "gpl")]


def test_empty_table(documents):
    assert find_licences(documents([]), fit_licences(documents([]))).collect() == []


def test_spdx_identifiers_and_near_families(documents):
    names = {
        "GPL-2.0-only": ["gpl"], "BSD-2-Clause": ["bsd"], "0BSD": ["bsd"], "LGPL-2.1-or-later": ["lgpl"], "AGPL-3.0": ["agpl"],
        "CC0-1.0": ["cc"], "Unlicense": ["unlicense"], "(MIT OR Apache-2.0)": ["mit", "apache"], "Zlib": ["unknown"],
        "GPL-2.0-or-later WITH Classpath-exception-2.0": ["gpl"], "MIT-0 AND Mitsui": ["mit", "unknown"],
    }
    texts = [f"This paragraph is about the work.\n// SPDX-License-Identifier: {name}\nThis paragraph is about the words." for name in names]
    header = "{0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation."
    texts += [header.format("This library", "Lesser General Public License"), header.format("This program", "Affero General Public License"), header.format("This program", "General Public License")]
    texts += ["This is free and unencumbered software released into the public domain."]
    plain = [(1000 + i, f"This paragraph is about the usual words, number {i} of a work.") for i in range(100)]
    docs = documents([*enumerate(texts), *plain])
    found = {r.row.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in find_licences(docs, fit_licences(docs)).collect()}
    assert [found[i] for i in range(len(names))] == [[(1, family) for family in families] for families in names.values()]
    assert [found[i] for i in range(len(names), len(texts))] == [[(0, "lgpl")], [(0, "agpl")], [(0, "gpl")], [(0, "unlicense")]]
