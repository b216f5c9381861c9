"""Quality rules, secrets and licenses on small texts, all made up for the test."""

import re

from basketry.llm.licenses import _IDENTIFIERS, CLAUSES, NAMES, license_findings
from basketry.llm.quality_rules import fit_votes, quality_verdicts
from basketry.llm.secrets import find_secrets, live_values, mask_live_secrets


def test_rules_that_agree_outweigh_one_that_errs():
    patterns = [((1, 1, 1), 800), ((-1, -1, 1), 90), ((-1, -1, -1), 40), ((1, 1, -1), 50)]
    prior, w = fit_votes(patterns)
    assert prior + w[0][-1] + w[1][-1] + w[2][1] < 0 < prior + w[0][1] + w[1][1] + w[2][-1]
    assert fit_votes([])[1] == []


def test_quality_statistics_and_odd_rows(spark):
    prose = "It was a quiet morning in the small town by the river, and nobody spoke."
    again = "one two three four five six "
    rows = [(1, prose), (2, again * 4), (3, None), (4, ""), (5, "short text"), (6, prose + "\n" + prose + "\n\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality_verdicts(docs).collect()}
    assert got[1]["n_words"] == 15 and got[1]["kept"] and not got[1]["base_failed"]
    assert got[2]["n_repeat_words"] == 24 and got[2]["base_failed"]
    assert [got[k]["kept"] for k in (3, 4, 5)] == [False] * 3
    assert got[6]["n_dup_lines"] == 1
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_secrets_held_by_one_owner_are_masked_and_copied_examples_stay(spark):
    """The credentials are invented."""
    example = 'token = "example-token-0001"'
    rows = [(k, f"é see {example} here", f"owner{k}") for k in range(6)]
    rows += [(10, "my password=hunter2hunter2 ok", "a"), (11, None, "b"), (12, "passwd: short", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found, values = find_secrets(docs)
    spans = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"]] for r in found.collect()}
    assert spans[10] == [(3, 26)] and spans[11] == spans[12] == []
    assert spans[0] == [(m.start(), m.end()) for m in re.finditer('token = "example-token-0001', rows[0][1])]
    assert {r["doc_id"] for r in live_values(found, values).filter("n_live > 0").collect()} == {10}
    masked = {r["doc_id"]: r["text"] for r in mask_live_secrets(docs).collect()}
    assert masked == {r[0]: r[1] for r in rows} | {10: "my password=[secret] ok"}


def test_long_passwords_in_addresses_are_masked(spark):
    # Names and passwords are made up for the test.
    long = "Zx9~" * 60
    rows = [(1, "a", f"clone https://user:{long}@host/x now"), (2, "b", f"see ftp://{'n' * 150}:pw~{'q' * 99}@host")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    masked = {r["doc_id"]: r["text"] for r in mask_live_secrets(docs).collect()}
    assert masked == {1: "clone https://user:[secret]@host/x now", 2: f"see ftp://{'n' * 150}:[secret]@host"}


def test_license_places_and_containment(spark):
    text = "CC BY. cc by cc by-sa 4.0! GNU Lesser General Public License, version 2.1; All  RIGHTS\nreserved"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "plain words")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in license_findings(docs).collect()}
    assert (got[1]["n_words"], got[1]["n_base"], got[1]["first_word"], got[1]["last_word"]) == (20, 5, 0, 17)
    assert got[1]["labels"] == "cc-by,cc-by-sa-4.0,gpl,lgpl-2.1,reserved"
    assert (got[2]["n_words"], got[2]["labels"], got[2]["first_word"]) == (0, "", None)
    assert got[3]["score"] == 0


def test_every_identifier_name_and_standard_notice_has_its_label(spark):
    cases = [(f"// SPDX-License-Identifier: {i}\n", re.sub("[^a-z0-9]+", "-", i.lower())) for i in _IDENTIFIERS.split()]
    cases += [(f"Under the {name.title()}.", label) for name, label in NAMES.items()]
    notice = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or"
    cases += [(notice.format("", "3"), "gpl-3"), (notice.format("Lesser ", "2.1"), "lgpl-2.1"), (notice.format("Affero ", "3"), "agpl-3")]
    cases += [("under version 2 of the GNU General Public License", "gpl-2")]
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "doc_id long, text string")
    labels = {r["doc_id"]: r["labels"].split(",") for r in license_findings(docs).collect()}
    assert [c for k, c in enumerate(cases) if c[1] not in labels[k]] == []


def test_license_texts_are_known_by_their_clauses(spark):
    cases = [(f"1. {re.sub('[(].*?[)][?]|.[?]', '', clause).capitalize()}; and", label) for label, _, clause in CLAUSES]
    cases += [
        ("Altered source versions must be plainly marked as such, and must not be\n   misrepresented as being the original software.", "zlib"),
        ('"Licensor" shall mean the copyright owner or entity authorized by\n      the copyright owner that is granting the License.', "apache-2.0"),
        ("All advertising materials mentioning features or use of this software must display the following acknowledgement:", "bsd-4-clause"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of the Unicode data files", "unicode"),
        ("The Software shall be used for Good, not Evil.", "json"),
    ]
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "doc_id long, text string")
    labels = {r["doc_id"]: r["labels"].split(",") for r in license_findings(docs).collect()}
    assert [c for k, c in enumerate(cases) if c[1] not in labels[k]] == []
