"""Line cleaning, licences and personal data against plain Python versions on small made-up rows."""

import re
import time
from collections import Counter

import pytest

from rxforms.llm import licences, line_cleaning

PROSE = "The committee met in the old hall and talked about the new bridge until late in the evening, as it often does."
TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    PROSE,
    PROSE + "\n" + PROSE + "\n\n" + PROSE,
    "home | news | sport | about | contact\n" + PROSE,
    "home | news | sport | about | contact | help | login | more | less | up | down\n" * 3 + PROSE,
    "a b c d e f g h i a b c d e f g h x a b c d e f g h",
    "buy now!! " * 40,
    "é ü\x0bß x #*$%&|<>",
    "word " * 5000,
    "home | news | sport | about | contact | help | login\n" + PROSE,
]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(runs)
    covered = {j for i, r in enumerate(runs) if seen[r] > 1 for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_equal_plain_python(spark):
    rows = [(i, t, "kept before") for i, t in enumerate([*TEXTS, PROSE])]
    out = line_cleaning.clean_lines(spark.createDataFrame(rows, "doc_id int, text string, KEPT string")).collect()
    assert len(out) == len(rows)
    for row in out:
        got = tuple(row[n] for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
        assert got == plain_measures(row["text"]), row["text"]
    kept = {r["doc_id"]: r["kept"] for r in out}
    assert not any(kept[i] for i in (0, 1, 2, 7, 9))
    # Menus take a quarter of text 6 and 31 % of text 12; the limit is 30 %.
    assert kept[4] and kept[6] and not kept[12]


def test_cleaned_text_loses_only_bad_lines(spark):
    text = f"{PROSE}\nhome | news | sport | about\n\n{PROSE} Again."
    row = line_cleaning.clean_lines(spark.createDataFrame([(text,)], "text string")).first()
    assert row["cleaned_text"] == f"{PROSE}\n\n{PROSE} Again."
    assert row["lost_chars"] == len("home|news|sport|about")


def test_boilerplate_phrases_are_whole_words_in_lines_about_them(spark):
    good = ["A new design in the old catalog in the hall.", f"{PROSE} Then they had to sign in at the door. {PROSE}"]
    bad = ["Please log in to comment.", "Sign in", "Privacy policy, terms of use, cookie policy and terms of service of this site and of all of its partners"]
    row = line_cleaning.clean_lines(spark.createDataFrame([("\n".join([*good, *bad]),)], "text string")).first()
    assert row["cleaned_text"] == "\n".join(good)


def test_licence_variants_share_a_digest(spark):
    mit = licences.KNOWN_TEXTS[0][1]
    varied = "Copyright (c) 2021 A Person\n" + mit.upper().replace("SUBLICENSE", "sub-license").replace(", ", " ,\n ").replace("COPYRIGHT HOLDERS", "Copyright\nowners")
    rows = [(1, varied), (2, "intro\nReleased under the MIT licence!"), (3, None), (4, ""), (5, "MIT"), (5, "All rights reserved."), (None, "x")]
    out = licences.scan_licences(spark.createDataFrame(rows, "doc_id int, text string"), licences.known_licences(spark))
    got = sorted((r["doc_id"] or 0, r["text_licence"], tuple(r["line_licences"])) for r in out.collect())
    reserved = "LicenseRef-all-rights-reserved"
    assert got == [(0, None, ()), (1, "MIT", ()), (2, None, ("MIT",)), (3, None, ()), (4, None, ())] + [(5, reserved, (reserved,))] * 2


def test_full_texts_and_notices_on_copyright_lines(spark):
    texts = dict(licences._full_texts())
    rows = [(name, f"Copyright (c) 2020 A Person\n\n{text}") for name, text in texts.items()]
    rows += [("reserved", "Copyright (c) 2020 A Person. All rights reserved."), ("both", "(c) 2020 A Person, all rights reserved. Licensed under the Apache License, Version 2.0.")]
    out = licences.scan_licences(spark.createDataFrame(rows, "doc_id string, text string"), licences.known_licences(spark))
    got = {r["doc_id"]: r for r in out.collect()}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"} <= set(texts)
    assert all(got[name]["text_licence"] == name for name in texts)
    assert got["reserved"]["line_licences"] == ["LicenseRef-all-rights-reserved"]
    assert got["both"]["line_licences"] == ["Apache-2.0", "LicenseRef-all-rights-reserved"]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and luhn(digits or "1"),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), order, m.end(), kind))
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_dialogue_and_menus_in_four_languages(spark):
    good = ["Why not?", "Hello!", "What is it?", "- Wirklich? - Ja!", "¿Qué pasa? ¡Nada!", "Er las die Erklärung > 3 mal."]
    bad = ["BUY NOW!!!", "Start » Hilfe » Kontakt » Impressum", "Datenschutzerklärung", "Cliquez ici", "Iniciar sesión", "a | b | c | d"]
    row = line_cleaning.clean_lines(spark.createDataFrame([("\n".join([*good, *bad]),)], "text string")).first()
    assert row["cleaned_text"] == "\n".join(good)


def test_a_megabyte_of_blank_lines_takes_no_time(spark):
    known = licences.known_licences(spark).cache()
    known.count()
    docs = spark.createDataFrame([(1, "\n" * 1_000_000 + "Released under the MIT License."), (2, "(" * 200_000)], "doc_id int, text string")
    start = time.monotonic()
    got = {r["doc_id"]: r["line_licences"] for r in licences.scan_licences(docs, known).collect()}
    assert got == {1: ["MIT"], 2: []} and time.monotonic() - start < 20
