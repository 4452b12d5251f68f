"""Personal data, benchmark passages, licences, fingerprints and archives against plain Python. All texts are made up."""

import hashlib
import random
import re
import textwrap

from billbook.llm import decontamination, licences, personal_data, queries, sketches, warc


def luhn(digits):
    return sum(int(d) if k % 2 == 0 else sum(divmod(int(d) * 2, 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def digits(text):
    return re.sub(r"\D", "", text)


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
]


def plain_spans(text):
    found = [(m.start(), k, n, m.end()) for k, (n, p, ok) in enumerate(PLAIN) for m in re.finditer(p, text or "") if ok(m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_entities_of_regular_form(spark):
    random.seed(5)
    texts = ["".join(random.choices("a.@1234567890 -+()é\n😀_....@@11++", k=random.randint(0, 60))) for _ in range(1500)]
    texts += [None, "", "x@y.z.@d.e a@b.c_d@e.f 000255.1.1.1", "9" * 20_000, "a" * 50_000, "1." * 2_000]
    texts += ["4111 1111 1111 1111 and +49 (30) 1234-5678"]
    table = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, kind long")
    found = personal_data.find_personal_data(table).withColumn("entities", personal_data.spans_text("entities"))
    assert {r.doc_id: r.entities for r in found.collect()} == {k: plain_spans(t) for k, t in enumerate(texts)}


def test_trusted_patterns_reveal_identifiers_and_all_are_redacted(spark):
    cards = ["4111111111111111", "5500005555555559", "6011000000000004", "4012888888881881"]
    texts = [f"pay with card number {c} soon" for c in cards] + ["card number 4111111111111112 it was", "version 12345678901234", None]
    table = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: [(e.kind, e.by_form) for e in r.entities] for r in personal_data.find_personal_data(table).collect()}
    assert found == {k: [("card", True)] for k in range(4)} | {4: [("card", False)], 5: [], 6: []}
    clean = {r.doc_id: r for r in personal_data.redact_personal_data(table).collect()}
    assert clean[4].text == "card number <CARD> it was" and clean[4].n_chars == 25
    assert clean[5].text == texts[5] and clean[6].text is None


def test_redaction_keeps_columns_with_names_of_its_own(spark):
    table = spark.createDataFrame(
        [(1, "write to a@b.example", "x", 5, "y")], "doc_id long, text string, _entities string, _found_id int, _FOUND_digest string"
    )
    assert [tuple(r) for r in personal_data.redact_personal_data(table).collect()] == [(1, "write to <EMAIL>", "x", 5, "y")]


def test_identifiers_in_groups_of_digits_are_redacted(spark):
    cards = ["4111 1111 1111 1111", "5500 0055 5555 5559", "6011 0000 0000 0004", "4012 8888 8888 1881", "3530 1113 3330 0000"]
    phones = ["+44 20 7946 0018", "+44 20 7946 0029", "+44 (20) 7946-0030", "+49 30 1234 5678", "+49 30 1234 5679"]
    texts = [f"card number {c} soon" for c in cards] + [f"my phone {p} today" for p in phones]
    texts += ["card number 4111 1111 1111 1112.", "my phone 0171 555 7713, or", "my phone (0171) 555-7714 3rd", "card number 4111 1111 1111 1113 10.0.0.1"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact_personal_data(table).collect()}
    assert [clean[k] for k in range(10, 14)] == ["card number <CARD>.", "my phone <PHONE>, or", "my phone <PHONE> 3rd", "card number <CARD> <IP>"]


def test_entities_are_counted_by_kind(spark, sf_small):
    for row in queries.personal_data_found(spark, sf_small).collect():
        assert row.n_email + row.n_ip + row.n_card + row.n_phone <= len(row.spans.split(","))


def test_patterns_are_followed_until_nothing_is_new(spark):
    known = [n for n in map(str, range(4 * 10**15, 4 * 10**15 + 60)) if luhn(n)][:5]
    texts, last = [], []
    for step, name in enumerate(["one", "two", "three", "four", "five", "six", "seven", "eight"]):
        new = [str(10**12 + 10 * step + k) for k in range(3 if last else 2)]
        texts += [f"{name} number {n}" for n in [*known, *last, *new]]
        last = new if len(new) == 3 else [*new, known[0]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(len(r.entities) == 1 for r in personal_data.find_personal_data(table).collect())


def plain_passages(text, items, window):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words = re.findall(pattern, text.lower())
    hit, names = set(), set()
    for name, item in items:
        parts = re.findall(pattern, item.lower())
        size = min(window, len(parts))
        for a in range(len(parts) - size + 1 if parts else 0):
            for b in range(len(words) - size + 1):
                if words[b : b + size] == parts[a : a + size]:
                    names.add(name)
                    hit.update(range(b, b + size))
    return len(words), len(hit), sorted(names)


def test_passages_equal_those_of_a_plain_search():
    random.seed(3)
    for _ in range(1500):
        letters = ["a", "B", "cé", "d1", "E", "f"][: random.randint(2, 6)]
        items = [(str(k), " ".join(random.choices(letters, k=random.randint(0, 9)))) for k in range(random.randint(1, 5))]
        text, window = ", ".join(random.choices([*letters, "zz"], k=random.randint(0, 25))), random.randint(1, 5)
        automaton = decontamination.PassageAutomaton([(n, t.encode()) for n, t in items], window)
        found = automaton.find(text.encode())
        assert (found["n_words"], found["n_hit"], found["items"]) == plain_passages(text, items, window)


def test_passages_are_cut_out(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rest = " ".join(f"r{k}" for k in range(30))
    texts = [(1, f"{rest} {passage}, tail"), (2, passage), (3, rest), (4, None), (4, "")]
    table = spark.createDataFrame([(k, t, 1, "x") for k, t in texts], "doc_id long, text string, n_chars long, items string")
    bench = spark.createDataFrame([(1, passage.upper()), (None, None), (2, " ")], "item_id long, text string")
    for size in (1 << 20, 20):  # one automaton, and several
        kept = sorted((r.doc_id, r.text or "") for r in decontamination.remove_passages(table, bench, bytes_per_automaton=size).collect())
        assert kept == [(1, f"{rest} , tail"), (3, rest), (4, ""), (4, "")]
    assert decontamination.find_passages(table, bench.limit(0)).where("n_hit > 0").count() == 0


def test_removing_passages_reads_each_text_once(spark, capsys):
    table = spark.createDataFrame([(1, "a b c", 5)], "doc_id long, text string, n_chars long")
    bench = spark.createDataFrame([(1, "b c d")], "item_id long, text string")
    decontamination.remove_passages(table, bench).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_licences_in_other_spelling(spark):
    text = "Copyright (c) 2020 A. Person\n\n" + licences.KNOWN_TEXTS["MIT"].upper().replace("SUBLICENSE", "sub" + "licence").replace("\n", "\r\n  ")
    texts = [(1, text.replace("\r", "")), (2, "words\n  Released under the M.I.T License\nmore"), (3, "a\nreleased under the mit  license!!\nb"), (4, None), (5, "!")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: (r.whole_text, r.licences) for r in licences.find_licences(table, licences.known_licences(spark)).collect()}
    assert found == {1: ("MIT", ["MIT"]), 2: (None, []), 3: (None, ["MIT notice"]), 4: (None, []), 5: (None, [])}


def test_licence_files_in_any_wrapping(spark):
    paragraphs = licences.KNOWN_TEXTS["MIT"].split("\n\n")
    rows = []
    for width in (40, 60, 72, 76, 78, 80, 100, 10_000):
        wrapped = [textwrap.fill(" ".join(p.split()), width) for p in paragraphs]
        rows += [(width, "\n\n".join([*head, *wrapped])) for head in ([], ["MIT License", "Copyright (c) 2020 A. Person"], ["(c) 2020 A. Person"])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.find_licences(table, licences.known_licences(spark)).collect()
    assert [r.whole_text for r in found] == ["MIT"] * len(rows)


def test_full_texts_of_common_licences(spark):
    head = "BSD License\n\nCopyright 2020, A. Person\nAll rights reserved.\n\n"
    texts = {path.stem: path.read_text("utf-8") for path in licences.TEXTS_FOLDER.glob("*.txt")}
    assert {"BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0", "Unlicense"} <= texts.keys()
    rows = [(name, (head if "BSD" in name else "") + text.replace("[yyyy] [name of copyright owner]", "2020 A. Person")) for name, text in texts.items()]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string"), licences.known_licences(spark)).collect()
    assert len(found) == len(rows) and all(r.whole_text == r.doc_id for r in found)


def test_fingerprints_estimate_the_share_of_common_shingles(spark):
    random.seed(8)
    texts = [" ".join(random.choices([f"w{k}" for k in range(400)], k=n)) for n in (400, 300, 600, 90, 12)] + [None, "", "one word"]
    table = spark.createDataFrame([(k * 3, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = sketches.compare_with_edits(table).orderBy("doc_id").collect()

    def runs(text):
        words = text.split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    for k, row in enumerate(found):
        text, after = texts[k] or "", texts[(k + 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and row.n_chars == len(text)
        a, b = runs(text), runs(edited)
        assert abs(row.near_edited - (len(a & b) / len(a | b) if a | b else 1)) < 0.15
    assert found[5].fingerprint == found[6].fingerprint and found[5].near_next == 1


def test_archives_return_every_page(spark, tmp_path):
    long = "<p>é</p>" * 200
    pages = [(1, "u1", long), (2, "u2", long), (2, "u2", long), (3, "u 3\n", "<p>"), (4, None, "<p>"), (5, "u", None), (None, "u", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    paths = warc.write_archives(table, f"file://{tmp_path}/a", file_bytes=300)
    assert len(paths) > 1 and paths == sorted(paths)
    rows = warc.read_archives(spark, paths).collect()
    expected = [
        (i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), "revisit" if i == 1 else "response", 2 if i == 1 else None)
        for i, _, h in pages
    ]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    again = warc.write_archives(table, f"file://{tmp_path}/b", file_bytes=300)
    assert [open(p.removeprefix("file://"), "rb").read() for p in paths] == [open(p.removeprefix("file://"), "rb").read() for p in again]
    assert warc.read_archives(spark, warc.write_archives(table.limit(0), f"file://{tmp_path}/c")).count() == 0
