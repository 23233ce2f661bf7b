"""Corpus operators against plain Python on small built texts, odd rows included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from paperdigest.llm.decontaminate import find_benchmark_passages
from paperdigest.llm.licenses import scan_licenses
from paperdigest.llm.line_chunks import remove_repeated_chunks
from paperdigest.llm.near_duplicates import near_duplicate_groups
from paperdigest.llm.packing import pack_documents
from paperdigest.llm.quality import judge_quality
from paperdigest.llm.repeats import digest_words, find_repeats
from paperdigest.llm.token_counts import count_tokens
from paperdigest.llm.token_files import read_token_files, token_positions, write_token_files
from paperdigest.llm.url_filter import filter_urls

SCHEMA = "doc_id long, text string, lang string, part string, n long"
WORDS = [a + b for a in "ba do ki lu me no pa ru si te".split() for b in "bel dan gor lim nus pek rot sam tun vil".split()]


def words(seed: int, n: int) -> list[str]:
    chance = random.Random(seed)
    return [chance.choice(WORDS) for _ in range(n)]


def table(spark, texts, **ids):
    return spark.createDataFrame([(i, t, "en", "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = words(1, 300)
    changed = base[:100] + ["other"] + base[101:]
    return [
        " ".join(base), " ".join(changed), " ".join(words(2, 40) + base[20:90] + words(3, 40)), " ".join(base), "", None, "  \n\t ", "one", "one",
        "é ß <|endoftext|>  don't\x1c stop", "same " * 200, " ".join(words(4, 5000)),
    ]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_keep_all_ids_in_order(spark, scratch, texts):
    path = tokenizer("byte_bpe_50k.json")
    write_token_files(table(spark, texts), f"{scratch}/tokens", path, end_id=0)
    stored = read_token_files(spark, f"{scratch}/tokens")
    ids = [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    assert {r["doc_id"]: r["tokens"] for r in stored.collect()} == dict(enumerate(ids))
    start = np.cumsum([0, *map(len, ids)]).tolist()
    expected = [(i, start[i], len(x), zlib.crc32(np.array(x, dtype="<u4"))) for i, x in enumerate(ids)]
    assert sorted(map(tuple, token_positions(stored).collect())) == expected
    assert [r["doc_id"] for r in read_token_files(spark, f"{scratch}/tokens", [3]).collect()] == [3]


def test_token_counts_equal_the_library(spark, texts):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in count_tokens(table(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 2048)


def test_packing_places_each_token_once(spark, texts):
    rows = pack_documents(table(spark, texts), tokenizer("word_bpe_49k.json"), size=256).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault((r["doc_id"], r["doc_tokens"]), []).append((r["start"], r["length"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert {d for d, _ in pieces} == set(range(len(texts)))
    for group, total in [*((p, n) for (_, n), p in pieces.items()), *((s, None) for s in sequences.values())]:
        end = 0
        for start, length in sorted(group):
            assert start == end
            end += length
        assert end == total if total else end <= 256


def test_quality_rules(spark):
    common = "the of and to in is that for it was with by".split()
    clean = [" ".join(w for pair in zip(words(s, 150), common * 13) for w in pair) + "." for s in range(12)]
    odd = [" | ".join(words(99, 200)), "again and " * 100, "a\n" * 3, None, ""]
    rows = {r["doc_id"]: r for r in judge_quality(table(spark, clean + odd)).collect()}
    assert all(rows[i]["kept"] for i in range(12))
    assert not any(rows[i]["kept"] for i in range(12, 17))
    assert rows[12]["n_symbols"] == 199 and not rows[12]["base_failed"]
    assert rows[13]["n_repeat_words"] == 200 and rows[14]["n_dup_lines"] == 2 and rows[15]["n_words"] == 0


def test_quality_rules_keep_clean_texts_of_other_languages(spark):
    common = "the of and to in is that for it was with by".split()
    clean = [(i, " ".join(w for pair in zip(words(i, 150), common * 13) for w in pair), "en") for i in range(5)]
    letters = str.maketrans("abdegiklmnoprstuv", "абдегиклмнопрстув")
    russian, menu = " ".join(words(50, 200)).translate(letters), " | ".join(words(99, 200))
    odd = [(5, russian, "ru"), (6, "и снова " * 100, "ru"), (7, menu, None), (8, menu, "en")]
    rows = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(clean + odd, "doc_id long, text string, lang string")).collect()}
    assert rows == dict.fromkeys(range(6), True) | dict.fromkeys((6, 7, 8), False)


def test_line_chunks_keep_the_first_copy(spark):
    passage = "\n".join(" ".join(words(s, 8)) for s in range(40))
    texts = [passage, f"own line\n{passage}\nlast line", None, "", "single", "single"]
    out = {r["doc_id"]: r["text"] for r in remove_repeated_chunks(table(spark, texts)).collect()}
    assert out[0] == passage and out[2] is None and out[3] == "" and out[5] == "single"
    assert len(out[1]) < len(passage) / 2 and "own line" in out[1] and "last line" in out[1]


def test_repeated_lines_equal_brute_force(spark):
    chance = random.Random(5)
    own = iter(range(10**6))
    passages = [[" ".join(words(100 * n + k, 5)) for k in range(n)] for n in range(2, 7)]
    texts = []
    for _ in range(60):
        parts = [chance.choice(passages) if chance.random() < 0.5 else [f"own line {next(own)}"] for _ in range(chance.randint(1, 5))]
        texts.append("\n".join(line + "\n" * (chance.random() < 0.1) for part in parts for line in part))
    texts += ["a\na\na", "a\na\na\na\na", texts[0], f"\n\n{texts[0]}\n\n", None, "", "own line 0", "\n \n"]
    first, expected = {}, {}
    for i, text in enumerate(texts):
        lines = re.split(r"\n(?=[^\S\n]*\S)", text or "")
        gone = set()
        for at in range(len(lines) - 1):
            if lines[at].strip():
                doc, place = first.setdefault((lines[at], lines[at + 1].split("\n")[0]), (i, at))
                if doc < i or place + 1 < at:
                    gone |= {at, at + 1}
        left = "\n".join(line for at, line in enumerate(lines) if at not in gone)
        expected[i] = text if not gone else left if left.strip() else ""
    assert {r["doc_id"]: r["text"] for r in remove_repeated_chunks(table(spark, texts)).collect()} == expected
    assert expected[62] == expected[63] == ""


def test_short_repeated_passages_go_wherever_they_stand(spark):
    texts, expected = [], {}
    for n in range(2, 7):
        for k in range(10):
            passage = "\n".join(f"passage {n} {k} {i}" for i in range(n))
            around = [f"{side} {n} {k}" for side in ("before", "after", "above", "below")]
            texts += ["\n".join([around[0], passage, around[1]]), "\n".join([around[2], passage, around[3]])]
            expected |= {len(texts) - 2: texts[-2], len(texts) - 1: "\n".join(around[2:])}
    assert {r["doc_id"]: r["text"] for r in remove_repeated_chunks(table(spark, texts)).collect()} == expected


def test_line_dedup_keeps_columns_named_like_its_own(spark):
    docs = table(spark, ["one\ntwo\nthree", "zero\none\ntwo"]).selectExpr("*", "1 AS _doc", "2 AS _row", "3 AS _repeated", "4 AS _given", "5 AS `a.b`")
    rows = remove_repeated_chunks(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(0, "one\ntwo\nthree", "en", "x", 1, 1, 2, 3, 4, 5), (1, "zero", "en", "x", 1, 1, 2, 3, 4, 5)]


def test_benchmark_passages(spark):
    item, short = words(7, 30), ["quick", "Zebra"]
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short)), (9, None), (10, " ".join(item))], "item_id long, text string")
    texts = [" ".join(words(8, 20) + item[5:18] + words(9, 20)), " ".join(item[:9]), "A quick, zebra!", None, ""]
    rows = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in find_benchmark_passages(table(spark, texts), items).collect()}
    assert rows == {0: (53, 13, ["10", "7"]), 1: (9, 0, []), 2: (3, 2, ["8"]), 3: (0, 0, []), 4: (0, 0, [])}
    assert all(r["n_hit"] == 0 for r in find_benchmark_passages(table(spark, texts), items.limit(0)).collect())


def test_repeated_passages_equal_brute_force(spark, texts):
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        w = (text or "").encode().split()
        hit = set()
        for a in range(len(w) - 49):
            if seen.setdefault(tuple(w[a : a + 50]), i) < i:
                hit.update(range(a, a + 50))
        if hit:
            expected[i] = len(hit)
    assert {r["doc_id"]: r["n_removed"] for r in digest_words(find_repeats(table(spark, texts))).collect()} == expected


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = near_duplicate_groups(table(spark, texts)).collect()
    assert {tuple(r) for r in rows} == {(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_pipeline_drops_near_copies_from_80_percent_on(spark):
    base = words(11, 55)
    near, far = base[:27] + ["other"] + base[28:], words(12, 45)
    texts = [" ".join(t) for t in (base, near, far, far[:22] + ["other"] + far[23:])]  # 46 of 56 and 36 of 46 shingles shared
    assert {r["doc_id"] for r in corpus_pipeline.near_duplicates(spark, table(spark, texts), "").collect()} == {0, 2, 3}


def test_pipeline_packs_each_kept_document_once_and_none_without_words(spark, scratch):
    common = "the of and to in is that for it was with by".split()
    clean = ["\n".join(" ".join(w for pair in zip(words(100 * s + line, 8), common) for w in pair) for line in range(12)) for s in range(6)]
    item = " ".join(words(9000, 20))
    texts = [*clean, clean[0], f"{clean[1]}\nshort own end", f"{clean[5]}\n{item}"[len(clean[5]) // 2 :], None, "", "too short", "\n \n"]
    docs = table(spark, texts)
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in rows} == set(range(6))
    assert all(r["doc_tokens"] > 10 for r in rows) and sum(r["length"] for r in rows) == sum({r["doc_id"]: r["doc_tokens"] for r in rows}.values())
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{scratch}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


def test_licences(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
           "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
           "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
           "in the documentation and/or other materials provided with the distribution.\n")
    endorsement = (f"Neither the name of {' '.join(words(63, 14))} nor the names of its contributors may be used to endorse or promote products derived "
                   "from this software without specific prior written permission.")
    texts = [f"Hello. Released under the MIT License.\n{bsd}", "Licensed under the Apache License, Version 2.0.", "No license here.", None, "", bsd + endorsement]
    rows = {r["doc_id"]: r["licenses"] for r in scan_licenses(table(spark, texts)).collect()}
    assert rows == {0: ["BSD-2-Clause", "MIT"], 1: ["Apache-2.0"], 2: [], 3: [], 4: [], 5: ["BSD-3-Clause"]}


def test_licence_notices_as_they_are_written(spark):
    gnu = "This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version."
    notices = {
        "keit keit\nLicensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "no end\nReleased under the MIT\nLicense\nno end either": ["MIT"],
        "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.": ["MIT"],
        "Copyright 2020 A. Writer, licensed under the MIT License\nReleased under the ISC License": ["ISC", "MIT"],
        "# SPDX-License-Identifier: GPL-2.0-or-later\nimport os": ["GPL-2.0-or-later"],
        "## License\n\nBSD 3-Clause\n": ["BSD-3-Clause"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        "Foo is released under the GPLv2+.": ["GPL-2.0-or-later"],
        gnu.format(":", "", ",", "3"): ["GPL-3.0-or-later"],
        gnu.format(";", "", ";", "2"): ["GPL-2.0-or-later"],
        gnu.format(";", "Lesser ", ";", "2.1"): ["LGPL-2.1-or-later"],
        gnu.format(":", "Affero ", ",", "3"): ["AGPL-3.0-or-later"],
        " * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": ["MPL-2.0"],
        ' * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file except in compliance with the License.': ["Apache-2.0"],
        "This project is not licensed under the MIT License.": [],
        "This project is not\nlicensed under the MIT License.": [],
        "Nobody knows whether it is licensed under the MIT License.": [],
        "We do not claim that this project\nis licensed under the MIT License.": [],
        "Software licensed under the MIT License became popular.": [],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "Dual-licensed under MIT or Apache-2.0.": ["Apache-2.0", "MIT"],
        "// SPDX-License-Identifier: (MIT OR Apache-2.0)": ["Apache-2.0", "MIT"],
        "It is distributed under the GPL.": ["GPL"],
        "                                 Apache License\n                           Version 2.0, January 2004\n": ["Apache-2.0"],
        "Mozilla Public License Version 2.0\n==================================\n": ["MPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        f"{' '.join(words(60, 30))} is licensed under the MIT License, see {' '.join(words(61, 40))}.": ["MIT"],
        f"Copyright 2020 {' '.join(words(62, 30))}, licensed under the ISC License": ["ISC"],
        "!" * 50_000 + "a license" + "\n" * 50_000 + "b " * 50_000: [],
    }
    rows = {r["doc_id"]: r["licenses"] for r in scan_licenses(table(spark, notices)).collect()}
    assert [rows[i] for i in range(len(notices))] == list(notices.values())


def test_url_filter(spark):
    urls = [f"https://good{i}.example.net/en/garden-{i}" for i in range(20)] + [f"http://bad{i}.net/casino-win-{i}" for i in range(20)]
    odd = ["http://new.org/garden-77", "http://new.org/casino-win-77", None, "no scheme", "HTTP://WWW.Example.NET/en/x?q#f", "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    rows = {r["page_id"]: r for r in filter_urls(pages, {"net/": "block", "example.net/en/": "allow"}).collect()}
    assert len(rows) == len(urls + odd)
    assert {rows[i]["verdict"] for i in range(20)} == {"allow"} and {rows[i]["verdict"] for i in range(20, 40)} == {"block"}
    assert (rows[40]["score"] > rows[41]["score"]) and rows[41]["verdict"] == "block"
    assert (rows[42]["host"], rows[42]["path"], rows[42]["verdict"]) == ("", "", "allow")
    assert (rows[44]["host"], rows[44]["path"], rows[44]["rule"]) == ("www.example.net", "/en/x", "example.net/en/")
    assert rows[45]["rule"] is None


def test_url_rules_equal_brute_force(spark):
    chance = random.Random(8)
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    hosts = ["example.net", "a.example.net", "xexample.net", "net", "Example.COM", "b.example.com", "org", "c.org", "example.com.de"]
    urls = [f"{chance.choice(['http', ''])}://{chance.choice(hosts)}{chance.choice(['', '/', '/en/', '/de/x', '/fr/y/z', '/en', '?a=/en/', '#/fr/'])}" for _ in range(300)]
    found = {r["page_id"]: r for r in filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.lower()
        fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fits, key=len, default=None)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] == rules[rule] if rule else found[i]["verdict"] in ("allow", "block")


def test_urls_without_a_rule_are_judged_by_what_no_rule_speaks_of(spark):
    """The top-level domain decides nothing: held-back addresses are told apart by their words."""
    urls = [f"https://s{i}.example.{'net/en' if i % 2 else 'com/de'}/{'garden' if i % 2 else 'casino'}-{i}" for i in range(200)]
    urls += [f"https://new{i}.example.com/en/{'garden' if i % 2 else 'casino'}-{i}" for i in range(40)]
    rules = {"example.net/en/": "allow", "example.com/de/": "block"}
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).filter("page_id >= 200").collect()
    assert {r["page_id"] % 2: r["verdict"] for r in rows} == {0: "block", 1: "allow"} and sum(r["verdict"] == "allow" for r in rows) == 20


def test_empty_table(spark, scratch):
    empty = table(spark, ["x"]).limit(0)
    path = tokenizer("word_bpe_49k.json")
    for result in (judge_quality(empty), remove_repeated_chunks(empty), find_repeats(empty), near_duplicate_groups(empty), pack_documents(empty, path),
                   scan_licenses(empty), count_tokens(empty, path)):
        assert result.count() == 0
