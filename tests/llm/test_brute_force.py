"""Operators against plain re-computations on small made-up texts."""

from __future__ import annotations

import random
import re
import timeit
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from spendlens.llm import (
    components, decontamination, licenses, mixing, pii, quality_rules, simhash, substring_dedup, url_rules,
)

SYLLABLES = "ka lo mi ren tu sha vel or ist en da po".split()


def words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


# -- near-duplicates ---------------------------------------------------------

def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(found[k:k + 3]) for k in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest node reachable over links of at most 3 differing bits."""
    low = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3 and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def test_near_duplicate_groups(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(30):
        base = words(rng, rng.randint(0, 150))
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                if copy:
                    copy[rng.randrange(len(copy))] = rng.choice(["Émil", "Xavier", "q"])
            texts.append(" \t".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i]["fp"] % 2**64 for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == plain_groups(prints)


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    """Chains of fingerprints that share their keys, compared in many small blocks."""
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = random.Random(5)
    prints = {0, 2**64 - 1}
    for _ in range(6):
        at = rng.getrandbits(64)
        for _ in range(40):
            for bit in rng.sample(range(20), rng.randint(1, 5)):
                at ^= 1 << bit
            prints.add(at)
    prints = sorted(prints)
    nodes = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fp long")
    links = simhash.linked_fingerprints(nodes).collect()
    assert all(((r["a"] ^ r["b"]) % 2**64).bit_count() <= 3 for r in links)
    index = {p: i for i, p in enumerate(prints)}
    low = list(range(len(prints)))

    def top(i):
        while low[i] != i:
            i = low[i]
        return i
    for r in links:
        a, b = top(index[r["a"] % 2**64]), top(index[r["b"] % 2**64])
        low[max(a, b)] = min(a, b)
    assert [top(i) for i in range(len(prints))] == plain_groups(prints)


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = [(order[i], order[i + 1]) for i in range(39)] + [(order[i], order[i + 1]) for i in range(40, 59)]
    found = dict(map(tuple, components.connected_components(
        spark.createDataFrame([*links, links[0], (order[0], order[0])], "a long, b long")).collect()))
    assert found == {n: min(order[:40]) if n in order[:40] else min(order[40:]) for n in order}


# -- benchmark passages ------------------------------------------------------

def plain_distance(item, text):
    column, best = list(range(len(item) + 1)), len(item)
    for word in text:
        new = [0]
        for i, wanted in enumerate(item, 1):
            new.append(min(column[i] + 1, new[-1] + 1, column[i - 1] + (wanted != word)))
        column, best = new, min(best, new[-1])
    return best


def test_edit_distance():
    rng = random.Random(2)
    for _ in range(500):
        item = [rng.randint(0, 4) for _ in range(rng.randint(1, 80))]
        text = [rng.randint(0, 4) for _ in range(rng.randint(0, 90))]
        assert decontamination.least_distance(np.array(item), np.array(text, int))[0] == plain_distance(item, text)


@pytest.mark.parametrize("length", [1, 2, 5, 7, 8, 9, 10, 12, 14, 15, 19, 20, 24, 30, 60])
@pytest.mark.parametrize("edited", [False, True])
def test_passages_of_every_length_are_found(length, edited):
    """All that stand word for word, and 90 % or more of those with a fifth of their words edited."""
    rng = random.Random(length)
    items = [[*words(rng, length - 1), f"item{i}"] for i in range(200)]
    index = decontamination.ItemIndex([(i, " ".join(item)) for i, item in enumerate(items)])
    hit = 0
    for i, item in enumerate(items):
        copy = list(item)
        for _ in range(int(0.2 * length) if edited and length >= decontamination.MIN_WORDS else 0):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randint(0, 1)] = rng.choice([[], ["new"]])
        text = " ".join([*words(rng, 80), *copy, *words(rng, 80)])
        data = np.frombuffer(text.encode(), np.uint8)
        _, found = index.passages(data, np.array([0, len(data)]))
        hit += i in {index.ids[k] for k in found[:, 1]}
        assert not set(found[:, 1].tolist()) - {i}
    assert hit / len(items) >= (0.9 if edited and length >= decontamination.MIN_WORDS else 1)


def test_short_items_and_ids_of_any_type(spark):
    """Items of a few words are found wherever all their words stand together."""
    docs = spark.createDataFrame([(1, "What is the capital of Peru? What is: THE capital"), (2, "the is what capital")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("q-1", "what is the capital"), ("q-2", "peru"), (None, "of chile")],
                                  "item_id string, text string")
    found = decontamination.find_leaks(docs, items)
    assert sorted(map(tuple, found.collect())) == [
        (1, "q-1", 0, 19, 0), (1, "q-1", 29, 49, 0), (1, "q-2", 23, 27, 0)]
    assert [r["doc_id"] for r in decontamination.without_leaks(docs, items).collect()] == [2]


# -- personal data -----------------------------------------------------------

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def fits(kind, value):
        digits = [int(c) for c in value if c in "0123456789"]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return {(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text) if fits(kind, m[0])}


def test_known_formats(spark):
    """Made-up addresses and numbers, whole and broken, run together in odd ways."""
    rng = random.Random(6)
    parts = ["a@b.co", "x_y%z@mail.example.org", "@", ".", "_", "+", "é", "😀", " ", " ", "\n", "-", "1.2.3.4",
             "999.1.1.1", "001.02.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (415) 555-0100",
             "+49 30", "12", "7", "(", "key=", "ab12cd34"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = dict(docs.select(pii.document_key(), "doc_id").collect())
    found = {i: set() for i in range(len(texts))}
    for r in pii.find_personal_data(docs).where("kind <> 'identifier'").collect():
        found[rows[r["row"]]].add((r["kind"], r["start"], r["end"]))
    assert found == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_context_finds_unseen_identifiers(spark):
    """Made-up customers: tokens beside the words that stand by phone numbers are found."""
    seeds = [f"please reach client +1 415 555 01{k:02d} today" for k in range(30)]
    unseen = ["please reach client KX99ZT41 today", "chapter QQ77RR88 ends", "nothing here"]
    docs = spark.createDataFrame(list(enumerate(seeds + unseen)), "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(docs).collect()}
    assert masked[0] == "please reach client <phone> today"
    assert masked[30] == "please reach client <identifier> today"
    assert [masked[31], masked[32]] == unseen[1:]


def test_customer_codes_are_found_and_numbers_in_prose_are_not(spark):
    """Made-up codes stand where phone numbers and addresses do, or only where other codes do."""
    rng = random.Random(14)

    def code():
        return "".join(rng.choices("ABCDEFGHJK", k=4)) + "".join(rng.choices("0123456789", k=5))

    def prose():
        return " ".join(rng.choices([*SYLLABLES, "the", "of", "and"], k=30))

    first, second, numbers = [code() for _ in range(60)], [code() for _ in range(60)], []
    texts = [f"{prose()} account {rng.choice([f'+1 415 555 {k:04d}', f'user{k}@example.org'])} {prose()}"
             for k in range(40)]
    texts += [f"{prose()} account {c} {prose()}" for c in first]
    # a longer chain: these share no word with the known formats, but one with the codes above
    texts += [f"{prose()} ref {c} {prose()}" for c in first[:30] + second]
    for k in range(80):  # card-like numbers that fail their check, and valid ones, beside common words
        number = f"{rng.randrange(10**15, 10**16)}"
        numbers.append(number)
        texts.append(f"{prose()} the {number} of {prose()} the 4111111111111111 of {prose()}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.unionAll(docs.where("doc_id % 7 = 0")).repartition(4)
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(docs).collect()}
    left = " ".join(masked.values())
    wanted = {c for c in first + second if c not in left}
    wrong = [n for i, n in enumerate(numbers) if "<identifier>" in masked[len(texts) - 80 + i]]
    assert len(wanted) >= 0.9 * 120
    assert len(wrong) <= 0.1 * len(wanted) and not wrong


# -- mixing ------------------------------------------------------------------

def test_fill_budget_is_exact_where_it_can_be():
    rng = random.Random(7)
    for _ in range(200):
        lengths = np.array(sorted(rng.sample(range(1, 60), rng.randint(1, 8))))
        counts = np.array([rng.randint(1, 6) for _ in lengths])
        budget = rng.randint(0, int((lengths * counts).sum()))
        chosen = mixing.fill_budget(lengths, counts, budget)
        assert (chosen >= 0).all() and (chosen <= counts).all()
        assert budget - lengths.max() < (lengths * chosen).sum() <= budget


def test_fill_budget_uses_short_texts_beside_very_long_ones():
    lengths, counts = np.array([100, 1_000_000]), np.array([20_000, 1])
    assert (lengths * mixing.fill_budget(lengths, counts, 1_500_000)).sum() == 1_500_000
    rng = random.Random(13)
    for _ in range(200):
        lengths = np.array(sorted(rng.sample(range(1, 100), 3) + rng.sample(range(10_000, 3_000_000), 4)))
        counts = np.array([rng.randint(1, 30_000) for _ in range(3)] + [rng.randint(1, 3) for _ in range(4)])
        budget = rng.randint(0, int((lengths * counts).sum()))
        chosen = mixing.fill_budget(lengths, counts, budget)
        left = budget - (lengths * chosen).sum()
        assert (chosen >= 0).all() and (chosen <= counts).all() and left >= 0
        assert (lengths[chosen < counts] > left).all()


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(words(rng, rng.randint(0, 40))), rng.choice(["a", "b", "B", "é", None, "d", "d", "d", "d"]))
            for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["id"]: r for r in mixing.mix_sources(docs).collect()}
    sizes, weights = Counter(), {}
    for _, text, source in rows:
        sizes[source] += len(text.split())
    for k, source in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode()))):
        weights[source] = k % 3 + 1
    target, free = {}, set(sizes)
    while free:  # share what is left by weight, fix the sources that reach their limit
        level = (sum(sizes.values()) - sum(target.values())) / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] >= 3 * sizes[s]}
        target |= {s: 3.0 * sizes[s] for s in full} if full else {s: level * weights[s] for s in free}
        free = free - full if full else set()
    taken = Counter()
    for i, text, source in rows:
        size = len(text.split())
        assert (found[i]["size"], found[i]["source_size"]) == (size, sizes[source])
        assert found[i]["target"] == pytest.approx(target[source])
        assert found[i]["taken"] in (0, size, 2 * size, 3 * size)
        taken[source] += found[i]["taken"]
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 1
    assert {r["id"]: r["taken"] for r in mixing.mix_sources(docs.repartition(5)).collect()} == {
        i: r["taken"] for i, r in found.items()}


# -- passages, rules, licences, addresses --------------------------------------

def test_repeated_passages_are_cut_where_they_are_pasted(spark):
    rng = random.Random(9)
    passages = [" ".join(words(rng, 60)) for _ in range(40)]
    rows = [(i, f"{' '.join(words(rng, 30))} {p} {' '.join(words(rng, 30))}") for i, p in enumerate(passages)]
    rows += [(100 + i, f"{' '.join(words(rng, 9))} é {p.upper()}, {' '.join(words(rng, 9))}")
             for i, p in enumerate(passages)]
    rows.append((200, " ".join(words(rng, 200))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["id"]: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    texts, cut = dict(rows), 0
    for i, r in found.items():
        rest, at = [], 0
        for span in r["removed"]:
            rest.append(texts[i][at:span["start"]])
            at = span["end"]
            assert i >= 100 and texts[i][span["start"]:span["end"]].lower() in passages[i - 100]
        assert "".join([*rest, texts[i][at:]]) == r["text"]
        cut += bool(r["removed"])
        assert (i - 100 in r["kept_in"]) if r["removed"] else r["kept_in"] is None
    assert cut >= 38


def test_whole_lines_are_removed(spark):
    line = "Subscribe to our letter for news about boats and harbours"
    docs = spark.createDataFrame([(2, f"one\n{line}\ntwo"), (1, line), (3, f"{line}!\n{line}")],
                                 "doc_id long, text string")
    found = {r["id"]: r["text"] for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert found == {1: line, 2: "one\n\ntwo", 3: "!\n"} or found == {1: line, 2: "one\n\ntwo", 3: ""}


def test_short_lines_are_removed_where_whole_lines_repeat(spark):
    """A few words that repeat only a part of a line stay."""
    texts = ["Share this", "Home\nabout our boats\nthe end", "one\nshare THIS!\ntwo", "Share this",
             "about our boats", "we share this often", "the end of it", "often", "home\nHome"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert [found[i]["text"] for i in range(len(texts))] == [
        texts[0], texts[1], "one\n!\ntwo", "", "", texts[5], texts[6], texts[7], ""]
    assert [found[i]["kept_in"] for i in (2, 3, 4, 8)] == [[0], [0], [1], [1]]


def test_text_statistics(spark):
    rng = random.Random(10)
    texts = [None, "", " ", "a"]
    for _ in range(300):
        parts = rng.choices(["é", "b", "#x", "<a>", "b c", "\n", "\n\n", " ", "\t"], k=rng.randint(0, 80))
        texts.append(rng.choice([" ", "", "\n"]).join(parts) * rng.randint(1, 2))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for i, found in docs.select("doc_id", quality_rules.text_statistics(F.col("text"))).collect():
        text = texts[i] or ""
        split = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(split[k:k + 8]) for k in range(len(split) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        assert tuple(found) == (len(split), sum(map(len, split)), len(re.findall(r"[#*$%&|<>]", text)),
                                len(lines) - len(set(lines)), len(repeated)), text


def test_rule_order_changes_no_verdict(spark, odd_documents):
    texts = odd_documents.select("text")
    found = [sorted(map(str, texts.select("text", quality_rules.passes(F.col("text"), rules)).collect()))
             for rules in (quality_rules.RULES, quality_rules.RULES[::-1], quality_rules.order_rules(texts))]
    assert found[0] == found[1] == found[2]


def test_licence_places():
    rng = random.Random(11)
    phrases = licenses.automaton()
    vocabulary = "GNU General public license apache cc-by mit License, the é all rights reserved nc".split()
    for _ in range(1000):
        text = " ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [k for name in licenses.NAMES for k in range(len(split))
                  if split[k:k + len(name.split())] == name.split()]
        found = licenses.scan(text.encode(), phrases)
        assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (
            len(split), len(places), min(places, default=None), max(places, default=None))


@pytest.mark.parametrize(("expression", "result"), [
    ("MIT", (["mit"], True)), ("MIT AND GPL-2.0", (["gpl-2.0", "mit"], False)),
    ("GPL-2.0 AND MIT OR MIT", (["gpl-2.0", "mit"], True)), ("GPL-2.0 AND (MIT OR ISC)", (["gpl-2.0", "isc", "mit"], False)),
    ("GPL-2.0 WITH Font-exception-2.0 OR Apache-2.0", (["apache-2.0", "gpl-2.0"], True)),
    ("MIT and more", (["mit"], True)), ("MIT and see the file", (["mit"], True)), ("see the file", None),
    ("GPL-2.0-or-later WITH care", (["gpl-2.0-or-later"], False)), ("MIT OR BSD-3-Clause AND\nISC", None),
    ("mitigation", None), ("LicenseRef-Own OR CC-BY-SA-4.0", (["cc-by-sa-4.0", "licenseref-own"], False)),
    ("(MIT", None), ("MIT OR", None), ("", None), (") MIT", None),
])
def test_licence_expressions(expression, result):
    assert licenses.evaluate(expression) == result


def test_licence_tags():
    """Every tag of a line counts, and a long line costs in proportion."""
    phrases = licenses.automaton()

    def labels(text):
        return licenses.scan(text.encode(), phrases)["labels"]

    assert labels("é // SPDX-License-Identifier: MIT and see the file") == "mit"
    assert labels("SPDX-License-Identifier: Apache-2.0 SPDX-License-Identifier: ISC\nMIT") == "apache-2.0,isc"
    assert labels("SPDX-License-Identifier: as stated") == "unknown"

    def seconds(tags):
        text = b"SPDX-License-Identifier: MIT " * tags
        return min(timeit.repeat(lambda: licenses.scan(text, phrases), number=1, repeat=3))

    assert seconds(32_000) < 16 * seconds(4_000)


def test_url_rules(spark):
    rng = random.Random(12)
    hosts = ["com", "a.com", "b.a.com", "xa.com", "org", "", "a..com", "com."]
    paths = ["", "/", "/e", "/en", "/en/", "/en/x", "/é"]
    rules = sorted({(rng.choice(hosts[:5]), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(14)})
    pages = [(i, f"http://{rng.choice(['', 'www.'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=/', '#x'])}")
             for i in range(400)]
    found = {r["id"]: r for r in url_rules.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"),
        spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for i, url in pages:
        host, path = re.match(r".*?://([^/?#]*)([^?#]*)", url).groups()
        fit = [(len(h + p), len(h), h + p, v) for h, p, v in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, _, rule, verdict = max(fit, default=(0, 0, None, "allow"))
        assert tuple(found[i]) == (i, host, path, rule, verdict), url
