"""Corpus operators on small made-up rows, against brute force or exact round trips."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import uuid
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakeprep.llm import chat, decontamination, packing, pseudonyms, quality, quality_rules, sharding, simhash, token_files, toxicity
from lakeprep.llm.shared import linked_groups, prefix_sums, shared_folder
from lakeprep.llm.tokens import WordTokenizer, tokenizer_text

DOCS = "doc_id long, text string, lang string, source string, n_replaced string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near copies, exact copies, empty, null and long texts, a repeated row and no id."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(20, 200)) for _ in range(60)]
    texts += [texts[0]] * 5 + [texts[1] + " tail", None, "", " \t", "one", prose(rng, 9000)]
    found = [(k, t, "en" if k % 3 else None, f"s{k % 2}", "kept") for k, t in enumerate(texts)]
    return found + [found[3], (None, texts[2], "en", "s0", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_linked_groups_follow_long_chains_and_stars(spark):
    pairs = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(3, 3)]
    found = dict(linked_groups(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert found == {k: 100 for k in range(100, 161)} | {k: 7 for k in range(7, 40)}


def test_prefix_sums_cover_each_group_without_gaps(spark):
    df = spark.range(500).withColumns({"g": F.when(F.col("id") > 20, 1), "v": F.col("id") % 3 + 1})
    found = prefix_sums(df, "g", "id", F.col("v"), "before", per_bucket=50).collect()
    for g in (None, 1):
        at = 0
        for r in sorted((r for r in found if r.g == g), key=lambda r: r.before):
            assert r.before == at
            at += r.v


def naive_fingerprint(text: str | None) -> int:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_computation(rows):
    for _, text, *_ in rows[:75]:
        assert simhash.fingerprint(text) == naive_fingerprint(text)


def test_every_pair_within_the_radius_meets_in_some_table():
    for turn in range(3):
        masks = simhash.covering_masks(turn=turn)
        for bits in itertools.combinations(range(64), 3):
            assert any(not mask >> bits[0] & 1 and not mask >> bits[1] & 1 and not mask >> bits[2] & 1 for mask in masks)


@pytest.mark.parametrize("limit", [4096, 8])
def test_near_links_connect_what_all_pairs_connect(spark, limit):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(200)}
    for start in list(prints)[:4]:
        for _ in range(60):
            for _ in range(rng.randint(1, 4)):
                start ^= 1 << rng.randrange(64)
            prints.add(start)
    prints = sorted(prints)
    label = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and label[a] != label[b]:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    df = spark.createDataFrame([(k, int(np.uint64(p).view(np.int64))) for k, p in enumerate(prints)], "node long, fingerprint long")
    found = dict(linked_groups(simhash.near_links(df, limit=limit)).collect())
    assert [found.get(k, k) for k in range(len(prints))] == label


def test_one_document_of_each_group_stays(docs, rows):
    groups = simhash.near_duplicates(docs).collect()
    assert len(groups) == len(rows)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({r.component_id for r in groups if r.component_id is not None})
    assert 0 in ids and not {60, 61, 62, 63, 64} & set(ids)


def test_different_texts_with_one_id_both_stay_unless_near(spark):
    rng = random.Random(9)
    one, two, three = (prose(rng, 300) for _ in range(3))
    texts = [(1, one), (1, two), (1, one), (1, one + " x"), (2, two), (3, three), (None, three)]
    docs = spark.createDataFrame([(*t, "kept") for t in texts], "doc_id long, text string, digest_0 string")
    kept = sorted(simhash.keep_one_of_each_group(docs).collect(), key=lambda r: (r.doc_id or 0, r.text))
    assert [r.doc_id for r in kept] == [None, 1, 1, 3] and {r.digest_0 for r in kept} == {"kept"}
    assert {r.text.removesuffix(" x") for r in kept} == {one, two, three}


def test_word_by_word_encoding_equals_the_tokenizer():
    tokenizer = WordTokenizer(tokenizer_text())
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\n\n", "\t", "a", "word", "word,", "don't.", "é", "12", "<|endoftext|>", "\x85", "x."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2000)] + [None, ""]
    whole = tokenizer.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert tokenizer.encode(texts) == [np.array(e.ids, dtype="<u4").tobytes() for e in whole]


def test_words_of_letters_are_merged_without_being_cut_again(monkeypatch):
    tokenizer = WordTokenizer(tokenizer_text())
    seen = []
    plain = tokenizer._encode
    monkeypatch.setattr(tokenizer, "_encode", lambda texts: seen.extend(texts) or plain(texts))
    # Made up for the test: old and new alphabets, words that come again, and marks behind and inside words.
    texts = ["Grüße, naïve Ωmega\nжизнь! again again", "again, 日本 हिन्दी x1 don't", "\nend... end....", "ª º ß ŉ", None, ""]
    for _ in range(2):
        found = tokenizer.encode(texts)
        assert found == plain([t or "" for t in texts])
    assert tokenizer.encode([None]) == tokenizer.encode([""]) == [b""] and tokenizer.encode([]) == []
    assert " x1" in seen and not any(word in text for text in seen for word in ("Gr", "Ωmega", "жизнь", "again"))


def expected_ids(text: str | None) -> bytes:
    ids = WordTokenizer(tokenizer_text()).tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    return np.array(ids, dtype="<u4").tobytes()


def test_packed_pieces_hold_every_id_once(docs, rows):
    pieces = packing.pack(docs.where("doc_id <> 3"), block=16).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    texts = {r[0]: r[1] for r in rows if r[0] not in (None, 3)}
    assert by_doc.keys() == texts.keys()
    for doc_id, own in by_doc.items():
        own.sort(key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == expected_ids(texts[doc_id])
        assert [p.start for p in own] == [0, *itertools.accumulate(p.length for p in own)][:-1]
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *itertools.accumulate(p.length for p in own)][:-1]
        assert sum(p.length for p in own) <= packing.WINDOW


def test_the_tightest_window_is_found():
    tree, rng, open_windows = packing.OpenWindows(100), random.Random(0), {}
    for k in range(3000):
        need = rng.randint(1, 100)
        best = min((c for c in open_windows.values() if c >= need), default=None)
        found = tree.take_tightest(need)
        assert (found and found[1]) == best
        if found:
            assert open_windows.pop(found[0]) == best
        left = rng.randint(1, 100)
        tree.add(k, left)
        open_windows[k] = left


@pytest.mark.parametrize("lengths", [[600] * 500, [1], [1024, 1], [700] * 90 + [300] * 80])
def test_padding_stays_small_however_lengths_fit(lengths):
    placed = packing.best_fit(lengths)
    windows = 1 + max(p[3] for p in placed)
    assert sum(p[2] for p in placed) == sum(lengths)
    assert windows <= max(-(-sum(lengths) // 1024), sum(lengths) / 1024 / (1 - packing.MAX_PADDING))


def test_token_files_read_back_in_order(spark, docs, rows):
    folder = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    token_files.write_token_files(docs, folder)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [(r.doc_id, r.ids) for r in found] == [(r[0], expected_ids(r[1])) for r in ordered]
    assert [r.start for r in found] == [0, *itertools.accumulate(r.n_tokens for r in found)][:-1]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_the_automaton_matches_what_edit_distance_matches():
    terms = {"abcab": 9.0, "bca": 9.0, "abcabcabcabc": 9.0, "cabba": 0.02}
    lexicon, rng = toxicity.FuzzyLexicon(terms), random.Random(0)
    for _ in range(5000):
        word = list(rng.choice(list(terms)))
        for _ in range(rng.randint(0, 3)):
            k = rng.randint(0, len(word))
            word[k : k + rng.randint(0, 1)] = rng.choice(["", "a", "b", "c", "x"])
        word = "".join(word)
        close = [distance(word, t) for t in terms if distance(word, t) <= toxicity._edits(t, terms[t])]
        assert (lexicon.match(word) or (None, None))[1] == min(close, default=None)


def test_quoted_terms_count_apart():
    scorer = toxicity.ContextScorer(({"grumbler": 8.0}, frozenset({"grumble"})))
    exact, misspelled, quoted, _ = range(4)
    # Made up: a mild word stands for a toxic one.
    assert scorer.features("you GRUMBLER, go")[exact] > 0
    assert scorer.features("you grumblerr, go")[misspelled] > 0
    assert scorer.features("they grumble")[misspelled] == 0
    for text in ('the word "grumbler" is old', "she said grumbler once", "she said ‘grumbler’ once", "il a dit : « grumbler »", "»grumbler« steht da"):
        assert scorer.features(text)[quoted] > 0 and scorer.features(text)[exact] == 0
    for text in ("you are a grumbler", "you’re a grumbler, that’s what you are", "you said it, you grumbler", "the dogs’ owner is a grumbler, isn’t he"):
        assert scorer.features(text)[quoted] == 0 and scorer.features(text)[exact] > 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: toxic ones hold an invented insult, bad ones repeat or shout."""
    rng = random.Random(3)
    docs, labels = [], []
    for k in range(600):
        words, toxic, good = prose(rng, 60).split(), int(k % 5 == 0), int(k % 4 != 1)
        if toxic:
            words[rng.randrange(60)] = "snarglewort" if k % 2 else "snarglewrt"
        text = " ".join(words) if good else " ".join(w.upper() + "!!" for w in words) if k % 8 == 1 else " ".join(w for w in words[:6] for _ in range(10))
        docs.append((k, text))
        labels.append((k, good, toxic))
    docs += [(600, None), (601, "")]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_on_held_out_documents(labelled):
    docs, labels = labelled
    model = toxicity.learn(docs, labels.where("doc_id < 400"))
    found = toxicity.score(docs, model).join(labels.where("doc_id >= 400"), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in found]) > 0.97
    kept = toxicity.without_toxic(docs, model)
    assert {600, 601} <= {r.doc_id for r in kept.collect()} and kept.columns == docs.columns


@pytest.mark.parametrize("n_clean, quoting", [(280, 0), (2000, 10)])
def test_misspelled_terms_match_however_many_clean_documents_are_labelled(spark, n_clean, quoting):
    rng = random.Random(10)
    # Made up: an invented insult in three of ten toxic documents, which some clean ones quote.
    insults = [k % 10 < 3 if k < 100 else k < 100 + quoting for k in range(100 + n_clean)]
    docs = [(k, prose(rng, 30) + (" snarglewort" if insult else "")) for k, insult in enumerate(insults)]
    labels = [(k, int(k < 100)) for k in range(len(docs))]
    model = toxicity.learn(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert toxicity.ContextScorer(model.lexicon).features("you snarglewrt")[1] > 0


def test_quality_on_held_out_documents(labelled):
    docs, labels = labelled
    found = quality.score(docs, quality.learn(docs, labels.where("doc_id < 400")))
    scores = {r.doc_id: r.score for r in found.collect()}
    assert 0 <= scores[600] == scores[601] <= 1
    assert np.mean([(scores[r.doc_id] >= 0.5) == r.quality for r in labels.where("doc_id >= 400").collect()]) > 0.95


def test_scores_do_not_depend_on_the_batch(rows):
    texts = [r[1] for r in rows]
    model = quality.QualityModel(np.random.default_rng(0).standard_normal((4, 1 << quality.BUCKET_BITS)), 0.0)
    assert np.allclose(model.score(texts), np.concatenate([model.score([t]) for t in texts]))


def test_conversations_read_back_exactly(spark):
    rng = random.Random(1)
    # Made up: texts and roles full of control strings, whole and broken.
    parts = ["<", "\\", "|im_start|>", "s>", "/s>", "[", "INST]", "a", "\n", "<|im_end|>\n", "\\\\", "<SYS>>", "<|newline|>", "é"]
    said = lambda most: "".join(rng.choices(parts, k=rng.randint(0, most)))
    turns = [(k // 3, k % 3, said(4) if k % 2 else "assistant", said(9)) for k in range(1500)] + [(900, 0, None, None), (None, 1, "user", "hi")]
    rendered = chat.render(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in chat.read_back(rendered).collect()}
    sources: dict = {}
    for conv_id, _, role, text in turns:
        sources.setdefault(conv_id, []).append((role or "", text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found.keys() == sources.keys()
    for conv_id, own in sources.items():
        learned = "".join(text for role, text in own if role == "assistant")
        row = found[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))


def luhn(digits: str) -> bool:
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark, docs):
    # Made up: no number, address or secret here is real.
    texts = [
        "card 4111 1111 1111 1111, again 4111111111111111", "order 4111111111111112 and v2.0.1.999", "call +1 (803) 555-0151 or 192.0.2.17.",
        "born 2024-02-29, not 2024-02-31", 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', "a.b+c@mail.example.com", None, "",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r.text for r in pseudonyms.pseudonymize(df, "key").orderBy("doc_id").collect()]
    cards = re.findall(r"\d[\d ]{14,}\d", out[0])
    assert cards[0].replace(" ", "") == cards[1] != "4111111111111111" and luhn(cards[1]) and len(cards[0]) == 19
    assert out[1] == texts[1] and out[6:] == [None, ""]
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} or (\d+\.){3}\d+\.", out[2]) and "555-0151" not in out[2] and "192.0.2.17" not in out[2]
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d, not 2024-02-31", out[3]) and "2024-02-29" not in out[3]
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', out[4]) and out[4] != texts[4] and "a.b" not in out[5]
    plain = pseudonyms.pseudonymize(docs.drop("n_replaced"), "key")
    assert sorted(plain.drop("n_replaced").collect(), key=str) == sorted(docs.drop("n_replaced").collect(), key=str)


def test_cards_beside_short_numbers_and_mail_names_with_accents(spark):
    # Made up: test card numbers that no bank issues, and invented addresses.
    card = "4111 1111 1111 1111"
    texts = [
        f"{card} 12/27", "4111111111111111 123", "3 4111111111111111", f"1234 {card} 12/27", "4111-1111-1111-1111-123", "3782 822463 10005 12",
        f"{card} 803-555-0151", f"{card} 5500 0000 0000 0004", "mail rené@example.com", "mail muñoz@example.com", "mail info@müller.example",
    ]
    kept = [r" 12/27$", r" 123$", r"^3 ", r"^1234 .* 12/27$", r"-123$", r" 12$", "", "", "^mail user", "^mail user", "^mail user"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = pseudonyms.pseudonymize(df, "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in out] == [1] * 6 + [2, 2] + [1] * 3
    for r, pattern in zip(out, kept):
        assert re.search(pattern, r.text) and not re.search("1111.?1111|822463|555-0151|0000 0004|ren|mu|info|müller", r.text)


def test_quality_is_learned_from_the_end_of_long_texts(spark):
    """Made-up texts that differ after 60,000 characters only."""
    rng = random.Random(8)
    ends = {0: "zzz qqq xxx " * 1500, 1: "fine calm words " * 1500}
    same = prose(rng, 12_000)
    docs = spark.createDataFrame([(k, same + " " + ends[k % 2]) for k in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(30)], "doc_id long, quality int")
    assert len(same) > 60_000
    found = quality.score(docs, quality.learn(docs, labels)).where("doc_id >= 30").collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in found)


def test_all_spellings_of_a_phone_number_stay_linked(spark):
    # Made up: numbers reserved for fiction, and an invented foreign one.
    texts = ["+1 803 555 0151", "+18035550151", "+1 (803) 555-0151", "(803) 555-0151", "+49 30 1234567", "+49301234567"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pseudonyms.pseudonymize(df, "open sesame")
    digits = [re.sub(r"\D", "", r.text) for r in found.orderBy("doc_id").collect()]
    assert digits[0] == digits[1] == digits[2] == "1" + digits[3] != "18035550151" and digits[4] == digits[5] != "49301234567"
    assert "sesame" not in found._jdf.queryExecution().toString()


def test_digits_are_permuted(spark):
    df = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    found = [r[0] for r in df.select(pseudonyms.permuted_digits(F.col("d"), "k", "t")).collect()]
    assert sorted(found) == [f"{k:03d}" for k in range(1000)] and found != sorted(found)


def test_benchmark_items_are_found_whole_and_reworded(spark):
    rng = random.Random(4)
    # Made up: forty items, hidden in made-up prose.
    items = [(k, prose(rng, rng.randint(15, 60))) for k in range(40)] + [(90, None), (91, " ")]
    docs, hidden = [], set()
    for k in range(300):
        words = prose(rng, rng.randint(0, 400)).split()
        if k % 6 == 0:
            item = items[k // 6 % 40]
            put = item[1].split()
            for at in rng.sample(range(len(put)), len(put) // 10 if k % 12 else 0):
                put[at] = prose(rng, 1)
            at = rng.randint(0, len(words))
            words[at:at] = put
            hidden.add((k, item[0]))
        docs.append((k, " ".join(words), k))
    df = spark.createDataFrame([*docs, (900, None, 0)], "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(df, benchmark).collect()}
    assert len(hidden - found) <= 1 and not found - hidden
    clean = {r.doc_id for r in decontamination.without_leaks(df, benchmark).collect()}
    assert clean == {r[0] for r in docs} - {d for d, _ in found} | {900}


def test_long_benchmark_items_are_found(spark):
    rng = random.Random(7)
    # Made up: items of 61 to 500 words among short ones, each hidden whole, reworded and cut in half.
    items = [(k, prose(rng, (200, 500, 61, 120, 30)[k % 5])) for k in range(40)]
    docs, hidden = [], set()
    for k, (item, text) in enumerate(items * 3):
        put = text.split()
        for at in rng.sample(range(len(put)), len(put) // 10 if k // 40 == 1 else 0):
            put[at] = prose(rng, 1)
        put = put[: len(put) // 2] if k // 40 == 2 else put
        docs.append((k, " ".join([prose(rng, rng.randint(0, 300)), *put, prose(rng, rng.randint(0, 300))])))
        hidden |= {(k, item)} if k // 40 < 2 else set()
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == hidden


def test_common_words_equal_a_plain_subsequence():
    rng = random.Random(0)
    for _ in range(300):
        a, b = ([rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randint(1, 12))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last, row = row, [0]
            for j, y in enumerate(b):
                row.append(last[j] + 1 if x == y else max(row[-1], last[j + 1]))
        assert decontamination.common_words(decontamination.Items([0], [a]).bits[0], len(a), b) == row[-1]


def naive_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, windows, seen, lines = re.findall(r"[^\x20\x09-\x0D]+", text), {}, set(), 0
    for k in range(len(words) - 4):
        windows.setdefault(tuple(words[k : k + 5]), []).append(k)
    repeated = {j for at in windows.values() if len(at) > 1 for k in at for j in range(k, k + 5)}
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated)


def test_text_counts_equal_a_plain_computation(rows):
    rng = random.Random(9)
    made = ["".join(rng.choices(["a", "b ", " ", "\n", "c#", "é\x85", "\x1c"], k=60)) for _ in range(400)]
    for text in [r[1] for r in rows] + made:
        assert quality_rules.text_counts(text)[:5] == naive_counts(text)


def test_thresholds_follow_each_source(spark):
    rng = random.Random(6)
    # Made up: the second source writes with many symbols, the first with hardly any.
    usual = [(k, prose(rng, 50) if k % 2 else prose(rng, 50).replace(" ", " # "), "en", f"s{k % 2}") for k in range(800)]
    odd = [(900, prose(rng, 50).replace(" ", " # "), "en", "s1"), (901, None, None, None), (902, "too short", "en", "s0")]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(usual + odd, "doc_id long, text string, lang string, source string")).collect()}
    assert len(kept) == 803 and not (kept[900] or kept[901] or kept[902])
    assert sum(kept[k] for k in range(800)) > 780


def test_shards_are_even_and_keep_equal_texts(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.randint(1, 90)) for _ in range(3000)]
    texts += [texts[k // 5] for k in range(200)] + ["the same text everywhere"] * 2500 + [None, ""]
    found = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()
    sizes, slots, places = [0] * 4, [[] for _ in range(4)], {}
    for r in found:
        text = texts[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places.setdefault(text, set()).add(r.shard)
    assert len(found) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots)
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 4
    assert all(len(places[texts[k]]) == 1 for k in range(40))


def test_a_group_that_fits_into_a_shard_stays_whole(spark):
    rng = random.Random(11)
    texts = [prose(rng, 50) for _ in range(2000)]
    copies = sum(len(t) + 1 for t in texts) // 4 // 2 // 200
    found = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts + ["x" * 199] * copies)), "doc_id long, text string"), 4).collect()
    assert len({r.shard for r in found if r.doc_id >= 2000}) == 1 and len(found) == 2000 + copies


def test_groups_stay_whole_where_nearly_all_texts_repeat(spark):
    rng = random.Random(12)
    texts = [prose(rng, 50) for _ in range(400)] * 5
    found = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()
    places, sizes = {}, [0] * 4
    for r in found:
        places.setdefault(r.doc_id % 400, set()).add(r.shard)
        sizes[r.shard] += r.size
    assert len(found) == 2000 and sum(len(p) > 1 for p in places.values()) < 4
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 4


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    one = spark.createDataFrame([(1, "five words of an item")], "item_id long, text string")
    for found in (
        quality_rules.judge(docs), toxicity.score(docs, toxicity.learn(docs, labels)), quality.score(docs, quality.learn(docs, labels)),
        packing.pack(docs), pseudonyms.pseudonymize(docs, "k"), simhash.near_duplicates(docs), sharding.assign_shards(docs, 4),
        decontamination.find_leaks(docs, one), decontamination.without_leaks(docs, one),
    ):
        assert found.count() == 0
