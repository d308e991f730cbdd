"""Text operators against brute-force versions on small odd tables."""

from __future__ import annotations

import itertools
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import (common, decontamination, language_id, license_rules, license_scan, ngram_model,
                         repeated_passages, simhash_groups, source_mix, token_files, toxicity, vector_search)


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def rows(frame, *columns):
    return sorted((tuple(r[c] for c in columns) for r in frame.select(*columns).collect()), key=repr)


def test_license_phrases_are_found_at_their_words(odd_docs, no_docs):
    found = license_scan.scan_licenses(odd_docs)
    places = {(r.doc_id, r.n_words): sorted((p["label"], p["first"]) for p in r.phrases) for r in found.collect()}
    for doc in odd_docs.collect():
        text, expected = words(doc.text), []
        for phrase, label in license_rules.PHRASES.items():
            parts = phrase.split()
            expected += [(label, i) for i in range(len(text)) if text[i:i + len(parts)] == parts]
        assert places[doc.doc_id, len(text)] == sorted(expected)
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_a_longer_license_name_covers_the_shorter(odd_docs):
    labels = {r.doc_id: {d["label"] for d in r.detections}
              for r in license_scan.scan_licenses(odd_docs.where("doc_id = 109 or text like 'Apache%'")).collect()}
    assert labels == {104: {"apache-2.0"}, 109: {"cc-by-nc-4.0", "license-notice", "cc-by"}}


def test_very_many_license_names_are_all_found(spark):
    n = 30_000
    docs = spark.createDataFrame([(1, "mit license and apache license 2.0 x " * n)], "doc_id long, text string")
    found = license_scan.scan_licenses(docs).select(F.size("phrases"), F.size("detections"), F.col("phrases")[2 * n - 1]["first"]).first()
    assert found[:2] == (2 * n, 2 * n) and found[2] in (8 * (n - 1), 8 * (n - 1) + 3)


def shortest_matches(parsed):
    """What a pattern matches when every optional part is left out, for all its alternatives."""
    found = [""]
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            parts = [chr(value)]
        elif kind == "IN":
            parts = [chr(v if str(k) == "LITERAL" else v[0]) for k, v in value]
        elif kind == "BRANCH":
            parts = [match for branch in value[1] for match in shortest_matches(branch)]
        elif kind == "SUBPATTERN":
            parts = shortest_matches(value[-1])
        else:
            assert kind == "MAX_REPEAT", kind
            parts = ["".join(p) for p in itertools.product(shortest_matches(value[2]), repeat=value[0])]
        found = [start + part for start in found for part in parts]
    return found


def test_shortest_matches_have_keyword_and_opener():
    missed = []
    for rule in license_rules.rules():
        for match in shortest_matches(re._parser.parse(rule.pattern)):
            assert re.fullmatch(rule.pattern, match)
            if rule.keyword not in match or not ("cc by" in match or any(o in match for o in license_rules.OPENERS)):
                missed.append((rule.label, rule.keyword, match))
    assert not missed


def test_license_names_in_separate_words(spark):
    names = {"Creative Commons Attribution-Non-Commercial": "cc-by-nc", "Creative Commons Attribution-Share Alike": "cc-by-sa",
             "Creative Commons Attribution-No Derivative Works": "cc-by-nd", "MIT No Attribution": "mit-0"}
    docs = spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")
    found = {r.doc_id: {d["label"] for d in r.detections} for r in license_scan.scan_licenses(docs).collect()}
    assert found == {i: {label} for i, label in enumerate(names.values())}


def test_benchmark_words_are_covered_exactly(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    items = spark.createDataFrame([
        (1, " ".join(words(texts[105])[25:50])), (2, "Apache license"), (3, None), (4, "..."), (5, "absent words here"),
        (2, "Apache license"), (6, " ".join(words(texts[108])[-12:]))], "item_id long, text string")
    windows = defaultdict(set)
    for item in items.collect():
        text = words(item.text)
        for i in range(max(len(text) - 9, 1) if text else 0):
            windows[tuple(text[i:i + 10])].add(str(item.item_id))
    expected = []
    for doc in odd_docs.collect():
        text, hit, found = words(doc.text), set(), set()
        for window, ids in windows.items():
            for i in range(len(text) - len(window) + 1):
                if text[i] == window[0] and tuple(text[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        expected.append((doc.doc_id, len(text), len(hit), sorted(found)))
    got = rows(decontamination.contamination(odd_docs, items), "doc_id", "n_words", "n_hit", "item_ids")
    assert got == sorted(expected, key=repr)
    assert decontamination.contamination(no_docs, items).count() == 0
    clean = decontamination.without_benchmark(odd_docs, items)
    assert clean.columns == odd_docs.columns
    assert clean.count() == sum(hit == 0 for _, _, hit, _ in expected)


def test_tables_of_few_but_long_rows_are_not_sent_to_every_task(spark):
    table = spark.range(20).select(F.expr("repeat('x', 1000)").alias("text"))
    assert common.small_side(table, most_bytes=10_000) is table
    assert common.small_side(table, most=10) is table
    assert common.small_side(table) is not table


def test_near_passages_need_play(spark):
    docs = spark.createDataFrame([(1, "alpha beta and gamma delta"), (2, "filler")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "alpha beta gamma delta")], "item_id long, text string")
    assert decontamination.find_passages(docs, items)[1].count() == 0
    near = decontamination.find_passages(docs, items, slop=3)[1]
    assert {r.exact for r in near.collect()} <= {False}


def test_language_model_equals_plain_counts(odd_docs, no_docs):
    trains = F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True))
    tokens = lambda text: (text or "").encode().lower().split() + [b""]
    counts = Counter(tuple(t[i - n:i]) for d in odd_docs.collect() if d.doc_id is None or d.doc_id % 5 != 1
                     for t in [tokens(d.text)] for n in (1, 2, 3) for i in range(n, len(t) + 1))
    singles = {gram: n for gram, n in counts.items() if len(gram) == 1}
    total, whole = sum(singles.values()), sum(singles.values()) + 0.5 * (len(singles) + 1)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / whole
        prior = ngram_model.PRIOR
        return (counts[gram] + prior * chance(gram[1:])) / (counts[gram[:-1]] + prior)

    expected = sorted((len(t), sum((w,) in singles for w in t), sum(math.log10(chance((w,))) for w in t),
                       sum(math.log10(chance(tuple(t[max(i - 3, 0):i]))) for i in range(1, len(t) + 1)))
                      for t in (tokens(d.text) for d in odd_docs.collect()))
    for size in (1 << 21, 100):  # one trie, and many that share the successors of frequent words
        found = ngram_model.score_documents(odd_docs, trains, trie_ngrams=size).collect()
        assert {r.train_tokens for r in found} == {total}
        found = sorted((r.n_tokens, r.n_known, r.base_score, r.score) for r in found)
        assert np.array(found) == pytest.approx(np.array(expected), rel=1e-3)
        assert [r[2] for r in found] == pytest.approx([r[2] for r in expected], rel=1e-9)
    assert ngram_model.score_documents(no_docs, trains).count() == 0
    untrained = ngram_model.score_documents(odd_docs, F.lit(False)).collect()
    assert all(r.n_known == 0 and r.score == pytest.approx(0) for r in untrained)


def test_elias_fano_gives_back_its_values():
    values = np.sort(np.random.default_rng(1).integers(0, 10**6, 5_000))
    assert (ngram_model.EliasFano.build(values)[np.arange(5_000)] == values).all()


def test_simhash_components(odd_docs, no_docs):
    prints = [(d.doc_id, simhash_groups.simhash((d.text or "").encode())) for d in odd_docs.collect()]
    group = list(range(len(prints)))
    for _ in prints:
        for i, (_, a) in enumerate(prints):
            group[i] = min(group[j] for j, (_, b) in enumerate(prints) if (a ^ b).bit_count() <= 3)
    least = {g: min((prints[i][0] for i in range(len(prints)) if group[i] == g and prints[i][0] is not None),
                    default=None) for g in set(group)}
    expected = sorted(((d, least[g]) for (d, _), g in zip(prints, group)), key=repr)
    assert rows(simhash_groups.simhash_groups(odd_docs), "doc_id", "component_id") == expected
    kept = simhash_groups.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(group))
    assert simhash_groups.simhash_groups(no_docs).count() == 0


def test_near_links_find_all_pairs_within_three_bits(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(-2**63, 2**63, 30)
    flips = [int(b) ^ sum(1 << int(i) for i in rng.choice(63, k, replace=False)) for b in base for k in range(1, 5)]
    prints = sorted({*map(int, base), *flips})
    near = {(a, b) for i, a in enumerate(prints) for b in prints[i + 1:]
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    found = simhash_groups.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    assert {tuple(sorted(r)) for r in found.collect()} == near


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(4)
    data = [(i, rng.normal(size=8).tolist()) for i in range(60)]
    data += [(3, data[3][1]), (70, data[4][1]), (80, None), (90, [1.0, None]), (91, [float("nan")] * 8)]
    cells = [np.floor(256 * np.array(v)) for _, v in data[:62]]
    expected = []
    for i, (query, _) in enumerate(data[:62]):
        if query % 10 == 0:
            others = sorted((-int(cells[i] @ cells[j]), data[j][0]) for j in range(62) if j != i)
            expected += [(query, rank, vec, -score) for rank, (score, vec) in enumerate(others[:5], 1)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    found = vector_search.top_matches(vectors, F.col("vec_id") % 10 == 0)
    assert rows(found, "query_id", "rank", "vec_id", "score") == sorted(expected, key=repr)
    assert vector_search.top_matches(vectors.limit(0), F.lit(True)).count() == 0


def test_toxicity_ranks_insults_above_clean_texts(spark, odd_docs):
    # The insults are invented words.
    data = [(i, f"plain words number {i % 7} " + ("grumblex zogbrain " * (i % 3 + 1) if i % 4 == 0 else "here"),
             int(i % 4 == 0)) for i in range(200)]
    labelled = spark.createDataFrame(data, "doc_id long, text string, grade int")
    labels = labelled.select("doc_id", "grade")
    model = toxicity.fit(labelled, labels)
    found = {r.doc_id: r for r in toxicity.score_severity(labelled, model).collect()}
    assert all((found[i].toxic_share > 0.5) == bool(grade) for i, _, grade in data)
    assert toxicity.score_severity(odd_docs, model).where("toxic_share > 0.5").count() == 0
    assert toxicity.score_severity(labelled.limit(0), toxicity.fit(labelled.limit(0), labels)).count() == 0
    assert toxicity.score_severity(odd_docs, toxicity.fit(labelled, labels.limit(0))).where("grade > 0").count() == 0


def test_passages_shared_by_documents(odd_docs, no_docs):
    found = repeated_passages.repeated_passages(odd_docs)
    spans = {(r.doc_id, r.first_word, r.n_words) for r in found.collect()}
    assert {(105, 20, 70), (106, 3, 70), (107, 0, 70)} <= spans
    assert {doc for doc, _, _ in spans} == {105, 106, 107}
    assert repeated_passages.repeated_passages(no_docs).count() == 0


def shared(spark, *texts):
    """Passages of texts with made-up words, given as lists."""
    docs = spark.createDataFrame(list(enumerate(map(" ".join, texts))), "doc_id long, text string")
    return {(r.doc_id, r.first_word, r.n_words) for r in repeated_passages.repeated_passages(docs).collect()}


def made_up(name, n):
    return [f"{name}{i}" for i in range(n)]


def test_a_passage_may_have_a_changed_word(spark):
    passage = made_up("p", 80)
    changed = passage[:40] + ["other"] + passage[41:]
    assert shared(spark, made_up("a", 9) + passage, changed + made_up("b", 30)) == {(0, 9, 80), (1, 0, 80)}


def test_all_passages_of_two_texts_are_found(spark):
    opening, ending = made_up("o", 90), made_up("e", 80)
    found = shared(spark, opening + made_up("a", 20) + ending, opening + made_up("b", 20) + ending)
    assert found == {(doc, *place) for doc in (0, 1) for place in ((0, 90), (110, 80))}


def test_every_exact_passage_shares_a_signature():
    # Each hash function alone must find all of them.
    hashes, missed = repeated_passages.WordHashes(), Counter()
    for i in range(300):
        passage = made_up(f"p{i}x", 50)
        texts = [[w.encode() for w in made_up("a", 70) + passage], [w.encode() for w in passage + made_up("b", 70)]]
        found = list(repeated_passages._signatures(texts, hashes, 46))
        for k in range(0, len(found), len(found) // repeated_passages.FUNCTIONS):
            signatures = [set(), set()]
            for text, signature, at, *_ in found[k:k + len(found) // repeated_passages.FUNCTIONS]:
                for side, start in enumerate((70, 0)):
                    ours = (text == side) & (at >= start) & (at < start + 46)
                    signatures[side] |= set(signature[ours].tolist())
            missed[k] += not signatures[0] & signatures[1]
    assert not any(missed.values())


def test_a_passage_may_have_an_inserted_word(spark):
    passage = made_up("p", 60)
    longer = passage[:30] + ["more"] + passage[30:]
    assert shared(spark, made_up("a", 9) + passage, longer + made_up("b", 30)) == {(0, 9, 60), (1, 0, 61)}


def test_passages_around_a_common_notice_are_found(spark):
    # Each notice of 40 words also stands alone in many texts; two texts share ten words more.
    texts, expected = [], set()
    for i in range(12):
        notice = made_up(f"n{i}x", 40)
        for k in range(8):
            more = made_up(f"m{i}x", 10) if k < 2 else []
            expected |= {(len(texts), 20, 50)} if more else set()
            texts.append(made_up(f"a{i}x{k}x", 20) + notice + more + made_up(f"b{i}x{k}x", 30))
    assert shared(spark, *texts) == expected


def test_repeats_within_a_passage_are_one_passage():
    text = repeated_passages.Shingles(" ".join(made_up("r", 9) * 20).encode(), repeated_passages.WordHashes())
    seeds = np.array([[9 * k, 0] for k in range(19)])
    assert repeated_passages.matches(text, text, seeds, 46) == {(0, 180, 0, 180, 1.0)}


def test_languages_of_unseen_documents(odd_docs, no_docs):
    model = language_id.fit(odd_docs.where("doc_id % 2 = 0"))
    predict = language_id.predict_language(model, odd_docs.sparkSession)
    found = {r.doc_id: (r.lang, r.found.lang) for r in odd_docs.where("doc_id < 40 or doc_id in (100, 101, 102, 103)")
             .select("doc_id", "lang", predict("text").alias("found")).collect()}
    assert all(known == guess for doc, (known, guess) in found.items() if doc < 40)
    assert {found[i][1] for i in (100, 101, 102, 103)} == {"und"}
    assert language_id.known_languages(no_docs).count() == 0


def test_number_signs_are_no_letters_and_marks_belong_to_words(spark):
    rows = [(1, "किताब पढ़ो", "hi"), (2, "read a book", "en"), (3, "½ ² ① ٣", None), (4, "\u0301 \u0302", None),
            (5, "ए किताब", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    assert model.rows_of("किताब") == (model.rows[0]["किताब"],)
    predict = language_id.predict_language(model, spark)
    found = dict(docs.select("doc_id", predict("text")["lang"]).collect())
    assert found == {1: "hi", 2: "en", 3: "und", 4: "und", 5: "hi"}


def test_mix_comes_near_its_targets(odd_docs, no_docs):
    found = source_mix.mix_sizes(odd_docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken in (0, r["size"], 2 * r["size"])
    # Targets by resharing the excess again and again.
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    expected, open_ = {}, set(order)
    while open_:
        rest = 1.5 * sum(sizes.values()) - sum(expected.values())
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        expected |= {s: 2 * sizes[s] for s in full} if full else {s: level * weight[s] for s in open_}
        open_ = open_ - full if full else set()
    assert target == pytest.approx(expected)
    longest = defaultdict(int)
    for r in found:
        longest[r.source] = max(longest[r.source], r["size"])
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in sizes)
    assert rows(source_mix.mix_sizes(odd_docs), "doc_id", "taken") == sorted(((r.doc_id, r.taken) for r in found), key=repr)
    mixed = source_mix.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.count() == sum(r.taken // r["size"] for r in found if r["size"]) + mixed.where(
        F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s", "")) == "").count()
    assert source_mix.mix_sizes(no_docs).count() == 0


@pytest.mark.parametrize("planes", [4, 32])
def test_shards_give_back_their_ids(planes):
    ids = np.random.default_rng(6).integers(0, 50_000, 150_001).astype("<u4")
    assert (token_files.unpack(token_files.pack(ids, planes)) == ids).all()
    assert len(token_files.unpack(token_files.pack(ids[:0], planes))) == 0


def test_token_files_hold_every_document(odd_docs, no_docs):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for doc in odd_docs.collect():
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        expected.append((doc.doc_id, len(ids), zlib.crc32(ids.tobytes())))
    found = token_files.written_documents(odd_docs)
    assert rows(found, "doc_id", "n_tokens", "ids_crc32") == sorted(expected, key=repr)
    place = 0
    for r in sorted(found.collect(), key=lambda r: r.start):
        assert r.start == place
        place += r.n_tokens
    assert token_files.written_documents(no_docs).count() == 0


def test_words_are_encoded_as_the_tokenizer_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.word_encoder(file.read())
    for text in ("İstanbul ĲSSEL ŉa ǅ ſtraße ΣΑΣ naïve éa ẞ", "it's DON'T we'll '' _a_b 12ab3 ²x½ ª º µm x_1",
                 "<|endoftext|>. a<|startoftext|>b a-b--c...d $5.00 a@b.c", "\t a\r\nb c\x0bd\x1ce\x85f", "0٣a", ""):
        ids = np.frombuffer(encoder.ids(text), "<u4").tolist()
        assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids
