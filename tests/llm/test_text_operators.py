"""The text operators against direct computations on small rows made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leakline.llm import (
    language_id,
    license_scan,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    sql_bpe,
    token_store,
    toxicity,
    vector_search,
)
from leakline.llm.queries import vocabulary_file
from leakline.session import fresh_folder, ship_package

DOCS = "doc_id long, text string, lang string, score double"
LABELS = "doc_id long, quality int, toxic int"
ODD = [None, "", " ", "\n\t", "a", "😀 é", "x" * 70_000, "word " * 9_000]


@pytest.fixture(scope="module")
def session(spark):
    ship_package(spark)
    return spark


def documents(session, texts, langs=None):
    """Rows with a column ``score`` whose name some operators use too."""
    rows = [(i, t, (langs or [None] * len(texts))[i], 0.5) for i, t in enumerate(texts)]
    return session.createDataFrame(rows, DOCS)


def sentences(seed, words, size, count):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=size)) for _ in range(count)]


def test_vector_search_equals_brute_force(session):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(150, 6)).astype(np.float32))]
    rows += [(i, rows[0][1]) for i in range(150, 190)]  # ties
    odd = [(190, None), (191, [None] * 6), (192, [float("nan")] * 6), (193, [float("inf")] * 6), rows[3]]
    df = session.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, vector_search.top_k(df, F.col("vec_id") % 10 == 0).collect()))
    ints = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    want = []
    for q in range(0, 190, 10):
        best = sorted(((-int(ints[q] @ v), i) for i, v in ints.items() if i != q))[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert got == sorted(want)
    assert vector_search.top_k(df.limit(0), F.lit(True)).count() == 0


def test_near_duplicates_equal_brute_force(session):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD)
    for base in sentences(3, words, 120, 12):
        texts += [base, base.upper()]
        for changes in (1, 2, 3, 4, 6):
            copy = base.split()
            for place in rng.sample(range(120), changes):
                copy[place] = rng.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in range(len(root))):
            break
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(session, texts), 85).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [
        (len(s), root[i], root[i] == i) for i, s in enumerate(sets)]
    assert near_duplicates.near_duplicates(documents(session, []), 85).count() == 0


def test_near_duplicates_in_a_crowd_larger_than_a_block(session):
    rng = random.Random(11)
    form, texts = sentences(12, [f"w{i}" for i in range(900)], 150, 1)[0].split(), []
    for i in range(40):
        filled = list(form)
        for place in rng.sample(range(5, 145), 5):
            filled[place] = f"own{i}x{place}"
        copy = list(filled)
        copy[0] = f"copy{i}"
        texts += [" ".join(filled), " ".join(copy)]
    for limits in ({"block_rows": 2}, {"block_shingles": 100}):
        got = near_duplicates.near_duplicates(documents(session, texts), 85, **limits).collect()
        assert {r.doc_id: r.component_id for r in got} == {i: i // 2 * 2 for i in range(80)}


def test_one_row_of_each_group_of_copies_stays(session):
    first, second, third = sentences(13, [f"w{i}" for i in range(400)], 60, 3)
    rows = [(5, first), (5, first), (None, second), (None, second), (7, third), (3, first), (7, first)]
    docs = session.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_copies(session, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, first), (None, second), (7, third)], key=str)


def test_pipeline_packs_what_every_stage_keeps(session, plain_ids):
    words = "the of and this that with from house river stone water people garden window letter".split()
    words = [a + b for a in words for b in ("", "s", "ed", "ly", "er", "al")]
    clean = sentences(15, words, 80, 30)
    texts = [*ODD, *clean, clean[3], clean[4].upper(), clean[5] + " end", "stone " * 90]
    folder = fresh_folder(session, "pipeline-test")
    langs = [None] * len(ODD) + ["en"] * (len(texts) - len(ODD))
    docs = documents(session, texts, langs).withColumns({"row": F.lit("x"), "document": F.lit(1), "_row": F.lit(None).cast("int")})
    docs.write.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.run(session, folder).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(ODD), len(ODD) + 30))
    assert all(np.frombuffer(r.ids, "<u4").tolist() == plain_ids(texts[r.doc_id]) for r in got)
    docs.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    assert corpus_pipeline.run(session, f"{folder}/none").count() == 0


def test_quality_rules_count_and_judge(session):
    clean = " ".join(f"word{i}" for i in range(60))
    texts = [*ODD, clean, clean + "\n" + clean, "a b c a b c", "#x $y\n#x $y\n\n", clean + " #$%" * 20]
    got = {r.doc_id: r for r in quality_rules.judge(documents(session, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = {w for w in set(windows) if windows.count(w) > 1} if len(set(windows)) > 1 else set(windows[1:])
        repeated = {k + j for k, w in enumerate(windows) if w in often for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
    assert [i for i in got if got[i].kept] == [len(ODD)]
    kept = quality_rules.keep(documents(session, texts))
    assert [tuple(r) for r in kept.collect()] == [(len(ODD), clean, None, 0.5)]
    assert all((got[i].n_symbols, got[i].rejected_by is None) == (sum(c in "#*$%&|<>" for c in t or ""), got[i].kept)
               for i, t in enumerate(texts))
    assert quality_rules.judge(documents(session, [])).count() == quality_rules.keep(documents(session, [])).count() == 0


def test_rules_count_only_what_earlier_rules_left(session):
    good = [" ".join(f"word{i + k}" for i in range(60)) for k in range(20)]
    docs = documents(session, ["too short"] * 30 + good + ["#$% " * 60 + good[0]] * 9)
    order = quality_rules.cascade(docs)
    assert order == quality_rules.cascade(docs) and sorted(order) == sorted(quality_rules.RULES)
    assert order.index("short") < order.index("symbols") < order.index("repeated words")
    plan = quality_rules.keep(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("xxhash64") < plan.index("n_symbols") < plan.rindex("Filter")  # the last steps stand first
    assert quality_rules.keep(docs).count() == 20


@pytest.fixture(scope="module")
def plain_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


MIXED = [*ODD, "It's we'll  x\n\n'sun <|endoftext|> 12ab", *sentences(4, ["alpha", "beta,", "ga\nmma", "7", "don't"], 700, 12)]


def test_packing_covers_every_token_once(session, plain_ids):
    got = packing.pack(documents(session, MIXED), vocabulary_file("byte_bpe_50k.json"), 512).collect()
    places = {}
    for i, text in enumerate(MIXED):
        ids, pieces = np.array(plain_ids(text), dtype="<u4"), sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 512 for r in pieces[1:])
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
            places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(own[-1]) <= 512
    assert packing.pack(documents(session, []), vocabulary_file("byte_bpe_50k.json")).count() == 0


def test_ids_of_any_size_keep_their_values():
    for ids in (np.array([0, 65_535]), np.array([7, 65_536, 1 << 31])):
        assert np.frombuffer(packing._wide(packing._narrow(ids), len(ids)), "<u4").tolist() == ids.tolist()


def test_fullest_finds_the_best_sum():
    assert packing.fullest({7: 2, 5: 1, 3: 3}, 16) == {7: 1, 3: 3}
    assert packing.fullest({9: 1}, 4) == {}


def test_token_store_reads_back_what_it_wrote(session, plain_ids):
    path = fresh_folder(session, "token-store-test")
    token_store.write(documents(session, MIXED), path, vocabulary_file("byte_bpe_50k.json"))
    start = 0
    for row, text in zip(token_store.read(session, path, with_ids=True).orderBy("doc_id").collect(), MIXED, strict=True):
        ids = plain_ids(text)
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    numbers = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], dtype=np.uint32)
    assert token_store.decompress(*token_store.compress(numbers), len(numbers)).tolist() == numbers.tolist()


def test_sql_bpe_equals_the_library(session):
    import tiktoken

    ranks = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=sql_bpe.Vocabulary(ranks).tokens, special_tokens={})
    rng = random.Random(16)
    texts = [*MIXED, "ababab" * 9_000, "中文 и русский", "-" * 999, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000)),
             "".join(rng.choices("eionst", k=3_000)), "".join(rng.choices("-=", k=3_000))]
    for row in sql_bpe.encode_and_decode(documents(session, texts), ranks).collect():
        text = texts[row.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), dtype="<u4")
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_license_scan_finds_phrases_and_notices(session):
    apache = 'Licensed under the Apache License, Version 2.0 (the "License")'
    permission = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files (the Software), to deal in the Software without restriction")
    texts = [*ODD, f"one two {apache} and the apache-license", permission, "license of the software and the work"]
    got = {r.doc_id: r for r in license_scan.scan(documents(session, texts)).collect()}
    first = got[len(ODD)]
    assert (first.n_base, first.first_word, first.last_word, first.base_labels, first.labels) == (2, 5, 14, "apache", "apache")
    assert (got[len(ODD) + 1].base_labels, got[len(ODD) + 1].labels) == ("", "mit") and got[len(ODD) + 1].score > 0.9
    assert {got[i].labels for i in [*range(len(ODD)), len(ODD) + 2]} == {""}


def test_license_scan_finds_every_notice_of_a_long_text(session):
    notices = {label: text for label, _, text in license_scan.NOTICES if label in ("isc", "bsd", "mpl", "unlicense", "lgpl")}
    stray = " ".join(sorted({w for _, _, text in license_scan.NOTICES for w in text.split()}))
    texts = [" . filler ".join(notices.values()), f"{stray} {'filler ' * 50} {notices['bsd']}"]
    got = {r.doc_id: set(r.labels.split(",")) for r in license_scan.scan(documents(session, texts)).collect()}
    assert notices.keys() <= got[0] and "bsd" in got[1]


def test_language_of_unseen_texts(session):
    english = sentences(5, "the of and this that with from house river stone water people".split(), 30, 40)
    german = sentences(6, "der die und nicht mit von haus fluss stein wasser leute über".split(), 30, 40)
    texts, langs = [*ODD, *english, *german], [None] * len(ODD) + ["en"] * 40 + ["de"] * 40
    docs = documents(session, texts, langs)
    got = {r.doc_id: r for r in language_id.identify(docs, F.col("doc_id") % 2 == 0).collect()}
    assert all(got[i].lang_pred == langs[i] and not got[i].rejected for i in range(len(ODD), len(texts)))
    assert [got[i].lang_pred for i in range(4)] == ["und"] * 4 and all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language_id.identify(docs, F.lit(False)).collect()} == {"und"}


def test_every_learned_language_gets_a_limit(session):
    texts = [*sentences(14, "the of and this that".split(), 9, 50), "1 " + "maison rue pont " * 2_000, "haus fluss stein"]
    learned = language_id.learn(documents(session, texts, ["en"] * 50 + ["fr", "de"]), F.lit(True))
    assert learned.names == ["de", "en", "fr"] and np.isfinite(learned.limits).all()


def test_limits_and_temperature_follow_all_texts(session):
    texts = ["the house and the river"] * 2_998 + ["qx zv kj", "vvv jjj"] + ["das haus und der fluss", "die river"] * 20
    langs = ["en"] * 3_000 + ["de"] * 40
    learned = language_id.learn(documents(session, texts, langs), F.lit(True))
    own = np.array([learned.names.index(lang) for lang in langs])
    entropy, size, _ = learned.entropy(texts)
    for i in range(2):
        exact = np.sort(entropy[own == i, i])
        worst = exact[int(np.ceil(0.999 * len(exact))) - 1] + language_id.TOLERANCE
        assert worst <= learned.limits[i] <= worst + 1.01 / language_id.STEPS
    assert learned.temperature == language_id.TEMPERATURES[learned.losses(own, size, entropy).sum(0).argmin()]


def test_learned_scores_separate_held_out_texts(session):
    words = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("ana", "olo", "eri", "umi")]
    good, junk = sentences(7, words, 40, 60), [t.replace(" ", " | ") for t in sentences(8, words, 40, 60)]
    insulting = [t.replace(t.split()[9], "numbskull", 1) for t in sentences(9, words, 40, 60)]  # made up for the test
    texts = [*ODD, *good, *junk, *insulting, good[0] + " numbskul"]
    docs, base = documents(session, texts), len(ODD)
    labels = session.createDataFrame(
        [(base + i, int(not 60 <= i < 120), int(i >= 120)) for i in range(180)] + [(0, None, None)], LABELS)
    learn = F.col("doc_id") % 3 > 0
    quality = {r.doc_id: r.score for r in quality_classifier.score(docs, labels, learn).collect()}
    assert np.mean([(quality[base + i] > 0.5) == (not 60 <= i < 120) for i in range(180)]) > 0.95
    toxic = {r.doc_id: r.score for r in toxicity.score(docs, labels, learn).collect()}
    assert all((toxic[base + i] >= 0.5) == (i >= 120) for i in range(180))
    assert toxic[base + 180] >= 0.5  # misspelled
    assert all(toxic[i] == 0 for i in range(base)) and len(quality) == len(toxic) == len(texts)
    nothing = labels.limit(0)
    assert {r.score for r in quality_classifier.score(docs, nothing, learn).collect()} == {0.5}
    assert {r.score for r in toxicity.score(docs, nothing, learn).collect()} == {0.0}


def test_reported_speech_is_not_abuse():
    text = 'He said "you numbskull" to them'  # made up for the test
    assert toxicity.quoted(text, 0, len(text), text.index("numbskull"))
    assert not toxicity.quoted("you numbskull", 0, 13, 4)


def test_vocabularies_come_from_the_named_folder():
    assert vocabulary_file("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"]) == vocabulary_file("byte_bpe_50k.json")
