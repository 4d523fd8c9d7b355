"""Text operators against plain versions of their definitions. All texts are made up for the tests."""

import collections
import hashlib
import itertools
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from duesight.llm.language_id import UNDETERMINED, codewords, identify_languages, keep_identified
from duesight.llm.license_scan import BASE_PHRASES, Templates, scan_licenses
from duesight.llm.near_text import drop_near_copies, near_text_components, shingle_levels
from duesight.llm.personal_data import KINDS, find_personal_data
from duesight.llm.piece_sampling import Vocabulary, decode_pieces, sample_segmentations
from duesight.llm.secret_scan import find_secrets, learn_language, mask_secrets, with_features
from duesight.llm.source_mixing import mix_documents, take_mix

WORDS = "the of and river stone light under paper walk green open seven quiet bridge".split()
SCHEMA = "doc_id long, text string, lang string, source string, score double, row string"


def documents(spark, texts, **more):
    """Documents with columns whose names operators use for their own results."""
    rows = [(i, t, None, None, 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).withColumns({k: v for k, v in more.items()})


def odd_texts():
    rng = random.Random(4)
    family = [" ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(80)) for _ in range(3)]
    texts = [None, "", " \n\t ", "one", "one two", "One TWO", "é 中文 😀", "x" * 100_000]
    for text in family:
        for _ in range(12):
            words = text.split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return texts + texts[-3:] + [" ".join(rng.choice(WORDS) for _ in range(n)) for n in range(1, 30)]


def plain_components(rows, width, percent):
    sets = {}
    for key, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[k : k + width]) for k in range(len(words) - width + 1)] or ([tuple(words)] if words else [])
        sets[key] = set(runs)
    lowest = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and both * 100 >= percent * len(sets[a] | sets[b]) and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return {(k, len(sets[k]), lowest[k]) for k in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_near_text_finds_every_link(spark, width, percent):
    docs = documents(spark, odd_texts())
    found = near_text_components(docs, width, percent).collect()
    assert {tuple(r) for r in found} == plain_components([(r.doc_id, r.text) for r in docs.collect()], width, percent)


def test_shingles_are_ordered_by_a_table_of_one_byte_each(spark):
    texts = spark.createDataFrame([("one two three",)] * 300 + [("four five six",)] * 70 + [("seven eight nine",)] + [(None,)], "text string")
    levels = shingle_levels(texts, 3)
    assert levels.nbytes == 1 << 22
    assert sorted(levels[levels > 0]) == [1, 64, 75]


def test_near_text_with_repeated_and_missing_ids(spark):
    rows = [(5, "a b c d e f"), (5, "u v w x y z"), (7, "a b c d e f"), (3, "u v w x y z"), (None, "a b c d e f"), (9, "a b c d e f"), (9, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = collections.Counter((r.doc_id, r.component_id) for r in near_text_components(docs).collect())
    assert found == {(5, 3): 2, (7, 3): 1, (3, 3): 1, (None, None): 1, (9, 3): 2}
    assert sorted((r.doc_id or 0, r.text) for r in drop_near_copies(docs).collect()) == [(0, "a b c d e f"), (3, "u v w x y z")]
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_languages_of_unseen_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert found.count() > 100 and right > 0.97


def test_languages_of_odd_texts(spark):
    texts = ["the cat and the dog"] * 20 + ["der hund und die katze"] * 20 + [None, "", "12 34 !", "der hund"]
    lang = F.when(F.col("doc_id") < 20, "en").when(F.col("doc_id") < 40, "de")
    docs = documents(spark, texts, lang=lang)
    found = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert [found[i].lang_pred for i in (40, 41, 42, 43)] == [UNDETERMINED] * 3 + ["de"]
    assert {r.doc_id for r in keep_identified(docs).collect()} == set(range(44)) - {40, 41, 42}
    assert identify_languages(docs.limit(0)).count() == 0
    assert all(len({tuple(r) for r in codewords(n)}) == n for n in (2, 4, 9, 30))


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k in KINDS for m in re.finditer(rules[k][0], text or "") if rules[k][1](m))


def test_personal_data_of_fixed_forms(spark):
    rng = random.Random(2)
    texts = ["é a@b.cd_e@f.g 4111 1111 1111 1111 +1 (23) 456-7890 1.2.3.4.5.6.7.8 256.1.1.1", None, "", "a" * 50_000, "1" * 50_000, "a@b.c " * 500]
    texts += ["".join(rng.choice("12@.+- ab4(_") for _ in range(60)) for _ in range(400)]
    found = {r.doc_id: r for r in find_personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert found[i].base_sha256 == hashlib.sha256(plain_spans(text).encode()).hexdigest(), text


def test_contexts_of_known_data_reveal_more(spark):
    texts = [f"please write my number +1 (555) 010-{i:04d} down" for i in range(1000, 1012)] + ["write my number 0555-77881 down", "it costs 0555-77881 euro"]
    found = {r.doc_id: r.n_context for r in find_personal_data(documents(spark, texts)).collect()}
    assert found[12] == 1 and found[13] == found[0] == 0


def test_identifiers_found_by_context_lead_to_new_contexts(spark):
    texts = [f"write my number +1 (555) 010-{i:04d} down" for i in range(1000, 1020)]
    for i in range(4):  # these values stand in a known context once, and in a new one
        texts += [f"write my number 0555-7788{i} down", f"they reached him under 0555-7788{i} today"]
    texts += ["they reached him under 0666-12345 today", "parcel weighs about 0777-12345 grams"]
    # The context of the second value is cut inside a long word, which is not part of the pattern.
    texts += ["write " + "x" * 60 + "my number 0888-12345 down"]
    found = {r.doc_id: r.n_context for r in find_personal_data(documents(spark, texts)).collect()}
    assert [found[i] for i in range(20, 31)] == [1] * 9 + [0, 0]
    assert find_personal_data(documents(spark, texts).limit(0)).count() == 0


def test_secrets_are_found_and_masked(spark):
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    texts = [f'set token = "{key(i)}" here' for i in range(30)] + [f"commit {key(i)} and order 48021{i:011d}" for i in range(30, 60)] + [None, "", "no secrets"]
    docs = documents(spark, texts)
    found = find_secrets(docs).collect()
    assert {r.doc_id for r in found} == set(range(30)) and all(texts[r.doc_id][r.start : r.end] == r.value for r in found)
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked[3] == 'set token = "[secret]" here' and all(masked[i] == texts[i] for i in range(30, 63))
    assert find_secrets(docs.limit(0)).count() == 0


def test_assigned_passwords_are_secrets_without_a_forest(spark):
    """No finding here is harmless beyond doubt, so no forest can be trained. The password is made up."""
    docs = documents(spark, ['password = "correct-horse-battery"', "build a1b2c3d4e5f6a7b8c9d0 done"])
    assert [r.text for r in mask_secrets(docs).orderBy("doc_id").collect()] == ['password = "[secret]"', "build a1b2c3d4e5f6a7b8c9d0 done"]


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    texts = [" ".join(["w"] * rng.randrange(1, 60)) for _ in range(900)] + [None, ""]
    source = F.when(F.col("doc_id") % 3 == 0, "a").when(F.col("doc_id") % 10 == 1, "b").when(F.col("doc_id") % 7 > 0, "c")
    docs = documents(spark, texts, source=source)
    mixed = mix_documents(docs, [3, 1, 2], 1.5).join(docs.select("doc_id", F.coalesce("source", F.lit("-")).alias("s")), "doc_id").collect()
    total = sum(r.size for r in mixed)
    targets = {r.s: r.target for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for s, target in targets.items():
        own = [r for r in mixed if r.s == s]
        assert target <= 2 * own[0].source_size == 2 * sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 2 and all(r.taken in (0, r.size, 2 * r.size) for r in own)
    assert take_mix(docs, [3, 1, 2], 1.5).count() == sum(r.copies for r in mixed)
    assert take_mix(docs, [3, 1, 2], 1.5).columns == docs.columns and mix_documents(docs.limit(0), [3, 1, 2], 1.5).count() == 0


def test_segmentations_are_distinct_and_decode(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Hello  world\nand é中 😀▁x ", " lead", "a", None, "", "x" * 3000, "river stone light"]
    docs = documents(spark, texts)
    found = sample_segmentations(docs, model, 3)
    rows = decode_pieces(found, model).collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows) == 3 * 5 + 2
    assert all(r.log_inclusion <= 1e-12 for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, decode_pieces(sample_segmentations(docs.repartition(3), model, 3), model).collect()))


def test_first_sample_follows_the_probabilities(spark):
    """Over many keys, each way to cut a text comes first as often as its probability says."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = sample_segmentations(documents(spark, ["then"] * 4000), model, 1).groupBy("ids").agg(F.count("*").alias("n"), F.first("log_prob").alias("p")).collect()
    for r in rows:
        share = math.exp(r.p)
        assert abs(r.n / 4000 - share) < 5 * math.sqrt(share * (1 - share) / 4000) + 1e-3


def test_copies_are_segmented_differently(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["river stone light", "under paper", None, "", "x" * 90]
    docs = documents(spark, texts)
    rows = decode_pieces(corpus_pipeline.encode(spark, docs.union(docs.where("doc_id != 1")), ""), model).collect()
    assert collections.Counter(r.doc_id for r in rows) == {0: 2, 1: 1, 2: 2, 3: 2, 4: 2}
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)
    assert len({(r.doc_id, tuple(r.ids)) for r in rows if r.ids}) == 5
    single = {str(r) for k in (1, 2) for r in decode_pieces(sample_segmentations(docs.where(f"doc_id {'=' if k == 1 else '!='} 1"), model, k), model).collect()}
    assert {str(r) for r in rows} == single


def test_long_words_are_cut_in_every_way(spark):
    """The probability of a way is its pieces' weight over that of all ways, however long the word."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = Vocabulary(model)
    weights = {int(i): math.log(w) for i, w in zip(vocabulary.piece, vocabulary.weight) if i >= 0}
    spelled = collections.defaultdict(list)
    for i, weight in weights.items():
        spelled[vocabulary.text[i]].append(weight)
    texts = ["international" * 9, "https://example.org/" + "station/of/the/river?" * 5, "x" * 700, "\u6211\u4eec\u5728\u4e2d\u56fd\u7684\u5927\u5b66" * 12]
    rows = sample_segmentations(documents(spark, texts * 10), model, 2).collect()
    for number, text in enumerate(texts):
        data = (" " + text).encode()
        total = [0.0] * (len(data) + 1)
        for a in reversed(range(len(data))):
            ways = [vocabulary.byte_weight + total[a + 1]]
            ways += [w + total[b] for b in range(a + 1, min(a + 64, len(data)) + 1) for w in spelled.get(data[a:b], [])]
            total[a] = max(ways) + math.log(sum(math.exp(w - max(ways)) for w in ways))
        own = [r for r in rows if r.doc_id % len(texts) == number]
        assert len(own) == 20
        for r in own:
            assert b"".join(vocabulary.text[i] for i in r.ids) == data
            assert r.log_prob == pytest.approx(sum(weights.get(i, vocabulary.byte_weight) for i in r.ids) - total[0], abs=1e-4)
    crossed = [r for r in rows if r.doc_id % len(texts) == 0 and 37 not in itertools.accumulate(len(vocabulary.text[i]) for i in r.ids)]
    assert crossed


def test_licenses_and_base_phrases(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "cc. BY x general public\nLICENSE all rights reserved", "released under the MIT license", "mit license", None, "", "gnu general public", "é" * 5000]
    texts += ["This work is licensed under the GNU General Public License, version 3."] * 2
    found = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
        at = sorted(k for phrase in BASE_PHRASES for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split())
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), at[0] if at else None, at[-1] if at else None)
    assert [found[i].labels for i in (0, 1, 2, 3, 8)] == ["cc-by,cc-by-nc", "cc-by,gpl,reserved", "mit", "", "gpl,gpl-3.0"]


def test_license_notices_may_lack_any_fifth_of_their_words(spark):
    """Whichever words outside the key phrase are changed, up to the share that may be."""
    notice = "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license".split()
    texts = ["This manual is free documentation; you can redistribute it and/or modify it under the terms of the GNU General Public License"]
    rng = random.Random(6)
    for changed in [4] * 60 + [5] * 20:
        places = set(rng.sample(range(len(notice) - 4), changed))
        texts.append(" ".join("other" if k in places else word for k, word in enumerate(notice)))
    texts += ["program", "free software"] + ["you can modify it and redistribute it under the terms"] * 40
    found = {r.doc_id: r.labels for r in scan_licenses(documents(spark, texts)).collect()}
    assert all(found[i] == "gpl,gpl-notice" for i in range(61)) and all(found[i] == "gpl" for i in range(61, 81))


def test_license_labels_name_the_stated_version(spark):
    gpl, apache = "This work is licensed under the GNU General Public License", "Licensed under the Apache License"
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License"
    labels = {
        f"{gpl}, version 2.": "gpl",
        f"{gpl}.": "gpl",
        f"{gpl}, version 3.": "gpl,gpl-3.0",
        f"{gpl} v3": "gpl,gpl-3.0",
        f"{gpl} (GPL) version 3": "gpl,gpl-3.0",
        f"{apache}, Version 1.0": "",
        f"{apache}, Version 2.0": "apache-2.0",
        f"{mpl}, v. 1.1": "",
        f"{mpl}, version 2.0": "mpl-2.0",
    }
    found = {r.doc_id: r.labels for r in scan_licenses(documents(spark, list(labels))).collect()}
    assert [found[i] for i in range(len(labels))] == list(labels.values())


def test_license_templates_against_comparison_at_every_word(spark):
    """Notices of few different words, so that every word is frequent somewhere, in texts that hold none, parts or several."""
    rng = random.Random(9)
    notices = [("first", "you may copy this work and you may change this work", "change this"), ("second", "this work may change", "may change"), ("third", "copy and change and copy this rare work", "rare work")]
    texts = [None, "", "work"]
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(1, 6)):
            words += [rng.choice("you may copy this work and change rare other".split()) if rng.random() < 0.1 else word for word in rng.choice(notices)[1].split()[rng.randrange(2) :]]
        texts.append(" ".join(words))
    texts.append(" ".join(texts[3:]))

    def plain(text):
        words = (text or "").split()
        for label, notice, key in notices:
            notice = notice.split()
            at = next(k for k in range(len(notice)) if notice[k : k + 2] == key.split())
            for start in range(-at, len(words) - at - 1):
                same = [0 <= start + k < len(words) and words[start + k] == word for k, word in enumerate(notice)]
                if same[at] and same[at + 1] and sum(same) >= 0.8 * len(notice):
                    yield label

    found = {r.doc_id: r.labels for r in scan_licenses(documents(spark, texts), Templates(notices, {"all rights reserved": "reserved"})).collect()}
    assert [found[i] for i in range(len(texts))] == [",".join(sorted(set(plain(text)))) for text in texts]
    assert scan_licenses(documents(spark, texts).limit(0)).count() == 0


def test_secret_features_against_a_plain_version(spark):
    texts = ["the river and the stone; the river (and stone) the", "stone river and X9 and9 =the", None, ""]
    language = learn_language(documents(spark, texts))
    counts = collections.Counter({"the": 4, "river": 3, "and": 3, "stone": 3})
    assert {r.word for r in language.words.collect()} == set(counts)
    pairs = collections.Counter((a, b) for w, n in counts.items() for a, b in zip("`" + w, w + "`") for _ in range(n))
    chance = lambda a, b: math.log((pairs[a, b] + 1) / (sum(n for (x, _), n in pairs.items() if x == a) + 27))
    values = {"theRiver_77xq": 8, "stone": 5, "q" * 50_000: 0, "9": 0}  # with the letters that are words
    found = spark.createDataFrame([(v, "", "") for v in values], "value string, before string, after string")
    for r in with_features(found, language).collect():
        plain = re.sub("[^a-z]", "`", r.value.lower())
        assert abs(r.transitions - sum(map(chance, "`" + plain, plain)) / len(plain)) < 1e-9
        assert abs(r.dictionary - values[r.value] / len(r.value)) < 1e-12


def test_secrets_follow_labelled_findings(spark):
    """The labels (made up) say the opposite of what forms suggest: phrases of words are secrets, random keys are none."""
    rng = random.Random(12)
    phrase = lambda: "-".join(rng.choice(WORDS[3:]) for _ in range(4)) + f"-{rng.randrange(10, 99)}"
    key = lambda: hashlib.sha1(str(rng.random()).encode()).hexdigest()[:26] + "7"
    labelled = [(phrase(), "see ", " there", 1.0) for _ in range(60)] + [(key(), "see ", " there", 0.0) for _ in range(60)]
    labelled = spark.createDataFrame(labelled + [(None, None, None, 1.0), ("x", None, None, None)], "value string, before string, after string, label double")
    texts = [f"see {phrase()} there" for _ in range(30)] + [f"see {key()} there" for _ in range(30)] + [" ".join(WORDS)] * 5
    docs = documents(spark, texts)
    assert {r.doc_id for r in find_secrets(docs, labelled=labelled).collect()} == set(range(30))
    assert not set(range(30)) & {r.doc_id for r in find_secrets(docs).collect()}
    assert find_secrets(docs.limit(0), labelled=labelled).count() == 0
