"""Text jobs on small invented documents, compared with plain-Python calculations."""

import math
import os
import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mix_domains
from ledgerline.llm.features import FEATURES, text_features
from ledgerline.llm.jaccard import near_duplicates, prefix_length
from ledgerline.llm.languages import LanguageModel, identify_languages
from ledgerline.llm.lattice import PieceVocabulary, Speller, SpellingModel, WordModel, lattice_scores, word_counts
from ledgerline.llm.mixing import DomainModel, mix_documents
from ledgerline.llm.phrase_index import find_benchmark
from ledgerline.llm.quality import fit_quality, score_quality
from ledgerline.llm.queries import domain_label
from ledgerline.llm.repeats import remove_repeats
from tests import brute

SCHEMA = "doc_id long, text string, lang string, source string, domains string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeghiklmnorstu", k=rng.randint(2, 7))) for _ in range(400)]
    plain = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 120))) for _ in range(60)]
    near = [t.replace(t.split()[10], "changed", 1) for t in plain[:20]]
    shared = [f"{plain[30]} {t}" for t in plain[31:36]]
    period = "so it goes. " * 60
    odd = [None, "", " \n\t ", "!!! ...", "one two", "One Two", "one two", period, period + "end", "x" * 30_000, plain[0], plain[0]]
    return plain + near + shared + odd


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i * 7 % 1000, t, None if i % 9 == 0 else "en", None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_key(rows, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in rows.collect()}


@pytest.mark.parametrize("length, shard_bytes", [(20, 4 << 20), (20, 1_000), (13, 8_000)])
def test_repeats_match_brute_force(documents, length, shard_bytes):
    """Also with a repeated row and texts without a key, which come last."""
    documents = documents.union(documents.where("doc_id = 21")).union(documents.where("doc_id IN (7, 14)").withColumn("doc_id", F.lit(None)))
    rows = sorted((math.inf if r.doc_id is None else r.doc_id, (r.text or "").encode().split()) for r in documents.collect())
    first = {}
    for key, words in rows:
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            first[window] = min(first.get(window, (key, i)), (key, i))
    want = []
    for key, words in rows:
        gone = {j for i in range(len(words) - length + 1) if first[tuple(words[i : i + length])] != (key, i) for j in range(i, i + length)}
        want.append((key, len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    got = remove_repeats(documents, length=length, bitmap_bits=12, shard_bytes=shard_bytes).collect()
    assert sorted((math.inf if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == sorted(want)
    assert sum(w[2] for w in want) > 1000


def test_near_duplicates_match_brute_force(documents):
    runs = {}
    for r in documents.collect():
        words = (r.text or "").split()
        runs[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in runs for b in runs if a < b and runs[a] and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b])]
    number, classes = Counter(k for pair in links for k in pair), brute.components(links)
    assert by_key(near_duplicates(documents), "class_id", "n_links") == {k: (classes.get(k, k), number[k]) for k in runs}
    assert links


def test_prefix_is_the_longest_with_the_recall():
    n = prefix_length(0.8, 16, 0.995)
    assert 1 - (1 - 0.8**n) ** 16 >= 0.995 > 1 - (1 - 0.8 ** (n + 1)) ** 16


def test_benchmark_matches_brute_force(spark, documents, texts):
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, texts[3].upper()), (2, "one, two!"), (3, None), (4, "..."), (5, " ".join(texts[40].split()[5:18])), (5, texts[3]),
             (6, "absent words only here"), (None, texts[8])]
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall((text or "").lower().encode())
        for i in range(max(1, len(words) - 9) if words and item is not None else 0):
            windows[tuple(words[i : i + 10])].add(str(item))
    want = {}
    for r in documents.collect():
        words, hit, found = word.findall((r.text or "").lower().encode()), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names
        want[r.doc_id] = len(words), len(hit), sorted(found)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert by_key(find_benchmark(documents, benchmark), "n_words", "n_hit", "items") == want
    assert {"1", "2", "5"} <= {name for w in want.values() for name in w[2]}


def test_speller_sums_all_segmentations():
    model = SpellingModel.from_counts([(True, b"ab"), (False, b"ba"), (False, b"b"), (True, b"a"), None], {0: 3, 1: 2, 2: 1, 3: 2}, 4)

    def ways(word, table, rest):
        return sum(math.exp(score) * rest(word[len(p) :]) for p, score in table.items() if word.startswith(p))

    def after(word):
        whole = math.exp(model.stop) if not word else 0.0
        return whole + ways(word, model.go_on, after) if word else whole

    words = [b"abab", b"a", b"b", b"babba", b"\xc3\xa9a"]
    assert [pytest.approx(math.log(ways(w, model.begin, after))) for w in words] == list(Speller(model).scores(words))


def test_lattice_scores(documents):
    learn = F.col("doc_id") % 4 != 0
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = by_key(lattice_scores(documents, learn, model, kind="lang"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
    rows = {r.doc_id: [*(r.text or "").lower().split(), None] for r in documents.collect()}
    count = Counter(w for k, words in rows.items() if k % 4 for w in words)
    total = sum(count.values())
    for key, words in rows.items():
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        assert got[key][:4] == (len(words), sum(w in count for w in words), total, pytest.approx(base))
        assert got[key][4] < 0


def test_lattice_scores_sum_over_all_kinds_and_words(spark, documents):
    """The same from each word's scores, with a long and a rare word that decide the kind."""
    rows = [(i, "la le li " * 9 + "raretoken" * 9 if i % 2 else "lo lu ly " * 9, "a" if i % 2 else "b") for i in range(12)]
    rows += [(20, "raretoken" * 9, None), (21, "la ly", None), (22, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    file, learn = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), F.col("doc_id") < 12
    counted = word_counts(table.select("text", F.when(learn, (F.col("lang") == "b").cast("int")).alias("kind")), 3)
    model = WordModel.learn(counted, [6, 6, 0], PieceVocabulary(file))
    seen = {bytes(r.word): r.n for r in counted.collect()}
    scores = dict(zip(seen, model.scores(Speller(model.spelling), list(seen), np.array(list(seen.values()))), strict=True))
    for r in lattice_scores(table, learn, file, kind="lang").collect():
        words = dict((i, t) for i, t, _ in rows)[r.doc_id].encode().split()
        by_kind = sum((scores[w] for w in words), np.array(model.ends()))
        assert r.score == pytest.approx(math.log10(sum(10 ** (by_kind - by_kind.max()))) + by_kind.max())


def test_languages_of_single_and_mixed_texts(spark):
    """Two made-up languages that share no letters but a few."""
    rng = random.Random(2)

    def speak(letters, n=60):
        return " ".join("".join(rng.choices(letters, k=4)) for _ in range(n))

    rows = [(i, speak("abcde") if i % 2 else speak("vwxyé"), "one" if i % 2 else "two") for i in range(40)]
    model = LanguageModel.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    asked = [(1, speak("abcde"), "one"), (2, speak("vwxyé"), "two"), (3, None, "und"), (4, "12 ٣ --", "und"), (5, "", "und")]
    asked += [(6, speak("abcde", 300) + " " + speak("vwxyé", 200), "one")]
    got = identify_languages(spark.createDataFrame(asked, "doc_id long, text string, score string").drop("score"), model)
    found = by_key(got, "lang_pred", "languages")
    assert {k: v[0] for k, v in found.items()} == {k: lang for k, _, lang in asked}
    assert found[1][1] == ["one"] and found[6][1] == ["one", "two"] and found[3][1] == []


def test_quality_and_mixing_learn_from_labels(spark):
    """Made-up texts whose words repeat are poor, those with a marked word are toxic."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(400):
        text = rng.choices(words, k=80) if i % 4 else [rng.choice(words)] * 80
        rows.append((i, " ".join(text + ["nasty"] * (i % 8 == 1)), int(i % 4 > 0), int(i % 8 == 1)))
    table = spark.createDataFrame([*rows, (400, None, None, None), (401, "", None, None)], "doc_id long, text string, quality int, toxic int")
    features = text_features(table)
    assert all(len(r.features) == len(FEATURES) for r in features.collect())
    learn = F.col("doc_id") % 5 != 0
    scores = by_key(score_quality(features, fit_quality(features, table, learn)), "score")
    assert len(scores) == 402
    assert all((scores[i][0] >= 0.5) == bool(quality) for i, _, quality, _ in rows)

    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "sound")
    model = DomainModel.fit(table, table, domain)
    mixed = mix_documents(table, model, {"sound": 0.9, "poor": 0.06, "toxic": 0.04}).collect()
    assert len(mixed) == 402
    totals = {d: sum(r.tokens * r.rate * r.domains[d] for r in mixed) for d in ("sound", "poor", "toxic")}
    assert totals["poor"] / totals["sound"] == pytest.approx(0.06 / 0.9, rel=0.05)
    assert totals["toxic"] / totals["sound"] == pytest.approx(0.04 / 0.9, rel=0.05)

    scarce = mix_documents(table, model, {"sound": 0.5, "poor": 0.4, "toxic": 0.1}).collect()
    totals = {d: sum(r.tokens * r.rate * r.domains[d] for r in scarce) for d in ("sound", "poor", "toxic")}
    assert totals["poor"] / totals["sound"] == pytest.approx(0.4 / 0.5, rel=0.05)
    assert max(map(abs, scarce[0].gaps.values())) < 0.02
    assert mix_documents(table, model, {"sound": 0.9, "other": 0.1}).first().gaps["other"] == pytest.approx(0.1)


@pytest.fixture(scope="module")
def mixed_domains(spark):
    """(domain by key, most probable domain by key, kept keys) of made-up texts.

    Toxic ones hold two marked words, some sound ones one of them.
    """
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(1200):
        text = rng.choices(words, k=80) if i % 4 else [rng.choice(words)] * 80
        marks = ["nasty", "vile"] if i % 8 == 1 else ["vile"] if i % 8 == 3 else []
        rows.append((i, " ".join(text + marks), int(i % 4 > 0), int(i % 8 == 1)))
    folder = tempfile.mkdtemp(prefix="ledgerline-run-")
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    table.select("doc_id", "quality", "toxic").write.parquet(f"{folder}/labels.parquet")
    docs = table.select("doc_id", "text")
    model = DomainModel.fit(docs, table, domain_label())
    likely = {r.doc_id: model.domains[int(np.argmax(r.domains))] for r in model.domains_of(docs).collect()}
    kept = {r.doc_id for r in mix_domains(spark, docs, folder).collect()}
    return {i: "toxic" if toxic else "sound" if quality else "poor" for i, _, quality, toxic in rows}, likely, kept


def test_no_toxic_text_is_kept(mixed_domains):
    domain, _, kept = mixed_domains
    assert kept and not [i for i in kept if domain[i] == "toxic"]


def test_all_sound_text_is_kept(mixed_domains):
    domain, likely, kept = mixed_domains
    assert {i for i in domain if likely[i] == "sound" and domain[i] != "toxic"} <= kept
    assert 0 < sum(likely[i] == "poor" for i in kept) < sum(d == "poor" for d in likely.values())


def test_probably_sound_text_is_kept(spark, tmp_path):
    """A third of equal texts is labelled poor, so all are sound with a probability of two thirds."""
    table = spark.createDataFrame([(i, "one two three", int(i % 3 > 0), 0) for i in range(300)],
                                  "doc_id long, text string, quality int, toxic int")
    table.select("doc_id", "quality", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    assert mix_domains(spark, table.select("doc_id", "text"), str(tmp_path)).count() == 300


@pytest.mark.parametrize("job", [remove_repeats, near_duplicates, text_features,
                                 lambda d: find_benchmark(d, d.withColumnRenamed("doc_id", "item_id"))])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
