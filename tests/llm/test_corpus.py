"""The corpus operators against brute force, exact round trips, held-out accuracy, and on odd rows."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emporium.llm import near_duplicates, repeated_text
from emporium.llm.benchmark_overlap import benchmark_overlap, common_subsequence
from emporium.llm.common import held_out
from emporium.llm.components import components
from emporium.llm.digest_index import DigestIndex
from emporium.llm.packing import WordEncoder, best_two_fit, pack_documents
from emporium.llm.personal_data import personal_data, span_report
from emporium.llm.piece_ids import piece_ids
from emporium.llm.quality import forward_backward, quality_scores
from emporium.llm.token_counts import PrefixCounter, default_tokenizer
from emporium.llm.toxicity import ToxicityModel, fit_toxicity, toxicity, toxicity_scores
from emporium.session import run_folder

DOCS = "doc_id long, text string"


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty, blank and very long texts, copies, repeated rows, and columns named like the operators' own."""
    long_text = words(20_000, 1)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "a"), (5, long_text), (6, long_text), (7, words(60, 2)), (7, words(60, 2)), (8, words(60, 2)), (9, "x" * 50_000), (10, "1" * 50_000 + "@" * 50), (None, words(30, 3))]
    extra = {c: F.lit("clash") for c in ("row", "score", "digest", "spans", "toxicity", "signature", "mark", "node", "hash", "y", "block", "length", "first", "keep_id")}
    return spark.createDataFrame(rows, DOCS).withColumns(extra)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, k % 2, k % 3 % 2) for k in range(12)] + [(3, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, words(30, 90)), (2, None), (3, ""), (4, words(3, 91)), (5, words(60, 2))], "item_id long, text string")


NAMES = ["near", "one_of_each", "repeats", "benchmark", "tokens", "quality", "personal", "copies", "new", "passages", "toxicity", "pieces", "packing"]
PER_ROW = {"near", "repeats", "tokens", "quality", "personal", "copies", "toxicity", "pieces"}


def test_copies_follow_white_space_and_the_index_remembers(spark):
    index = DigestIndex(spark, run_folder(spark, "index"), 4)
    first = spark.createDataFrame([(5, "a  b"), (3, "a\nb"), (3, "a\nb"), (4, "a b "), (6, None), (7, "")], DOCS)
    got = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in index.add(first).collect())
    assert got == [(3, 3, 3, False), (3, 3, 3, True), (4, 4, 1, True), (5, 3, 3, False), (6, 6, 2, True), (7, 6, 2, False)]
    later = spark.createDataFrame([(1, "a b"), (2, "new"), (2, "new")], DOCS)
    assert [tuple(r) for r in index.new_documents(later).collect()] == [(2, "new")]


def test_prefix_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = default_tokenizer("byte_bpe_50k.json")
    library, counter, rng = Tokenizer.from_file(path), PrefixCounter(path), random.Random(1)
    alphabet = [*"abcde theTHE'''srel  \n\t.,!?0129éß日🙂\x1c", "'re", "'ll", " the", "tion", "   ", "\r\n"]
    for _ in range(300):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 25)))
        true = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert counter.table(text) == true
        assert counter.count(text) == true[-1]
        assert counter.fit(text, 5) == max(k for k, n in enumerate(true) if n <= 5)
    assert counter.count("a<|endoftext|>b") == 3


def test_word_ids_equal_the_library():
    path, rng = default_tokenizer("word_bpe_49k.json"), random.Random(2)
    encoder = WordEncoder(path)
    alphabet = [*"abcdE 'sSİıßǅé  \n.,!?012²½日🙂\x1ćΣς", "'re", "'LL", " the", "<|endoftext|>"]
    for _ in range(1000):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 20)))
        assert encoder.encode(text) == np.array(encoder._tok.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_is_tight_and_gapless(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    encoder = WordEncoder(default_tokenizer("word_bpe_49k.json"))
    packed = pack_documents(docs, default_tokenizer("word_bpe_49k.json")).toPandas()
    used = packed.groupby("sequence_id").length.sum()
    assert used.max() <= 4096 and len(used) <= np.ceil(packed.length.sum() / 4096) + 2
    for _, s in packed.sort_values("offset").groupby("sequence_id"):
        assert (s.offset == s.length.cumsum() - s.length).all()
    text = docs.orderBy(F.length("text").desc()).first()
    ids = encoder.encode(text.text) + np.array([1], "<u4").tobytes()
    pieces = packed[packed.doc_id == text.doc_id].sort_values("piece")
    assert [zlib.crc32(ids[4 * p.start : 4 * (p.start + p.length)]) for p in pieces.itertuples()] == list(pieces.ids_crc32)


def test_two_documents_replace_the_smallest_if_they_fit_better():
    bins, _ = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert bins[0] == bins[2] == bins[3] != bins[1]


@pytest.mark.parametrize("crowd", [2_000, 1])
def test_repeats_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "_CROWD", crowd)
    shared, rng = [words(40, k) for k in range(3)], random.Random(4)
    rows = [(k, words(5, 100 + k) + rng.choice(shared) + words(3, 200 + k) + rng.choice(shared)[rng.randint(0, 80) :]) for k in range(40)]
    rows += [(50, "und " * 200), (51, None), (52, rows[0][1])]
    repeated = [*rows, rows[3], rows[-3]]
    results = [tuple(r) for r in repeated_text.without_repeats(spark.createDataFrame(repeated, DOCS)).collect()]
    got = {r[0]: r[1:] for r in results}
    assert len(results) == len(repeated) and len(set(results)) == len(rows)
    seen = set()
    for doc_id, text in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        assert got[doc_id] == (len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest())


def test_near_copies_share_a_class_and_others_do_not(spark):
    base = words(300, 5).split()
    near = [" ".join(w if i != 20 * k else "changed" for i, w in enumerate(base)) for k in range(8)]
    half = " ".join(base[:150]) + " " + words(150, 6)
    rows = [*enumerate([*near, half, words(300, 7), near[3]])]
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()}
    assert {got[k] for k in (*range(8), 10)} == {(0, 9)}
    assert got[8] == (8, 1) and got[9] == (9, 1)


@pytest.mark.parametrize("part", [1000, 60])
def test_copies_that_are_only_like_the_original_share_its_class(spark, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "PART", part)
    original = words(300, 20).split()
    texts = [" ".join(original)]
    for k in range(400):
        changed = random.Random(k).sample(range(5, 295, 10), 5)
        texts.insert(k // 2, " ".join(f"new{k}" if i in changed else w for i, w in enumerate(original)))
    signatures = near_duplicates.dart_signatures(texts)
    near = np.array([(signatures == s).sum(axis=1) >= 128 for s in signatures])
    true = np.arange(len(texts))
    while (lower := np.where(near, true, len(texts)).min(axis=1)).tolist() != true.tolist():
        true = lower
    assert np.bincount(true).max() > 300
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark.createDataFrame([*enumerate(texts)], DOCS)).collect()}
    assert [got[k] for k in range(len(texts))] == true.tolist()


def test_signatures_estimate_the_weighted_similarity():
    a, b = words(400, 8).split(), words(400, 9).split()
    for cut in (100, 200, 300):
        one, two = " ".join(a), " ".join(a[:cut] + b[cut:])
        true = (cut - 4) / (2 * 396 - (cut - 4))
        left, right = near_duplicates.dart_signatures([one, two], coordinates=2000)
        assert abs((left == right).mean() - true) < 0.05


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 200)]
    got = components(spark.createDataFrame(links, "a long, b long")).toPandas()
    groups = got.groupby("root").node.apply(lambda s: frozenset(s))
    assert set(groups) == {frozenset(range(31)), frozenset(range(100, 140)), frozenset([200])}


def test_benchmark_items_are_found_whole_and_reworded(spark):
    item = words(40, 14).split()
    reworded = [w for i, w in enumerate(item) if i % 8 != 3]
    filler = [(k, words(200, 300 + k)) for k in range(10, 60)]
    rows = [(1, words(100, 15) + " " + " ".join(item).upper() + " " + words(90, 16)), (2, " ".join(reworded) + " " + words(100, 17)), *filler]
    items = spark.createDataFrame([(7, " ".join(item)), (8, words(35, 18))], "item_id long, text string")
    got = benchmark_overlap(spark.createDataFrame(rows, DOCS), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 7), (2, 7)]


def test_common_subsequence_by_bits():
    a, b = "xmjyauz", "mzjawxu"
    places = {}
    for k, c in enumerate(a):
        places[ord(c)] = places.get(ord(c), 0) | 1 << k
    assert common_subsequence(places, len(a), [ord(c) for c in b]) == 4


def test_personal_data_equals_the_plain_patterns(spark):
    # All addresses and numbers here are made up for the test.
    parts = ["ann@x.org", "a@b@c.de.fr_d@e.fi", "10.0.0.1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (499) 555-6503", "+12", "1.2.3", "é🙂", "text", "+44 20 7946 0958 12 34", "00000000000001.2.3.4", "5.", "12 3"]
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choice(parts) for _ in range(rng.randint(0, 12))).replace("text ", "")) for k in range(200)]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, hit):
        digits = [int(c) for c in hit if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in hit.split(".")), "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    got = {r.doc_id: r for r in span_report(personal_data(spark.createDataFrame(rows, DOCS))).collect()}
    for doc_id, text in rows:
        true = sorted((m.start(), rank, kind, m.end()) for rank, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text) if valid(kind, m[0]))
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in true)
        assert got[doc_id].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        assert set(filter(None, listed.split(","))) <= set(got[doc_id].spans.split(","))


def test_secrets_and_account_numbers_are_personal_data_and_plain_numbers_are_not(spark):
    # All secrets and numbers here are made up for the test.
    private = {
        "my ssn: {} as asked": "123-45-6789",
        "iban: {}, thanks": "DE89370400440532013000",
        "api token = '{}'": "zk_live_4tQx81LmPq27RsTv",
        "the password: {}. Bye": "hunter2-zebra",
        "🙂 account: {}": "9f86d081884c7d659a2feaa0c55ad015",
    }
    harmless = ["in 2019 we sold 12,000 of 15", "room 12-14, see page 300", "order 123456789012 left", "ratio: 15"]
    rows = [(k, form.format(value)) for k, (form, value) in enumerate(private.items())] * 30
    rows = [(k, text) for k, (_, text) in enumerate(rows)] + [(1000 + k, text) for k, text in enumerate(harmless * 60)]
    got = {r.doc_id: r.spans for r in span_report(personal_data(spark.createDataFrame(rows, DOCS))).collect()}
    for k, (form, value) in enumerate(private.items()):
        start = form.index("{")
        assert got[k] == f"identifier:{start}:{start + len(value)}", form
    assert {got[1000 + k] for k in range(len(harmless))} == {""}


@pytest.mark.parametrize("label, scores, least", [("quality", quality_scores, 0.9), ("toxic", toxicity_scores, 0.7)])
def test_scores_hold_on_documents_held_out_of_the_fit(spark, sf001, label, scores, least):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    got = scores(docs, labels).join(labels, "doc_id").where(held_out()).toPandas()
    for value in (0, 1):
        rows = got[got[label] == value]
        assert (rows.predicted == value).mean() >= least


def test_disguised_insults_count_and_harmless_phrases_do_not():
    model = ToxicityModel({"idiot": 1.0, "trash": 1.0}, ("trash can",))
    assert model.weight("an 1D10T") == model.weight("an idiot") == pytest.approx(model.weight("an іdiot"))
    for disguised in ("“idiot”", "—idiot", "@idiot", "ïdiot", "ｉｄｉｏｔ", "id\u200biot", "(IDIOT)", "!diot"):
        assert model.weight(disguised) > 0, disguised
    assert model.weight("the trash can") == 0 < model.weight("such trash")
    assert model.weight("") == 0


def test_line_probabilities_equal_enumeration():
    rng = np.random.default_rng(1)
    emission, move = rng.normal(size=7), rng.normal(size=(2, 2))
    got, _ = forward_backward(emission, move, np.array([4, 3]))
    for first, n in ((0, 4), (4, 3)):
        total, good = 0.0, np.zeros(n)
        for state in range(2**n):
            y = [(state >> k) & 1 for k in range(n)]
            weight = np.exp(sum(emission[first + k] * y[k] for k in range(n)) + sum(move[a, b] for a, b in zip(y, y[1:])))
            total, good = total + weight, good + weight * np.array(y)
        assert np.allclose(got[first : first + n], good / total)


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    n = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        assert 0.8 * n < kept.count() <= n, name
    assert corpus_pipeline.run(spark, sf0001).select("doc_id").distinct().count() > 0.7 * n


def test_toxicity_without_examples_finds_nothing(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity(docs, fit_toxicity(docs, labels), "tox")
    assert scored.where("tox >= 0.5").count() == 0


def test_piece_ids_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model, rng = default_tokenizer("piece_bpe_32k.model"), random.Random(5)
    library = SentencePieceProcessor(model_file=model)
    alphabet = [*"abcde theTHE  \n\t.,!?01▁éß日🙂\x00\x1c", "the", "   ", "<s>", "</s>", "<0x0A>", " tion", "\r\n", "　"]
    rows = [(k, "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 25)))) for k in range(1000)]
    got = {r.doc_id: r for r in piece_ids(spark.createDataFrame(rows, DOCS), model, with_ids=True).collect()}
    for doc_id, text in rows:
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert (got[doc_id].ids, got[doc_id].decoded, got[doc_id].n_tokens) == (ids, library.decode(ids), len(ids))
        assert got[doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_a_long_benchmark_item_does_not_change_what_short_ones_match(spark):
    common = [w for w in words(40, 60).split()]
    rng = random.Random(61)
    clean = [(k, " ".join(rng.choice(common) for _ in range(3000))) for k in range(60)]
    short = " ".join(common[:12])
    long_item = words(1500, 62)
    items = spark.createDataFrame([(1, short), (2, long_item)], "item_id long, text string")
    docs = spark.createDataFrame([*clean, (100, words(500, 63) + " " + long_item), (101, words(80, 64) + " " + short + " " + words(80, 65))], DOCS)
    assert {(r.doc_id, r.item_id) for r in benchmark_overlap(docs, items).collect()} == {(100, 2), (101, 1)}


def test_paraphrases_are_found_though_their_rarest_words_were_replaced(spark):
    common = words(150, 70).split()
    rng = random.Random(71)
    docs = [(k, " ".join(rng.choice(common) for _ in range(300))) for k in range(200)]
    items, planted = [], []
    for k in range(30):
        item = [rng.choice(common) if rng.random() < 0.6 else f"rare{k}x{j}" for j in range(40)]
        lost = [j for j, w in enumerate(item) if w.startswith("rare")][:5]
        items.append((k, " ".join(item)))
        planted.append((1000 + k, docs[k][1] + " " + " ".join(f"new{k}x{j}" if j in lost else w for j, w in enumerate(item))))
    got = benchmark_overlap(spark.createDataFrame([*docs, *planted], DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    pairs = {(r.doc_id, r.item_id) for r in got}
    assert len({(1000 + k, k) for k in range(30)} & pairs) >= 27 and all(d >= 1000 for d, _ in pairs)


def test_pipeline_stages_keep_columns_named_like_their_own(spark, odd_docs, sf0001):
    names = ("_id", "_digest", "_key", "_times", "_toxicity", "toxicity", "own_digest", "kept_id", "times", "kept_digest")
    docs = odd_docs.withColumns({c: F.lit("mine") for c in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        assert {r[c] for r in kept.select(*names).collect() for c in names} == {"mine"}, name
        assert stage(spark, docs.limit(0), sf0001).collect() == []
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() > 0


def test_counts_come_from_the_table_of_prefixes():
    from emporium.llm.token_counts import PrefixCounter, default_tokenizer

    counter = PrefixCounter(default_tokenizer("byte_bpe_50k.json"))
    assert counter.count("unbelievable") == counter._prefixes["unbelievable"][0] == counter.table("unbelievable")[-1]


def test_words_are_remembered_alike_after_any_white_space():
    from emporium.llm.token_counts import PrefixCounter, default_tokenizer

    counter = PrefixCounter(default_tokenizer("byte_bpe_50k.json"))
    lines = "one end.\nAnother  end.\n\n Another\tend.\x1c end.\n"
    whole = counter._tokenize  # counts the pieces of a text without the tables
    true = sum(len(whole("".join(counter._names[b] for b in lines[i:j].encode()))) for _, (i, j) in counter._library_split(lines))
    assert counter.count(lines) == true
    counter = PrefixCounter(default_tokenizer("byte_bpe_50k.json"))
    assert counter.count("one end.\nAnother  end.") == counter.count("one end.") + counter.count("\nAnother") + counter.count("  end.")
    assert set(counter._words) == {"one", " end.", "\nAnother", "  end."}
