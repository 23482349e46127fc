"""The corpus operators against plain Python versions, on small rows that hold odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lastmile.llm import decontamination, exact_dedup, language_model, licenses, packing, passages
from lastmile.llm import personal_data, simhash, token_counts, toxicity
from lastmile.llm.components import connected_components
from lastmile.llm.frames import keep_rows, row_key
from lastmile.llm.golay import nearby_codewords

DOCS = "doc_id long, text string, lang string"
VOCABULARY = ["".join(random.Random(n).choices("abcdeiou", k=3 + n % 5)) for n in range(400)]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def odd_texts() -> list[str | None]:
    """Made-up texts: missing, empty, blank, one word, very long, repeated and beyond ASCII."""
    return [None, "", " \n\t ", "one", "two words", prose(1, 30_000), prose(2, 60), prose(2, 60), "a" * 5_000, "Éa 日本 😀  x"]


def frame(spark, texts):
    return spark.createDataFrame([(n, text, "en") for n, text in enumerate(texts)], DOCS)


def by_id(result, name="id"):
    return {row[name]: row for row in result.collect()}


def brute_fingerprint(text: str | None) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[at : at + 3]) for at in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_golay_keys_meet_for_words_one_bit_apart():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2_000)
    near = nearby_codewords(words)
    assert set((near >= 0).sum(axis=1)) <= {1, 6}
    for bit in range(23):
        nearest = nearby_codewords(words ^ (1 << bit))[:, 0]
        assert (near == nearest[:, None]).any(axis=1).all()


@pytest.mark.parametrize("limit", [0, 64])
def test_close_fingerprints_connect_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "PAIRWISE_LIMIT", limit)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for base in list(prints):
        for _ in range(3):
            base ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            prints.add(base)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"))
    found = {row["node"]: row["root"] for row in connected_components(links).collect()}
    for a, b in combinations(signed, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
            assert found[a] == found[b]
    for row in links.collect():
        assert ((row["a"] ^ row["b"]) & (1 << 64) - 1).bit_count() <= 2


def test_near_duplicates_by_brute_force(spark):
    texts = [*odd_texts(), *(prose(7, 300) + " " + word for word in ("", "x", "y z")), None]
    prints = [brute_fingerprint(text) for text in texts]
    expected = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                expected[a] = expected[b] = min(expected[a], expected[b])
    rows = by_id(simhash.near_duplicates(frame(spark, texts)))
    assert [rows[n]["fingerprint"] & (1 << 64) - 1 for n in range(len(texts))] == prints
    assert [rows[n]["component_id"] for n in range(len(texts))] == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(100)] + [(500, 501)], "a long, b long")
    found = {row["node"]: row["root"] for row in connected_components(links).collect()}
    assert found == {n: 0 for n in range(101)} | {500: 500, 501: 500}
    assert connected_components(links.limit(0)).count() == 0


def test_exact_duplicates_by_brute_force(spark):
    texts = [*odd_texts(), "a b\nc", "abc", " a  b c ", "abd", prose(2, 60).replace(" ", "\n")]
    squeezed = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for text in texts]
    rows = by_id(exact_dedup.exact_duplicates(frame(spark, texts), digest_all=True))
    for number, text in enumerate(squeezed):
        group = [n for n, other in enumerate(squeezed) if other == text]
        stays = min(group, key=lambda n: (-len(texts[n] or ""), n))
        row = rows[number]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (stays, len(group), number == stays)
        assert bytes(row["digest"]) == hashlib.sha256(text.encode()).digest()


def test_repeated_rows_and_missing_ids_keep_one_row(spark):
    rows = [(1, "same", "en"), (1, "same", "en"), (None, "same", "en"), (None, "other", "en"), (2, "other text", "en")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("row", F.lit("clash")).withColumn("id", F.lit(9))
    keyed = docs.select(row_key().alias("key"), "text")
    found = exact_dedup.exact_duplicates(keyed, id_col="key")
    kept = keep_rows(docs, found.select(F.col("id").alias("row"), "kept"))
    assert kept.columns == docs.columns
    assert sorted(row["text"] for row in kept.collect()) == ["other", "other text", "same"]


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    texts = odd_texts() + ["</s> <s>", "▁▁a", " " * 777 + "x", "x" + " " * 95 + "\n"]
    texts += ["".join(rng.choices("ab  \n▁éthe=-*", k=rng.randrange(90))) for _ in range(300)]
    rows = by_id(token_counts.count_tokens(frame(spark, texts), path, limit=50))
    for number, text in enumerate(texts):
        tokens = len(model.encode(text or ""))
        assert (rows[number]["n_tokens"], rows[number]["over_limit"]) == (tokens, tokens > 50)
        assert rows[number]["n_bytes"] == len((text or "").encode())


def test_very_long_words_equal_the_library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, count = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.text_counter(path)
    rng = random.Random(9)
    words = ["".join(rng.choices(alphabet, k=20_000)) for alphabet in ("abcdefghijklmnopqrstuvwxyz", "aé日😀the-in", "ab", "A1+/")]
    texts = [*words, "a" * 5_001, f"x {words[0]} yes {'word' * 900}"]
    began = time.perf_counter()
    counts = count(texts)
    assert time.perf_counter() - began < 10
    assert counts == [len(model.encode(text)) for text in texts]


def test_license_phrases_by_brute_force(spark):
    texts = odd_texts() + [
        "CC-BY and cc by. All  rights\nreserved", "xcc by", "General Public License", "cc bye",
        "// SPDX-License-Identifier: (MIT OR GPL-2.0) AND Apache-2.0 */",
    ]
    rows = by_id(licenses.scan_licenses(frame(spark, texts)))
    for number, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [
            (at, label)
            for phrase, label in licenses.BASE_PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts = [at for at, _ in places]
        row = rows[number]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
    assert rows[len(texts) - 1]["labels"] == "apache,gpl,mit"


def test_license_expressions():
    parse, evaluate = licenses.parse_expression, licenses.evaluate
    assert parse("mit or gpl-2.0 and bsd") == ["mit", "gpl-2.0", "bsd", "and", "or"]
    assert parse("(mit or gpl-2.0) and bsd */") == ["mit", "gpl-2.0", "or", "bsd", "and"]
    assert evaluate(parse("gpl-2.0 with classpath-exception or mit")) == ({"gpl", "mit"}, 0.2)
    assert parse("and mit") is None and parse("(mit") is None and parse("") is None
    assert parse("see license file") is None and parse("(see mit)") is None and parse("mitre") is None
    assert parse("gpl-2.0 or later") == ["gpl-2.0"]
    assert evaluate(parse("licenseref-own and isc")) == ({"licenseref-own", "isc"}, 0.5)


def test_ordinary_words_are_no_licenses(spark):
    (row,) = licenses.scan_licenses(frame(spark, ["SPDX-License-Identifier: see LICENSE file"])).collect()
    assert (row["labels"], row["score"]) == ("", 0.0)


def test_a_text_full_of_notices_is_scanned_in_one_go():
    began = time.perf_counter()
    found = licenses.scan_text("cc by " * 170_000, licenses.notice_finder())
    assert found[:4] == (340_000, 170_000, 0, 339_998) and time.perf_counter() - began < 5


def test_personal_data_equals_the_patterns(spark):
    # Made-up addresses and numbers, whole, cut off and run together.
    parts = ["a.b@c.de", "x@y", "@", "a@b@c.d.", "1.2.3.4", "256.1.1.1.2.3.4", "4111 1111-1111 1111", "4111111111111112",
             "+49 (30) 123-4567", "+1", "+12345678901234567", " ", "7", ".", "-", "http://a.bc/d", "IBAN: DE99123456"]
    rng = random.Random(8)
    texts = odd_texts() + ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(400)]
    digits = lambda text: re.sub("[^0-9]", "", text)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    rows = by_id(personal_data.find_personal_data(frame(spark, texts)))
    for number, text in enumerate(texts):
        spans = [
            (found.start(), rank, f"{kind}:{found.start()}:{found.end()}")
            for rank, (kind, (pattern, is_valid)) in enumerate(kinds.items())
            for found in re.finditer(pattern, text or "")
            if is_valid(found[0])
        ]
        assert rows[number]["base_spans"] == ",".join(span for _, _, span in sorted(spans))
        assert set(filter(None, rows[number]["base_spans"].split(","))) <= set(rows[number]["spans"].split(","))


def test_identifiers_after_a_cue():
    """All numbers are made up or published examples."""
    finder = personal_data.anchor_finder()

    def identifiers(text):
        return [text[start:end] for start, end in personal_data.find_spans(text, finder)["identifier"]]

    assert identifiers("IBAN: DE89 3704 0044 0532 0130 00 PLEASE PAY") == ["DE89 3704 0044 0532 0130 00"]
    assert identifiers("iban GB82WEST12345698765432.") == ["GB82WEST12345698765432"]
    assert identifiers("IBAN: DE88 3704 0044 0532 0130 00, IBAN: DE99123456") == []
    assert identifiers("account-12 account-123456 tokenizer 2024-10-05 token 2024-10-05 subaccount 1234567") == []
    assert identifiers("Account number: 12345678, passport no. X1234567, token=abc123def") == ["12345678", "X1234567", "abc123def"]
    assert identifiers("SSN 123-45-6789, SSN 000-45-6789, password: harmless") == ["123-45-6789"]


def test_luhn():
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_packing_is_whole_gapless_and_tight(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = odd_texts() + ["a <|endoftext|> b", "a \n b", " x ", *(prose(n, 5 + n * 7 % 300) for n in range(120))]
    rows = packing.pack_documents(frame(spark, texts), path, size=256).collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row["id"], []).append(row)
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    total = 0
    for number, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        at = 0
        for place, row in enumerate(sorted(pieces[number], key=lambda row: row["piece"])):
            part = np.array(ids[at : at + row["length"]], dtype="<u4").tobytes()
            assert (row["piece"], row["start"], row["ids_crc32"]) == (place, at, zlib.crc32(part))
            assert row["length"] == 256 or place == 0
            at += row["length"]
        assert at == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-total // 256) + 1


def test_bins_hold_every_item_once():
    rng = random.Random(2)
    counts = Counter(rng.randrange(1, 101) for _ in range(3_000))
    bins = packing.fill_bins(counts, 100)
    used = Counter()
    for times, items in bins:
        assert times > 0 and sum(length * number for length, number in items) <= 100
        for length, number in items:
            used[length] += times * number
    assert used == counts


def test_toxicity_learns_stems_and_ignores_clean_texts(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for number in range(900):
        toxic = number % 6 == 0
        text = prose(number, 80).split()
        if toxic:  # a made-up insult with changing endings
            text[rng.randrange(80)] = "zorgl" + rng.choice(VOCABULARY)
        rows.append((number, " ".join(text), "en"))
        if number % 3:
            labels.append((number, int(toxic)))
        elif number % 2 == 0 and number % 9 < 6:
            labels.append((number, int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "", "en")], DOCS)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = by_id(toxicity.score_toxicity(docs, model))
    known = {number for number, _ in labels}
    held_out = [number for number in range(900) if number not in known]
    assert held_out
    assert all(found[number]["predicted"] == (number % 6 == 0) for number in held_out)
    assert found[900]["score"] == found[901]["score"] < 0.5


def test_toxicity_tells_long_words_with_a_common_beginning_apart(spark):
    rows = []
    for number in range(600):  # a made-up insult, and a harmless word that begins like it
        word = "krontalivur" if number % 6 == 0 else "krontaliben" if number % 6 == 1 else ""
        rows.append((number, f"{prose(number, 40)} {word and word + VOCABULARY[number % 7]} {prose(number + 900, 40)}", "en"))
    docs = spark.createDataFrame(rows, DOCS)
    labels = [(number, int(number % 6 == 0)) for number in range(400)]
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = by_id(toxicity.score_toxicity(docs, model))
    assert all(found[number]["predicted"] == (number % 6 == 0) for number in range(400, 600))


def test_toxicity_without_labels_uses_the_lexicons(spark):
    docs = frame(spark, ["you idiot, worthless scum", "a fine day", None])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    found = by_id(toxicity.score_toxicity(docs, model))
    assert [found[n]["predicted"] for n in range(3)] == [1, 0, 0]


def test_label_model_outvotes_wrong_labels():
    rng = np.random.default_rng(3)
    truth = rng.random(4_000) < 0.2
    votes = np.column_stack([np.where(truth, rng.random(4_000) < 0.8, rng.random(4_000) < 0.02) for _ in range(5)])
    labels = np.where(rng.random(4_000) < 0.1, ~truth, truth).astype(float)
    posterior = toxicity.label_posteriors(votes, labels)
    assert ((posterior > 0.5) == truth).mean() > 0.98


def test_leaks_are_found_inside_long_texts(spark):
    items = [prose(1000 + n, 25 + n) + ". " + prose(2000 + n, 8) + "." for n in range(20)]
    texts = odd_texts() + [prose(n, 300) for n in range(60)]
    expected = set()
    for number in range(20, 40):
        item = number - 20
        words = items[item].split()
        if item % 2:  # a paraphrase: every sixth word replaced, the answer untouched
            words = [w if at % 6 or at > len(words) - 9 else "changed" for at, w in enumerate(words)]
        texts[number] = f"{texts[number]} {' '.join(words)} {prose(number, 40)}"
        expected.add((number, item))
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    found = decontamination.benchmark_leaks(frame(spark, texts), benchmark)
    assert {(row["id"], row["item_id"]) for row in found.collect()} == expected
    assert decontamination.benchmark_leaks(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_leaks_with_reworded_rare_words_are_found(spark):
    # Made-up items of common words and some that no other text holds; the paraphrase replaces the latter.
    items, texts = [], [prose(n, 300) for n in range(60)]
    for item in range(12):
        words = prose(3000 + item, 40).split()
        rare = range(item % 3, 28, 3)
        items.append(" ".join(f"zq{item}x{at}" if at in rare else word for at, word in enumerate(words[:30])) + ". " + " ".join(words[30:]))
        told = " ".join("other" if at in rare else word for at, word in enumerate(words))
        texts[item] = f"{prose(item, 100 + item)} {told} {prose(item + 50, 90)}"
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_leaks(frame(spark, texts), benchmark)
    assert {(row["id"], row["item_id"]) for row in found.collect()} == {(item, item) for item in range(12)}


def test_paraphrased_items_of_one_sentence_are_found(spark):
    item = prose(4000, 40)
    told = " ".join("other" if at < 30 and at % 3 == 0 else word for at, word in enumerate(item.split()))
    texts = [f"{prose(1, 90)} {told} {prose(2, 90)}", prose(3, 200)]
    benchmark = spark.createDataFrame([(7, item + ".")], "item_id long, text string")
    found = decontamination.benchmark_leaks(frame(spark, texts), benchmark)
    assert [(row["id"], row["item_id"]) for row in found.collect()] == [(0, 7)]


def test_common_subsequence_by_brute_force():
    rng = random.Random(6)
    for _ in range(200):
        a, b = (rng.choices(range(5), k=rng.randrange(1, 12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        masks = decontamination._masks(np.array(a))
        assert decontamination.common_subsequence(masks, len(a), b) == table[-1][-1]


def test_loss_difference_prefers_the_target_set(spark):
    rng = random.Random(9)
    good = [" ".join(rng.choices(["alpha", "beta", "gamma"], k=50)) for _ in range(40)]
    other = [" ".join(rng.choices(["zzq", "xxw", "kkv"], k=50)) for _ in range(80)]
    docs = frame(spark, [*good, *other, None, ""])
    models = language_model.fit_losses(docs.select("text", (F.col("doc_id") < 30).alias("target")))
    found = by_id(language_model.score_documents(docs, models))
    assert max(found[n]["score"] for n in range(30, 40)) < 0 < min(found[n]["score"] for n in range(40, 120))
    assert [(found[n]["n_tokens"], found[n]["score"]) for n in (120, 121)] == [(0, 0.0)] * 2


def brute_losses(texts, chosen, text):
    """The mean loss of a text under a model of the chosen texts, by counting in plain Python."""
    order, counts = language_model.ORDER, Counter()

    def grams(text):
        data = b"\xff" * (order - 1) + (text or "").encode().lower()
        return [data[at : at + order] for at in range(len(data) - order + 1)]

    for n in chosen:
        for gram in grams(texts[n]):
            counts.update({(cut, gram[cut:]): 1 for cut in range(order)})
            counts.update({(cut, gram[cut:-1], "before"): 1 for cut in range(order)})
    total = 0.0
    for gram in grams(text):
        chance = 1 / 256
        for cut in reversed(range(order)):
            chance = (counts[cut, gram[cut:]] + 5 * chance) / (counts[cut, gram[cut:-1], "before"] + 5)
        total -= np.log(chance)
    return total / max(len(grams(text)), 1)


@pytest.mark.parametrize("frequent", [0, 300, 1 << 20])
def test_losses_by_brute_force(spark, frequent):
    texts = [*odd_texts()[:5], *(prose(n, 60) for n in range(12)), "日本語の文章です", "Ωμέγα άλφα"]
    models = language_model.fit_losses(frame(spark, texts).select("text", (F.col("doc_id") % 3 == 0).alias("target")), frequent)
    assert len(models.frequent.grams) <= frequent + 1
    unseen = [*texts, "Žluťoučký kůň", "never 0123456789 seen"]
    found = by_id(language_model.score_documents(frame(spark, unseen), models))
    for n, text in enumerate(unseen):
        assert found[n]["target_loss"] == pytest.approx(brute_losses(texts, range(0, len(texts), 3), text), rel=1e-5)
        assert found[n]["background_loss"] == pytest.approx(brute_losses(texts, range(len(texts)), text), rel=1e-5)


def test_texts_that_differ_in_rare_characters_score_apart(spark):
    # Many scripts and signs before two that are rare: each still counts as itself.
    common = ["".join(chr(code) for code in range(first, first + 90)) * 20 for first in (33, 0x3B1, 0x430, 0x5D0, 0x905)]
    texts = [*common, *["7777 7777"] * 3, *["@@@@ @@@@"] * 3]
    docs = frame(spark, texts)
    models = language_model.fit_losses(docs.select("text", F.col("doc_id").isin(0, 5, 6).alias("target")))
    found = by_id(language_model.score_documents(docs, models))
    assert found[7]["score"] < found[8]["score"] - 0.5


def test_passages_repeated_inside_other_text(spark):
    shared = prose(77, 80)
    texts = odd_texts()[:5] + [prose(100 + n, 200) for n in range(40)]
    for number in (10, 20, 30):
        texts[number] = f"{texts[number]} {shared} {prose(300 + number, 90)}"
    rows = passages.repeated_passages(frame(spark, texts)).collect()
    assert {row["id"] for row in rows} == {10, 20, 30}
    assert {row["id"] for row in rows if row["kept"]} == {10}
    for row in rows:
        # A paragraph at either end may hold a word or two more and still be similar.
        assert 195 <= row["first_word"] and row["first_word"] + row["n_words"] <= 285 and row["n_words"] >= 40


def test_a_row_stored_twice_has_whole_passages(spark):
    shared = prose(78, 104)
    texts = [f"{prose(400 + n, 60)} {shared} {prose(500 + n, 60)}" if n < 2 else prose(600 + n, 200) for n in range(12)]
    docs = frame(spark, texts)
    columns = ["id", "first_word", "n_words", "component_id", "kept"]
    once = sorted(tuple(row) for row in passages.repeated_passages(docs).select(columns).collect())
    twice = sorted(tuple(row) for row in passages.repeated_passages(docs.union(docs.where("doc_id = 0"))).select(columns).collect())
    assert {row[0] for row in once} == {0, 1}
    assert twice == sorted(once + [row for row in once if row[0] == 0])


def test_similar_paragraphs_share_a_key(spark):
    draw = np.random.default_rng(11)
    rows = []
    for pair in range(3_000):  # similarity 0.8: 40 of 50 shingles are shared
        values = draw.integers(0, 1 << 32, 50).astype("<u4")
        rows += [(2 * pair, values[:45].tobytes()), (2 * pair + 1, values[5:].tobytes())]
    keys = passages._band_keys(spark.createDataFrame(rows, "hash long, shingles binary"), 0.8)
    met = keys.groupBy("key", F.expr("hash div 2").alias("pair")).count().where("count > 1")
    assert met.select("pair").distinct().count() >= 0.985 * 3_000


def test_passages_of_documents_without_an_id(spark):
    alone, mixed = prose(81, 80), prose(82, 80)
    rows = [(None, f"{prose(1, 60)} {alone} {prose(2, 60)}"), (None, f"{prose(3, 60)} {alone} {prose(4, 60)}")]
    rows += [(None, f"{prose(5, 60)} {mixed} {prose(6, 60)}"), (7, f"{prose(7, 60)} {mixed} {prose(8, 60)}")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row["id"] or 0, row["kept"]) for row in found) == [(0, False), (0, False), (0, True), (7, True)]


def test_edited_long_paragraphs_are_similar():
    left = np.arange(100, dtype="<u4").tobytes()
    assert passages._are_similar(left, np.arange(5, 100, dtype="<u4").tobytes(), 0.8)
    assert not passages._are_similar(left, np.arange(50, 150, dtype="<u4").tobytes(), 0.8)


def test_crowded_paragraphs_are_connected_as_by_all_pairs(spark):
    draw = np.random.default_rng(5)
    sets = []
    for group in range(4):
        shared = draw.integers(0, 1 << 32, 6 + 6 * group)
        for _ in range(60):
            own = draw.integers(0, 1 << 32, draw.integers(0, 7))
            sets.append(set(np.r_[shared[draw.random(len(shared)) < 0.97], own].tolist()))
    rows = [(n, np.array(sorted(found), dtype="<u4").tobytes()) for n, found in enumerate(sets)]
    links = passages._links_by_rare_shingles(spark.createDataFrame(rows, "hash long, shingles binary"), 0.8)
    found = {(row["a"], row["b"]) for row in links.collect()}
    pairs = ((a, b) for a in range(len(sets)) for b in range(a))
    similar = [(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert {(max(pair), min(pair)) for pair in found} <= set(similar)

    def roots(pairs):
        root = list(range(len(sets)))
        for a, b in pairs:
            root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
        return root

    assert roots(found) == roots(similar)
    assert len(found) < len(similar)


def test_operators_return_empty_tables_for_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    path = os.environ["TOKENIZER_DIR"]
    results = [
        simhash.near_duplicates(docs),
        exact_dedup.exact_duplicates(docs),
        token_counts.count_tokens(docs, f"{path}/piece_bpe_32k.model"),
        licenses.scan_licenses(docs),
        personal_data.find_personal_data(docs),
        packing.pack_documents(docs, f"{path}/byte_bpe_50k.json"),
        passages.repeated_passages(docs),
        decontamination.benchmark_leaks(docs, spark.createDataFrame([(1, "a b c d")], "item_id long, text string")),
        language_model.score_documents(docs, language_model.fit_losses(docs.select("text", F.lit(True).alias("target")))),
    ]
    assert [result.count() for result in results] == [0] * len(results)


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    item = prose(5000, 30)
    texts = [prose(n, 120) for n in range(30)]
    texts += [texts[0], texts[1].replace(" ", "  "), f"{prose(41, 60)} {item} {prose(42, 60)}", "worthless idiot scum", None, ""]
    docs = frame(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {row["doc_id"] for row in packed.collect()}
    # Of texts that differ in white space only, the longest stays; of the empty ones, one.
    assert kept == set(range(30)) - {1} | {31, 34}
