"""Secret scans: known forms against plain patterns, random strings by held-out accuracy. All secrets here are made up."""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pytest

from lastmile.llm.secrets import find_secrets, fit_randomness, known_secrets, labelled_samples, randomness

DOCS = "doc_id long, text string"
WORDS = (
    "The report on delivery times shows that most drivers arrive within an hour of what was planned, even when "
    "heavy snow or a closed bridge forces them to take longer roads. Every vehicle in Quito keeps a journal; however, "
    "just few crews fill it every day. We asked why, and Xavier blamed missing pens, lazy habits and New forms."
).split()
ORDINARY = [
    "widgetRendererThumbnail2Controller", "snake_case_variable_names_v2", "com/example/android/utils/StringHelper2",
    "lorem-ipsum-dolor-sit-amet-2020", "QuarterlyRevenueForecast2021Q3", "iso-8859-1-encoding-unicode",
    "/usr/local/lib/python3/site-packages", "2024-10-05-report-final-version", "application/x-www-form-urlencoded2",
]


def made_up_key(seed: int, length: int, alphabet: str = string.ascii_letters + string.digits) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words)) + "."


@pytest.fixture(scope="module")
def weights(spark):
    docs = spark.createDataFrame([(n, prose(n, 80)) for n in range(300)], DOCS)
    return fit_randomness(labelled_samples(docs))


def test_known_forms():
    text = 'PassWord = "hunter2hunter2" token:short api-key: x api_key=\'abc.def/ghi+jkl=\' ſecret=abcdefghijklmnop AKIA' + "Q" * 14
    spans = known_secrets(text)
    assert [text[start:end] for start, end in spans["assign"]] == ['PassWord = "hunter2hunter2', "api_key='abc.def/ghi+jkl="]
    assert [text[start:end] for start, end in spans["access"]] == ["AKIA" + "Q" * 14]


def test_a_failed_match_is_not_tried_again():
    assert known_secrets("token:secret:abcdefghijklmnop")["assign"] == []
    assert known_secrets("AKIAAKIAAKIAAKIA")["access"] == []
    assert known_secrets("0123456789abcde g" + "f" * 16)["hex"] == [(17, 33)]


def test_forms_equal_plain_patterns():
    draw = random.Random(5)
    for _ in range(300):
        text = "".join(draw.choices(["AKIA", "token", "=", ":", " ", '"', "0f", "abcdef", "QZ9", "é", "secret", "-"], k=40))
        expected = {
            "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
            "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
        }
        found = known_secrets(text)
        assert {kind: found[kind] for kind in expected} == expected


def test_random_strings_stand_apart_from_names_never_seen(weights):
    keys = [made_up_key(seed, 16 + seed % 25) for seed in range(400)]
    assert np.mean([randomness(key, weights) >= 12 for key in keys]) > 0.95
    assert [name for name in ORDINARY if randomness(name, weights) >= 12] == []


def test_spans_hold_known_and_random_secrets(spark, weights):
    key, number = made_up_key(1, 32), made_up_key(2, 40, "0123456789abcdef")
    texts = [
        f"Call it with {key} today.", f"é token = {number}", None, "", " \n", prose(3, 20_000), prose(1, 9) + f" {key}" * 2,
        "x" * 300_000, made_up_key(3, 2_000), " ".join(ORDINARY), "-" * 40, "token" * 40_000, "secret" + " " * 200_000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).selectExpr("*", "'x' AS id", "1 AS spans")
    found = {row["id"]: row for row in find_secrets(docs, weights).collect()}
    assert found[0]["spans"] == "random:13:45" and found[0]["base_spans"] == ""
    assert found[1]["spans"] == found[1]["base_spans"] == "assign:2:50,hex:10:50"
    assert (found[1]["n_assign"], found[1]["n_access"], found[1]["n_hex"]) == (1, 0, 1)
    assert found[6]["spans"].count("random") == 2
    assert {n: row["spans"] for n, row in found.items() if n not in (0, 1, 6)} == {n: "" for n in range(len(texts)) if n not in (0, 1, 6)}


def test_samples_leave_secrets_out_of_ordinary_text(spark):
    number = made_up_key(4, 40, "0123456789abcdef")
    docs = spark.createDataFrame([(1, f"password={number} is old"), (2, None)], DOCS)
    samples = labelled_samples(docs).collect()
    assert len(samples) == 4
    for row in samples:
        assert (number in row["text"]) <= row["random"] and "password" not in row["text"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    weights = fit_randomness(labelled_samples(docs))
    assert np.isfinite(weights).all() and find_secrets(docs, weights).collect() == []
