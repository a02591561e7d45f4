"""Quality, language and personal data, on small made-up texts."""

from __future__ import annotations

import numpy as np

from swaplens.llm import language, pii, quality

GOOD = "The harbour was quiet and the boats lay still. Nobody spoke until the bell rang, and then we left. "
GERMAN = "Der Hafen war still und die Boote lagen ruhig. Niemand sprach, bis die Glocke schlug, dann gingen wir. "


def test_trees_separate_held_out_rows():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_trees(x[:1500], y[:1500])
    assert ((model.predict(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95


def test_trees_with_one_class_or_no_rows():
    x = np.ones((3, 2))
    assert quality.fit_trees(x, np.ones(3)).predict(x).min() > 0.9
    assert quality.fit_trees(x[:0], np.ones(0)).predict(x).tolist() == [0.5] * 3


def test_quality_scores_all_rows(spark):
    junk = "BUY!! NOW!! *** $$$ BUY!! NOW!! *** $$$ "
    rows = [(i, (GOOD if i % 2 else junk) * (1 + i % 5) + f"word{i}", "x") for i in range(60)] + [(60, None, "x"), (61, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(60, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.train_quality(docs, labels)).collect()}
    assert len(scores) == 62 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.7) == bool(i % 2) for i in range(40, 60))
    assert quality.score_quality(docs.limit(0), quality.train_quality(docs.limit(0), labels)).count() == 0


def test_language_prediction(spark):
    rows = [(i, (GERMAN if i % 2 else GOOD) + str(i), "de" if i % 2 else "en") for i in range(10)]
    docs = spark.createDataFrame([*rows, (10, None, "en"), (11, "12 34", None), (12, GERMAN * 300, None)], "doc_id long, text string, lang string")
    learnt = language.train_languages(docs.where("doc_id < 8"))
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, learnt).collect()}
    assert [got[i] for i in (8, 9, 10, 11, 12)] == ["en", "de", "und", "und", "de"]
    assert language.predict_languages(docs, {}).where("lang_pred <> 'und'").count() == 0


def test_personal_data_spans(spark):
    # All of these are made up for the test.
    cases = {
        "mail a.b@c.example.org. now": "email:5:22",
        "host 10.0.0.255 and 10.0.0.256": "ip:5:15",
        "card 4111 1111 1111 1111 or 4111 1111 1111 1112": "card:5:24",
        "call +49 (30) 1234-5678!": "phone:5:23",
        "IBAN DE89 3704 0044 0532 0130 00 IS MINE": "iban:5:32",
        "social security 123-45-6789": "ssn:16:27",
        "number 123-45-6789": "",
        "": "",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)] + [(99, None, "x")], "doc_id long, text string, spans string")
    got = {r.doc_id: r.spans for r in pii.pii_report(docs).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values()) and got[99] == ""
    masked = {r.doc_id: r.text for r in pii.mask_pii(docs).collect()}
    assert masked[0] == "mail [EMAIL]. now" and masked[99] is None


def test_long_runs_stay_linear():
    assert pii.find_spans("1" * 200_000 + "a" * 200_000) == []


def test_bank_accounts_of_all_countries_and_in_a_row():
    # Published example numbers, no real accounts.
    accounts = ["AE070331234567890123456", "SA0380000000608010167519", "IL620108000000099999999", "UA213223130000026007233566001",
                "RS35260005601001611379", "AD1200012030200359100100", "SM86U0322509800000000270100", "DE89 3704 0044 0532 0130 00"]
    assert [pii.mask_spans(a) for a in accounts] == ["[IBAN]"] * len(accounts)
    assert pii.mask_spans(" ".join(accounts)) == " ".join(["[IBAN]"] * len(accounts))
    assert pii.mask_spans("AB12 " + accounts[-1]) == "AB12 [IBAN]"
