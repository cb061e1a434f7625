"""Toxicity scoring tests. The insults and obfuscated spellings are synthetic."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starload.functions.frames import create_local_df
from starload.llm import reports
from starload.llm.safety.folding import normalize_text
from starload.llm.safety.lexicon import PRIOR_WORDS, Lexicon
from starload.llm.safety.training import fit_lexicon
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support import assert_rows, data_dir

WEIGHTS = {"idiot": 1.0, "trash": 0.5, "nitwit*": 2.0, "nit*": 0.25, "go away": 4.0}
LEXICON = Lexicon(WEIGHTS, ["trash can", "nitro*"])


def total_lexicon_weight(text: str) -> float:
    normalized = normalize_text(text)
    return LEXICON.density(normalized, LEXICON.matcher()) * math.sqrt(
        len(normalized.split()) + PRIOR_WORDS
    )


@pytest.mark.parametrize(
    "spelling",
    [
        "IDIOT",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ΙDΙΟΤ",
        "ｉｄｉｏｔ",
        "i\u0336diot",
        "id\u200biot",
    ]
    + ["«idiot»", "idiot$$$", "idiot!!"],
)
def test_normalizes_obfuscated_spellings(spelling):
    assert normalize_text(f"an {spelling}\n") == " an idiot "


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("idiot idiot, idiot", 3.0),
        ("idiotic antiidiot", 0.0),
        ("you nitwits", 2.0),
        ("nitrogen nitpicks", 0.25),
        ("Go\n  AWAY", 4.0),
        ("the tr4sh-can is trash", 0.5),
        ("trash candles", 0.5),
    ],
)
def test_lexicon_handles_words_stems_phrases_and_exceptions(text, weight):
    assert total_lexicon_weight(text) == pytest.approx(weight)


def test_scores_decrease_with_length_and_are_zero_without_matches(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "you idiot"),
        (None, "you idiot" + " word" * 300_000),
    ]
    scored_df = LEXICON.score(
        make_documents(spark, rows).withColumn("score", lit("stale"))
    )
    expected = [(doc_id, False, 0) for doc_id in range(len(EDGE_CASE_TEXTS))] + [
        (None, True, 1),
        (None, True, 0),
    ]
    assert_rows(scored_df.selectExpr("doc_id", "score > 0", "predicted"), expected)


def test_fit_lexicon_learns_terms_stems_and_exceptions(spark):
    rng = random.Random(3)
    toxic = [
        f"{random_text(rng, 20)} grub zonker{random_text(rng, 9)} zonker{random_text(rng, 1)}"
        for _ in range(60)
    ]
    clean = [random_text(rng, 40) for _ in range(300)]
    clean += [f"{random_text(rng, 9)} pub grub {random_text(rng, 9)}" for _ in range(4)]
    labels_df = create_local_df(
        spark,
        enumerate([1] * len(toxic) + [0] * len(clean)),
        "doc_id bigint, label int",
    )
    docs = make_documents(spark, [*enumerate(toxic + clean), (70, None), (0, toxic[0])])
    lexicon = fit_lexicon(
        docs.withColumn("label", lit(9)), labels_df, known={"dolt": 5.0}
    )

    test_texts = [
        "grub, ZONKERS and z0nkerish grub",
        "pub grub, pub grub, pub grub",
        "dolt",
        random_text(rng, 30),
    ]
    predictions_df = lexicon.score(make_documents(spark, enumerate(test_texts))).select(
        "doc_id", "predicted"
    )
    assert_rows(predictions_df, enumerate([1, 0, 1, 0]))


def test_held_out_recall_and_false_positive_rate(spark):
    input_dir = data_dir("sf0.1")
    scores_df = reports.toxicity_scores(spark, input_dir).filter("held_out")
    rows = scores_df.join(
        reports.read_table(spark, input_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic and row.quality]) > 0.95
    # Some low-quality documents are labelled toxic but no longer contain any toxic terms.
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.88
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01
