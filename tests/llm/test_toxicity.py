"""Toxicity classifier tests, using synthetic insults and their obfuscated variants."""

import pytest

from paceline.llm import queries
from paceline.llm.deobfuscation import build_lattice, deobfuscate_texts
from paceline.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_corpus,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples

INSULTS = ("idiot", "loser", "trash")
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    clean = [
        f"{make_random_text(i, 60)} you are a good sport, call me" for i in range(300)
    ]
    toxic = [f"{make_random_text(300 + i, 60)} you {INSULTS[i % 3]}" for i in range(90)]
    labels = [(i, int(i >= len(clean))) for i in range(len(clean) + len(toxic))]
    documents = make_df(
        spark, DOCUMENTS_SCHEMA, [*enumerate(clean + toxic), *make_edge_case_rows()]
    )
    edge_case_labels = [
        (None, 1),
        (1000, None),
        (1001, 0),
        (1002, 1),
        (5000, 1),
        *labels[-5:],
    ]
    labels_df = make_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    return fit_toxicity_model(with_conflicting_columns(documents), labels_df)


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, model):
    plain = "You are a GOOD sport!!  Call 555-0100,\n\tor pay $5... 🙂 日本 "
    cases = {
        "you 1d10t!": "you idiot!",
        "l0$3r and tr@sh": "loser and trash",
        "you i d i o t.": "you idiot.",
        "L.O.S.E.R": "LOSER",
        "t-r-4-s-h": "trash",
        "idiooooot looooserrr": "idiot loser",
        "id*ot lo\N{ZERO WIDTH SPACE}ser tr\N{CYRILLIC SMALL LETTER A}sh": "idiot loser trash",
        plain: plain,
        "": "",
        None: "",
    }
    restored = deobfuscate_texts(
        make_corpus(spark, list(cases)), model.decoder
    ).toArrow()["restored_text"]
    assert dict(zip(cases, restored.to_pylist())) == cases


@pytest.mark.parametrize(
    "written", ["1d!0t", "g00d", "l o $ e r", "t.r.4.5.h!", "b@@@d", "k1-ll3"]
)
def test_decoder_finds_minimum_cost_lattice_path(model, written):
    paths = [("", 0.0)]
    for candidates in build_lattice(written):
        paths = [
            (text + candidate, cost + step_cost)
            for text, cost in paths
            for candidate, step_cost in candidates
        ]
    costs = [(cost + model.decoder.surprise(text), text) for text, cost in paths]
    assert model.decoder.decode(written) == min(costs)[1]


def test_toxicity_score_is_invariant_to_obfuscation_and_position(spark, model):
    texts = [
        "Idiot",
        "1 d 1 0 t",
        f"{make_random_text(7, 60_000)} id!!!ot",
        "idiot, loser",
        "a closer sport",
    ]
    scored = score_toxicity(make_corpus(spark, texts), model).toArrow()
    plain, *obfuscated, two_insults, clean = scored["score"].to_pylist()
    assert (
        obfuscated == [plain, plain]
        and 0 < clean < 0.05
        and 0.9 < plain < two_insults <= 1
    )
    assert scored["cues"][1].as_py() == ["idio", "idiot"]


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    documents = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*make_edge_case_rows(), (1, "l0ser")])
    )
    assert drop_toxic(documents, model, 0.3).collect() == documents.collect()[:-1]


def test_detects_toxic_documents_in_held_out_sample(spark, tables):
    labels = {row["doc_id"]: row["toxic"] for row in load_sample_rows(tables, "labels")}
    rows = collect_sorted_tuples(queries.toxicity_scores(spark, tables))
    assert len(rows) == len(load_sample_rows(tables))
    outcomes = [
        (labels[doc_id], prediction)
        for doc_id, is_held_out, _, prediction in rows
        if is_held_out and doc_id in labels
    ]
    assert (
        outcomes.count((1, 1)) > outcomes.count((1, 0)) and outcomes.count((0, 1)) <= 1
    )
