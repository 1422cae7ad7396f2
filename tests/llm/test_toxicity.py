"""Tests for toxicity scoring and deobfuscation. All insults and their obfuscated forms are synthetic test data."""

import re
import tracemalloc
from base64 import b64encode
from itertools import product
from math import isclose, prod
from pathlib import Path
from random import Random

import pytest

from settlebook.llm import deobfuscation, queries
from settlebook.llm.corpus import in_fold, read_corpus_table
from settlebook.llm.toxicity import restore_texts, score_toxicity, train_toxicity_model
from tests.comparing import rows
from tests.llm.corpora import (
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["idiot", "stupid", "loser", "worthless", "foolish"]


@pytest.fixture(scope="module")
def model(spark):
    """Train on data with many near-duplicates of one toxic document, whose benign words must not become cues."""
    rng, examples = Random(0), []
    for doc_id in range(900):
        tokens = words(rng, rng.randint(10, 150))
        for _ in range(rng.randint(1, 2) if doc_id % 6 == 0 else 0):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
        examples.append((" ".join(tokens), int(doc_id % 6 == 0)))
    examples += [
        (f"you idiot with a marmalade umbrella {generate_prose(rng, 5)}", 1)
        for _ in range(40)
    ]
    docs = make_documents(
        spark,
        [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
        + [(None, "x"), (5000, None)],
    )
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    return train_toxicity_model(
        docs,
        table(
            spark,
            [*labels, *labels[:9], (1, None), (None, 1), (5000, 0)],
            LABELS_SCHEMA,
        ),
    )


@pytest.mark.parametrize(
    "disguised, restored",
    [
        ("the 1d10t!", "the idiot!"),
        ("a l0$3r", "a loser"),
        ("worthle$$ thing", "worthless thing"),
        ("the S T U P I D one", "the stupid one"),
        ("an i.d.i.o.t", "an idiot"),
        ("stuuuuupid", "stupid"),
        ("fooooolish", "foolish"),
        ("1 d 1 0 t", "idiot"),
        ("w0r7hl355", "worthless"),
        ("stuupid, foolish", "stupid, foolish"),
        ("l  o  s  e  r", "loser"),
        ("l. o. s. e. r.", "loser."),
        ("t h l o s e r", "th loser"),
        ("in 2024, then 15 more!", "in 2024, then 15 more!"),
        ("", ""),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, disguised, restored):
    assert model.characters.restorer()(disguised) == restored


def test_fully_decodes_long_text_without_spaces_in_bounded_memory(model):
    text = b64encode(Random(0).randbytes(15_000)).decode() + "/1d10t"
    restore = model.characters.restorer()
    tracemalloc.start()
    try:
        restored = restore(text)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert restored.endswith("/idiot") and peak_bytes < 50 * len(text)


@pytest.mark.parametrize("stretch", ["1d10t", "l 0 s 3 r", "sss7uu|||d", "w0r7hl3$$"])
def test_viterbi_matches_exhaustive_search(model, stretch):
    char_model = model.characters
    lattice = list(deobfuscation._build_lattice(stretch))

    def score_path(path: tuple) -> float:
        text = "".join(candidate for candidate, _ in path)
        symbols = deobfuscation._encode_symbols(f"   {text} ".encode())
        log_probs = [
            float(char_model.log_probabilities[ngram])
            for ngram in zip(*[symbols[i:] for i in range(4)])
        ]
        known_words = [
            word
            for word in re.finditer("([a-z]+) ?", f"{text} ")
            if word[1] in char_model.words
        ]
        word_bonuses = [
            max(
                char_model.words[word[1]] - sum(log_probs[word.start() : word.end()]), 0
            )
            for word in known_words
        ]
        return (
            sum(channel_log_prob for _, channel_log_prob in path)
            + sum(log_probs)
            + sum(word_bonuses)
        )

    decoded = deobfuscation._viterbi_decode(lattice, char_model)
    matching_paths = [
        path
        for path in product(*lattice)
        if "".join(candidate for candidate, _ in path) == decoded
    ]
    assert isclose(
        max(map(score_path, matching_paths)), max(map(score_path, product(*lattice)))
    )


def test_detects_single_obfuscated_insult_in_long_text_without_false_positives(
    spark, model
):
    rng = Random(1)
    toxic = [
        f"{generate_prose(rng, 20_000)} {insult}"
        for insult in ("1d10t", "s t u p i d", "LOOOOSER", "w0rthle$$")
    ]
    clean = [generate_prose(rng, size) for size in [100] * 100 + [20_000]] + [
        "a marmalade umbrella",
        "come closer",
    ]
    scored = score_toxicity(make_documents(spark, enumerate(toxic + clean)), model)
    assert rows(scored.filter("score >= 0.3"), "doc_id") == [(0,), (1,), (2,), (3,)]


def test_scores_match_noisy_or_of_cues_found_by_substring_search(spark, model):
    rng = Random(2)
    restore = model.characters.restorer()
    tokens = [*INSULTS, "idiots", "closer", "l0ser", "fool", "stu", *words(rng, 40)]
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(300)]
    for doc_id, score in rows(
        score_toxicity(make_documents(spark, enumerate(texts)), model),
        "doc_id",
        "score",
    ):
        matched_strengths = [
            strength
            for cue, strength in model.cues.items()
            if f" {cue}" in f" {restore(texts[doc_id])} "
        ]
        assert score == pytest.approx(
            1 - (1 - model.leak) * prod(1 - strength for strength in matched_strengths)
        )


def test_benign_word_cooccurring_with_300th_most_frequent_insult_is_not_a_cue(spark):
    insults = [
        "".join(letters)
        for letters in product("bcdfghjk", repeat=3)
        if len(set(letters)) == 3
    ][:300]
    fillers = ["".join(letters) for letters in product("aeiou", "vwxyz", repeat=3)]
    toxic = [f"{insult} {filler}" for insult in insults[:-1] for filler in fillers[:21]]
    toxic += [
        f"{insults[-1]} {'marmalade ' * (i < 15)}{filler}"
        for i, filler in enumerate(fillers[:20])
    ]
    clean = [
        f"{filler} {other}" for filler in fillers[:21] for other in fillers[21:1500]
    ]
    labelled_rows = [
        (doc_id, text, int(doc_id < len(toxic)))
        for doc_id, text in enumerate(toxic + clean)
    ]
    examples = table(spark, labelled_rows, "doc_id long, text string, label int")
    score_text = train_toxicity_model(examples, examples, max_examples=100_000).scorer()
    assert score_text("marmalade")[0] < 0.3 < score_text(insults[-1])[0]


def test_learns_every_rare_insult_in_large_vocabulary(spark):
    insults = [
        "".join(letters)
        for letters in product("bcdfghjklmnpqrs", repeat=3)
        if len(set(letters)) == 3
    ]
    toxic = [
        (f"{insult} {filler}", 1)
        for insult in insults
        for filler in ("one", "two", "six", "ten", "all")
    ]
    clean = [
        (f"one two six ten all {''.join(letters)}", 0)
        for letters in product("aeiouvwxy", repeat=5)
    ]
    examples = table(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(toxic + clean)],
        "doc_id long, text string, label int",
    )
    model = train_toxicity_model(examples, examples, max_examples=100_000)
    assert (
        score_toxicity(make_documents(spark, enumerate(insults)), model)
        .filter("score < 0.3")
        .isEmpty()
    )


def test_handles_edge_case_rows(spark, model):
    input_rows = [
        (None, "idiot"),
        (1, None),
        (2, ""),
        (3, "loser"),
        (3, "loser"),
        (4, "7h3" * 20_000),
        (5, "a" * 300_000),
    ]
    docs = with_conflicting_columns(make_documents(spark, input_rows), "score", "cues")
    scores = rows(score_toxicity(docs, model), "doc_id", "score")
    assert [score > 0.9 for _, score in scores] == [
        True,
        False,
        False,
        True,
        True,
        False,
        False,
    ]
    assert scores[1][1] == scores[2][1] == pytest.approx(model.leak)
    assert rows(
        restore_texts(docs.filter("doc_id < 3"), model.characters), "restored"
    ) == [("",), ("",)]


def test_handles_empty_inputs(spark, model):
    assert score_toxicity(make_documents(spark, []), model).isEmpty()
    empty_model = train_toxicity_model(
        make_documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    ((score, cues),) = rows(
        score_toxicity(make_documents(spark, [(1, "1d10t")]), empty_model),
        "score",
        "cues",
    )
    assert 0 <= score < 0.3 and cues == ()


def test_document_toxicity_query_has_high_precision_on_held_out_documents(
    spark, corpus_folder
):
    predictions = queries.document_toxicity(spark, corpus_folder).filter("held_out")
    outcomes = rows(
        predictions.join(read_corpus_table(spark, corpus_folder, "labels"), "doc_id"),
        "predicted",
        "toxic",
    )
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (0, 1), (1, 0))
    )
    assert true_positives > false_negatives and false_positives <= 0.2 * true_positives


OBFUSCATIONS = {
    "one doubled vowel": lambda word: re.sub("[aeiou]", r"\g<0>\g<0>", word, count=1),
    "two spaces": "  ".join,
    "stops and spaces": ". ".join,
    "spelled out after an article": lambda word: "you are a " + " ".join(word),
    "leetspeak": lambda word: word.translate(str.maketrans("aeiost", "431057")),
}


def test_held_out_recall_is_robust_to_obfuscation(spark, corpus_folder):
    folder = str(Path(corpus_folder).with_name("sf0.1"))
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    score_text = train_toxicity_model(
        docs, labels.filter(~in_fold(2, 4)).withColumnRenamed("toxic", "label")
    ).scorer()
    held_out = rows(docs.join(labels.filter(in_fold(2, 4)), "doc_id"), "toxic", "text")
    true_positives, false_positives = (
        [
            text
            for toxic, text in held_out
            if toxic == label and score_text(text)[0] >= 0.3
        ]
        for label in (1, 0)
    )
    assert len(true_positives) >= 0.85 * sum(toxic for toxic, _ in held_out) and len(
        false_positives
    ) <= 0.007 * len(held_out)

    vocabulary = {
        word for text in true_positives for word in re.findall(r"\w+", text.lower())
    }
    insult_pattern = re.compile(
        rf"\b({'|'.join(word for word in vocabulary if score_text(word)[1])})\b"
    )
    for name, obfuscate in OBFUSCATIONS.items():
        scores = [
            score_text(
                insult_pattern.sub(lambda match: obfuscate(match[0]), text.lower())
            )[0]
            for text in true_positives
        ]
        assert sum(score >= 0.3 for score in scores) >= 0.9 * len(true_positives), name
