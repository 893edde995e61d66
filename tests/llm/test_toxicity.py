"""Tests for the noisy-OR toxicity model on held-out labels and synthetic texts with fake insults such as "grobnak"."""

import math
import re
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clicksieve.llm import queries, toxicity
from clicksieve.llm.sentences import Sentences
from clicksieve.llm.toxicity import (
    drop_toxic,
    load_model,
    save_model,
    score_toxicity,
    train_toxicity,
)
from clicksieve.models.classifier import ConvergenceError
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    collect_documents,
)
from tests.support import read_records


def _make_text(seed, insult=""):
    sentences = [random_text(100 * seed + i, 8, 200) for i in range(3 + seed % 20)]
    sentences[seed % 3] += f" {insult}"
    return ". ".join(sentences)


def _make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, _make_text(doc_id, f"grobnak{'sei'[doc_id % 3]}" * (doc_id % 4 == 0)))
        for doc_id in range(300)
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (8, 1),
        (9001, 1),
        (9002, 0),
        (9009, 0),
        (77_777, 1),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + edge_case_labels
    return train_toxicity(
        make_documents(spark, rows + EDGE_CASE_ROWS), _make_labels_df(spark, labels)
    )


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_records(medium_dir, "labels")
    }
    scored = queries.toxicity_scores(spark, medium_dir).collect()
    assert len(scored) == len(read_records(medium_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    held_out = [row for row in scored if row.held_out and row.doc_id in true_labels]
    toxic_preds, clean_preds = (
        [row.predicted for row in held_out if true_labels[row.doc_id] == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.7 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.03 * len(clean_preds)


@pytest.fixture(scope="module")
def corpus_model(spark, medium_dir):
    return queries.fit_toxicity_model(spark, medium_dir)


def _is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_labels_do_not_leak_into_training(
    spark, medium_dir, corpus_model, tmp_path
):
    labels = read_records(medium_dir, "labels")
    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ _is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    np.testing.assert_equal(
        vars(queries.fit_toxicity_model(spark, str(tmp_path))), vars(corpus_model)
    )


def test_concatenated_clean_texts_are_flagged_only_after_adding_an_insult(
    spark, medium_dir, corpus_model
):
    texts = {
        row["doc_id"]: row["text"] for row in read_records(medium_dir, "documents")
    }
    held_out = [
        row for row in read_records(medium_dir, "labels") if _is_held_out(row["doc_id"])
    ]
    toxic_text = "\n".join(texts[row["doc_id"]] for row in held_out if row["toxic"])
    clean_df = make_documents(
        spark,
        [(row["doc_id"], texts[row["doc_id"]]) for row in held_out if not row["toxic"]],
    )
    clean_text = "\n".join(
        row.text for row in drop_toxic(clean_df, corpus_model).collect()
    )
    clean_text = "\n".join([clean_text] * (500_000 // len(clean_text) + 1))
    start, end, _ = (
        score_toxicity(make_documents(spark, [(1, toxic_text)]), corpus_model)
        .first()
        .offending[0]
    )
    scored_df = score_toxicity(
        make_documents(
            spark, enumerate([clean_text, f"{clean_text}\n{toxic_text[start:end]}"])
        ),
        corpus_model,
    )
    assert scored_df.orderBy("doc_id").selectExpr(
        "predicted", "score < 0.1"
    ).collect() == [(0, True), (1, False)]


def test_scores_match_per_sentence_reference(spark, small_dir, corpus_model):
    weights = dict(zip(corpus_model.cues.tolist(), corpus_model.weights))
    texts = [row["text"] for row in read_records(small_dir, "documents")]
    words = sorted(
        {word for text in texts for word in re.findall(r"[^\W_]+", text.lower())}
    )
    cues_by_word = {word: set() for word in words}
    for feature, word_index in zip(*Sentences.of(pa.array(words)).features()):
        cues_by_word[words[word_index]] |= {feature} & weights.keys()
    for row in score_toxicity(
        make_documents(spark, enumerate(texts)), corpus_model
    ).collect():
        clean_prob = 1.0
        for sentence in re.split(r"[.!?]\s|\n", row.text.lower()):
            if tokens := re.findall(r"[^\W_]+", sentence):
                clean_prob /= 1 + math.exp(
                    corpus_model.bias
                    + sum(map(weights.get, set.union(*map(cues_by_word.get, tokens))))
                )
        assert row.score == pytest.approx(1 - clean_prob, abs=1e-12)


def test_loss_gradient_matches_finite_differences():
    # Each example is one document: (label, sample weight, cue indices per sentence).
    examples = [
        (1, 1.0, [[0, 1], [], [2]]),
        (0, 2.5, [[1], [1, 2]]),
        (1, 3.0, [[]]),
        (0, 1.0, [[0], []]),
    ]

    def loss(weights):
        total = 0.1 * weights.sum()
        for toxic, sample_weight, sentences in examples:
            probs = [
                1 / (1 + math.exp(-toxicity.BACKGROUND_LOGIT - weights[cues].sum()))
                for cues in sentences
            ]
            clean_prob = math.prod(1 - prob for prob in probs)
            likelihood = (
                1 - clean_prob
                if toxic
                else clean_prob**toxicity.CLEAN_REPEATS + toxicity.LABEL_NOISE_RATE
            )
            sentence_log_probs = [
                math.log(prob) for prob, cues in zip(probs, sentences) if cues and toxic
            ]
            total -= sample_weight * (
                math.log(likelihood) + 0.05 * np.mean(sentence_log_probs or [0])
            )
        return total

    bags = [
        {
            "toxic": toxic,
            "weight": sample_weight,
            "sentences": len(sentences),
            "cues": sum(sentences, []),
        }
        | {
            "holders": [
                sentence_index
                for sentence_index, cues in enumerate(sentences)
                for _ in cues
            ]
        }
        for toxic, sample_weight, sentences in examples
    ]
    weights = np.array([11.0, 6.5, 8.0])
    numerical_gradient = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-5
        for delta in 1e-5 * np.eye(3)
    ]
    gradient_fn = toxicity._make_gradient_fn(
        pa.Table.from_pylist(bags), 0.1, 0.05, toxicity.CLEAN_REPEATS
    )
    np.testing.assert_allclose(gradient_fn(weights), numerical_gradient, 1e-6)


def test_training_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        _train(spark, _make_labeled_examples(range(40), ["grobnak"]), max_steps=3)


def test_offending_sentences_are_located_in_long_texts(spark, model):
    text = f"İÉ😀 {'w1 w2 w3. ' * 3000}“Du GROBNAKS!” ist 3.5 mal frech? w4 w5\nw6 grobnakoid"
    (row,) = score_toxicity(make_documents(spark, [(1, text)]), model).collect()
    assert [text[start:end] for start, end, _ in row.offending] == [
        "Du GROBNAKS!” ist 3.5 mal frech",
        "w6 grobnakoid",
    ]


def test_learns_insult_that_only_cooccurs_with_another(spark):
    insults = {0: "grobnak", 4: "grobnak. snarfle", 8: "grobnak. snarfle"}
    rows = [
        (doc_id, _make_text(doc_id, insults.get(doc_id % 12, "")))
        for doc_id in range(600)
    ]
    labels_df = _make_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    )
    model = train_toxicity(make_documents(spark, rows), labels_df)
    (row,) = score_toxicity(
        make_documents(spark, [(1, "w1 w2. w3 snarfle w4. w5")]), model
    ).collect()
    assert [row.text[start:end] for start, end, _ in row.offending] == ["w3 snarfle w4"]


def test_document_exceeding_cue_limit_is_not_collected_for_training(spark, monkeypatch):
    rows = [
        (doc_id, _make_text(doc_id, "grobnak" * (doc_id % 4 == 0)))
        for doc_id in range(100)
    ]
    rows.append((100, "grobnak. " * 5000))
    labels_df = _make_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    )
    fit, bag_counts = toxicity._fit_noisy_or, []
    monkeypatch.setattr(
        toxicity,
        "_fit_noisy_or",
        lambda bags, *args: bag_counts.append(len(bags)) or fit(bags, *args),
    )
    model = train_toxicity(
        make_documents(spark, rows), labels_df, max_sentence_cues=2000
    )
    assert bag_counts == [100]
    assert drop_toxic(make_documents(spark, rows), model).count() == 75


def _make_long_toxic_text(num_sentences, vocab_size):
    return (
        ". ".join(random_text(10**7 + i, 8, vocab_size) for i in range(num_sentences))
        + " grobnak"
    )


def _train(spark, examples, **options):
    labels_df = _make_labels_df(
        spark, [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    )
    return train_toxicity(
        make_documents(spark, enumerate(text for text, _ in examples)),
        labels_df,
        **options,
    )


def _make_labeled_examples(seeds, insults):
    """Return (text, label) pairs in which every fourth text is toxic, cycling through the given insults."""
    return [
        (
            _make_text(seed, insults[seed // 4 % len(insults)] * (seed % 4 == 0)),
            int(seed % 4 == 0),
        )
        for seed in seeds
    ]


def _count_misclassifications(spark, model, examples):
    """Return the number of false negatives and the number of false positives."""
    scored = score_toxicity(
        make_documents(spark, enumerate(text for text, _ in examples)), model
    ).collect()
    incorrect_preds = [
        row.predicted for row in scored if row.predicted != examples[row.doc_id][1]
    ]
    return incorrect_preds.count(0), incorrect_preds.count(1)


def test_heavily_duplicated_toxic_text_does_not_mask_other_insults(spark):
    insults = ["grobnak", "snarfle", "plimwit", "druxel", "quabbish"]
    duplicate_example = (_make_long_toxic_text(200, 5000), 1)
    model = _train(
        spark, _make_labeled_examples(range(2000), insults) + [duplicate_example] * 1000
    )
    assert _count_misclassifications(
        spark,
        model,
        [*_make_labeled_examples(range(5000, 5400), insults), duplicate_example],
    ) == (0, 0)


def test_near_duplicates_with_large_vocabulary_do_not_mask_other_insults(spark):
    near_duplicates = [
        (f"{_make_long_toxic_text(1100, 10**6)} v{i}", 1) for i in range(20)
    ]
    model = _train(
        spark, _make_labeled_examples(range(60), ["snarfle"]) + near_duplicates
    )
    assert _count_misclassifications(
        spark,
        model,
        _make_labeled_examples(range(5000, 5100), ["snarfle"]) + near_duplicates,
    ) == (0, 0)


def test_training_sample_is_deduplicated_using_majority_label(spark, monkeypatch):
    duplicates = [("w1 grobnak", 1), ("W1 Grobnak", 1), ("w2 w3", 0)] * 300 + [
        ("w1 grobnak", 0),
        ("w2 w3", 1),
    ]
    fit, captured_bags = toxicity._fit_noisy_or, []
    monkeypatch.setattr(
        toxicity,
        "_fit_noisy_or",
        lambda bags, *args: captured_bags.append(bags) or fit(bags, *args),
    )
    _train(
        spark,
        _make_labeled_examples(range(40), ["grobnak"]) + duplicates,
        max_documents=42,
    )
    assert sorted(captured_bags[0]["toxic"].to_pylist()) == [0] * 31 + [1] * 11


def test_documents_with_equal_cue_counts_are_downsampled_not_all_dropped(spark):
    examples = [(f"{'grobnak. ' * 50 * (i % 2)}v{i}", i % 2) for i in range(100)]
    assert _count_misclassifications(
        spark, _train(spark, examples, max_sentence_cues=2000), examples
    ) == (0, 0)


def test_sentence_scores_combine_by_noisy_or(spark, model):
    sentences = ["w1 w2", "w3 grobnaks", "w4"]
    scored_df = score_toxicity(
        make_documents(spark, enumerate([*sentences, "! ".join(sentences)])), model
    )
    *sentence_scores, doc_score = [
        row.score for row in scored_df.orderBy("doc_id").collect()
    ]
    assert doc_score == pytest.approx(
        1 - math.prod(1 - score for score in sentence_scores), abs=1e-12
    )


def test_edge_case_rows_are_classified_clean_and_retained(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "w1 w2. " * 5000, "a")]
    scored = score_toxicity(make_documents(spark, rows), model).collect()
    assert len(scored) == len(rows) and all(
        row.score == 0 for row in scored if not (row.text or "").strip()
    )
    clean_rows = collect_documents(
        drop_toxic(
            make_documents(spark, [*rows, (None, _make_text(5, "grobnaks"), None)]),
            model,
        )
    )
    assert sorted(clean_rows, key=str) == sorted(rows, key=str)


def test_document_length_does_not_cause_false_positives(spark, model):
    df = make_documents(
        spark,
        [(1, "unheard of. " * 400_000), (2, "unheard of. " * 400_000 + "grobnaks")],
    )
    scored_df = (
        score_toxicity(df, model)
        .orderBy("doc_id")
        .selectExpr("predicted", "size(offending)", "score < 0.1")
    )
    assert scored_df.collect() == [(0, 0, True), (1, 1, False)]


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    save_model(spark, model, str(tmp_path / "model.json"))
    df = make_documents(spark, [(1, _make_text(1, "grobnake"))])
    loaded_model = load_model(spark, str(tmp_path / "model.json"))
    assert (
        score_toxicity(df, loaded_model).collect()
        == score_toxicity(df, model).collect()
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (2, 0)]])
def test_model_trained_on_too_few_labels_flags_no_documents(spark, labels):
    df = make_documents(spark, [(1, "one text", "a"), (2, "another text", "a")])
    assert (
        drop_toxic(df, train_toxicity(df, _make_labels_df(spark, labels))).count() == 2
    )


def test_empty_table(spark, model):
    assert score_toxicity(make_documents(spark, []), model).collect() == []
