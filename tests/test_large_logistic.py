"""Tests that the logistic learner for large tables converges to MLlib's optimum in a few iterations."""

from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from redtag.learning.candidates import LogisticLearner
from redtag.learning.folds import filter_labelled
from redtag.learning.model import TriageModel
from redtag.learning.training import TrainingSet
from redtag.operators.frames import with_columns
from redtag.schema import CLASSES, PROBABILITIES
from redtag.sources.tables import read_train
from tests.support import collect_sorted_tuples, write_tables


@pytest.mark.parametrize(
    ("n_classes", "worded"),
    [(4, True), (2, False)],
    ids=["all_features", "numbers_alone"],
)
def test_large_logistic_fit_converges_to_mllib_optimum_in_few_iterations(
    spark, tmp_path, out, monkeypatch, n_classes, worded
):
    # Synthetic visits with imbalanced classes; sbp, chief complaint and description are each partly predictive.
    rng, visits = Random(13), []
    for i, class_code in enumerate(
        rng.choices(range(n_classes), range(1, n_classes + 1), k=400)
    ):
        string_fields = {
            "gender": rng.choice(["F", "M", None]),
            "chiefcomplaint": f"complaint {class_code + rng.randrange(6)}",
        }
        string_fields["description"] = rng.choice(
            ["pale", "calm", ("gasping", "limping", "walking", "still")[class_code]]
        )
        numeric_fields = {
            "encounter_id": i,
            "sbp": rng.gauss(class_code, 1),
            "dbp": rng.choice([None, rng.random()]),
        }
        visits.append(
            numeric_fields
            | (string_fields if worded else {})
            | {"start_category": CLASSES[class_code]}
        )
    labelled_df = filter_labelled(
        read_train(spark, write_tables(tmp_path, train_encounters=visits))
    )
    partly_unseen_df = with_columns(
        labelled_df, chiefcomplaint="if(encounter_id % 9 = 0, 'unseen', chiefcomplaint)"
    )
    training_set = TrainingSet(labelled_df, [])
    expected = collect_sorted_tuples(
        training_set.fit(LogisticLearner(tolerance=1e-12)).score(partly_unseen_df),
        "encounter_id",
        *PROBABILITIES,
    )

    monkeypatch.setattr("redtag.learning.training.MAX_MLLIB_LOGISTIC_ROWS", 0)
    monkeypatch.setattr(LogisticRegression, "fit", None)
    training_set.fit(LogisticLearner()).save(spark, out)
    model = TriageModel.load(spark, out)
    assert model.members[0].parts[0].iterations <= 10
    np.testing.assert_allclose(
        collect_sorted_tuples(
            model.score(partly_unseen_df), "encounter_id", *PROBABILITIES
        ),
        expected,
        atol=1e-4,
    )
