"""The four classifiers clear their quality floors on held-out providers."""

from claimrisk.operators import metrics as M
from claimrisk.operators import models as MD
from claimrisk.plans import training as TR
from claimrisk.schema import LABEL


def test_models_beat_floor_and_weights_help_recall(spark, sf01):
    rows = {r.model: r for r in TR.compare_models(spark, sf01).collect()}
    assert set(rows) == {"logistic", "weighted_boosted", "min_gain_boosted", "random_forest"}
    for r in rows.values():
        assert r.roc_auc > 0.7, r
        for m in (r.accuracy, r.precision, r.recall, r.f1):
            assert 0.0 <= m <= 1.0
    unweighted = MD.score(TR.unweighted_boosted_model(spark, sf01), TR.split_matrix(spark, sf01))
    recall = {r.metric: r.value for r in M.binary_metrics(unweighted, LABEL, "pred", "p", ["split"])
              .where("split = 'test'").collect()}["recall"]
    assert rows["weighted_boosted"].recall >= recall
