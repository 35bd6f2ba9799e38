import pytest

from foldsmith import (
    SplitData,
)
from foldsmith.learning.stage import Stage


@pytest.mark.parametrize(
    ("executable", "params", "complaint"),
    [
        ("Nothing", "default", "unknown stage"),
        ("random_forest", "z=1", "no parameter 'z'"),
        ("random_forest", "t=0", "at least 1"),
        ("random_forest", "d=2.5", "invalid max_depth"),
        ("qda", "p=nan", "from 0 to 1"),
        ("adaboost", "e=NearestNeighbors", "invalid base"),
        ("adaboost", "e=rbf_svm;a=SAMME.R", "needs probabilities"),
        ("mlp_adam", "l=[10,", "invalid layers"),
        ("split_data", "k=1", "invalid folds"),
    ],
)
def test_parse_rejects_invalid_parameters(executable, params, complaint):
    with pytest.raises(ValueError, match=complaint):
        Stage.parse(executable, params)
