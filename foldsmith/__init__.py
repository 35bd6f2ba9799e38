"""Cross-validated model selection for large tables, as Spark jobs."""

from foldsmith.learning.bayes import BernoulliNaiveBayes, GaussianNaiveBayes
from foldsmith.learning.discriminant import (
    LinearDiscriminantAnalysis,
    QuadraticDiscriminantAnalysis,
)
from foldsmith.learning.elimination import RecursiveElimination
from foldsmith.learning.linear import LinearSVC, LogisticRegression
from foldsmith.learning.predictor import Predictor
from foldsmith.learning.stage import Indicators, PreProcessing, SplitData
from foldsmith.plans.deliveries import ResultStore
from foldsmith.plans.search import Search, SearchResult
from foldsmith.session import build_session
from foldsmith.sources.keyed_table import KeyedTable
from foldsmith.sources.outputs import Output

__all__ = [
    "BernoulliNaiveBayes",
    "GaussianNaiveBayes",
    "Indicators",
    "KeyedTable",
    "LinearDiscriminantAnalysis",
    "LinearSVC",
    "LogisticRegression",
    "Output",
    "PreProcessing",
    "Predictor",
    "QuadraticDiscriminantAnalysis",
    "RecursiveElimination",
    "ResultStore",
    "Search",
    "SearchResult",
    "SplitData",
    "build_session",
]
