"""Single-node reference implementations of the learners and metrics, used to verify the Spark jobs."""

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd

from foldsmith.sources.tables import (
    SCREENING_FEATURES,
    SCREENING_STRING_COLUMNS,
    SPECIMEN_FEATURES,
)


class LabeledData(NamedTuple):
    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray

    def folds(self, num_folds=5, rep=1, stratified=True):
        digests = [
            hashlib.md5(f"42:{rep}:{row_id}".encode()).hexdigest()
            for row_id in self.ids
        ]
        shuffled = pd.Series(self.y if stratified else 0 * self.ids)[
            np.argsort(digests)
        ]
        return (
            (shuffled.groupby(shuffled).cumcount() % num_folds + 1)
            .sort_index()
            .to_numpy()
        )

    def pairs(self, num_folds=5, rep=1, stratified=True):
        """Yield (fold, training set, test set) for each non-empty fold."""
        folds = self.folds(num_folds, rep, stratified)
        for fold in np.unique(folds):
            yield fold, self.where(folds != fold), self.where(folds == fold)

    def where(self, mask):
        return LabeledData(*(array[mask] for array in self))

    def one_against_rest(self):
        return self._replace(y=(self.y == 1).astype(int))


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def to_feature_matrix(pdf, feature_names):
    return np.nan_to_num(
        pdf[list(feature_names)].to_numpy(float), nan=0, posinf=0, neginf=0
    )


def coded(pdf, train_pdf):
    """Return the numeric screening features followed by the ordinal-encoded string columns."""
    columns = [to_feature_matrix(pdf, SCREENING_FEATURES)]
    for name in SCREENING_STRING_COLUMNS:
        codes = {
            category: i
            for i, category in enumerate(sorted(set(train_pdf[name].fillna("0"))))
        }
        columns.append([codes.get(category, -1) for category in pdf[name].fillna("0")])
    return np.column_stack(columns)


def screenings(data_dir, with_texts=False):
    pdf = table(data_dir, "screenings").sort_values("row_id")
    x = coded(pdf, pdf) if with_texts else to_feature_matrix(pdf, SCREENING_FEATURES)
    return LabeledData(
        pdf.row_id.to_numpy(), x, pdf["class"].to_numpy()
    ).one_against_rest()


def specimens(data_dir):
    pdf = table(data_dir, "specimens").sort_values("row_id")
    pdf = pdf[np.isfinite(pdf.to_numpy(float)).all(axis=1)]
    x = pdf[list(SPECIMEN_FEATURES)].to_numpy()
    return LabeledData(pdf.row_id.to_numpy(), x, pdf["class"].to_numpy(int))


def _split_by_class(train):
    return [(np.mean(train.y == c), train.x[train.y == c]) for c in np.unique(train.y)]


def _covariance(x):
    return np.atleast_2d(np.cov(x.T, bias=True))


def gaussian_nb(train, x):
    epsilon = 1e-9 * train.x.var(axis=0).max()
    for prior, rows in _split_by_class(train):
        var = rows.var(axis=0) + epsilon
        yield np.log(prior) - (np.log(var) + (x - rows.mean(axis=0)) ** 2 / var).sum(
            axis=1
        ) / 2


def bernoulli_nb(train, x, smoothing=1.0):
    for prior, rows in _split_by_class(train):
        p = ((rows > 0).sum(axis=0) + smoothing) / (len(rows) + 2 * smoothing)
        yield np.log(prior) + np.log(np.where(x > 0, p, 1 - p)).sum(axis=1)


def pooled_precision(train):
    centred = np.vstack(
        [rows - rows.mean(axis=0) for _, rows in _split_by_class(train)]
    )
    centred /= np.sqrt(len(centred) - len(np.unique(train.y)))
    std = np.linalg.norm(centred, axis=0)
    std[std < 1e-12] = np.inf
    _, singular_values, vt = np.linalg.svd(centred / std, full_matrices=False)
    whitening = (vt[singular_values > 1e-4] / std).T / singular_values[
        singular_values > 1e-4
    ]
    return whitening @ whitening.T


def shrunk_covariance(rows, shrinkage):
    if shrinkage != "auto":
        cov = _covariance(rows)
        return (1 - shrinkage) * cov + shrinkage * np.trace(cov) / len(cov) * np.eye(
            len(cov)
        )
    std = np.where(rows.std(axis=0) > 0, rows.std(axis=0), 1)
    z = (rows - rows.mean(axis=0)) / std
    noise = np.mean((z**2).sum(axis=1) ** 2) - np.sum(_covariance(z) ** 2)
    shrinkage = min(
        1, noise / len(z) / np.sum((_covariance(z) - shrunk_covariance(z, 1)) ** 2)
    )
    return shrunk_covariance(z, shrinkage) * np.outer(std, std)


def lda(train, x, shrinkage=None, eigen=False):
    if shrinkage is None:
        precision = pooled_precision(train)
    else:
        within_cov = sum(
            prior * shrunk_covariance(rows, shrinkage)
            for prior, rows in _split_by_class(train)
        )
        precision = np.linalg.inv(within_cov)
        if eigen:
            eigvecs = np.linalg.eig(
                precision @ (shrunk_covariance(train.x, shrinkage) - within_cov)
            )[1].real
            precision = eigvecs @ eigvecs.T
    for prior, rows in _split_by_class(train):
        mean = rows.mean(axis=0)
        yield np.log(prior) + (x - mean / 2) @ precision @ mean


def qda(train, x, regularisation=0.1):
    for prior, rows in _split_by_class(train):
        cov = _covariance(rows) * len(rows) / max(len(rows) - 1, 1)
        cov = (1 - regularisation) * cov + regularisation * np.eye(len(cov))
        centred = x - rows.mean(axis=0)
        sq_mahalanobis = np.sum(centred * np.linalg.solve(cov, centred.T).T, axis=1)
        yield np.log(prior) - (np.linalg.slogdet(cov)[1] + sq_mahalanobis) / 2


def classify(scorer, train, x):
    """Return the predicted labels and their softmax probabilities."""
    scores = np.column_stack(list(scorer(train, x)))
    scores -= scores.max(axis=1, keepdims=True)
    return np.unique(train.y)[(scores > -1e-9).argmax(axis=1)], 1 / np.exp(scores).sum(
        axis=1
    )


def principal_components(x):
    """Return the explained variances and sign-normalised loadings, by descending variance."""
    _, singular_values, loadings = np.linalg.svd(
        x - x.mean(axis=0), full_matrices=False
    )
    signs = np.sign([row[np.abs(row).argmax()] for row in loadings])
    return singular_values**2 / len(x), loadings * signs[:, None]


def project_onto_components(train, test, num_components):
    loadings = principal_components(train.x)[1][:num_components]
    return (
        split._replace(x=(split.x - train.x.mean(axis=0)) @ loadings.T)
        for split in (train, test)
    )


def _mean_or_zero(values):
    return values.mean() if len(values) else 0.0


def _binary_metrics(y_true, y_pred):
    precision = _mean_or_zero(y_true[y_pred])
    recall = _mean_or_zero(y_pred[y_true])
    f1_score = (
        2 * precision * recall / (precision + recall) if precision + recall else 0.0
    )
    roc_auc = (
        (recall + _mean_or_zero(~y_pred[~y_true])) / 2 if 0 < y_true.mean() < 1 else 0.0
    )
    return {
        "precision": precision,
        "recall": recall,
        "f1_score": f1_score,
        "roc_auc": roc_auc,
    }


def binary_metrics(y, prediction):
    mcc = np.corrcoef(y, prediction)[0, 1] if y.std() and prediction.std() else 0.0
    return {
        "accuracy": np.mean(y == prediction),
        "mcc": mcc,
        **_binary_metrics(y == 1, prediction == 1),
    }


def multiclass_metrics(y, prediction):
    classes = np.union1d(y, prediction)
    class_metrics = pd.DataFrame(
        [_binary_metrics(y == c, prediction == c) for c in classes], index=classes
    )
    accuracy = np.mean(y == prediction)
    chance_agreement = sum(np.mean(y == c) * np.mean(prediction == c) for c in classes)
    return {
        **class_metrics.mean(),
        "accuracy": accuracy,
        "roc_auc": class_metrics.roc_auc[np.unique(y)].mean(),
        "cohen_kappa": (accuracy - chance_agreement) / (1 - chance_agreement),
    }


def fold_metrics(scorer, splits, metrics_fn=binary_metrics):
    """Return one row of metrics per fold."""
    return pd.DataFrame(
        {"fold": fold, **metrics_fn(test.y, classify(scorer, train, test.x)[0])}
        for fold, train, test in splits
    )


def stored_model_scores(model, pdf):
    """Return a saved model's output-layer scores, or None if it is incompatible with ``pdf``."""
    activations = {
        "relu": lambda z: np.maximum(z, 0),
        "tanh": np.tanh,
        "sigmoid": lambda z: (1 + np.tanh(z / 2)) / 2,
    }
    try:
        z = to_feature_matrix(pdf, model.features)
        for depth, layer in enumerate(model.layers):
            z = activations[model.activation](z) if depth else z
            z = z @ np.vstack(layer["weights"]).T + layer["bias"]
    except (KeyError, ValueError):
        return None
    return z


def stored_model_predictions(data_dir, name):
    pdf = table(data_dir, name).drop_duplicates("row_id")
    predictions = []
    for model in table(data_dir, "saved_models").itertuples():
        if (scores := stored_model_scores(model, pdf)) is not None:
            class_index = (
                (scores[:, 0] > 0).astype(int)
                if scores.shape[1] == 1
                else scores.argmax(axis=1)
            )
            output_columns = {
                "prediction": model.classes[class_index],
                "top_score": scores.max(axis=1),
            }
            predictions.append(
                pdf.assign(model_path=model.model_path, **output_columns)
            )
    return pd.concat(predictions).sort_values(
        ["model_path", "row_id"], ignore_index=True
    )
