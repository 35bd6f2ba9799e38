"""Edge-case rows for a small test workspace. All data is synthetic, including the malformed lines."""

import itertools
import random
from datetime import UTC, datetime, timedelta

from foldsmith.sources.tables import (
    SCREENING_FEATURES,
    SCREENING_STRING_COLUMNS,
    SPECIMEN_FEATURES,
)

NAN, INF = float("nan"), float("inf")
NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
EDGE_CASE_TEXTS = [
    None,
    "",
    "0",
    "a",
    "A",
    "a ",
    "\ta",
    "é",
    "é",
    "￮",
    "😀",
    'x,"y"\nz',
    "L" * 3000,
]

EDGE_CASE_FILES = {
    "mixed.arff": [
        "% @data in a comment",
        "@RELATION r\r",
        " @ATTRIBUTE 'two words'\tREAL \r",
        "@attribute stray'' integer",
        "@attribute colour {red, Green ,1}",
        '@attribute seen DATE "M/dd/yyyy"',
        "@attribute born date",
        "@attribute note string",
        "\t@Data\r",
        "1.5,2,red,1/7/2011,2020-02-29,größe",
        "1.5,2,red,1/7/2011,2020-02-29,größe",
        " -1e3\t,+4, Green,01/07/2011,2020-2-9,?,\r",
        "?,,?,,?,",
        "",
        " \t\r",
        " % a late comment",
        "1,2,green,1/7/2011,2020-01-01,x",
        "1,2,1,2/30/2011,2020-01-01,x",
        "1,2,1,1/7/2011,2021-02-29,x",
        "1d,2,1,1/7/2011,2020-01-01,x",
        "nan,2,1,1/7/2011,2020-01-01,x",
        "1e999,2,1,1/7/2011,2020-01-01,x",
        ".5,5.,1,1/7/2011,2020-01-01,0",
        "1,2,1,1/7/2011,2020-01-01,x,,",
        "1,2",
        "@attribute late real",
    ],
    "no data.arff": ["@attribute a real"],
    "no attributes.arff": ["@data", "1,2"],
    "größe.csv": [
        "",
        'whole,"a,b",flag,padded,huge,nothing\r',
        '1,"x ""y"", z",TRUE,1,9223372036854775808,',
        '-2,"",false, 2,1,""\r',
        '+3,pla"in,,3,2,',
        "\r",
        '4,"open,true,1,1,',
        '5,"closed"late,true,1,1,',
        "6,short",
        "7,?,True,4,3,,",
        f'8,"{"long, " * 3000}",true,5,4,',
    ],
    "header only.txt": ["a,b"],
}

EDGE_CASE_AXES = [
    None,
    [],
    [None],
    [
        ("single", "k", ["3", "4"]),
        ("list", "r", ["1", "2", "2"]),
        ("single", "l", ["class"]),
    ],
    [
        ("list", "k", ["0", "007", "1234567", "x", "999999"]),
        ("list", "k", ["007", "2"]),
    ],
    [("range", "c", ["0.1", "0.4", "0.1"]), ("range", "t", ["100", "300", "100"])],
    [("range", "c", ["1.0", "-1.01", "-0.25"])],
    [("range", "c", ["-0.002", "0.0011", "0.001"])],
    [("range", "d", ["2", "5"])],
    [("range", "a", ["0", "50"]), ("range", "b", ["0", "45"])],
    [("range", "d", ["5", "2"])],
    [("range", "d", ["2", "2"])],
    [("range", "d", ["2", "5", "0.0"])],
    [("range", "d", ["1e1", "20"])],
    [("range", "d", ["1", "2", "3", "4"])],
    [("single", "d", ["1", None])],
    [("single", None, ["1"])],
    [("single", "d", [])],
    [(None, "d", ["1"])],
    [("List", "d", ["1"])],
    [("list", "d", None)],
]


def _make_measurements(rng, names):
    special_values = [None, NAN, INF, -INF, 0.0, -0.0]
    return {
        n: rng.choice(special_values) if rng.random() < 0.02 else rng.gauss(1, 2)
        for n in names
    }


def _make_screening_row(rng, row_id):
    texts = {name: rng.choice(EDGE_CASE_TEXTS) for name in SCREENING_STRING_COLUMNS}
    label = {"class": rng.choice([0, 0, 1, 1, 2, None])}
    return {
        "row_id": row_id,
        **_make_measurements(rng, SCREENING_FEATURES),
        **texts,
        **label,
    }


def _generate_settings(rng):
    stages = [
        "datasplit",
        "algorithm",
        "pre_processing",
        "metric_calculation",
        "Algorithm",
    ]
    for entry_id, (stage, axes) in enumerate(itertools.product(stages, EDGE_CASE_AXES)):
        yield {
            "entry_id": entry_id,
            "run_file": f"set_{rng.randrange(25)}.csv",
            "stage": stage,
            "executable": rng.choice(["Tree", "Tree", "tree", None]),
            "axes": axes
            and [a and dict(zip(("kind", "flag", "choices"), a)) for a in axes],
        }


def _make_manifest_row(rng, output_id):
    def random_paths():
        return rng.choice(
            [None, [], ["m1", "m2"], ["m1", "m2"], ["m1", "m2"], ["m1", "m2", "m3"]]
        )

    return {
        "output_id": output_id,
        "run_file": rng.choice(
            ["set_1.csv", "set_1.csv", "set_2.arff", "unregistered"]
        ),
        "task": rng.choice(["binary", "multiclass", "regression", "Binary"]),
        "split_params": rng.choice(["k=3;l=class;r=1", "r=1;k=3;l=class;k=3", "k=3"]),
        "preprocessing_params": rng.choice([None, "m=0", "m=1"]),
        "extraction_algorithm": rng.choice([None, "PCA"]),
        "extraction_params": rng.choice([None, "n=2"]),
        "algorithm": "Tree",
        "algo_params": rng.choice(["d=2", "t=100;c=0.1", "c=0.1;t=100", "d=2.0"]),
        "result_files": random_paths() or [],
        "model_files": random_paths(),
        "importance_files": random_paths(),
    }


def _generate_predictions(rng):
    samplers = [
        lambda: (
            rng.choice([0.0, -0.0, 1.0, 1.0, None]),
            rng.choice([0.0, 1.0, NAN, INF]),
        ),
        lambda: (
            rng.choice([1.0, 2.0, 5.0]),
            rng.choice([1.0, 1.5, 2.0, 3.5, 5.0, 9.0, -4.0]),
        ),
        lambda: (0.1, 0.3),
        lambda: (0.1, rng.random()),
        lambda: (1.0, 1.0),
        lambda: (rng.randrange(9) / 2, rng.gauss(2, 2)),
        lambda: (NAN, 1.0),
    ]
    for output_id, file_id in itertools.product(range(70), range(4)):
        sampler = rng.choice(samplers)
        for line_no in range(rng.choice([0, 1, 2, 7, 30])):
            label, prediction = sampler()
            key = {"output_id": output_id, "file_id": file_id, "line_no": line_no}
            written_at = NOON + timedelta(hours=rng.randrange(500))
            yield {
                **key,
                "label": label,
                "prediction": prediction,
                "written_at": written_at,
            }


def _result(rng, result_id):
    metric_names = "accuracy precision recall f1_score roc_auc mcc cohen_kappa evs mae mse medae".split()
    return {
        "result_id": result_id,
        "sd_id": rng.choice([-1, 1, 2, 3, 4, 99]),
        "pp_id": rng.choice([-1, 5]),
        "feature_extraction_id": rng.choice([-1, -1, 6]),
        "feature_selection_id": -1,
        "algo_id": rng.choice([-1, 1, 2, 3, 4, 98, 99]),
        "file_id": rng.choice([1, 2]),
        **{
            name: rng.choice([None, NAN, INF, 0.0, 0.5, 0.5, 0.5])
            for name in metric_names
        },
        "model_path": rng.choice([None, f"model{result_id}"]),
        "feature_importance_path": rng.choice([None, "lost", "p0", "p1", "p2", "p3"]),
        "computed_at": NOON + timedelta(hours=rng.randrange(500)),
    }


def build_tables():
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(5)
    importance_values = [
        "N/A",
        "nan",
        None,
        "0",
        "-0",
        "0.0",
        " 1e-3 ",
        "\t1",
        "-2",
        "1f",
        "1e999",
        ".5",
    ]
    stage_configs = [
        (1, "algorithm", "Tree", "d=2"),
        (2, "algorithm", "Tree", "t=100;c=0.1"),
        (3, "algorithm", "Tree", "c=0.1;t=100"),
        (4, "algorithm", "Forest", "default"),
        (5, "pre_processing", "Fill", "m=0"),
        (6, "feature_extraction", "PCA", "n=2"),
    ]
    split_configs = [
        (1, "set_1.csv", "k=3;l=class;r=1"),
        (2, "set_1.csv", "l=class;k=3;r=1"),
        (3, "set_2.arff", "k=3"),
        (4, "set", "k=3;k=4"),
    ]
    labels = [-1, 1, 1, 1, 10, 10, None] * 40 + [13, 13, 21]
    return {
        "screenings": [_make_screening_row(rng, row_id) for row_id in range(-3, 200)],
        "specimens": [
            {
                "row_id": 7**15 * i,
                **_make_measurements(rng, SPECIMEN_FEATURES),
                "class": label,
            }
            for i, label in enumerate(labels)
        ],
        "file_lines": [
            {"file_name": name, "line_no": line_no, "line": line}
            for name, lines in EDGE_CASE_FILES.items()
            for line_no, line in enumerate(lines, 1)
        ][::-1],
        "run_settings": list(_generate_settings(rng)),
        "stage_configs": [
            dict(zip(("config_id", "stage", "executable", "params"), row))
            for row in stage_configs
        ],
        "split_configs": [
            dict(zip(("sd_id", "run_file", "params"), row)) for row in split_configs
        ],
        "manifests": [_make_manifest_row(rng, output_id) for output_id in range(3, 75)],
        "fold_predictions": list(_generate_predictions(rng)),
        "fold_results": [_result(rng, result_id) for result_id in range(200)],
        "importance_rows": [
            {
                "feature_importance_path": f"p{i}",
                "name": name,
                "importance": rng.choice(importance_values),
            }
            for i, name in itertools.product(range(5), EDGE_CASE_TEXTS[1:])
        ],
    }
