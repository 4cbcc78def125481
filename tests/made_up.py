"""Small edge-case tables for tests. All patients, sites and corrupt lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelwise.schema import FEATURES, INPUTS, MEASURES

_TYPES = {
    pa.int64(): "panel_id site_id message_id line_id file_id score_id run_id case_id trial_id",
    pa.int32(): "selector line_no fold label candidate inner_fold trees depth",
    pa.string(): "gender remark line site_name district side feature",
    pa.timestamp("us"): "drawn_at sent_at",
}
_PANEL = " ".join(INPUTS)
TABLES = {
    "lab_panels": f"panel_id site_id drawn_at {_PANEL} selector",
    "study_panels": f"panel_id {_PANEL} selector",
    "screening_panels": f"panel_id {_PANEL}",
    "panel_feed": f"message_id panel_id site_id drawn_at sent_at {_PANEL} selector remark",
    "panel_lines": "line_id file_id line_no line",
    "lab_sites": "site_id site_name district",
    "cv_scores": "score_id run_id fold side case_id label score",
    "cv_trials": "trial_id run_id fold candidate inner_fold trees depth rate row_share "
    "feature_share auc",
    "cv_gains": "run_id fold feature gain",
}

HEADER = "Age,Gender,TB,DB,Alkphos,Sgpt,Sgot,TP,ALB,A/G Ratio,Selector"
CSV_FILES = [
    [
        f"\ufeff{HEADER}\r",
        "60,Male,1.5,.6,360.,+2E2, 298 ,4.5,2,0.8,1\r",
        "",
        "\r",
        HEADER,
        "7",
    ],
    [
        "",
        "Selector,Age,Note,Gender,Age",
        "2,41,fine,Female,oops",
        "1,NA,,null,",
        "1,2,3,4,5,6",
    ],
    [
        "Age,Gender,Selector",
        "inf,Male,1",
        "1e999,Male,1",
        "\u0663,Male,1",
        "1d,Male,2",
        " ,Male,1",
    ],
    [
        "Age,Gender,Selector",
        '5,"Male",1.0',
        "6, Male,N/A",
        "7,Male,1\r\r",
        "0x1F,Male,1",
        ",,",
    ],
    ["age,gender,selector", "30,Male,1"],
    ["TB,TP,ALB,Selector"],
    ["", "\ufeff"],
    ["Age,Gender,Selector", "30,Male,1", "31,Female,2"],
]

_START = datetime(2025, 11, 1, 23, 30)
_INVALID_MEASURES = (None, None, math.nan, math.inf, -math.inf, -3.5)


def build_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    dtypes = {
        column: dtype for dtype, columns in _TYPES.items() for column in columns.split()
    }
    fields = [
        (column, dtypes.get(column, pa.float64())) for column in TABLES[name].split()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table in `TABLES` to Parquet, leaving those not in `tables` empty."""
    for name in TABLES:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with ties, nulls, invalid codes, one-third duplicates and a hot key each."""
    rng = random.Random(seed)
    sites = [5, 5, 5, 8, 9, None]
    lab = [{**panel, **_generate_visit(rng, sites)} for panel in _panels(rng, 240)]
    lab += [
        {"panel_id": 2**62, "site_id": 77},
        {**lab[0], "panel_id": -(2**62), "site_id": 78},
    ]
    for panel in lab:
        panel["ag_ratio"] = None if panel["site_id"] == 8 else 1.25
    study = [{**panel, "ag_ratio": None} for panel in _panels(rng, 150)]
    tables = {
        "lab_panels": lab,
        "study_panels": study,
        "screening_panels": _panels(rng, 40),
        "panel_feed": _generate_feed(
            rng, [panel["panel_id"] for panel in lab[:15]], sites
        ),
        "panel_lines": [
            {
                "line_id": 100 * file_id - line_no,
                "file_id": file_id,
                "line_no": line_no,
                "line": line,
            }
            for file_id, lines in enumerate(CSV_FILES)
            for line_no, line in enumerate(lines, start=1)
        ],
        "lab_sites": [{"site_id": site, "site_name": "Clinic"} for site in (5, 6, 8)],
        "cv_scores": _scores(rng),
        "cv_trials": _generate_trials(rng),
        "cv_gains": _generate_gains(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def generate_learnable_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate panels with edge-case values, where sick patients tend to have a higher `sgot`."""
    rng = random.Random(seed)

    def generate_cohort(n: int) -> list[dict]:
        rows = []
        for panel_id in rng.sample(range(-5000, 5000), n):
            panel = _generate_panel(rng) | {
                "selector": rng.choice([1] * 14 + [2] * 6 + [None, 9])
            }
            if panel["sgot"] is not None and 0 <= panel["sgot"] < math.inf:
                panel["sgot"] = round(
                    abs(rng.gauss(30 if panel["selector"] == 2 else 70, 15))
                )
            rows.append(panel | {"panel_id": panel_id, "site_id": 5})
        return rows + [row | {"panel_id": 6000 + i} for i, row in enumerate(rows[:20])]

    all_null_panel = dict.fromkeys(INPUTS) | {"panel_id": 7000}
    return {
        "lab_panels": generate_cohort(300),
        "study_panels": generate_cohort(400),
        "screening_panels": [*generate_cohort(80), all_null_panel],
    }


def _generate_panel(rng: random.Random) -> dict:
    values = {name: float(rng.randrange(12)) for name in MEASURES} | {
        "age": rng.choice([0.0, -0.0, 110.0, 110.5, 30.0, 31.0, 45.0, 60.0, 72.0]),
        "db": rng.choice([0.1, 0.5, 2.0]),
        "alkphos": rng.choice([150.0, 4000.0, round(rng.uniform(100, 300), 1)]),
        "tb": round(rng.lognormvariate(0, 1), 1),
    }
    n_invalid = rng.choice([0, 0, 0, 1, 1, 2, 4, 8, 9])
    values |= {
        name: rng.choice(_INVALID_MEASURES) for name in rng.sample(MEASURES, n_invalid)
    }
    genders = ["Male", "Male", "Female", "Female", "male", "Male ", "", "0", None]
    return values | {"gender": rng.choice(genders)}


def _panels(rng: random.Random, n: int) -> list[dict]:
    duplicate_values = dict.fromkeys(MEASURES, 2.0) | {"sgot": None, "gender": "Female"}
    return [
        {
            **(duplicate_values if rng.random() < 1 / 3 else _generate_panel(rng)),
            "panel_id": panel_id,
            "selector": rng.choice([1] * 10 + [2] * 5 + [None, 0, -1]),
        }
        for panel_id in rng.sample(range(-1000, 1000), n)
    ]


def _generate_visit(rng: random.Random, sites: list) -> dict:
    drawn_at = _START + timedelta(hours=rng.randrange(50))
    return {
        "site_id": rng.choice(sites),
        "drawn_at": rng.choice([drawn_at] * 5 + [None]),
    }


def _generate_feed(
    rng: random.Random, existing_ids: list[int], sites: list
) -> list[dict]:
    panel_ids = [existing_ids[0]] * 20 + existing_ids + list(range(5000, 5025))
    messages = [
        {
            **panel,
            **_generate_visit(rng, sites),
            "message_id": panel["panel_id"],
            "panel_id": rng.choice(panel_ids),
            "sent_at": _START + timedelta(days=20 * rng.randrange(3)),
        }
        for panel in _panels(rng, 120)
    ]
    return messages + rng.choices(messages, k=20) + [messages[0]] * 60


def _scores(rng: random.Random) -> list[dict]:
    edge_cases = [0.1, 0.5, 0.9, 0.0, -0.0, 1.0, 7.0, -2.0, None, math.nan, math.inf]
    rows = [
        (
            rng.choice([1, 1, 2, 3]),
            rng.randrange(3),
            rng.choice(["val", "val", "train", "train", "Val"]),
            rng.choice([0, 0, 0, 1, 1, 2, None]),
            rng.choice([rng.random(), round(rng.random(), 1), rng.choice(edge_cases)]),
        )
        for _ in range(900)
    ]
    inverted = [
        (4, fold, "val", label, 1.0 - label) for fold in (0, 1) for label in (0, 1)
    ]
    single_class = [(5, 0, split, 1, 0.7) for split in ("val", "train")]
    rows += [
        *inverted,
        *single_class,
        (6, 0, "train", 0, 0.2),
        (7, 0, "val", None, 0.2),
    ]
    columns = ("run_id", "fold", "side", "label", "score")
    return [
        {"score_id": i, "case_id": i, **dict(zip(columns, row, strict=True))}
        for i, row in enumerate(rows)
    ]


def _generate_trials(rng: random.Random) -> list[dict]:
    return [
        {
            "trial_id": trial_id,
            "run_id": 1 if trial_id < 200 else trial_id % 3,
            "fold": rng.randrange(3),
            "candidate": rng.randrange(6),
            "inner_fold": rng.choice([0, 1, 2] * 4 + [3]),
            "trees": rng.randrange(1, 400),
            "depth": 3,
            "rate": 0.1,
            "row_share": rng.random(),
            "feature_share": 1.0,
            "auc": rng.choice([0.7, 0.7, 0.8, 0.8, 0.9] * 3 + [None, math.nan]),
        }
        for trial_id in range(230)
    ]


def _generate_gains(rng: random.Random) -> list[dict]:
    def sample_gain(run_id: int, fold: int) -> float | None:
        gain = rng.choice([rng.random()] * 5 + [0.0, -1.0, None, math.nan, math.inf])
        return 0.0 if (run_id, fold) in ((1, 0), (2, 1)) else gain

    rows = [
        {
            "run_id": run_id,
            "fold": fold,
            "feature": feature,
            "gain": sample_gain(run_id, fold),
        }
        for run_id in (1, 2, 4)
        for fold in range(run_id)
        for feature in (*FEATURES, "Age", "åge")
    ]
    return rows + rng.choices(rows, k=30)
