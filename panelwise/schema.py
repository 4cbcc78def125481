"""Column names, encodings and validation limits for liver blood panels."""

KEY = "panel_id"

# Total and direct bilirubin; the enzymes ALP, ALT and AST; total protein, albumin, and the
# albumin/globulin ratio as the laboratory reported it.
LAB_VALUES = ("tb", "db", "alkphos", "sgpt", "sgot", "tp", "alb", "ag_ratio")
LONG_TAILED = ("tb", "db", "alkphos", "sgpt", "sgot")
MEASURES = ("age", *LAB_VALUES)
INPUTS = ("age", "gender", *LAB_VALUES)
RATIOS = ("de_ritis_ratio", "ag_ratio_calculated")
FEATURES = (*INPUTS, *RATIOS)
# Additional numeric columns are treated as measures, except for diagnosis, ID and fold columns.
NON_FEATURE_COLUMNS = (
    KEY,
    "selector",
    "label",
    "site_id",
    "message_id",
    "line_id",
    "file_id",
)
NON_FEATURE_COLUMNS += ("fold", "outer_fold", "inner_fold")

# Selector 1 means sick and 2 means healthy, so label 1 is the healthy minority class.
LABEL_CODES = {1: 0, 2: 1}
GENDER_CODES = {"Male": 0, "Female": 1}
MAX_AGE = 110

# Maps each column name to its header in the CSV exports.
CSV_HEADERS = {
    "age": "Age",
    "gender": "Gender",
    "tb": "TB",
    "db": "DB",
    "alkphos": "Alkphos",
    "sgpt": "Sgpt",
    "sgot": "Sgot",
    "tp": "TP",
    "alb": "ALB",
    "ag_ratio": "A/G Ratio",
    "selector": "Selector",
}

# Columns required to clean a labelled table.
REQUIRED_COLUMNS = ("age", "gender", "selector")

FEED_SCHEMA = (
    "message_id bigint, panel_id bigint, site_id bigint, drawn_at timestamp_ntz, "
    "sent_at timestamp_ntz, age double, gender string, tb double, db double, alkphos double, "
    "sgpt double, sgot double, tp double, alb double, ag_ratio double, selector int"
)
SCORE_LOG_SCHEMA = "score_id bigint, run_id bigint, fold int, side string, case_id bigint, label int, score double"
