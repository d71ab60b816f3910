"""Constants that define the lender's modelling and governance policy."""

from datetime import date

SEED = 42

# Modelling window. Development-year loans are split into train/validation/test; later loans are out-of-time.
DEVELOPMENT_YEAR = 2023
MODELLING_END = date(2024, 12, 1)
SPLIT_PERCENTS = {"train": 80, "validation": 10, "test": 10}
OUT_OF_TIME = "oot"

# Expected date range of every source: the modelling window plus six months for its last labels to mature.
DELIVERY_CALENDAR = (date(2023, 1, 1), date(2025, 6, 1))

# Default definition: the days past due (DPD) threshold and the month on book (MOB) at which it is evaluated.
DEFAULT_DPD = 30
LABEL_MOB = 6

# Preprocessing.
CAP_PERCENTS = (1, 99)
MAX_CATEGORIES = 10

# Model selection. The priority metrics are reported as P0 to P3.
RECALL_FLOOR = 0.70
THRESHOLD_PERCENTS = (10, 90)
SIMPLICITY_PENALTY = 0.005
FEATURE_COUNT_PENALTY = 0.00005
FEATURE_BUDGETS = (40, 60)
PRIORITY_METRICS = ("recall", "pr_auc", "precision", "roc_auc")

# Stability indexes (PSI for scores, CSI for features).
BASELINE_BINS = 10
MIN_BIN_SHARE = 0.000001
DRIFT_WATCH_THRESHOLD = 0.10
DRIFT_SIGNIFICANT_THRESHOLD = 0.25

# Thresholds for a drop in recall or PR-AUC from a model's baseline.
WATCH_DROP = 0.05
SIGNIFICANT_DROP = 0.10

# Challengers are retrained after this many consecutive months of drift with degraded performance,
# unless a feature source has lost this fraction of its baseline coverage.
SUSTAINED_MONTHS = 3
MATERIAL_COVERAGE_LOSS = 0.20
