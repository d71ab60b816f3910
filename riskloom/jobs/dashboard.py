"""Publish one month's dashboard data as a single JSON document."""

import json
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions.display import finite_or_null, status_tone
from riskloom.models.bank import ModelBank
from riskloom.operators.frames import collect_bounded, create_local_frame, union_named
from riskloom.plans import reports
from riskloom.plans.drift import DRIFT_SCHEMA
from riskloom.plans.evaluation import EVALUATION_SCHEMA, HOLDOUT_KEYS
from riskloom.plans.monitoring import MONITORING_SCHEMA, PREDICTION_SCHEMA
from riskloom.sources import files
from riskloom.sources.datamart import Datamart
from riskloom.sources.schemas import column_names

SECTION_SCHEMA = (
    "section string, selected_month date, item_count bigint, content string"
)
DASHBOARD_THRESHOLDS = {
    "p0_name": policy.PRIORITY_METRICS[0],
    "p1_name": policy.PRIORITY_METRICS[1],
    "p0_minimum": policy.RECALL_FLOOR,
    "thresholds": {
        "stable_upper": policy.DRIFT_WATCH_THRESHOLD,
        "watch_upper": policy.DRIFT_SIGNIFICANT_THRESHOLD,
    },
}


def _to_json_array(df: DataFrame, sort_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate a report into one row with ``item_count`` and a JSON array in ``content``.

    Missing and non-finite numbers are serialized as explicit nulls.
    """
    fields = [
        finite_or_null(F.col(name)).alias(name) if dtype == "double" else name
        for name, dtype in df.dtypes
    ]
    item = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    items = F.array_sort(F.collect_list(F.struct(*sort_cols, item.alias("json"))))[
        "json"
    ]
    content = F.format_string("[%s]", F.array_join(items, ","))
    return df.agg(F.count("*").alias("item_count"), content.alias("content"))


def _sections(mart: Datamart, bank: ModelBank, version: str, month: date) -> DataFrame:
    version_filter = F.col("model_version") == version
    month_filter = version_filter & (F.col("snapshot_date") == month)
    history_df = mart.monitoring.read().filter(version_filter)
    drift_df = mart.feature_drift.read_or_empty(DRIFT_SCHEMA).filter(month_filter)
    predictions_df = mart.predictions.read_or_empty(PREDICTION_SCHEMA).filter(
        month_filter
    )
    labels_df = mart.label_store.read_or_empty(
        "loan_id string, snapshot_date date, label int"
    )
    evaluation_df = mart.evaluation.read_or_empty(EVALUATION_SCHEMA).select(
        *column_names(EVALUATION_SCHEMA)
    )
    loans_df = mart.feature_store.read_or_empty("data_split string, snapshot_date date")
    registry = bank.registry()
    champion_rows = (
        [registry | {"model_name": registry["champion_model"]}] if registry else []
    )
    champion_df = create_local_frame(
        mart.spark,
        champion_rows,
        "model_version string, model_name string, decision_threshold double",
    )
    sections = {
        "months": _to_json_array(history_df.select("snapshot_date"), ["snapshot_date"]),
        "summary": _to_json_array(
            reports.build_month_summary(history_df, drift_df).filter(month_filter)
        ),
        "performance": _to_json_array(
            reports.build_performance_series(history_df), ["snapshot_date"]
        ),
        "drift": _to_json_array(
            reports.get_top_drift_features(drift_df), ["drift_rank"]
        ),
        "confusion_matrix": _to_json_array(
            reports.compute_confusion_matrices(predictions_df, labels_df)
        ),
        "evaluation": _to_json_array(evaluation_df, HOLDOUT_KEYS),
        "split_summary": _to_json_array(
            reports.summarize_split_periods(loans_df), ["start_date", "data_split"]
        ),
        "registry": _to_json_array(champion_df),
    }
    return union_named(sections, "section").withColumn("selected_month", F.lit(month))


def _summarize_periods(document: Mapping) -> dict[str, str]:
    period_labels = {
        split["data_split"]: split["period_label"]
        for split in document["split_summary"]
    }
    month_labels = {
        point["snapshot_date"]: point["month_label"]
        for point in document["performance"]
    }
    dev_periods = [
        f"{split.title()} {period_labels[split]}"
        for split in policy.SPLIT_PERCENTS
        if split in period_labels
    ]
    return {
        "development_period": ", ".join(dev_periods) or "-",
        "oot_window": period_labels.get(policy.OUT_OF_TIME, "-"),
        "selected_month_label": month_labels[document["selected_month"]],
    }


def publish_dashboard(
    mart: Datamart, bank: ModelBank, month: date | None = None
) -> DataFrame:
    """Write the dashboard JSON for the latest monitored model version and return one row per section.

    Falls back to that version's latest month if ``month`` is omitted or was not monitored for it. Missing tables
    are treated as empty. If there are no monitoring rows, the document is marked as not ready.
    """
    monitoring_df = mart.monitoring.read_or_empty(MONITORING_SCHEMA)
    is_requested_month = F.col("snapshot_date").eqNullSafe(month)
    selected = monitoring_df.orderBy(
        F.desc("model_version"), is_requested_month.desc(), F.desc("snapshot_date")
    ).first()
    if selected is None:
        sections, document = [], {
            "ready": False,
            "message": "No month has been monitored yet.",
        }
    else:
        sections = collect_bounded(
            _sections(mart, bank, selected.model_version, selected.snapshot_date),
            "sections",
        )
        document = {"ready": True, "selected_month": selected.snapshot_date.isoformat()}
        document |= {row.section: json.loads(row.content) for row in sections}
        document["period_summary"] = _summarize_periods(document)
        status_cols = [name for name in selected.asDict() if name.endswith("_status")]
        tones_df = mart.spark.range(1).select(
            *[status_tone(F.lit(selected[name])).alias(name) for name in status_cols]
        )
        document |= {
            "tones": tones_df.first().asDict(),
            "model_registry": bank.registry() or {},
        }
    files.write_json(mart.spark, mart.dashboard_path, document | DASHBOARD_THRESHOLDS)
    return create_local_frame(
        mart.spark, [row.asDict() for row in sections], SECTION_SCHEMA
    )
