"""DuckDB queries for exact preprocessing and the drift baselines fitted on its output."""

from riskloom.queries import gold_sql
from riskloom.queries.gold_sql import NUMERIC_FEATURES
from riskloom.queries.silver_sql import text
from riskloom.queries.sql_steps import build_select_list, build_query


def decile_cuts_sql(values_cte: str, group_key: str) -> str:
    """Build a query for the decile cut points (``cuts``) of the ``value`` column, per ``group_key``."""
    return f"""
        SELECT {group_key}, CASE WHEN distinct_count <= 2 THEN [0.5::DOUBLE] WHEN len(edges) >= 3 THEN edges[2:-2]
            ELSE [middle] END AS cuts
        FROM (
            SELECT *, list_sort(list_distinct(list_transform(range(11), lambda k:
                sorted[k * last // 10 + 1] + k * last % 10 / 10
                    * (sorted[(k * last + 9) // 10 + 1] - sorted[k * last // 10 + 1])))) AS edges
            FROM (
                SELECT {group_key}, list(value ORDER BY value) AS sorted, count(*) - 1 AS last,
                    count(DISTINCT value) AS distinct_count, median(value) AS middle
                FROM {values_cte} GROUP BY ALL
            )
        )"""


def bins_sql(cuts_cte: str) -> str:
    """Build a query that explodes each row's ``cuts`` into one row per bin, with its lower and upper edges."""
    return f"""
        SELECT * EXCLUDE (cuts), unnest(range(1, len(cuts) + 2))::INTEGER AS bin_number,
            unnest(list_prepend(NULL, cuts)) AS lower_edge, unnest(list_append(cuts, NULL)) AS upper_edge
        FROM {cuts_cte}"""


def stability_term_sql(actual: str, expected: str) -> str:
    """Build an expression for one bin's contribution to a stability index (PSI or CSI)."""
    actual = f"greatest({actual}, 1e-6)"
    expected = f"greatest({expected}, 1e-6)"
    return f"({actual} - {expected}) * ln({actual} / {expected})"


def drift_status(stability_index: str) -> str:
    """Build an expression that maps a stability index to a drift status."""
    return f"CASE WHEN {stability_index} < 0.10 THEN 'stable' WHEN {stability_index} <= 0.25 THEN 'watch' ELSE 'significant_drift' END"


IN_BIN = "coalesce(value > lower_edge, true) AND coalesce(value <= upper_edge, true)"

STEPS = gold_sql.CTES | {
    "train_quantiles": f"""
        SELECT feature_name, coalesce(len(sorted), 0) AS value_count,
            coalesce(sorted[ceil(value_count / 100)::BIGINT], 0) AS lower_cap,
            coalesce(sorted[ceil(value_count / 2)::BIGINT], 0) AS train_median,
            coalesce(sorted[ceil(99 * value_count / 100)::BIGINT], 0) AS upper_cap
        FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature_name) LEFT JOIN (
            SELECT feature_name, list(value ORDER BY value) AS sorted
            FROM numeric_cells WHERE data_split = 'train' AND value IS NOT NULL GROUP BY ALL
        ) USING (feature_name)""",
    "capped_cells": """
        SELECT loan_id, snapshot_date, data_split, feature_name,
            least(greatest(coalesce(value, train_median), lower_cap), upper_cap) AS value
        FROM numeric_cells JOIN train_quantiles USING (feature_name)""",
    "numeric_stats": """
        SELECT train_quantiles.*,
            CASE WHEN min(value) < max(value) THEN avg(value) ELSE coalesce(min(value), 0) END AS train_mean,
            CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS train_stddev
        FROM train_quantiles LEFT JOIN (SELECT * FROM capped_cells WHERE data_split = 'train') USING (feature_name)
        GROUP BY ALL""",
    "scaled_cells": """
        SELECT loan_id, snapshot_date, data_split, feature_name || '_std' AS feature_name,
            (value - train_mean) / train_stddev AS value
        FROM capped_cells JOIN numeric_stats USING (feature_name)""",
    "category_cells": f"SELECT * REPLACE (coalesce({text('value')}, 'Unknown') AS value) FROM text_cells",
    "category_counts": """
        SELECT feature_name, value AS category_value, count(*) AS train_count
        FROM category_cells WHERE data_split = 'train' GROUP BY ALL""",
    "category_lists": f"""
        SELECT feature_name, frequent || list_filter(['Unknown', 'Other'], lambda x: x NOT IN frequent) AS categories
        FROM (
            SELECT feature_name, coalesce(list(category_value ORDER BY train_count DESC, category_value)
                FILTER (train_count > 0), [])[:10] AS frequent
            FROM (SELECT unnest({list(gold_sql.CATEGORICAL_FEATURES)}) AS feature_name)
            LEFT JOIN category_counts USING (feature_name) GROUP BY feature_name
        )""",
    "category_names": """
        SELECT feature_name, categories, list_reduce(stems, lambda taken, stem: list_append(taken, list_filter(
            list_transform(range(1, 14), lambda n: stem[1] || CASE WHEN n > 1 THEN '_' || n ELSE '' END),
            lambda free: lower(free) NOT IN list_transform(taken, lambda used: lower(used)))[1])) AS column_names
        FROM (
            SELECT *, list_transform(categories, lambda category: [feature_name || '_' || coalesce(
                nullif(trim(regexp_replace(category, '[^A-Za-z0-9]+', '_', 'g'), '_')[:80], ''), 'Unknown')]) AS stems
            FROM category_lists
        )""",
    "vocabulary": """
        SELECT feature_name, category_value, position, coalesce(train_count, 0) AS train_count, encoded_column_name
        FROM (
            SELECT feature_name, unnest(categories) AS category_value, unnest(column_names) AS encoded_column_name,
                generate_subscripts(categories, 1)::INTEGER AS position
            FROM category_names
        ) LEFT JOIN category_counts USING (feature_name, category_value)""",
    "indicator_cells": """
        SELECT loan_id, snapshot_date, data_split, feature_name, category_value, encoded_column_name,
            category_value = CASE WHEN value IN categories THEN value ELSE 'Other' END AS is_hot
        FROM category_cells JOIN category_lists USING (feature_name) JOIN vocabulary USING (feature_name)""",
    "model_cells": """
        SELECT * FROM scaled_cells
        UNION ALL SELECT loan_id, snapshot_date, data_split, encoded_column_name, is_hot::DOUBLE
        FROM indicator_cells""",
    "train_cells": "SELECT * FROM model_cells SEMI JOIN label_store USING (loan_id) WHERE data_split = 'train'",
    "feature_cuts": decile_cuts_sql("train_cells", "feature_name"),
    "feature_baselines": f"""
        SELECT feature_name, bin_number, lower_edge, upper_edge, count(*) FILTER ({IN_BIN}) AS value_count,
            value_count / count(*) AS share, avg(value) AS baseline_mean, stddev_pop(value) AS baseline_stddev
        FROM ({bins_sql("feature_cuts")}) JOIN train_cells USING (feature_name) GROUP BY 1, 2, 3, 4""",
}

NUMERIC_STATS_EXACT = build_query(STEPS, "SELECT * FROM numeric_stats")
CATEGORY_VOCABULARY = build_query(STEPS, "SELECT * FROM vocabulary")
FEATURE_BASELINES = build_query(STEPS, "SELECT * FROM feature_baselines")

STANDARDIZED_FEATURES = build_query(
    STEPS,
    f"""
    SELECT loan_id, snapshot_date, data_split,
        {build_select_list(NUMERIC_FEATURES, "max(value) FILTER (feature_name = '{}_std')".format, "_std")}
    FROM scaled_cells GROUP BY ALL""",
)

ONE_HOT_FEATURES = build_query(
    STEPS,
    "SELECT loan_id, feature_name, category_value, encoded_column_name FROM indicator_cells WHERE is_hot",
)

TRAINING_MATRIX = build_query(
    STEPS,
    """
    SELECT loan_id, data_split, label,
        CASE WHEN data_split <> 'train' THEN 1 ELSE count(*) OVER (PARTITION BY data_split)
            / (2 * count(*) OVER (PARTITION BY data_split, label)) END AS class_weight,
        len(features)::INTEGER AS feature_count, features
    FROM (SELECT loan_id, data_split, list(value ORDER BY feature_name) AS features FROM model_cells GROUP BY ALL)
    JOIN label_store USING (loan_id)""",
)

FEATURE_CSI_AGAINST_TRAIN = build_query(
    STEPS,
    f"""
    SELECT snapshot_date, feature_name, loan_count, sum({stability_term_sql("in_bin / loan_count", "share")}) AS csi,
        {drift_status("csi")} AS drift_status
    FROM (
        SELECT snapshot_date, feature_name, bin_number, share, count(*) FILTER ({IN_BIN}) AS in_bin,
            count(*) AS loan_count
        FROM model_cells JOIN feature_baselines USING (feature_name) GROUP BY ALL
    ) GROUP BY 1, 2, 3""",
)
