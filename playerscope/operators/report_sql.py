"""DuckDB SQL stating what each report returns, used to check the reports.

Each ``sql/<report>.sql`` file states what one report returns over views
named after the input tables (players, summer_sessions, fall_sessions,
summer_payments, fall_payments); the shared definitions of the bases live in
``sql/_bases.sql``. The SQL is written for DuckDB.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Reports whose SQL gives every column of the result.
FULL = ["session_rfm", "payment_rfm", "outcome_spend", "sessions_enriched", "value_quantiles", "session_segments",
        "payment_segments", "segment_counts", "segment_shares", "lifecycle_grid", "lifecycle_grid_mix_type",
        "player_value", "mean_clv", "clv_by_lifecycle_cell", "churn_base_job", "churn_rate", "churn_features",
        "churn_rate_by", "churn_by_lifecycle_cell", "churn_by_segment", "seniority_by_type", "lifecycle_grid_by_gender",
        "lifecycle_grid_by_type", "lifecycle_grid_by_type_seniority", "payment_grid_by_type_income",
        "lifecycle_grid_mix_seniority", "clv_by_profile", "clv_preview", "clv_box_stats", "class_means",
        "segment_means_by_type", "design_matrix", "player_value_job", "fall_season_profile",
        "schema_profile", "missingness_patterns", "feature_correlations", "retention_cohorts", "repeat_purchase_curve",
        "bonus_effect_job", "clv_backtest_job", "campaign_audiences_job"]
# Reports whose SQL gives some of the columns (the rest need a solver or a
# distribution function DuckDB lacks).
PARTIAL = ["logistic_fit_bonus"]


def sql_for(report: str) -> str:
    """Standalone DuckDB SQL for ``report``."""
    body = (SQL_DIR / f"{report}.sql").read_text()
    bases = (SQL_DIR / "_bases.sql").read_text()
    return bases.rstrip() + "\n" + body


def available() -> list[str]:
    return FULL + PARTIAL
