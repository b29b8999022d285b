"""DuckDB reference SQL for the ``evaluation`` queries."""

from sidewise.queries import shared_sql as shared
from sidewise.queries.shared_sql import each, statement
from sidewise.schema import STATISTICS

_SCORES = f"""
    {shared.LABELS},
    scores AS (
        SELECT DISTINCT match_id_hash, model, split_no, label,
            if(isnan(radiant_win_prob), NULL, radiant_win_prob) AS score
        FROM holdout_scores LEFT JOIN labels USING (match_id_hash)
    ),
    usable AS (SELECT * FROM scores WHERE score IS NOT NULL AND label IS NOT NULL)"""

_ALL_SCORED = f"{_SCORES}, scored AS (SELECT * FROM scores)"


def _rank_sql(metric_expr: str) -> str:
    return f"if({metric_expr} IS NULL, NULL, rank() OVER (ORDER BY round({metric_expr}, 9) DESC))::INT"


ROC_AUC = statement(_ALL_SCORED, shared.aucs("model, split_no"), "SELECT * FROM aucs")

# Exact reference values for the approximate AUC.
POOLED_ROC_AUC = statement(_ALL_SCORED, shared.aucs("model"), "SELECT * FROM aucs")

RANK_MODELS = statement(
    _ALL_SCORED,
    shared.aucs("model, split_no"),
    f"""
    SELECT model, count(auc)::INT AS splits_scored, avg(auc) AS auc_mean,
        stddev_pop(auc) AS auc_std, min(auc) AS auc_min, max(auc) AS auc_max,
        {_rank_sql("avg(auc)")} AS model_rank
    FROM aucs GROUP BY model""",
)

AUC_BY_GAME_MODE = statement(
    _SCORES,
    """
    scored AS (
        SELECT usable.*, game_mode FROM usable JOIN train_features USING (match_id_hash)
        WHERE game_mode IS NOT NULL
    )""",
    shared.aucs("model, game_mode"),
    "SELECT * FROM aucs",
)

RANK_FEATURES_BY_AUC = statement(
    shared.MODELLED_NESTED,
    shared.NESTED_PLAYERS,
    shared.differences(STATISTICS),
    f"""
    scored AS (
        SELECT targets.radiant_win::INT AS label,
            unnest({list(STATISTICS)}) || '_diff' AS feature,
            round(unnest([{each("{name}_diff::DOUBLE", STATISTICS)}]), 9) AS score
        FROM matches JOIN differences USING (split, match_id_hash)
    )""",
    shared.aucs("feature"),
    f"SELECT feature, auc, {_rank_sql('abs(auc - 0.5)')} AS feature_rank FROM aucs",
)

COMPARE_BLENDS = statement(
    _SCORES,
    """
    members AS (
        SELECT model, string_agg(model, '+' ORDER BY model) OVER (PARTITION BY subset) AS blend
        FROM range(1, 32) AS s(subset),
            (VALUES ('LGBM', 1), ('LR', 2), ('NB', 4), ('RF', 8), ('XGB', 16)) AS m(model, flag)
        WHERE subset & flag > 0
    ),
    scored AS (
        SELECT blend, split_no, match_id_hash, label, round(avg(score), 12) AS score
        FROM members LEFT JOIN usable USING (model) GROUP BY ALL
    )""",
    shared.aucs("blend"),
    "SELECT blend, wins + losses AS cases, auc FROM aucs",
)
