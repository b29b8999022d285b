"""DuckDB reference queries for the expected output of the ``submissions`` queries."""

from sidewise.queries import shared_sql as shared
from sidewise.queries.shared_sql import statement

SCAN_SUBMISSIONS = statement(
    shared.RUNS,
    """
    SELECT model, run_ts, match_id_hash,
        if(isnan(radiant_win_prob), NULL, radiant_win_prob) AS radiant_win_prob
    FROM submissions JOIN runs USING (file_name)""",
)

LATEST_RUNS = statement(
    shared.RUNS,
    """
    SELECT model, file_name, run_ts,
        (SELECT count(*) - 1 FROM runs WHERE model = newest.model) AS older_runs, row_count
    FROM newest""",
)

ALIGN_PREDICTIONS = statement(
    shared.RUNS,
    """
    SELECT match_id_hash,
        any_value(value) FILTER (model = 'LR') AS lr_prob,
        any_value(value) FILTER (model = 'RF') AS rf_prob,
        any_value(value) FILTER (model = 'NB') AS nb_prob,
        any_value(value) FILTER (model = 'XGB') AS xgb_prob,
        any_value(value) FILTER (model = 'LGBM') AS lgbm_prob
    FROM test_matches
    LEFT JOIN (FROM file_values JOIN newest USING (file_name)) USING (match_id_hash)
    GROUP BY ALL""",
)

VALIDATE_SUBMISSIONS = statement(
    f"""
    marked AS (
        SELECT *, coalesce({shared.IS_VALID_PROBABILITY}, false) AS is_usable,
            coalesce(match_id_hash IN (SELECT match_id_hash FROM test_matches), false) AS is_known
        FROM submissions
    ),
    files AS (
        SELECT file_name, count(*) AS row_count, count(*) FILTER (NOT is_known) AS unknown_rows,
            count(*) FILTER (NOT is_usable) AS bad_rows
        FROM marked GROUP BY ALL
    ),
    expected AS (
        SELECT file_name, match_id_hash, count(is_known) AS copies,
            count(DISTINCT radiant_win_prob) FILTER (is_usable) AS answers
        FROM files CROSS JOIN test_matches LEFT JOIN marked USING (file_name, match_id_hash)
        GROUP BY ALL
    )""",
    """
    SELECT file_name, row_count, unknown_rows, bad_rows,
        count(*) FILTER (copies > 1) AS repeated_matches,
        count(*) FILTER (answers = 1) AS scored_matches,
        count(*) FILTER (answers > 1) AS conflicting_matches,
        count(*) FILTER (answers = 0) AS missing_matches,
        unknown_rows + bad_rows + conflicting_matches + missing_matches = 0 AS is_complete
    FROM files LEFT JOIN expected USING (file_name)
    GROUP BY file_name, row_count, unknown_rows, bad_rows""",
)

BLEND_LEADERBOARD_BEST = statement(
    shared.RUNS,
    """
    chosen AS (
        SELECT * FROM runs JOIN leaderboard USING (file_name)
        WHERE model <> 'ENSEMBLE' AND NOT isnan(public_score)
        QUALIFY row_number() OVER (PARTITION BY model ORDER BY public_score DESC, run_ts DESC) = 1
        ORDER BY public_score DESC, run_ts DESC, model LIMIT 3
    )""",
    shared.BLEND_SELECTED_RUNS,
)

_TEST_PREDICTIONS = (
    "known AS (FROM file_values SEMI JOIN test_matches USING (match_id_hash))"
)

SUBMISSION_HISTORY = statement(
    shared.RUNS,
    _TEST_PREDICTIONS,
    f"""
    named AS (
        SELECT file_name, {shared.MODEL_AND_RUN_TS},
            max(public_score) FILTER (NOT isnan(public_score)) AS public_score
        FROM (FROM leaderboard UNION ALL BY NAME SELECT file_name FROM runs)
        WHERE {shared.IS_RUN_FILE_NAME} GROUP BY file_name HAVING run_ts IS NOT NULL
    ),
    history AS (
        SELECT *,
            public_score - (
                SELECT max(public_score) FROM named WHERE model = n.model AND run_ts < n.run_ts
            ) AS score_gain,
            (
                SELECT arg_max(file_name, run_ts) FROM runs
                WHERE model = n.model AND run_ts < n.run_ts
            ) AS previous_file
        FROM named n
    )""",
    """
    SELECT history.*, count(b.value) AS shared_matches, avg(abs(a.value - b.value)) AS mean_shift
    FROM history LEFT JOIN known a ON a.file_name = history.file_name
    LEFT JOIN known b ON b.file_name = previous_file AND b.match_id_hash = a.match_id_hash
    GROUP BY ALL""",
)

CORRELATE_MODELS = statement(
    shared.RUNS,
    _TEST_PREDICTIONS,
    """
    said AS (FROM known JOIN newest USING (file_name)),
    pairs AS (
        SELECT a.model AS model_a, b.model AS model_b
        FROM newest a, newest b WHERE a.model < b.model
    ),
    ranked AS (
        SELECT *,
            2 * rank() OVER (PARTITION BY model_a, model_b ORDER BY x)
                + count(*) OVER (PARTITION BY model_a, model_b, x) AS rank_x,
            2 * rank() OVER (PARTITION BY model_a, model_b ORDER BY y)
                + count(*) OVER (PARTITION BY model_a, model_b, y) AS rank_y
        FROM (
            SELECT a.model AS model_a, b.model AS model_b, a.value AS x, b.value AS y
            FROM said a JOIN said b USING (match_id_hash)
        )
    )""",
    """
    SELECT model_a, model_b, count(x) AS shared_matches,
        if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
        if(min(x) < max(x) AND min(y) < max(y), corr(rank_x, rank_y), NULL) AS spearman
    FROM pairs LEFT JOIN ranked USING (model_a, model_b) GROUP BY ALL""",
)

# Training data for the stacking meta-model.
STACKING_CASES = statement(
    shared.LABELS,
    f"""
    SELECT split_no, match_id_hash, label,
        list(radiant_win_prob ORDER BY list_position(['LR', 'XGB', 'LGBM'], model)) AS features
    FROM (SELECT DISTINCT * FROM holdout_scores) JOIN labels USING (match_id_hash)
    WHERE model IN ('LR', 'XGB', 'LGBM') AND {shared.IS_VALID_PROBABILITY}
    GROUP BY ALL HAVING count(*) = 3""",
)
