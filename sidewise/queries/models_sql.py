"""DuckDB reference SQL for the non-iterative ``models`` queries."""

from sidewise.queries import shared_sql as shared
from sidewise.queries.shared_sql import each, statement
from sidewise.schema import SCALAR_STATISTICS

# Input to the models trained on the wide exports: unscaled side differences for both splits.
DIFFERENCE_VECTORS = statement(
    shared.FLAT_DIFFERENCES,
    f"""
    SELECT split, match_id_hash, if(split = 'train', label, NULL) AS label,
        [{each("{name}_diff::DOUBLE", SCALAR_STATISTICS)}] AS features
    FROM differences LEFT JOIN labels USING (match_id_hash)""",
)

CROSS_VALIDATE_NAIVE_BAYES = statement(
    shared.FLAT_DIFFERENCES,
    "training AS (SELECT DISTINCT match_id_hash, label FROM leads WHERE label IS NOT NULL)",
    shared.HOLDOUT_SPLITS,
    """
    bits AS (
        SELECT * FROM draws JOIN (
            SELECT match_id_hash, feature, value > avg(value) OVER (PARTITION BY feature) AS is_on
            FROM leads WHERE label IS NOT NULL
        ) USING (match_id_hash)
    )""",
    shared.NAIVE_BAYES,
    "scored AS (SELECT *, round(log_odds, 9) AS score FROM log_odds)",
    shared.aucs("split_no"),
    """
    SELECT split_no::INT AS split_no,
        (SELECT count(*) FROM draws WHERE held_out AND split_no = t.split_no) AS holdout_rows,
        auc, avg(auc) OVER () AS auc_mean, stddev_pop(auc) OVER () AS auc_std
    FROM range(10) AS t(split_no) LEFT JOIN aucs USING (split_no)""",
)

NAIVE_BAYES_SUBMISSION = statement(
    shared.MODELLED_NESTED,
    shared.NESTED_FEATURES,
    shared.FULL_MATRIX,
    *shared.naive_bayes_predictions("matrix"),
)
