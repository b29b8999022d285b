"""DuckDB SQL reference implementations of the ``encoding`` queries."""

from sidewise.queries import shared_sql as shared
from sidewise.queries.shared_sql import each, statement
from sidewise.schema import STATISTICS

ATTRIBUTES_STAGE = statement(
    shared.MODELLED_FLAT, shared.FLAT_FEATURES, "SELECT * FROM feature_cells"
)

HERO_COUNTS = statement(
    shared.MODELLED_NESTED,
    shared.NESTED_PLAYERS,
    """
    vocabulary AS (
        SELECT hero_id, (row_number() OVER (ORDER BY hero_id::VARCHAR) - 1)::INT AS position
        FROM seats WHERE split = 'train' AND hero_id IS NOT NULL GROUP BY hero_id
    )""",
    """
    SELECT split, match_id_hash, side, hero_id, position, count(*) AS n
    FROM seats JOIN vocabulary USING (hero_id) GROUP BY ALL""",
)

HERO_COUNTS_LEGACY = statement(
    shared.MODELLED_FLAT,
    shared.FLAT_PLAYERS,
    """
    usage AS (
        SELECT split, hero_id, count(DISTINCT side) AS sides
        FROM seats WHERE hero_id >= 10 GROUP BY ALL
    )""",
    """
    SELECT split, match_id_hash, hero_id || if(sides = 2, '_' || side, '') AS feature, count(*) AS n
    FROM seats JOIN usage USING (split, hero_id) GROUP BY ALL""",
)

GAME_MODE_INDICATORS = statement(
    shared.MODELLED_FLAT,
    "modes AS (SELECT DISTINCT game_mode AS mode FROM matches WHERE split = 'train')",
    """
    SELECT split, match_id_hash, 'game_mode_' || mode AS feature,
        (game_mode IS NOT DISTINCT FROM mode)::INT AS value
    FROM matches, modes WHERE mode IS NOT NULL""",
)

ITEM_COUNTS = statement(
    shared.MODELLED_NESTED,
    shared.NESTED_PLAYERS,
    shared.NON_CONSUMABLE_ITEMS,
    "SELECT * FROM lasting_items",
)

ITEM_COUNTS_ANCHORED = statement(
    shared.MODELLED_NESTED,
    shared.NESTED_PLAYERS,
    shared.NON_CONSUMABLE_ITEMS,
    """
    anchored AS (
        SELECT split, match_id_hash, side,
            coalesce(list(item ORDER BY item) FILTER (n > 0), []) AS items,
            coalesce(list(n ORDER BY item) FILTER (n > 0), []) AS counts
        FROM seats LEFT JOIN lasting_items USING (split, match_id_hash, side)
        WHERE seat = 1 AND list_count(seats.items) > 0 GROUP BY ALL
    )""",
    """
    SELECT split, match_id_hash, side, items IS NOT NULL AS anchored, items, counts
    FROM matches CROSS JOIN unnest(['r', 'd']) AS t(side)
    LEFT JOIN anchored USING (split, match_id_hash, side)""",
)

LEGACY_FEATURE_TABLE = statement(
    shared.MODELLED_NESTED,
    shared.NESTED_FEATURES,
    """
    gaps AS (
        SELECT split, match_id_hash, feature, NULL::DOUBLE AS value
        FROM matches CROSS JOIN (SELECT *, family[6:] AS side FROM catalog WHERE family ^@ 'item_')
        ANTI JOIN (FROM seats WHERE seat = 1 AND list_count(items) > 0)
        USING (split, match_id_hash, side)
    )""",
    """
    SELECT * FROM feature_cells ANTI JOIN gaps USING (split, match_id_hash, feature)
    WHERE NOT regexp_full_match(feature, '(-[0-9]+|[0-9])_[rd]')
    UNION ALL SELECT * FROM gaps""",
)

FEATURE_CATALOG = statement(
    shared.MODELLED_NESTED,
    shared.NESTED_FEATURES,
    "SELECT feature, position, family, family IN ('hero_r', 'hero_d', 'mode') AS scale_exempt "
    "FROM catalog",
)

SELECT_COLUMNS = statement(
    shared.MODELLED_NESTED,
    shared.NESTED_PLAYERS,
    shared.differences(STATISTICS),
    f"""
    SELECT split, match_id_hash, {each("{name}_diff::DOUBLE AS {name}_diff", sorted(STATISTICS))},
        game_time::DOUBLE AS game_time
    FROM matches JOIN differences USING (split, match_id_hash)""",
)

CATEGORY_DOMAINS = statement(
    shared.MODELLED_FLAT,
    shared.FLAT_PLAYERS,
    """
    SELECT split, domain, value, count(*) AS n
    FROM (
        SELECT split, 'hero_' || side AS domain, hero_id AS value FROM seats
        UNION ALL SELECT split, 'game_mode', game_mode FROM matches
    )
    WHERE value IS NOT NULL GROUP BY ALL""",
)

HERO_DOMAIN_CHECK = statement(
    shared.MODELLED_NESTED,
    shared.NESTED_PLAYERS,
    """
    heroes AS (
        SELECT side, hero_id,
            bool_or(split = 'train') AS in_train, bool_or(split = 'test') AS in_test
        FROM seats WHERE hero_id IS NOT NULL GROUP BY ALL
    )""",
    """
    SELECT side, coalesce(bool_and(in_train AND in_test), true) AS is_equal,
        count(*) FILTER (in_train) AS train_heroes, count(*) FILTER (in_test) AS test_heroes,
        coalesce(list(hero_id ORDER BY hero_id) FILTER (NOT in_test), []) AS only_train,
        coalesce(list(hero_id ORDER BY hero_id) FILTER (NOT in_train), []) AS only_test
    FROM unnest(['r', 'd']) AS t(side) LEFT JOIN heroes USING (side) GROUP BY side""",
)

MODE_SUBSET_CHECK = statement(
    """
    unseen AS (
        SELECT game_mode FROM test_features
        ANTI JOIN (SELECT game_mode FROM train_features WHERE game_mode <> 16) USING (game_mode)
        WHERE game_mode IS NOT NULL
    )""",
    """
    SELECT count(*) = 0 AS is_subset,
        coalesce(list(DISTINCT game_mode ORDER BY game_mode), []) AS unseen_modes,
        count(*) AS unseen_matches, (SELECT count(*) FROM test_features) AS test_rows
    FROM unseen""",
)
