"""Shared DuckDB SQL fragments. Statistics use 128-bit integers, so rounding ties are resolved exactly."""

DECIMAL = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"


def round_half_away(value: str, scale: int) -> str:
    """Return SQL that rounds a double half away from zero, using its shortest decimal representation."""
    return (
        f"(round(({value})::VARCHAR::DECIMAL(38, 22), {scale})::VARCHAR::DOUBLE + 0e0)"
    )


def parse_decimal(text: str) -> str:
    number = f"TRY_CAST(trim({text}, ' ') AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({text}, {DECIMAL}) AND isfinite({number}) THEN {number} END)"


def parse_date(text: str) -> str:
    is_valid_format = (
        rf"regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"(CASE WHEN {is_valid_format} THEN TRY_CAST({text} AS DATE) END)"


def mean_pct(over: str = "") -> str:
    total = f"sum(ticks) {over}"
    n = f"count(*) {over}"
    return f"((sign({total}) * ((2 * abs({total}) + {n}) // (2 * {n})))::DOUBLE / 1e4)"


def _variance_numerator(column: str, over: str) -> str:
    return f"(count(*) {over} * sum({column} * {column}) {over} - sum({column}) {over} * sum({column}) {over})::DOUBLE"


def volatility(over: str = "") -> str:
    return f"(round(sqrt({_variance_numerator('ticks', over)} / nullif(count(*) {over} * (count(*) {over} - 1), 0))) / 1e4)"


def correlation(over: str = "") -> str:
    """Return SQL for the Pearson correlation of columns ``x`` and ``y``, rounded to four decimal places."""
    cov_numerator = (
        f"(count(*) {over} * sum(x * y) {over} - sum(x) {over} * sum(y) {over})::DOUBLE"
    )
    return f"(round(1e4 * {cov_numerator} / nullif(sqrt({_variance_numerator('x', over)} * {_variance_numerator('y', over)}), 0)) / 1e4 + 0e0)"


def mean_rate(scale: int, where: str = "true") -> str:
    total = f"sum(round({round_half_away('rate', 6)} * 1e6)::HUGEINT) FILTER ({where})"
    divisor = f"(nullif(count(*) FILTER ({where}), 0) * {10 ** (6 - scale)})"
    return f"(((2 * {total} + {divisor}) // (2 * {divisor}))::DOUBLE / 1e{scale})"


REGIME_EXPR = """coalesce((SELECT arg_min(regime, (priority, regime)) FROM regime_ranges g
                     WHERE rate_date BETWEEN g.first_date AND g.last_date), 'undefined')"""

VALID_RATES_CTE = f"""
valid AS (
    SELECT currency, ref_date, rate_date, landed_at, {round_half_away("if(inverted, 1 / number, number)", 6)} AS rate
    FROM (SELECT *, {parse_decimal("exchange_rate")} AS number, {parse_date("ref_date")} AS rate_date FROM rate_feed)
    JOIN currency_map USING (country)
    WHERE number > 0 AND rate_date IS NOT NULL
),
backfill AS (SELECT * FROM valid WHERE rate_date >= DATE '2015-01-01'),
incremental AS (
    SELECT * FROM valid WHERE rate_date IN (SELECT DISTINCT rate_date FROM valid ORDER BY 1 DESC LIMIT 45)
)"""

QUOTES_CTE = f"""
responses AS (
    SELECT fetch_id, base, fetched_at, json_extract(if(json_valid(payload), payload, NULL), '$.rates') AS rates
    FROM (SELECT DISTINCT * FROM snapshot_payloads)
),
entries AS (
    SELECT fetch_id, base, fetched_at, e.key AS currency, last(e.value ->> '$' ORDER BY e.id) AS text
    FROM responses, json_each(responses.rates) e
    WHERE json_type(responses.rates) = 'OBJECT'
    GROUP BY ALL
),
quotes AS (
    SELECT fetch_id, base, fetched_at, fetched_at::DATE AS ref_date, currency, {parse_decimal("text")} AS rate
    FROM entries
    WHERE currency != base AND currency IN (SELECT currency FROM currency_map) AND rate > 0
),
daily_quotes AS (
    SELECT * FROM quotes
    QUALIFY row_number() OVER (PARTITION BY base, currency, ref_date ORDER BY fetched_at DESC, rate DESC) = 1
),
newest_quotes AS (
    SELECT * FROM quotes WHERE base = 'USD'
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY fetched_at DESC, rate DESC) = 1
)"""

OPEN_VERSIONS_CTE = """
open_versions AS (
    SELECT currency, rate FROM rate_versions WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY eff_start DESC, rate DESC) = 1
)"""

RUN_DATE_EXPR = "(SELECT max(fetched_at)::DATE FROM snapshot_payloads)"

MERGED_DIMENSION_CTE = f"""{QUOTES_CTE}, {OPEN_VERSIONS_CTE},
moved AS (
    SELECT q.* FROM newest_quotes q JOIN open_versions o USING (currency)
    WHERE isfinite(o.rate) AND abs((q.rate - o.rate) / nullif(o.rate, 0) * 100) > 2
),
merged_dimension AS (
    SELECT currency, rate, base, ref_date, eff_start,
           if(closes, {RUN_DATE_EXPR}, eff_end) AS eff_end, is_current AND NOT closes AS is_current
    FROM (SELECT *, is_current AND currency IN (SELECT currency FROM moved) AS closes FROM rate_versions)
    UNION ALL
    SELECT currency, rate, base, ref_date, {RUN_DATE_EXPR}, DATE '9999-12-31', true FROM moved
)"""

MERGED_FACTS_CTE = f"""{VALID_RATES_CTE},
merged_facts AS (
    SELECT currency, rate_date, rate, false AS inserted FROM daily_rates
    UNION ALL
    SELECT currency, rate_date, max(rate), true
    FROM incremental ANTI JOIN daily_rates USING (currency, rate_date) GROUP BY currency, rate_date
)"""

USABLE_RATES_CTE = "usable AS (SELECT currency, rate_date, rate FROM daily_rates WHERE isfinite(rate) AND rate > 0)"

REQUESTS_CTE = """
requests AS (
    SELECT DISTINCT request_id, amount, coalesce(on_date, asked_at::DATE) AS price_date,
           coalesce(nullif(upper(trim(currency, ' ')), ''), 'BRL') AS currency,
           coalesce(nullif(upper(trim(per_currency, ' ')), ''), 'USD') AS per_currency
    FROM quote_requests
)"""

CURRENCY_DATE_WINDOW = "PARTITION BY currency ORDER BY rate_date"
ROLLING_WINDOW = f"OVER ({CURRENCY_DATE_WINDOW} ROWS 29 PRECEDING)"


def build_changes_cte(fact_table: str, name: str = "changes") -> str:
    """Build a CTE of a fact table's daily changes, with their regime and their size in ``ticks``."""
    return f"""
{name} AS (
    SELECT *, {round_half_away("(rate - previous_rate) / previous_rate * 100", 4)} AS change_pct,
           round(change_pct * 1e4)::HUGEINT AS ticks, {REGIME_EXPR} AS regime
    FROM (SELECT currency, rate_date, rate, lag(rate) OVER ({CURRENCY_DATE_WINDOW}) AS previous_rate
          FROM {fact_table} WHERE isfinite(rate) AND rate > 0)
    WHERE previous_rate IS NOT NULL
)"""


def build_metrics_cte(fact_table: str) -> str:
    """Build the daily change and summary CTEs for a fact table, shared by several queries."""
    statistics = f"""{mean_pct()} AS mean_pct, {volatility()} AS volatility,
           min(change_pct) AS min_pct, max(change_pct) AS max_pct, count(*) AS n_days"""
    return f"""{build_changes_cte(fact_table)},
recent AS (SELECT * FROM changes WHERE rate_date >= (SELECT max(rate_date) - 30 FROM {fact_table})),
recent_summary AS (SELECT currency, arg_max(rate, rate_date) AS latest_rate, {statistics} FROM recent GROUP BY 1),
regime_summary AS (
    SELECT currency, regime, {statistics}, min(rate_date) AS first_date, max(rate_date) AS last_date
    FROM changes GROUP BY 1, 2
),
alerts AS (SELECT * FROM recent WHERE currency = 'BRL' AND change_pct < -3),
anchored AS (
    SELECT c.currency, rate_date, c.regime, c.ticks AS x, a.ticks AS y
    FROM changes c JOIN changes a USING (rate_date) WHERE a.currency = 'BRL' AND c.currency != 'BRL'
)"""


def build_versions_query(series_cte: str) -> str:
    """Build an SCD Type 2 query on ``series(currency, moment, rate)``; a move over 2% from a version opens the next."""
    return f"""
WITH RECURSIVE {series_cte},
openers AS (
    SELECT currency, 1::BIGINT AS version_no, min(moment) AS moment, arg_min(rate, moment) AS rate
    FROM series GROUP BY currency
    UNION ALL
    SELECT o.currency, o.version_no + 1, min(s.moment), arg_min(s.rate, s.moment)
    FROM openers o JOIN series s ON s.currency = o.currency AND s.moment > o.moment
    WHERE abs((s.rate - o.rate) / o.rate * 100) > 2
    GROUP BY o.currency, o.version_no
)
SELECT currency, version_no, rate, moment::DATE AS eff_start,
       coalesce(lead(moment::DATE) OVER later, DATE '9999-12-31') AS eff_end,
       lead(moment) OVER later IS NULL AS is_current
FROM openers WINDOW later AS (PARTITION BY currency ORDER BY version_no)
"""


CHANGES_CTE = build_changes_cte("daily_rates")
METRICS_CTE = build_metrics_cte("daily_rates")

GOLD_MEMBERS_CTE = f"""{METRICS_CTE},
members AS (
    SELECT 'rates' AS table_name, currency FROM daily_rates
    UNION ALL SELECT 'rolling', currency FROM changes
    UNION ALL SELECT 'recent_summary', currency FROM recent_summary
    UNION ALL SELECT 'change_rank', currency FROM recent_summary
    UNION ALL SELECT 'alerts', currency FROM alerts
    UNION ALL SELECT 'regime_summary', currency FROM regime_summary
    UNION ALL SELECT 'correlation', currency FROM anchored GROUP BY currency
    UNION ALL SELECT 'regime_correlation', currency FROM anchored GROUP BY currency, regime
),
sizes AS (
    SELECT table_name, count(currency) AS n_rows, count(DISTINCT currency) AS n_currencies
    FROM unnest(['rates', 'rolling', 'recent_summary', 'change_rank', 'alerts', 'regime_summary',
                 'correlation', 'regime_correlation']) names(table_name)
    LEFT JOIN members USING (table_name) GROUP BY 1
)"""
