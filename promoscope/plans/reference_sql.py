"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the raw tables, registered as views
under their storage names (``reward_events``, ``reward_offers``,
``reward_customers``). They are written in the literal form -- correlated
``EXISTS`` for completion validity, the receipt x completion join for
response times, the member-history fan-out for weighted reach -- and read
the payloads with DuckDB's JSON functions, so they check the jobs' rewrites
and the Spark-side literal parser independently. The test suite compares
each job with its query.
"""

from __future__ import annotations

# Processed events: payload fields, day and the validity flag, as CTEs.
PROCESSED_EVENTS_CTE = r"""
WITH raw AS (
    SELECT customer_id, event, time, value,
           regexp_replace(replace(replace(replace(replace(value, '''', '"'), 'None', 'null'),
                                          'True', 'true'), 'False', 'false'), ',\s*}', '}') AS js
    FROM reward_events
), typed AS (
    SELECT customer_id, event, time,
           CASE WHEN js IS NOT NULL AND json_valid(js) AND json_type(js) = 'OBJECT' THEN js END AS j
    FROM raw
), parsed AS (
    SELECT customer_id, event, time,
           CASE WHEN event IN ('offer received', 'offer viewed', 'offer completed')
                THEN coalesce(nullif(json_extract_string(j, '$.offer_id'), ''),
                              nullif(json_extract_string(j, '$."offer id"'), '')) END AS offer_id,
           CASE WHEN event = 'transaction'
                THEN TRY_CAST(json_extract_string(j, '$.amount') AS DOUBLE) END AS amount,
           CASE WHEN event = 'offer completed'
                THEN TRY_CAST(json_extract_string(j, '$.reward') AS DOUBLE) END AS reward,
           CAST(floor(time / 24) AS BIGINT) AS day
    FROM typed
), processed AS (
    SELECT p.*,
           CASE WHEN p.event = 'offer completed' THEN EXISTS (
               SELECT 1 FROM parsed r JOIN reward_offers o ON r.offer_id = o.offer_id
               WHERE r.event = 'offer received' AND r.customer_id = p.customer_id
                 AND r.offer_id = p.offer_id AND r.day <= p.day AND p.day <= r.day + o.duration)
           ELSE TRUE END AS valid_completion
    FROM parsed p
)
"""


def _rate(num: str, den: str, on_zero: str = "NULL", places: int = 2) -> str:
    """Exact ``num / den * 100`` rounded half away from zero (whole inputs):
    ``floor((2 * |num| * scale + den) / (2 * den))`` units of ``10 ** -places``."""
    scale = 100 * 10 ** places
    return (f"CASE WHEN ({den}) = 0 THEN CAST({on_zero} AS DOUBLE) ELSE "
            f"sign({num}) * ((abs({num}) * {2 * scale} + ({den})) // (2 * ({den}))) / {10 ** places}.0 END")


_FUNNEL_RATES = (f"{_rate('total_viewed', 'total_sent', '0')} AS view_rate, "
                 f"{_rate('total_completed', 'total_viewed', '0')} AS completion_rate, "
                 f"{_rate('total_completed', 'total_sent', '0')} AS success_rate")
_REACH_RATES = (f"{_rate('total_viewed', 'total_sent')} AS view_rate, "
                f"{_rate('total_completed', 'total_viewed')} AS completion_rate, "
                f"{_rate('total_completed', 'total_sent')} AS success_rate")
_ROW_COUNTS = """count(*) FILTER (WHERE e.event = 'offer received') AS total_sent,
                 count(*) FILTER (WHERE e.event = 'offer viewed') AS total_viewed,
                 count(*) FILTER (WHERE e.event = 'offer completed') AS total_completed"""
_DISTINCT_COUNTS = """count(DISTINCT CASE WHEN e.event = 'offer received' THEN e.customer_id END) AS total_sent,
                      count(DISTINCT CASE WHEN e.event = 'offer viewed' THEN e.customer_id END) AS total_viewed,
                      count(DISTINCT CASE WHEN e.event = 'offer completed' THEN e.customer_id END) AS total_completed"""

PARSE_EVENT_PAYLOADS_SQL = PROCESSED_EVENTS_CTE + """
SELECT customer_id, event, time, offer_id, amount, reward, day FROM parsed
"""

PROCESS_EVENTS_SQL = PROCESSED_EVENTS_CTE + """
SELECT customer_id, event, time, offer_id, amount, reward, day, valid_completion FROM processed
"""

VALID_COMPLETIONS_SQL = PROCESSED_EVENTS_CTE + """
SELECT customer_id, offer_id, time, day FROM processed
WHERE event = 'offer completed' AND valid_completion
"""

OFFER_WINDOWS_SQL = PROCESSED_EVENTS_CTE + """
SELECT p.customer_id, p.event, p.offer_id, p.day, o.duration,
       CAST(CASE WHEN p.event = 'offer received' THEN p.day + o.duration ELSE p.day END AS BIGINT) AS end_day
FROM parsed p LEFT JOIN reward_offers o ON p.offer_id = o.offer_id
WHERE p.event IN ('offer received', 'offer viewed', 'offer completed')
"""

FUNNEL_BY_TYPE_SQL = PROCESSED_EVENTS_CTE + f"""
, counts AS (
    SELECT o.offer_type, {_ROW_COUNTS}
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    WHERE e.valid_completion GROUP BY o.offer_type
), filled AS (
    SELECT t.offer_type, coalesce(c.total_sent, 0) AS total_sent,
           coalesce(c.total_viewed, 0) AS total_viewed, coalesce(c.total_completed, 0) AS total_completed
    FROM (SELECT DISTINCT offer_type FROM reward_offers) t LEFT JOIN counts c ON t.offer_type = c.offer_type
)
SELECT offer_type, total_sent, total_viewed, total_completed, {_FUNNEL_RATES} FROM filled
"""

REACH_BY_TYPE_SQL = PROCESSED_EVENTS_CTE + f"""
, c AS (
    SELECT o.offer_type, {_DISTINCT_COUNTS}
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    WHERE e.valid_completion GROUP BY o.offer_type
)
SELECT offer_type, total_sent, total_viewed, total_completed, {_REACH_RATES} FROM c
"""

FUNNEL_BY_DIFFICULTY_SQL = PROCESSED_EVENTS_CTE + f"""
, c AS (
    SELECT o.difficulty, {_ROW_COUNTS}
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id GROUP BY o.difficulty
)
SELECT difficulty, '$' || CAST(difficulty AS VARCHAR) AS spend_level, total_sent, total_viewed,
       total_completed, {_FUNNEL_RATES} FROM c
"""

REACH_BY_DIFFICULTY_SQL = PROCESSED_EVENTS_CTE + f"""
, c AS (
    SELECT o.difficulty, {_DISTINCT_COUNTS}
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id GROUP BY o.difficulty
)
SELECT difficulty, '$' || CAST(difficulty AS VARCHAR) AS spend_level, total_sent, total_viewed,
       total_completed, {_REACH_RATES} FROM c
"""

FUNNEL_BY_REWARD_SQL = PROCESSED_EVENTS_CTE + f"""
, c AS (
    SELECT o.reward, {_ROW_COUNTS}
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    WHERE e.valid_completion GROUP BY o.reward
)
SELECT reward, '$' || CAST(reward AS VARCHAR) AS reward_level, total_sent, total_viewed,
       total_completed, {_FUNNEL_RATES} FROM c WHERE total_sent > 0
"""

REACH_BY_REWARD_SQL = PROCESSED_EVENTS_CTE + f"""
, c AS (
    SELECT o.reward, {_DISTINCT_COUNTS}
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    WHERE e.valid_completion GROUP BY o.reward
)
SELECT reward, '$' || CAST(reward AS VARCHAR) AS reward_level, total_sent, total_viewed,
       total_completed, {_REACH_RATES} FROM c WHERE total_sent > 0
"""

FUNNEL_BY_DURATION_SQL = PROCESSED_EVENTS_CTE + f"""
, c AS (
    SELECT o.duration, {_ROW_COUNTS},
           avg(e.day) FILTER (WHERE e.event = 'offer completed')
             - min(e.day) FILTER (WHERE e.event = 'offer received') AS gap
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    WHERE e.valid_completion GROUP BY o.duration
)
SELECT duration, CAST(duration AS VARCHAR) || ' days' AS duration_label,
       CAST(round(CAST(gap AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_days_to_complete,
       total_sent, total_viewed, total_completed, {_FUNNEL_RATES} FROM c WHERE total_sent > 0
"""

ROI_BY_DIFFICULTY_SQL = PROCESSED_EVENTS_CTE + f"""
, c AS (
    SELECT o.difficulty, count(*) AS num_completions, sum(o.reward) AS total_reward
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    WHERE e.event = 'offer completed' GROUP BY o.difficulty
)
SELECT difficulty, '$' || CAST(difficulty AS VARCHAR) AS spend_level, num_completions,
       CAST(total_reward AS DOUBLE) AS total_reward,
       CAST(difficulty * num_completions AS BIGINT) AS total_required_spend,
       {_rate('total_reward', 'difficulty * num_completions', '0')} AS roi
FROM c
"""

COMPLETION_SHARE_BY_TYPE_SQL = PROCESSED_EVENTS_CTE + f"""
, c AS (
    SELECT o.offer_type, count(*) AS completions
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    WHERE e.valid_completion AND e.event = 'offer completed' GROUP BY o.offer_type
)
SELECT offer_type, completions, {_rate('completions', '(SELECT sum(completions) FROM c)')} AS share_pct
FROM c
"""

REACH_BY_CHANNEL_SQL = PROCESSED_EVENTS_CTE + f"""
, pairs AS (
    SELECT DISTINCT offer_id, trim(ch, ' ') AS channel
    FROM (SELECT offer_id, unnest(string_split(replace(replace(channels, '[', ''), ']', ''), ',')) AS ch
          FROM reward_offers WHERE channels IS NOT NULL)
), c AS (
    SELECT p.channel, {_DISTINCT_COUNTS}
    FROM processed e JOIN pairs p ON e.offer_id = p.offer_id
    WHERE e.valid_completion GROUP BY p.channel
)
SELECT channel, total_sent, total_viewed, total_completed, {_REACH_RATES} FROM c WHERE total_sent > 0
"""

CUSTOMER_SPEND_SQL = PROCESSED_EVENTS_CTE + """
SELECT customer_id,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(30, 8))), 0) AS DOUBLE) AS amount_purchased,
       count(amount) AS n_transactions
FROM processed WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

EVENT_COUNTS_SQL = """
SELECT event, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers
FROM reward_events GROUP BY event
"""

ORPHAN_EVENTS_SQL = PROCESSED_EVENTS_CTE + """
, flags AS (
    SELECT e.customer_id, e.event, e.time, e.offer_id,
           e.customer_id IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM reward_customers c WHERE c.customer_id = e.customer_id) AS missing_customer,
           e.offer_id IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM reward_offers o WHERE o.offer_id = e.offer_id) AS missing_offer
    FROM processed e
)
SELECT * FROM flags WHERE missing_customer OR missing_offer
"""

RESPONSE_PAIRS_SQL = PROCESSED_EVENTS_CTE + """
SELECT r.customer_id, r.offer_id, r.time AS received_time, c.time AS completed_time,
       c.time - r.time AS hours
FROM processed r JOIN processed c ON r.customer_id = c.customer_id AND r.offer_id = c.offer_id
WHERE r.event = 'offer received' AND c.event = 'offer completed'
"""

RESPONSE_BY_TYPE_SQL = PROCESSED_EVENTS_CTE + f"""
, pairs AS (
    SELECT r.offer_id, avg(c.time - r.time) AS h, count(*) AS n, sum(c.time - r.time) AS s
    FROM processed r JOIN processed c ON r.customer_id = c.customer_id AND r.offer_id = c.offer_id
    WHERE r.event = 'offer received' AND c.event = 'offer completed' GROUP BY r.offer_id
), stages AS (
    SELECT o.offer_type,
           count(*) FILTER (WHERE e.event = 'offer received') AS total_received,
           count(*) FILTER (WHERE e.event = 'offer viewed') AS total_viewed,
           count(*) FILTER (WHERE e.event = 'offer completed') AS total_completed
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id GROUP BY o.offer_type
), hours AS (
    SELECT o.offer_type, sum(p.s) AS s, sum(p.n) AS n
    FROM pairs p JOIN reward_offers o ON p.offer_id = o.offer_id GROUP BY o.offer_type
)
SELECT st.offer_type, total_received, total_viewed, total_completed,
       {_rate('total_viewed', 'total_received')} AS view_rate,
       {_rate('total_completed', 'total_viewed')} AS completion_rate,
       CASE WHEN coalesce(h.n, 0) = 0 THEN NULL ELSE {_rate('h.s', 'h.n * 100', places=1)} END AS avg_hours
FROM stages st LEFT JOIN hours h ON st.offer_type = h.offer_type
"""

REACH_BY_GENDER_SQL = PROCESSED_EVENTS_CTE + """
, star AS (   -- valid events of known offers and profiled members
    SELECT e.customer_id, c.gender
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    JOIN reward_customers c ON e.customer_id = c.customer_id
    WHERE e.valid_completion
), fanned AS (  -- each qualifying event row joined to the member's whole history
    SELECT s.gender, h.customer_id, h.event, h.amount
    FROM star s JOIN processed h ON s.customer_id = h.customer_id
), g AS (
    SELECT gender,
           count(DISTINCT CASE WHEN event = 'offer received' THEN customer_id END) AS total_sent,
           count(DISTINCT CASE WHEN event = 'offer viewed' THEN customer_id END) AS total_viewed,
           count(DISTINCT CASE WHEN event = 'offer completed' THEN customer_id END) AS total_completed,
           sum(CAST(amount AS DECIMAL(30, 8))) AS s, count(amount) AS n
    FROM fanned GROUP BY gender
)
SELECT gender, total_sent, total_viewed, total_completed,
""" + _REACH_RATES + """,
       CASE WHEN n > 0 THEN CAST(round(s / n, 2) AS DOUBLE) END AS avg_spend
FROM g
"""

DEMOGRAPHIC_INTERACTIONS_SQL = PROCESSED_EVENTS_CTE + f"""
, star AS (
    SELECT e.customer_id, c.gender, c.age, c.income, o.offer_type
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    JOIN reward_customers c ON e.customer_id = c.customer_id
    WHERE e.valid_completion
), banded AS (
    SELECT *,
           CASE WHEN age < 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
                WHEN age BETWEEN 36 AND 45 THEN '36-45' WHEN age BETWEEN 46 AND 55 THEN '46-55'
                WHEN age BETWEEN 56 AND 65 THEN '56-65' ELSE '65+' END AS age_group,
           CASE WHEN income < 40000 THEN '<40k' WHEN income BETWEEN 40000 AND 60000 THEN '40k-60k'
                WHEN income BETWEEN 60000 AND 80000 THEN '60k-80k'
                WHEN income BETWEEN 80000 AND 100000 THEN '80k-100k' ELSE '100k+' END AS income_group
    FROM star
), g AS (
    SELECT b.gender, b.age_group, b.income_group, b.offer_type,
           count(*) FILTER (WHERE h.event = 'offer received') AS total_received,
           count(*) FILTER (WHERE h.event = 'offer viewed') AS total_viewed,
           count(*) FILTER (WHERE h.event = 'offer completed') AS total_completed
    FROM banded b JOIN processed h ON b.customer_id = h.customer_id
    GROUP BY b.gender, b.age_group, b.income_group, b.offer_type
)
SELECT gender, age_group, income_group, offer_type, total_received, total_viewed, total_completed,
       {_rate('total_viewed', 'total_received')} AS view_rate,
       {_rate('total_completed', 'total_viewed')} AS completion_rate
FROM g
"""

FUNNEL_BY_AGE_SQL = PROCESSED_EVENTS_CTE + f"""
, star AS (
    SELECT e.event, e.amount,
           CASE WHEN c.age > 0 AND c.age <= 25 THEN '18-25' WHEN c.age > 25 AND c.age <= 35 THEN '26-35'
                WHEN c.age > 35 AND c.age <= 45 THEN '36-45' WHEN c.age > 45 AND c.age <= 55 THEN '46-55'
                WHEN c.age > 55 AND c.age <= 65 THEN '56-65' WHEN c.age > 65 THEN '65+' END AS age_group
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    JOIN reward_customers c ON e.customer_id = c.customer_id
    WHERE e.valid_completion
), g AS (
    SELECT age_group, {_ROW_COUNTS.replace('e.event', 'event')},
           coalesce(avg(amount) FILTER (WHERE event = 'offer completed'), 0.0) AS avg_spend
    FROM star WHERE age_group IS NOT NULL GROUP BY age_group
)
SELECT age_group, total_sent, total_viewed, total_completed, {_FUNNEL_RATES}, avg_spend
FROM g WHERE total_sent > 0
"""

AGE_INCOME_MATRIX_SQL = PROCESSED_EVENTS_CTE + f"""
, star AS (
    SELECT e.event,
           CASE WHEN c.age > 0 AND c.age <= 25 THEN '18-25' WHEN c.age > 25 AND c.age <= 35 THEN '26-35'
                WHEN c.age > 35 AND c.age <= 45 THEN '36-45' WHEN c.age > 45 AND c.age <= 55 THEN '46-55'
                WHEN c.age > 55 AND c.age <= 65 THEN '56-65' WHEN c.age > 65 THEN '65+' END AS age_group,
           CASE WHEN c.income > 0 AND c.income <= 40000 THEN '<40k'
                WHEN c.income > 40000 AND c.income <= 60000 THEN '40k-60k'
                WHEN c.income > 60000 AND c.income <= 80000 THEN '60k-80k'
                WHEN c.income > 80000 AND c.income <= 100000 THEN '80k-100k'
                WHEN c.income > 100000 THEN '100k+' END AS income_group
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    JOIN reward_customers c ON e.customer_id = c.customer_id
    WHERE e.valid_completion
), g AS (
    SELECT age_group, income_group,
           count(*) FILTER (WHERE event = 'offer received') AS received,
           count(*) FILTER (WHERE event = 'offer completed') AS completed
    FROM star WHERE age_group IS NOT NULL AND income_group IS NOT NULL
    GROUP BY age_group, income_group
)
SELECT age_group, income_group, received, completed, {_rate('completed', 'received')} AS success_rate FROM g
"""

LATEST_RECEIPT_RESPONSE_SQL = PROCESSED_EVENTS_CTE + """
, matched AS (
    SELECT c.customer_id, c.offer_id, c.time,
           (SELECT max(r.time) FROM processed r
            WHERE r.event = 'offer received' AND r.customer_id = c.customer_id
              AND r.offer_id = c.offer_id AND r.time <= c.time) AS received_time
    FROM processed c
    WHERE c.event = 'offer completed' AND c.customer_id IS NOT NULL AND c.offer_id IS NOT NULL
)
SELECT customer_id, offer_id, time, received_time, time - received_time AS hours
FROM matched WHERE received_time IS NOT NULL
"""

COMPLETION_REVENUE_SQL = PROCESSED_EVENTS_CTE + """
, done AS (
    SELECT c.offer_id, o.reward,
           coalesce((SELECT sum(CAST(t.amount AS DECIMAL(30, 8))) FROM processed t
                     WHERE t.event = 'transaction' AND t.customer_id = c.customer_id
                       AND t.time = c.time), 0) AS revenue
    FROM processed c JOIN reward_offers o ON c.offer_id = o.offer_id
    WHERE c.event = 'offer completed' AND c.valid_completion
)
SELECT offer_id, count(*) AS completions, CAST(sum(revenue) AS DOUBLE) AS revenue,
       CAST(max(reward) * count(*) AS BIGINT) AS reward_cost,
       CAST(sum(revenue) - max(reward) * count(*) AS DOUBLE) AS net
FROM done GROUP BY offer_id
"""

EVENT_COUNTS_BY_DAY_SQL = PROCESSED_EVENTS_CTE + """
, days AS (SELECT DISTINCT day FROM processed), names AS (SELECT DISTINCT event FROM processed)
SELECT d.day, n.event, count(p.event) AS n
FROM days d CROSS JOIN names n LEFT JOIN processed p ON p.day = d.day AND p.event = n.event
GROUP BY d.day, n.event
"""

CUSTOMER_BANDS_SQL = """
SELECT customer_id,
       CASE WHEN age > 0 AND age <= 25 THEN '18-25' WHEN age > 25 AND age <= 35 THEN '26-35'
            WHEN age > 35 AND age <= 45 THEN '36-45' WHEN age > 45 AND age <= 55 THEN '46-55'
            WHEN age > 55 AND age <= 65 THEN '56-65' WHEN age > 65 THEN '65+' END AS demographic_age,
       CASE WHEN income > 0 AND income <= 40000 THEN '<40k' WHEN income > 40000 AND income <= 60000 THEN '40k-60k'
            WHEN income > 60000 AND income <= 80000 THEN '60k-80k'
            WHEN income > 80000 AND income <= 100000 THEN '80k-100k'
            WHEN income > 100000 THEN '100k+' END AS demographic_income,
       CASE WHEN age > 18 AND age <= 24 THEN '18-24' WHEN age > 24 AND age <= 34 THEN '25-34'
            WHEN age > 34 AND age <= 44 THEN '35-44' WHEN age > 44 AND age <= 54 THEN '45-54'
            WHEN age > 54 AND age <= 64 THEN '55-64' WHEN age > 64 THEN '65+' END AS lifestage_age,
       CASE WHEN income > 30000 AND income <= 50000 THEN '30k-50k'
            WHEN income > 50000 AND income <= 75000 THEN '50k-75k'
            WHEN income > 75000 AND income <= 100000 THEN '75k-100k'
            WHEN income > 100000 AND income <= 120000 THEN '100k-120k' END AS lifestage_income,
       CASE WHEN age < 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
            WHEN age BETWEEN 36 AND 45 THEN '36-45' WHEN age BETWEEN 46 AND 55 THEN '46-55'
            WHEN age BETWEEN 56 AND 65 THEN '56-65' ELSE '65+' END AS rule_age,
       CASE WHEN income < 40000 THEN '<40k' WHEN income BETWEEN 40000 AND 60000 THEN '40k-60k'
            WHEN income BETWEEN 60000 AND 80000 THEN '60k-80k'
            WHEN income BETWEEN 80000 AND 100000 THEN '80k-100k' ELSE '100k+' END AS rule_income
FROM reward_customers
"""

SPLIT_CHANNELS_TEXT_SQL = """
SELECT DISTINCT offer_id, trim(ch, ' ') AS channel
FROM (SELECT offer_id, unnest(string_split(replace(replace(channels, '[', ''), ']', ''), ',')) AS ch
      FROM reward_offers WHERE channels IS NOT NULL)
"""

#: Query name -> reference SQL.
# Demographic bands of the notebook reports: right-closed, nothing at or below 0.
_DEMOGRAPHIC_AGE = """CASE WHEN c.age > 0 AND c.age <= 25 THEN '18-25' WHEN c.age > 25 AND c.age <= 35 THEN '26-35'
                WHEN c.age > 35 AND c.age <= 45 THEN '36-45' WHEN c.age > 45 AND c.age <= 55 THEN '46-55'
                WHEN c.age > 55 AND c.age <= 65 THEN '56-65' WHEN c.age > 65 THEN '65+' END"""
_DEMOGRAPHIC_INCOME = """CASE WHEN c.income > 0 AND c.income <= 40000 THEN '<40k'
                WHEN c.income > 40000 AND c.income <= 60000 THEN '40k-60k'
                WHEN c.income > 60000 AND c.income <= 80000 THEN '60k-80k'
                WHEN c.income > 80000 AND c.income <= 100000 THEN '80k-100k'
                WHEN c.income > 100000 THEN '100k+' END"""
# Rule bands of the SQL reports: first match, with a catch-all.
_RULE_AGE = """CASE WHEN c.age < 25 THEN '18-25' WHEN c.age BETWEEN 26 AND 35 THEN '26-35'
                WHEN c.age BETWEEN 36 AND 45 THEN '36-45' WHEN c.age BETWEEN 46 AND 55 THEN '46-55'
                WHEN c.age BETWEEN 56 AND 65 THEN '56-65' ELSE '65+' END"""
_RULE_INCOME = """CASE WHEN c.income < 40000 THEN '<40k' WHEN c.income BETWEEN 40000 AND 60000 THEN '40k-60k'
                WHEN c.income BETWEEN 60000 AND 80000 THEN '60k-80k'
                WHEN c.income BETWEEN 80000 AND 100000 THEN '80k-100k' ELSE '100k+' END"""


def _member_funnel_sql(group: str, band: str) -> str:
    """Row funnel of valid events of profiled members by one member band."""
    return PROCESSED_EVENTS_CTE + f"""
, star AS (
    SELECT e.event, e.amount, {band} AS {group}
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    JOIN reward_customers c ON e.customer_id = c.customer_id
    WHERE e.valid_completion
), g AS (
    SELECT {group}, {_ROW_COUNTS.replace('e.event', 'event')},
           coalesce(avg(amount) FILTER (WHERE event = 'offer completed'), 0.0) AS avg_spend
    FROM star WHERE {group} IS NOT NULL GROUP BY {group}
)
SELECT {group}, total_sent, total_viewed, total_completed, {_FUNNEL_RATES}, avg_spend
FROM g WHERE total_sent > 0
"""


def _member_reach_sql(group: str, band: str) -> str:
    """Distinct members per band over the whole history of every member with
    a valid event of a known offer; spend weighted by that activity, written
    as the literal fan-out join."""
    return PROCESSED_EVENTS_CTE + f"""
, star AS (
    SELECT e.customer_id, {band} AS {group}
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    JOIN reward_customers c ON e.customer_id = c.customer_id
    WHERE e.valid_completion
), fanned AS (
    SELECT s.{group}, h.customer_id, h.event, h.amount
    FROM star s JOIN processed h ON s.customer_id = h.customer_id
), g AS (
    SELECT {group},
           count(DISTINCT CASE WHEN event = 'offer received' THEN customer_id END) AS total_sent,
           count(DISTINCT CASE WHEN event = 'offer viewed' THEN customer_id END) AS total_viewed,
           count(DISTINCT CASE WHEN event = 'offer completed' THEN customer_id END) AS total_completed,
           sum(CAST(amount AS DECIMAL(30, 8))) AS s, count(amount) AS n
    FROM fanned GROUP BY {group}
)
SELECT {group}, total_sent, total_viewed, total_completed, {_REACH_RATES},
       CASE WHEN n > 0 THEN CAST(round(s / n, 2) AS DOUBLE) END AS avg_spend
FROM g
"""


FUNNEL_BY_INCOME_SQL = _member_funnel_sql("income_group", _DEMOGRAPHIC_INCOME)
FUNNEL_BY_GENDER_SQL = _member_funnel_sql("gender", "c.gender")
REACH_BY_AGE_SQL = _member_reach_sql("age_group", _RULE_AGE)
REACH_BY_INCOME_SQL = _member_reach_sql("income_group", _RULE_INCOME)

UNWEIGHTED_REACH_BY_AGE_SQL = PROCESSED_EVENTS_CTE + f"""
, members AS (
    SELECT DISTINCT e.customer_id FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    WHERE e.valid_completion AND e.customer_id IS NOT NULL
), hist AS (
    SELECT {_RULE_AGE} AS age_group, h.customer_id, h.event, h.amount
    FROM members m JOIN reward_customers c ON m.customer_id = c.customer_id
    JOIN processed h ON h.customer_id = m.customer_id
), g AS (
    SELECT age_group, {_DISTINCT_COUNTS.replace('e.event', 'event').replace('e.customer_id', 'customer_id')},
           CAST(round(avg(CAST(amount AS DECIMAL(30, 8))), 2) AS DOUBLE) AS avg_spend
    FROM hist GROUP BY age_group
)
SELECT age_group, total_sent, total_viewed, total_completed, {_REACH_RATES}, avg_spend FROM g
"""


def _daily_sql(series: str, valid_only: bool) -> str:
    """Completions per (day, series), zero-filled over the days and series
    that have any completion."""
    where = "AND e.valid_completion" if valid_only else ""
    return PROCESSED_EVENTS_CTE + f"""
, done AS (
    SELECT e.day, o.{series} AS {series}
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    WHERE e.event = 'offer completed' {where}
), days AS (SELECT DISTINCT day FROM done), series AS (SELECT DISTINCT {series} FROM done),
counts AS (SELECT day, {series}, count(*) AS n FROM done GROUP BY day, {series})
SELECT d.day, s.{series}, coalesce(c.n, 0) AS completions
FROM days d CROSS JOIN series s LEFT JOIN counts c ON c.day = d.day AND c.{series} IS NOT DISTINCT FROM s.{series}
"""


DAILY_BY_TYPE_SQL = _daily_sql("offer_type", True)
DAILY_BY_DIFFICULTY_SQL = _daily_sql("difficulty", False)
DAILY_BY_REWARD_SQL = _daily_sql("reward", True)

GENDER_COUNTS_SQL = """
SELECT gender, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM reward_customers WHERE gender IS NOT NULL GROUP BY gender
"""


ROI_BY_REWARD_SQL = PROCESSED_EVENTS_CTE + f"""
, g AS (
    SELECT o.reward, count(*) FILTER (WHERE e.event = 'offer completed') AS completions,
           coalesce(sum(CAST(e.amount AS DECIMAL(30, 8))) FILTER (WHERE e.event = 'offer completed'), 0) AS rev
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    WHERE e.valid_completion GROUP BY o.reward
)
SELECT reward, '$' || reward AS reward_level, completions,
       CAST(reward * completions AS DOUBLE) AS total_cost, CAST(reward AS DOUBLE) AS cost_per_completion,
       CAST(rev AS DOUBLE) AS total_revenue, CAST(rev - reward * completions AS DOUBLE) AS net_impact,
       CASE WHEN reward * completions = 0 THEN 0.0
            ELSE CAST(round((rev - reward * completions) * 100 / (reward * completions), 2) AS DOUBLE) END AS roi
FROM g
"""

ROI_DETAIL_SQL = PROCESSED_EVENTS_CTE + f"""
, g AS (
    SELECT o.difficulty, count(*) FILTER (WHERE e.event = 'offer completed') AS n,
           coalesce(sum(o.reward) FILTER (WHERE e.event = 'offer completed'), 0) AS total_reward
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    GROUP BY o.difficulty
)
SELECT difficulty, '$' || difficulty AS spend_level, n AS num_completions,
       CAST(total_reward AS DOUBLE) AS total_reward, CAST(difficulty * n AS BIGINT) AS total_required_spend,
       {_rate('total_reward', 'difficulty * n', '0')} AS roi,
       CASE WHEN n = 0 THEN NULL ELSE CAST(round(CAST(total_reward AS DECIMAL(38, 10)) / n, 2) AS DOUBLE) END
           AS reward_per_completion,
       CASE WHEN n = 0 THEN NULL ELSE CAST(round(CAST(difficulty * n AS DECIMAL(38, 10)) / n, 2) AS DOUBLE) END
           AS spend_per_completion
FROM g
"""

INCOME_QUANTILES_SQL = """
SELECT quantile_cont(income, 0.01) AS p01, quantile_cont(income, 0.5) AS median,
       quantile_cont(income, 0.99) AS p99
FROM reward_customers WHERE income IS NOT NULL
"""

PEAK_COMPLETION_DAY_SQL = PROCESSED_EVENTS_CTE + """
, done AS (
    SELECT 'offer_type' AS series_type, o.offer_type AS series, e.day
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    WHERE e.event = 'offer completed' AND e.valid_completion
    UNION ALL
    SELECT 'difficulty', CAST(o.difficulty AS VARCHAR), e.day
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    WHERE e.event = 'offer completed'
), counts AS (
    SELECT series_type, series, day, count(*) AS n FROM done GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_type, series ORDER BY n DESC, day) AS r FROM counts
)
SELECT series_type, series, day AS peak_day, n AS completions FROM ranked WHERE r = 1
"""


# Life-stage bands: right-closed, values outside them get no band.
_LIFESTAGE_AGE = """CASE WHEN c.age > 18 AND c.age <= 24 THEN '18-24' WHEN c.age > 24 AND c.age <= 34 THEN '25-34'
                WHEN c.age > 34 AND c.age <= 44 THEN '35-44' WHEN c.age > 44 AND c.age <= 54 THEN '45-54'
                WHEN c.age > 54 AND c.age <= 64 THEN '55-64' WHEN c.age > 64 THEN '65+' END"""
_LIFESTAGE_INCOME = """CASE WHEN c.income > 30000 AND c.income <= 50000 THEN '30k-50k'
                WHEN c.income > 50000 AND c.income <= 75000 THEN '50k-75k'
                WHEN c.income > 75000 AND c.income <= 100000 THEN '75k-100k'
                WHEN c.income > 100000 AND c.income <= 120000 THEN '100k-120k' END"""

SEGMENT_OFFER_RATES_SQL = PROCESSED_EVENTS_CTE + f"""
, ev AS (
    SELECT e.event, o.offer_type, {_LIFESTAGE_AGE} AS age_group, {_LIFESTAGE_INCOME} AS income_group, c.gender
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    LEFT JOIN reward_customers c ON e.customer_id = c.customer_id
), seg AS (
    SELECT 'age_group' AS segment_type, age_group AS segment, offer_type, event FROM ev
    UNION ALL SELECT 'income_group', income_group, offer_type, event FROM ev
    UNION ALL SELECT 'gender', gender, offer_type, event FROM ev
), g AS (
    SELECT segment_type, segment, offer_type,
           count(*) FILTER (WHERE event = 'offer received') AS r,
           count(*) FILTER (WHERE event = 'offer viewed') AS v,
           count(*) FILTER (WHERE event = 'offer completed') AS c
    FROM seg WHERE segment IS NOT NULL AND offer_type IS NOT NULL GROUP BY ALL
)
SELECT segment_type, segment, offer_type, {_rate('v', 'r')} AS view_rate, {_rate('c', 'v', '0')} AS completion_rate
FROM g
"""

RESPONSE_BY_SEGMENT_SQL = PROCESSED_EVENTS_CTE + f"""
, ev AS (
    SELECT e.customer_id, e.offer_id, e.event, e.time,
           {_LIFESTAGE_AGE} AS age_group, {_LIFESTAGE_INCOME} AS income_group
    FROM processed e LEFT JOIN reward_customers c ON e.customer_id = c.customer_id
), seg AS (
    SELECT 'age_group' AS segment_type, age_group AS segment, customer_id, offer_id, event, time FROM ev
    UNION ALL SELECT 'income_group', income_group, customer_id, offer_id, event, time FROM ev
), counts AS (
    SELECT segment_type, segment,
           count(*) FILTER (WHERE event = 'offer received') AS total_received,
           count(*) FILTER (WHERE event = 'offer viewed') AS total_viewed,
           count(*) FILTER (WHERE event = 'offer completed') AS total_completed
    FROM seg WHERE segment IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT r.segment_type, r.segment, avg(c.time - r.time) AS h
    FROM seg r JOIN seg c ON r.segment_type = c.segment_type AND r.customer_id = c.customer_id
        AND r.offer_id = c.offer_id
    WHERE r.event = 'offer received' AND c.event = 'offer completed' AND r.segment IS NOT NULL
    GROUP BY ALL
)
SELECT k.segment_type, k.segment, total_received, total_viewed, total_completed,
       {_rate('total_viewed', 'total_received')} AS view_rate,
       {_rate('total_completed', 'total_viewed')} AS completion_rate,
       CAST(round(CAST(p.h AS DECIMAL(38, 6)), 1) AS DOUBLE) AS avg_hours
FROM counts k LEFT JOIN pairs p ON k.segment_type = p.segment_type AND k.segment = p.segment
"""


EFFECTIVENESS_SCORE_SQL = """
WITH f AS (""" + FUNNEL_BY_TYPE_SQL + """), s AS (
    SELECT offer_type, view_rate, completion_rate,
           CAST(round(0.4 * CAST(view_rate AS DECIMAL(18, 2)) + 0.6 * CAST(completion_rate AS DECIMAL(18, 2)), 2)
                AS DOUBLE) AS effectiveness_score
    FROM f
)
SELECT *, CAST(row_number() OVER (ORDER BY effectiveness_score DESC, offer_type) AS INTEGER) AS score_rank FROM s
"""

FASTEST_DURATION_SQL = """
WITH f AS (""" + FUNNEL_BY_DURATION_SQL + """)
SELECT duration_label, avg_days_to_complete FROM f WHERE avg_days_to_complete IS NOT NULL
ORDER BY avg_days_to_complete, duration LIMIT 1
"""

AGE_HISTOGRAM_SQL = """
WITH d AS (SELECT CAST(age AS DOUBLE) AS x FROM reward_customers WHERE age IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS rows_ FROM d),
b AS (
    SELECT CASE WHEN s.hi > s.lo THEN 1 + len(list_filter(range(1, 50), lambda k: d.x >= s.lo + k * ((s.hi - s.lo) / 50)))
                ELSE 1 END AS bin
    FROM d, s
), c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
e AS (SELECT unnest(range(1, CASE WHEN hi > lo THEN 51 ELSE 2 END)) AS bin, lo, hi FROM s WHERE rows_ > 0)
SELECT CAST(e.bin AS INTEGER) AS bin,
       CASE WHEN hi > lo THEN lo + (e.bin - 1) * ((hi - lo) / 50) ELSE lo END AS bin_start,
       CASE WHEN hi > lo AND e.bin < 50 THEN lo + e.bin * ((hi - lo) / 50) ELSE hi END AS bin_end,
       coalesce(c.n, 0) AS n
FROM e LEFT JOIN c ON c.bin = e.bin
"""


def _describe(col: str) -> str:
    return (f"SELECT '{col}' AS column_name, count({col}) AS n, avg({col}) AS mean, stddev_samp({col}) AS std, "
            f"min({col}) AS min, quantile_cont({col}, 0.25) AS p25, quantile_cont({col}, 0.5) AS p50, "
            f"quantile_cont({col}, 0.75) AS p75, max({col}) AS max FROM reward_customers")


DESCRIBE_CUSTOMERS_SQL = _describe("age") + "\nUNION ALL\n" + _describe("income")


def _box(col: str) -> str:
    return f"""SELECT '{col}' AS column_name, q1, median, q3, q3 - q1 AS iqr,
       (SELECT min({col}) FROM reward_customers WHERE {col} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max({col}) FROM reward_customers WHERE {col} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT count(*) FROM reward_customers
        WHERE {col} < q1 - 1.5 * (q3 - q1) OR {col} > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM (SELECT quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.5) AS median,
             quantile_cont({col}, 0.75) AS q3 FROM reward_customers)"""


BOX_STATS_SQL = _box("age") + "\nUNION ALL\n" + _box("income")

AGE_INCOME_DENSITY_SQL = """
WITH d AS (SELECT CAST(age AS DOUBLE) AS a, CAST(income AS DOUBLE) AS i FROM reward_customers
           WHERE age IS NOT NULL AND income IS NOT NULL),
s AS (SELECT min(a) AS alo, max(a) AS ahi, min(i) AS ilo, max(i) AS ihi FROM d)
SELECT CAST(CASE WHEN ahi > alo THEN 1 + len(list_filter(range(1, 20), lambda k: a >= alo + k * ((ahi - alo) / 20)))
                 ELSE 1 END AS INTEGER) AS age_bin,
       CAST(CASE WHEN ihi > ilo THEN 1 + len(list_filter(range(1, 20), lambda k: i >= ilo + k * ((ihi - ilo) / 20)))
                 ELSE 1 END AS INTEGER) AS income_bin,
       count(*) AS n
FROM d, s GROUP BY ALL
"""

OFFER_PREFERENCES_SQL = PROCESSED_EVENTS_CTE + f"""
, done AS (
    SELECT o.offer_type, {_DEMOGRAPHIC_AGE} AS age_group, {_DEMOGRAPHIC_INCOME} AS income_group
    FROM processed e JOIN reward_offers o ON e.offer_id = o.offer_id
    JOIN reward_customers c ON e.customer_id = c.customer_id
    WHERE e.valid_completion AND e.event = 'offer completed'
), banded AS (SELECT * FROM done WHERE age_group IS NOT NULL AND income_group IS NOT NULL),
cells AS (SELECT age_group, income_group, count(*) AS total FROM banded GROUP BY ALL),
types AS (SELECT DISTINCT offer_type FROM banded),
counts AS (SELECT age_group, income_group, offer_type, count(*) AS n FROM banded GROUP BY ALL)
SELECT k.age_group, k.income_group, t.offer_type, coalesce(c.n, 0) AS completions,
       {_rate('coalesce(c.n, 0)', 'k.total')} AS share_pct
FROM cells k CROSS JOIN types t
LEFT JOIN counts c ON c.age_group = k.age_group AND c.income_group = k.income_group AND c.offer_type = t.offer_type
"""


RANK_BY_SPEED_SQL = """
WITH f AS (""" + RESPONSE_BY_TYPE_SQL + """)
SELECT offer_type, avg_hours, completion_rate,
       CAST(row_number() OVER (ORDER BY avg_hours ASC NULLS LAST, offer_type) AS INTEGER) AS speed_rank
FROM f
"""

TOP_COMBINATIONS_SQL = """
WITH f AS (""" + SEGMENT_OFFER_RATES_SQL + """), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY completion_rate DESC, segment_type, segment, offer_type) AS INTEGER)
               AS rank, segment_type, segment, offer_type, completion_rate
    FROM f
)
SELECT * FROM ranked WHERE rank <= 5
"""


def _round2(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38, 12)), 2) AS DOUBLE)"


RESPONSE_SUMMARY_SQL = PROCESSED_EVENTS_CTE + f"""
, pairs AS (
    SELECT c.time - r.time AS h
    FROM processed r JOIN processed c ON r.customer_id = c.customer_id AND r.offer_id = c.offer_id
    WHERE r.event = 'offer received' AND c.event = 'offer completed'
)
SELECT count(h) AS n_pairs, count(*) FILTER (WHERE h < 0) AS n_negative,
       {_round2('avg(h)')} AS mean_hours, {_round2('stddev_samp(h)')} AS std_hours,
       CAST(min(h) AS BIGINT) AS min_hours, {_round2('quantile_cont(h, 0.25)')} AS p25_hours,
       {_round2('quantile_cont(h, 0.5)')} AS median_hours, {_round2('quantile_cont(h, 0.75)')} AS p75_hours,
       CAST(max(h) AS BIGINT) AS max_hours
FROM pairs
"""


SEGMENT_MEAN_RATES_SQL = """
WITH f AS (""" + SEGMENT_OFFER_RATES_SQL + """), m AS (
    SELECT segment_type, segment, avg(view_rate) AS mv, avg(completion_rate) AS mc FROM f GROUP BY ALL
)
SELECT segment_type, segment, mv AS mean_view_rate, mc AS mean_completion_rate,
       CASE WHEN sum(mv) OVER (PARTITION BY segment_type) <> 0
            THEN mv / sum(mv) OVER (PARTITION BY segment_type) * 100 END AS view_share_pct,
       CASE WHEN sum(mc) OVER (PARTITION BY segment_type) <> 0
            THEN mc / sum(mc) OVER (PARTITION BY segment_type) * 100 END AS completion_share_pct
FROM m
"""

SEGMENT_OFFER_MATRIX_SQL = """
WITH f AS (""" + SEGMENT_OFFER_RATES_SQL + """)
SELECT segment_type, segment,
       max(completion_rate) FILTER (WHERE offer_type = 'bogo') AS bogo,
       max(completion_rate) FILTER (WHERE offer_type = 'discount') AS discount,
       max(completion_rate) FILTER (WHERE offer_type = 'informational') AS informational
FROM f GROUP BY ALL
"""

RESPONSE_HISTOGRAM_SQL = PROCESSED_EVENTS_CTE + """
, d AS (
    SELECT CAST(c.time - r.time AS DOUBLE) AS x
    FROM processed r JOIN processed c ON r.customer_id = c.customer_id AND r.offer_id = c.offer_id
    WHERE r.event = 'offer received' AND c.event = 'offer completed'
), s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS rows_ FROM d),
b AS (
    SELECT CASE WHEN s.hi > s.lo THEN 1 + len(list_filter(range(1, 50), lambda k: d.x >= s.lo + k * ((s.hi - s.lo) / 50)))
                ELSE 1 END AS bin
    FROM d, s
), c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
e AS (SELECT unnest(range(1, CASE WHEN hi > lo THEN 51 ELSE 2 END)) AS bin, lo, hi FROM s WHERE rows_ > 0)
SELECT CAST(e.bin AS INTEGER) AS bin,
       CASE WHEN hi > lo THEN lo + (e.bin - 1) * ((hi - lo) / 50) ELSE lo END AS bin_start,
       CASE WHEN hi > lo AND e.bin < 50 THEN lo + e.bin * ((hi - lo) / 50) ELSE hi END AS bin_end,
       coalesce(c.n, 0) AS n_pairs
FROM e LEFT JOIN c ON c.bin = e.bin
"""


_AGE_ORDER = "CASE best_label WHEN '18-25' THEN 1 WHEN '26-35' THEN 2 WHEN '36-45' THEN 3 WHEN '46-55' THEN 4 " \
             "WHEN '56-65' THEN 5 WHEN '65+' THEN 6 END"
_INCOME_ORDER = "CASE best_label WHEN '<40k' THEN 1 WHEN '40k-60k' THEN 2 WHEN '60k-80k' THEN 3 " \
                "WHEN '80k-100k' THEN 4 WHEN '100k+' THEN 5 END"


def _long_segments(report: str, sql: str, label: str, order: str) -> str:
    parts = [f"SELECT '{report}' AS report, '{m}' AS metric, {label} AS best_label, "
             f"CAST({m} AS DOUBLE) AS best_value FROM ({sql})" for m in ("view_rate", "completion_rate", "avg_spend")]
    return f"SELECT *, {order} AS ord FROM (" + " UNION ALL ".join(parts) + ")"


BEST_SEGMENTS_SQL = f"""
WITH l AS (
    {_long_segments('age', FUNNEL_BY_AGE_SQL, 'age_group', _AGE_ORDER)}
    UNION ALL {_long_segments('income', FUNNEL_BY_INCOME_SQL, 'income_group', _INCOME_ORDER)}
    UNION ALL {_long_segments('gender', FUNNEL_BY_GENDER_SQL, 'gender', '0')}
), r AS (
    SELECT *, row_number() OVER (PARTITION BY report, metric ORDER BY best_value DESC, ord, best_label) AS rn
    FROM l WHERE best_value IS NOT NULL
)
SELECT report, metric, best_label, best_value FROM r WHERE rn = 1
"""


PAYLOAD_QUALITY_SQL = PROCESSED_EVENTS_CTE + """
SELECT event, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers
FROM parsed
WHERE event NOT IN ('offer received', 'offer viewed', 'offer completed', 'transaction')
   OR (event IN ('offer received', 'offer viewed', 'offer completed') AND offer_id IS NULL)
   OR (event = 'transaction' AND amount IS NULL)
GROUP BY event
"""

_EVENT_COLUMNS = ("customer_id", "event", "time", "offer_id", "amount", "reward", "day", "valid_completion")
# Repaired members never hold a NULL, so their counts are 0 by definition.
NULL_COUNTS_SQL = PROCESSED_EVENTS_CTE + "\n" + "\nUNION ALL\n".join(
    [f"SELECT 'events' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count FROM processed"
     for c in _EVENT_COLUMNS]
    + [f"SELECT 'customers', '{c}', CAST(0 AS BIGINT)" for c in ("customer_id", "gender", "age", "income")])


ORACLES = {
    "parse_event_payloads": PARSE_EVENT_PAYLOADS_SQL,
    "process_events": PROCESS_EVENTS_SQL,
    "valid_completions": VALID_COMPLETIONS_SQL,
    "offer_windows": OFFER_WINDOWS_SQL,
    "funnel_by_type": FUNNEL_BY_TYPE_SQL,
    "reach_by_type": REACH_BY_TYPE_SQL,
    "funnel_by_difficulty": FUNNEL_BY_DIFFICULTY_SQL,
    "reach_by_difficulty": REACH_BY_DIFFICULTY_SQL,
    "funnel_by_reward": FUNNEL_BY_REWARD_SQL,
    "reach_by_reward": REACH_BY_REWARD_SQL,
    "funnel_by_duration": FUNNEL_BY_DURATION_SQL,
    "roi_by_difficulty": ROI_BY_DIFFICULTY_SQL,
    "completion_share_by_type": COMPLETION_SHARE_BY_TYPE_SQL,
    "reach_by_channel": REACH_BY_CHANNEL_SQL,
    "customer_spend": CUSTOMER_SPEND_SQL,
    "event_counts": EVENT_COUNTS_SQL,
    "orphan_events": ORPHAN_EVENTS_SQL,
    "response_pairs": RESPONSE_PAIRS_SQL,
    "response_by_type": RESPONSE_BY_TYPE_SQL,
    "reach_by_gender": REACH_BY_GENDER_SQL,
    "demographic_interactions": DEMOGRAPHIC_INTERACTIONS_SQL,
    "funnel_by_age": FUNNEL_BY_AGE_SQL,
    "age_income_matrix": AGE_INCOME_MATRIX_SQL,
    "latest_receipt_response": LATEST_RECEIPT_RESPONSE_SQL,
    "completion_revenue": COMPLETION_REVENUE_SQL,
    "event_counts_by_day": EVENT_COUNTS_BY_DAY_SQL,
    "customer_bands": CUSTOMER_BANDS_SQL,
    "split_channels_text": SPLIT_CHANNELS_TEXT_SQL,
    "funnel_by_income": FUNNEL_BY_INCOME_SQL,
    "funnel_by_gender": FUNNEL_BY_GENDER_SQL,
    "reach_by_age": REACH_BY_AGE_SQL,
    "reach_by_income": REACH_BY_INCOME_SQL,
    "unweighted_reach_by_age": UNWEIGHTED_REACH_BY_AGE_SQL,
    "daily_by_type": DAILY_BY_TYPE_SQL,
    "daily_by_difficulty": DAILY_BY_DIFFICULTY_SQL,
    "daily_by_reward": DAILY_BY_REWARD_SQL,
    "gender_counts": GENDER_COUNTS_SQL,
    "roi_by_reward": ROI_BY_REWARD_SQL,
    "roi_detail": ROI_DETAIL_SQL,
    "income_quantiles": INCOME_QUANTILES_SQL,
    "peak_completion_day": PEAK_COMPLETION_DAY_SQL,
    "segment_offer_rates": SEGMENT_OFFER_RATES_SQL,
    "response_by_segment": RESPONSE_BY_SEGMENT_SQL,
    "effectiveness_score": EFFECTIVENESS_SCORE_SQL,
    "fastest_duration": FASTEST_DURATION_SQL,
    "age_histogram": AGE_HISTOGRAM_SQL,
    "describe_customers": DESCRIBE_CUSTOMERS_SQL,
    "box_stats": BOX_STATS_SQL,
    "age_income_density": AGE_INCOME_DENSITY_SQL,
    "offer_preferences": OFFER_PREFERENCES_SQL,
    "rank_by_speed": RANK_BY_SPEED_SQL,
    "top_combinations": TOP_COMBINATIONS_SQL,
    "response_summary": RESPONSE_SUMMARY_SQL,
    "segment_mean_rates": SEGMENT_MEAN_RATES_SQL,
    "segment_offer_matrix": SEGMENT_OFFER_MATRIX_SQL,
    "response_histogram": RESPONSE_HISTOGRAM_SQL,
    "best_segments": BEST_SEGMENTS_SQL,
    "payload_quality": PAYLOAD_QUALITY_SQL,
    "null_counts": NULL_COUNTS_SQL,
}
