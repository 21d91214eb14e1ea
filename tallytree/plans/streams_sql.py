"""Reference SQL for the expected output of each stream after all input has been processed."""

from tallytree.plans.common_sql import (
    BILLED_CTE,
    DASHBOARD_CTES,
    VALID_REPLIES_CTE,
    LABEL_CTES,
    MEMBER_CTES,
    FOLDER_STRUCTURE_EXPR,
    REPLY_ENTRIES_CTES,
    SOURCE_SHEET_CTE,
    SOURCE_HIERARCHY_CTE,
    SELECT_STORED_FOLDERS,
    UPSERT_CTE,
)

STREAM_COST_WITH_HIERARCHY = f"""WITH {SOURCE_HIERARCHY_CTE}, {DASHBOARD_CTES}
SELECT usage_start_time::DATE AS usage_date, organization_name, svp, currency, cost_metric_type,
    count(*) AS line_count, sum(cost::DECIMAL(28, 6))::DOUBLE AS cost,
    coalesce(sum(credit_amount::DECIMAL(28, 6)), 0)::DOUBLE AS credit_amount
FROM lines GROUP BY ALL"""

STREAM_BILLING_DEDUP = """
SELECT billing_account_id, project.id AS projectid, sku.id AS sku_id, usage_start_time,
    usage_end_time, cost, currency, ingest_date
FROM (SELECT * EXCLUDE (ingest_date), min(ingest_date) AS ingest_date FROM billing GROUP BY ALL)"""

STREAM_SLIDING_COST = f"""WITH {BILLED_CTE},
windows AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, usage_start_time)
        - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM billed WHERE ingest_date - usage_date <= 7)
SELECT ids[1] AS organization_id, currency, window_start,
    window_start + INTERVAL 24 HOURS AS window_end, count(*) AS row_count,
    sum(amount)::DOUBLE AS cost
FROM windows GROUP BY ALL"""

STREAM_BUDGET_ALERTS = f"""WITH {BILLED_CTE},
days AS (
    SELECT DISTINCT billing_account_id, currency, usage_month, ingest_date, sum(amount) OVER (
        PARTITION BY billing_account_id, currency, usage_month ORDER BY ingest_date) AS so_far
    FROM billed)
SELECT billing_account_id, currency, usage_month, threshold, min(ingest_date) AS alert_date,
    first(so_far ORDER BY ingest_date)::DOUBLE AS spend
FROM (SELECT *, unnest([10, 100, 1000]) AS threshold FROM days)
WHERE so_far >= threshold GROUP BY ALL"""

# A new session begins when an interval starts after all earlier intervals have ended.
STREAM_USAGE_SESSIONS = f"""WITH {BILLED_CTE},
intervals AS (
    SELECT projectid, sku.id AS sku_id, currency, usage_start_time, usage_end_time, amount,
        max(usage_end_time) OVER (PARTITION BY projectid, sku.id, currency ORDER BY usage_start_time
            RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS reach
    FROM billed
    WHERE projectid IS NOT NULL AND sku.id IS NOT NULL AND usage_end_time > usage_start_time),
numbered AS (
    SELECT *, count(*) FILTER (reach IS NULL OR reach < usage_start_time) OVER (
        PARTITION BY projectid, sku_id, currency ORDER BY usage_start_time) AS session_no
    FROM intervals)
SELECT projectid, sku_id, currency, min(usage_start_time) AS session_start,
    max(usage_end_time) AS session_end, count(*) AS row_count, sum(amount)::DOUBLE AS cost
FROM numbered GROUP BY projectid, sku_id, currency, session_no"""

STREAM_LABEL_UPDATE = f"WITH {SOURCE_SHEET_CTE}, {LABEL_CTES} SELECT * FROM updated"

STREAM_MEMBER_DOCUMENTS = (
    f"WITH {MEMBER_CTES} SELECT id_no, document, last_seq FROM member_objects"
)

STREAM_PROJECT_MOVES = f"""WITH {REPLY_ENTRIES_CTES},
paths AS (
    SELECT response_id, projectid, fetched_at,
        '/' || coalesce(string_agg(ancestor_id || '/', '' ORDER BY hop DESC)
            FILTER (ancestor_type IN ('organization', 'folder')), '') AS new_path
    FROM entries GROUP BY response_id, projectid, fetched_at)
SELECT response_id, projectid, fetched_at,
    lag(new_path) OVER (PARTITION BY projectid ORDER BY fetched_at, response_id) AS old_path,
    new_path
FROM paths QUALIFY old_path <> new_path"""

STREAM_HIERARCHY_REFRESH = f"""WITH {REPLY_ENTRIES_CTES}, {VALID_REPLIES_CTE},
fresh AS (
    SELECT projectid, organization_name, {FOLDER_STRUCTURE_EXPR}, 'stream' AS create_user,
        fetched_at AS create_timestamp
    FROM good_replies
    QUALIFY row_number() OVER (
        PARTITION BY projectid ORDER BY fetched_at DESC, response_id DESC) = 1),
{UPSERT_CTE} {SELECT_STORED_FOLDERS}"""
