"""Reference SQL for the ``dashboard`` queries."""

from tallytree.plans.common_sql import (
    BILLED_CTE,
    DASHBOARD_CTES,
    LOOKUP_CTE,
    REQUESTED_IDS_CTE,
    SOURCE_HIERARCHY_CTE,
    TREE_CTES,
    UPSERT_CTE,
)

_WITH_LINES = f"WITH {SOURCE_HIERARCHY_CTE}, {DASHBOARD_CTES}"

_TOTAL_COLUMNS = """sum(cost::DECIMAL(28, 6))::DOUBLE AS gross,
    sum(credit_amount::DECIMAL(28, 6))::DOUBLE AS credit_total,
    (sum(cost::DECIMAL(28, 6)) + sum(credit_amount::DECIMAL(28, 6)))::DOUBLE AS net"""

COST_WITH_HIERARCHY = f"{_WITH_LINES} SELECT * FROM lines"

COST_LEDGER = f"{_WITH_LINES} SELECT * FROM ledger"

PIVOT_NESTED_HIERARCHY = f"{_WITH_LINES} SELECT * FROM levels"

UNNEST_CREDITS = """
SELECT billing_account_id, project.id AS projectid, usage_start_time,
    credit.name AS credit_name, credit.amount AS credit_amount
FROM billing, unnest(credits) AS listed(credit) WHERE credit.name IS NOT NULL"""

DASHBOARD_AFTER_REFRESH = f"""
WITH RECURSIVE {TREE_CTES}, {REQUESTED_IDS_CTE}, {LOOKUP_CTE}, {UPSERT_CTE}, {DASHBOARD_CTES}
SELECT invoice_month, currency, organization_name, svp, vp, sr_dir, dir,
    count(DISTINCT project_id) AS project_count, {_TOTAL_COLUMNS}
FROM lines GROUP BY ALL"""

COST_ROLLUP_BY_LEVEL = f"""{_WITH_LINES}
SELECT currency, (5 - bit_count(grouping(organization_name, svp, vp, sr_dir, dir)))::INT AS depth,
    organization_name, svp, vp, sr_dir, dir, {_TOTAL_COLUMNS}
FROM lines GROUP BY currency, ROLLUP (organization_name, svp, vp, sr_dir, dir)"""

UNATTRIBUTED_COST = f"""{_WITH_LINES}, {BILLED_CTE},
checked AS (
    SELECT *, CASE WHEN projectid IS NULL THEN 'no_project'
        WHEN projectid NOT IN (SELECT projectid FROM levels) THEN 'not_in_hierarchy'
        WHEN projectid NOT IN (SELECT projectid FROM levels WHERE svp IS NOT NULL) THEN 'no_folder'
        END AS reason
    FROM billed)
SELECT billing_account_id, projectid, currency, reason, count(*) AS row_count,
    sum(amount)::DOUBLE AS cost, max(usage_start_time) AS last_usage
FROM checked WHERE reason IS NOT NULL GROUP BY ALL"""

DOUBLE_COUNTED_COST = f"""WITH {BILLED_CTE},
projects AS (
    SELECT projectid, count(DISTINCT ids[:5]) FILTER (len(ids) >= 5) AS wide_rows,
        (SELECT count(DISTINCT organization_name) FROM project_hierarchy stored
            WHERE stored.projectid = billed.projectid) AS dashboard_rows,
        sum(amount) AS amount
    FROM billed WHERE projectid IS NOT NULL GROUP BY projectid)
SELECT projectid, wide_rows, dashboard_rows, amount::DOUBLE AS cost,
    (amount * greatest(wide_rows - 1, 0))::DOUBLE AS wide_excess,
    (amount * greatest(dashboard_rows - 1, 0))::DOUBLE AS dashboard_excess
FROM projects WHERE wide_rows > 1 OR dashboard_rows > 1"""
