"""Reference SQL for ``billing``. Estimates and samples are omitted: they have no unique result."""

from tallytree.plans.common_sql import BILLED_CTE, COST_ROW_COLUMNS, TREE_CTES

_LEVEL_ID_COLUMNS = """ids[1] AS organization_id, ids[2] AS folder_level_1_id, ids[3] AS folder_level_2_id,
    ids[4] AS folder_level_3_id, ids[5] AS folder_level_4_id"""

_ANCESTORS_CTE = (
    "under AS (SELECT *, unnest(list_distinct(ids)) AS ancestor_id FROM billed)"
)

_TOTAL_COLUMNS = "count(*) AS row_count, sum(amount)::DOUBLE AS total_cost"

BILLING_INGEST = f"""WITH {BILLED_CTE},
checked AS (
    SELECT *, usage_end_time < usage_start_time OR coalesce(currency_conversion_rate, 0) <= 0 AS bad
    FROM billed)
SELECT ingest_date, count(*) FILTER (NOT bad) AS loaded_rows,
    count(*) FILTER (bad) AS quarantined_rows,
    sum(if(bad, 0, amount))::DOUBLE AS loaded_cost,
    sum(if(bad, amount, 0))::DOUBLE AS quarantined_cost
FROM checked GROUP BY ingest_date"""

SCAN_BILLING = """
SELECT billing_account_id, service.id AS service_id, sku.id AS sku_id, usage_start_time,
    usage_end_time, project.id AS projectid, project.ancestry_numbers, location.region, cost,
    currency, usage.amount AS usage_amount, invoice.month AS invoice_month, cost_type, ingest_date
FROM billing"""

SCAN_INGEST_DAY = f"""WITH {BILLED_CTE}
SELECT {COST_ROW_COLUMNS}, {_LEVEL_ID_COLUMNS} FROM billed WHERE ingest_date = '2019-05-22' AND len(ids) >= 4"""

FILTER_USAGE_DATES = f"""WITH {BILLED_CTE}
SELECT {COST_ROW_COLUMNS} FROM billed WHERE usage_date BETWEEN '2019-01-01' AND '2019-05-21'"""

FILTER_MIN_DEPTH = (
    f"WITH {BILLED_CTE} SELECT {COST_ROW_COLUMNS} FROM billed WHERE len(ids) >= 5"
)

FILTER_UNDER_ANCESTOR = f"""WITH {BILLED_CTE},
busiest AS (
    SELECT ids[1] AS id FROM billed WHERE len(ids) > 0
    GROUP BY ids[1] ORDER BY count(*) DESC, id LIMIT 1)
SELECT {COST_ROW_COLUMNS} FROM billed WHERE list_contains(ids, (SELECT id FROM busiest))"""

PATH_LEVELS = (
    f"WITH {BILLED_CTE} SELECT {COST_ROW_COLUMNS}, {_LEVEL_ID_COLUMNS} FROM billed"
)

PATH_SEGMENT = f"""WITH {BILLED_CTE}
SELECT DISTINCT ancestry_numbers, string_split(ancestry_numbers, '/')[2] AS organization,
    string_split(ancestry_numbers, '/')[3] AS highest_folder
FROM billed"""

PATH_SUBSTRING = f"""WITH {BILLED_CTE}
SELECT DISTINCT ancestry_numbers, ancestry_numbers[2:13] AS path_slice, ids[1] AS organization_id,
    if(len(ids) > 0, regexp_replace(ancestry_numbers, '^/*[^/]+', ''), NULL) AS folder_part
FROM billed"""

USAGE_DATE = f"WITH {BILLED_CTE} SELECT usage_date, currency, {_TOTAL_COLUMNS} FROM billed GROUP BY ALL"

COUNT_ROWS = """
SELECT count(*) AS row_count, count(project.id) AS rows_with_project,
    count(project.ancestry_numbers) AS rows_with_path
FROM billing"""

TOTAL_COST = f"WITH {BILLED_CTE} SELECT {_TOTAL_COLUMNS} FROM billed"

TOTAL_COST_BY_PROJECT = f"WITH {BILLED_CTE} SELECT projectid, {_TOTAL_COLUMNS} FROM billed GROUP BY projectid"

TOTAL_COST_BY_ANCESTOR = f"""WITH {BILLED_CTE}, {_ANCESTORS_CTE}
SELECT ancestor_id, sum(amount)::DOUBLE AS total_cost,
    (sum(amount) FILTER (usage_date BETWEEN '2019-01-01' AND '2019-05-21'))::DOUBLE AS range_cost,
    count(DISTINCT projectid) AS project_count
FROM under GROUP BY ancestor_id"""

PROJECTS_UNDER_ANCESTOR = f"""WITH {BILLED_CTE}, {_ANCESTORS_CTE}
SELECT DISTINCT ancestor_id, projectid, ancestry_numbers,
    list_position(ids, ancestor_id) - 1 AS ancestor_level
FROM under WHERE projectid IS NOT NULL"""

TOP_PROJECTS_PER_FOLDER = f"""WITH {BILLED_CTE}, {_ANCESTORS_CTE},
projects AS (
    SELECT ancestor_id, currency, projectid, sum(amount) AS part,
        sum(sum(amount)) OVER (PARTITION BY ancestor_id, currency) AS whole
    FROM under WHERE projectid IS NOT NULL GROUP BY ancestor_id, currency, projectid)
SELECT ancestor_id, currency,
    row_number() OVER (PARTITION BY ancestor_id, currency ORDER BY part DESC, projectid)::INT
        AS place,
    projectid, part::DOUBLE AS cost, CASE WHEN whole > 0 THEN part / whole END AS share
FROM projects QUALIFY place <= 5"""

ORG_COST_WINDOW = f"""WITH RECURSIVE {TREE_CTES}, {BILLED_CTE}
SELECT DISTINCT projectid, ancestry_numbers, ids[1] AS organization_id,
    sum(amount) OVER (PARTITION BY ids[1])::DOUBLE AS total_cost_by_org
FROM billed SEMI JOIN places USING (projectid)"""
