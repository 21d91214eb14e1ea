"""Reference SQL for the ``tree`` plans."""

from tallytree.plans.common_sql import BILLED_CTE, REPLY_ENTRIES_CTES, TREE_CTES

ANCESTOR_CHAIN = f"""WITH RECURSIVE {TREE_CTES}
SELECT projectid, hop, node_id AS ancestor_id, node_type AS ancestor_type,
    display_name AS ancestor_name
FROM chains"""

TREE_INTEGRITY = f"""WITH RECURSIVE {TREE_CTES}
SELECT start_id AS node_id, start_type AS node_type,
    CASE WHEN error IS NULL THEN if(ends.node_type = 'organization', 'ok', 'no_organization')
        WHEN error = 'cycle' THEN if(parent_id = start_id, 'in_cycle', 'below_cycle')
        ELSE error END AS status,
    CASE WHEN error IS NULL THEN ends.node_id
        WHEN error = 'cycle' THEN list_min(seen[list_position(seen, parent_id):])
        ELSE parent_id END AS top_id,
    CASE WHEN error IS NULL THEN hop END AS depth
FROM ends"""

BUILD_PATHS = f"""WITH RECURSIVE {TREE_CTES}
SELECT projectid, organization_name AS organization_nm, folder_names[-1] AS folder_nm,
    folder_ids[-1] AS folder_id,
    '/' || array_to_string([coalesce(org_id, '')] || folder_ids, '/') AS folder_id_path,
    array_to_string([''] || list_transform(folder_names, lambda name: coalesce(name, '')), '/')
        AS folder_path,
    folder_names[-2] AS parent_folder_nm, folder_ids[-2] AS parent_folder_id
FROM places"""

SUBTREE_COST = f"""WITH RECURSIVE {TREE_CTES}, {BILLED_CTE},
below AS (
    SELECT node_id, count(DISTINCT projectid) AS projects,
        sum(amount) FILTER (hop = 1) AS direct, sum(amount) AS total
    FROM chains LEFT JOIN billed USING (projectid) GROUP BY node_id)
SELECT node_id, node_type, display_name, coalesce(projects, 0) AS project_count,
    coalesce(direct, 0)::DOUBLE AS direct_cost, coalesce(total, 0)::DOUBLE AS total_cost
FROM org_nodes LEFT JOIN below USING (node_id)
WHERE node_type IN ('organization', 'folder')
    AND node_id IN (SELECT start_id FROM ends WHERE error IS NULL)"""

REORG_COST_SHIFT = f"""WITH RECURSIVE {TREE_CTES}, {BILLED_CTE}
SELECT ids[1] AS billed_org_id, ids[2] AS billed_folder_id, org_id AS current_org_id,
    folder_ids[1] AS current_folder_id, currency, count(DISTINCT projectid) AS project_count,
    sum(amount)::DOUBLE AS cost
FROM billed JOIN places USING (projectid)
WHERE len(ids) > 0 AND (ids[1] IS DISTINCT FROM org_id OR ids[2] IS DISTINCT FROM folder_ids[1])
GROUP BY ALL"""

DORMANT_PROJECTS = f"""WITH RECURSIVE {TREE_CTES}, {BILLED_CTE},
used AS (SELECT projectid, max(usage_date) AS last_used FROM billed GROUP BY projectid)
SELECT projectid, display_name AS organization_name, folder_names[1] AS top_folder, last_used,
    ((SELECT max(usage_date) FROM billed) - last_used)::INT AS idle_days
FROM places LEFT JOIN used USING (projectid) LEFT JOIN org_nodes ON node_id = org_id
WHERE last_used IS NULL OR last_used <= (SELECT max(usage_date) - 30 FROM billed)"""

ACCOUNT_COMMON_ANCESTOR = f"""WITH RECURSIVE {TREE_CTES},
uses AS (SELECT DISTINCT billing_account_id, project.id AS projectid FROM billing),
accounts AS (
    SELECT billing_account_id, count(places.projectid) AS project_count
    FROM uses LEFT JOIN places USING (projectid) GROUP BY billing_account_id),
above AS (
    SELECT billing_account_id, node_id AS ancestor_id, node_type AS ancestor_type,
        display_name AS ancestor_name, count(*) AS project_count
    FROM uses JOIN chains USING (projectid) WHERE hop > 0 GROUP BY ALL)
SELECT billing_account_id, project_count, ancestor_id, ancestor_type, ancestor_name, hop AS depth
FROM accounts LEFT JOIN above USING (billing_account_id, project_count)
LEFT JOIN ends ON start_id = ancestor_id
QUALIFY row_number() OVER (PARTITION BY billing_account_id ORDER BY hop DESC) = 1"""

PROJECT_PATH_HISTORY = f"""WITH {BILLED_CTE},
seen AS (
    SELECT projectid, usage_start_time AS valid_from, max(ancestry_numbers) AS path
    FROM billed WHERE projectid IS NOT NULL AND ancestry_numbers <> '' GROUP BY ALL),
starts AS (
    SELECT * FROM seen
    QUALIFY path IS DISTINCT FROM lag(path) OVER (PARTITION BY projectid ORDER BY valid_from))
SELECT projectid, row_number() OVER in_time::INT AS version, path AS ancestry_numbers, valid_from,
    lead(valid_from) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY projectid ORDER BY valid_from)"""

MOVED_FOLDERS = f"""WITH {BILLED_CTE},
seen AS (SELECT *, unnest(range(1, len(ids)))::INT AS level FROM billed),
folder_places AS (
    SELECT ids[level + 1] AS folder_id, level, ids[level] AS parent_id,
        min(usage_start_time) AS first_seen, max(usage_start_time) AS last_seen,
        count(DISTINCT projectid) AS project_count
    FROM seen GROUP BY ALL)
SELECT * FROM folder_places QUALIFY count(*) OVER (PARTITION BY folder_id) > 1"""

COST_AS_OF_LOOKUP = f"""WITH {BILLED_CTE}, {REPLY_ENTRIES_CTES},
reports AS (
    SELECT projectid, fetched_at,
        first(ancestor_id ORDER BY hop DESC) FILTER (ancestor_type = 'organization')
            AS organization_id,
        first(ancestor_id ORDER BY hop DESC) FILTER (ancestor_type = 'folder') AS folder_id
    FROM entries GROUP BY projectid, fetched_at, response_id
    QUALIFY response_id = max(response_id) OVER (PARTITION BY projectid, fetched_at))
SELECT fetched_at IS NOT NULL AS matched, organization_id, folder_id, currency,
    count(*) AS row_count, sum(amount)::DOUBLE AS cost
FROM billed ASOF LEFT JOIN reports
    ON billed.projectid = reports.projectid AND usage_start_time >= fetched_at
GROUP BY ALL"""
