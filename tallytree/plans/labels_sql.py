"""SQL reference queries for the plans in ``labels``. ML-based plans have no SQL equivalent."""

from tallytree.plans.common_sql import (
    BILLED_CTE,
    LABEL_CTES,
    RESOURCE_KEY_COLUMNS,
    SOURCE_SHEET_CTE,
    strip_whitespace_sql,
)

_WITH_LABEL_CTES = f"WITH {SOURCE_SHEET_CTE}, {LABEL_CTES}"
_SHEET_COLUMNS = (
    "projectid, resource, resourceid, sub_resource, sub_resource_id, zone, label"
)
_PLAN_KEY_COLUMNS = (
    "resource, sub_resource, projectid, resourceid, sub_resource_id, zone"
)
_HAS_HEADER = f"left({strip_whitespace_sql('header_flag')}, 1) IN ('y', 'Y')"

_UPLOAD_CTES = rf"""files AS (
    SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS file_lines FROM label_uploads),
file_rows AS (
    SELECT upload_id, line_no, list_transform(
        regexp_extract_all(line || ',,,,,', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM (SELECT *, unnest(file_lines) AS line, generate_subscripts(file_lines, 1)::INT AS line_no
        FROM files)
    WHERE line <> '' AND NOT (line_no = 1 AND {_HAS_HEADER})),
sheet AS (
    SELECT upload_id, line_no, row_number() OVER (ORDER BY upload_id, line_no) AS row_no,
        cells[1] AS projectid, cells[2] AS resource, cells[3] AS resourceid, '' AS sub_resource,
        '' AS sub_resource_id, cells[5] AS zone, cells[4] AS label
    FROM file_rows)"""

LABEL_UPDATE = f"{_WITH_LABEL_CTES} SELECT * EXCLUDE (row_no) FROM updated"

LABEL_UPDATE_FROM_CSV = (
    f"WITH {_UPLOAD_CTES}, {LABEL_CTES} SELECT * EXCLUDE (row_no) FROM updated"
)

MERGE_PROJECT_LABELS = f"{LABEL_UPDATE} WHERE kind = 'project'"

MERGE_INSTANCE_LABELS = f"{LABEL_UPDATE} WHERE kind = 'instance'"

MERGE_BUCKET_LABELS = f"{LABEL_UPDATE} WHERE kind = 'bucket'"

MERGE_KV_INSTANCE_LABELS = f"{LABEL_UPDATE} WHERE kind = 'kv_instance'"

MERGE_DATASET_LABELS = f"{LABEL_UPDATE} WHERE kind = 'dataset'"

MERGE_TABLE_LABELS = f"{LABEL_UPDATE} WHERE kind = 'table'"

OVERLAY_LABELS = f"""{_WITH_LABEL_CTES}
SELECT {RESOURCE_KEY_COLUMNS}, label_key, label_value, labels[label_key] AS old_value
FROM cloud_resources JOIN updated USING ({RESOURCE_KEY_COLUMNS})"""

LABEL_CHANGE_PREVIEW = f"""{_WITH_LABEL_CTES}
SELECT {RESOURCE_KEY_COLUMNS}, label_key, labels[label_key] AS old_value, label_value AS new_value,
    CASE WHEN NOT coalesce(map_contains(labels, label_key), false) THEN 'add'
        WHEN old_value = new_value THEN 'same' ELSE 'change' END AS action,
    row_no
FROM winning"""

LABEL_VALIDATION_SUMMARY = f"""{_WITH_LABEL_CTES}
SELECT count(*) AS total_count, count(reason) AS invalid_count,
    invalid_count / nullif(total_count, 0) * 100 AS invalid_percent
FROM requests"""

LABEL_REJECTS = f"""{_WITH_LABEL_CTES}
SELECT sheet.*, reason FROM sheet JOIN requests USING (row_no) WHERE reason IS NOT NULL"""

BUILD_LABEL_PLAN = f"""{_WITH_LABEL_CTES}
SELECT {_PLAN_KEY_COLUMNS}, label_key, label_value, row_no FROM requests WHERE reason IS NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY {_PLAN_KEY_COLUMNS}, label_key)"""

LABEL_ERRORS = f"""{_WITH_LABEL_CTES}
SELECT {_PLAN_KEY_COLUMNS}, kind, if(kind IS NULL, 'unrouted', 'not_found') AS error,
    count(DISTINCT label_key) AS label_count
FROM requests ANTI JOIN applying USING (row_no) WHERE reason IS NULL GROUP BY ALL"""

MISSING_RESOURCES = f"""{_WITH_LABEL_CTES}
SELECT sheet.* FROM sheet JOIN requests USING (row_no) ANTI JOIN applying USING (row_no)
WHERE reason IS NULL AND kind IS NOT NULL"""

LABEL_CONFLICTS = f"""{_WITH_LABEL_CTES}
SELECT {RESOURCE_KEY_COLUMNS}, label_key, count(*) AS request_count,
    count(DISTINCT label_value) AS value_count, arg_min(label_value, row_no) AS first_requested,
    arg_max(label_value, row_no) AS winning_value, max(row_no) AS winning_row_no
FROM applying GROUP BY ALL HAVING value_count > 1"""

LABEL_CASE_AUDIT = f"""{_WITH_LABEL_CTES}
SELECT {RESOURCE_KEY_COLUMNS}, label_key, label_value, lower(label_key) AS lower_key,
    lower(label_value) AS lower_value,
    count(*) OVER (PARTITION BY {RESOURCE_KEY_COLUMNS}, lower(label_key)) > 1 AS key_collides
FROM updated QUALIFY label_key <> lower_key OR label_value <> lower_value"""

LABEL_COVERAGE_BY_FOLDER = """
WITH latest AS (
    SELECT * FROM project_hierarchy
    QUALIFY rank() OVER (
        PARTITION BY projectid ORDER BY create_timestamp DESC, organization_name DESC) = 1),
places AS (
    SELECT projectid, organization_name,
        max(folder.folder_name) FILTER (folder.folder_level = 1) AS top_folder
    FROM latest LEFT JOIN unnest(folder_structure) AS folders(folder) ON true
    GROUP BY projectid, organization_name),
placed AS (
    SELECT organization_name, top_folder, kind, count(*) OVER folder AS resource_count,
        if(sum(cardinality(labels)) OVER folder > 0, map_keys(labels), [NULL]) AS label_keys
    FROM cloud_resources LEFT JOIN places USING (projectid)
    WINDOW folder AS (PARTITION BY organization_name, top_folder, kind))
SELECT organization_name, top_folder, kind, label_key, count(label_key) AS labelled_count,
    resource_count, labelled_count / resource_count AS coverage
FROM (SELECT *, unnest(label_keys) AS label_key FROM placed)
GROUP BY organization_name, top_folder, kind, label_key, resource_count"""

_CURRENT_LABELS_CTES = f"""set_labels AS (
    SELECT * FROM (
        SELECT {RESOURCE_KEY_COLUMNS}, unnest(map_keys(labels)) AS label_key,
            unnest(map_values(labels)) AS own_value
        FROM cloud_resources)
    WHERE own_value IS NOT NULL),
project_labels AS (
    SELECT projectid, label_key, own_value AS project_value FROM set_labels
    WHERE kind = 'project' AND resourceid = '' AND sub_resource_id = '' AND zone = '')"""

INHERITED_LABELS = f"""WITH {_CURRENT_LABELS_CTES},
offered AS (SELECT * FROM cloud_resources JOIN project_labels USING (projectid))
SELECT {RESOURCE_KEY_COLUMNS}, label_key, coalesce(own_value, project_value) AS label_value,
    CASE WHEN own_value IS NULL THEN 'inherited' WHEN own_value <> project_value THEN 'overridden'
        ELSE 'own' END AS origin
FROM set_labels FULL JOIN offered USING ({RESOURCE_KEY_COLUMNS}, label_key) WHERE kind <> 'project'"""

BILLING_LABEL_DRIFT = f"""WITH {_CURRENT_LABELS_CTES}, {BILLED_CTE},
labelled AS (
    SELECT projectid, label.key AS label_key, label.value AS billed_value, currency, amount,
        usage_start_time
    FROM (SELECT *, unnest(list_distinct(labels)) AS label FROM billed))
SELECT projectid, label_key, billed_value, currency, count(*) AS row_count,
    sum(amount)::DOUBLE AS cost, max(usage_start_time) AS last_usage, project_value
FROM labelled JOIN project_labels USING (projectid, label_key)
WHERE billed_value <> project_value GROUP BY ALL"""

COST_BY_TEAM_AFTER_UPDATE = f"""{_WITH_LABEL_CTES}, {BILLED_CTE},
teams AS (
    SELECT projectid, labels['team'] AS team_before, label_value AS team_after
    FROM cloud_resources
    LEFT JOIN (SELECT * FROM updated WHERE label_key = 'team') USING ({RESOURCE_KEY_COLUMNS})
    WHERE kind = 'project' AND resourceid = '' AND sub_resource_id = '' AND zone = '')
SELECT team_before, team_after, currency, count(DISTINCT projectid) AS project_count,
    sum(amount)::DOUBLE AS cost
FROM billed LEFT JOIN teams USING (projectid) GROUP BY ALL"""

SCAN_LABEL_SHEET_LEGACY = (
    f"WITH {_UPLOAD_CTES} SELECT upload_id, line_no, {_SHEET_COLUMNS} FROM sheet"
)

CLEAN_STRINGS = f"""
SELECT upload_id, {strip_whitespace_sql("header_flag")} AS setting, {_HAS_HEADER} AS has_header
FROM label_uploads"""

NORMALIZE_LABEL_ROWS = (
    f"{_WITH_LABEL_CTES} SELECT row_no, {_SHEET_COLUMNS} FROM requests"
)

PARSE_LABEL = (
    f"{_WITH_LABEL_CTES} SELECT row_no, label, label_key, label_value FROM requests"
)

VALIDATE_LABEL_ROWS = f"{_WITH_LABEL_CTES} SELECT row_no, reason FROM requests"

ROUTE_LABEL_PLAN = f"""{_WITH_LABEL_CTES}
SELECT row_no, if(kind <> 'bucket', projectid, '') AS projectid,
    if(kind <> 'project', resourceid, '') AS resourceid,
    if(kind = 'table', sub_resource_id, '') AS sub_resource_id,
    if(kind = 'instance', zone, '') AS zone, kind
FROM requests WHERE reason IS NULL"""
