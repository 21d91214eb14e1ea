"""SQL reference queries for the plans in ``hierarchy``."""

from tallytree.plans.common_sql import (
    VALID_REPLIES_CTE,
    LOOKUP_CTE,
    FOLDER_STRUCTURE_EXPR,
    REFRESH_AUDIT_COLUMNS,
    REPLY_ENTRIES_CTES,
    REQUESTED_IDS_CTE,
    SELECT_STORED_FOLDERS,
    TREE_CTES,
    UPSERT_CTE,
)

_WITH_LOOKUPS = f"WITH RECURSIVE {TREE_CTES}, {REQUESTED_IDS_CTE}, {LOOKUP_CTE}"

_APPEND_CTE = (
    "stored AS (SELECT * FROM project_hierarchy UNION ALL SELECT * FROM fresh)"
)

_SELECT_FRESH_FOLDERS = """
SELECT projectid, organization_name, folder.folder_level, folder.folder_name
FROM fresh LEFT JOIN unnest(folder_structure) AS folders(folder) ON true"""

_JSON_OBJECTS_CTE = """objects AS (
    SELECT document
    FROM (SELECT (CASE WHEN json_valid(line) THEN line END)::JSON AS document FROM hierarchy_dump)
    WHERE json_type(document) = 'OBJECT')"""

_WITH_SAVED_LOOKUPS = f"""WITH {_JSON_OBJECTS_CTE},
fresh AS (
    SELECT document ->> 'project' AS projectid,
        coalesce(document ->> 'organization', '') AS organization_name,
        list_transform(json_extract(document, '$.folder_hierarchy[*]'), lambda folder: struct_pack(
            folder_name := folder ->> 'folder_name',
            folder_level := CASE
                WHEN regexp_full_match(json_extract(folder, 'folder_level'), '-?[0-9]+|"[0-9]+"')
                THEN try_cast(folder ->> 'folder_level' AS BIGINT) END)) AS folder_structure,
        'load' AS create_user, TIMESTAMP '2019-09-01' AS create_timestamp
    FROM objects WHERE projectid IS NOT NULL)"""

HIERARCHY_REFRESH = f"{_WITH_LOOKUPS}, {UPSERT_CTE} {SELECT_STORED_FOLDERS}"

INSERT_HIERARCHY = f"{_WITH_LOOKUPS}, {_APPEND_CTE} {SELECT_STORED_FOLDERS}"

BUILD_FOLDER_STRUCTURE = _WITH_LOOKUPS + _SELECT_FRESH_FOLDERS

UPSERT_HIERARCHY = f"""WITH RECURSIVE {TREE_CTES},
fresh AS (SELECT projectid, organization_name, {FOLDER_STRUCTURE_EXPR}, {REFRESH_AUDIT_COLUMNS} FROM places),
{UPSERT_CTE} {SELECT_STORED_FOLDERS}"""

HIERARCHY_REFRESH_FROM_RESPONSES = f"""WITH {REPLY_ENTRIES_CTES}, {VALID_REPLIES_CTE},
latest AS (
    SELECT DISTINCT ON (projectid) response_id FROM ancestry_responses
    ORDER BY fetched_at DESC, response_id DESC),
fresh AS (
    SELECT projectid, organization_name, {FOLDER_STRUCTURE_EXPR}, {REFRESH_AUDIT_COLUMNS}
    FROM good_replies SEMI JOIN latest USING (response_id)),
{UPSERT_CTE} {SELECT_STORED_FOLDERS}"""

LOAD_HIERARCHY_JSON = f"{_WITH_SAVED_LOOKUPS}, {_APPEND_CTE} {SELECT_STORED_FOLDERS}"

PARSE_FOLDER_JSON = _WITH_SAVED_LOOKUPS + _SELECT_FRESH_FOLDERS

AUDIT_COLUMNS = (
    f"{_WITH_SAVED_LOOKUPS} SELECT projectid, create_user, create_timestamp FROM fresh"
)

DELETE_BY_KEY = f"""WITH {REQUESTED_IDS_CTE},
stored AS (SELECT * FROM project_hierarchy ANTI JOIN requested USING (projectid))
{SELECT_STORED_FOLDERS}"""

# Sort on an IS NOT NULL flag before each value, because DuckDB sorts nested nulls last.
HIERARCHY_COMPACTION = f"""WITH stored AS (
    SELECT * FROM project_hierarchy
    QUALIFY row_number() OVER (PARTITION BY projectid ORDER BY
        create_timestamp DESC, organization_name DESC, create_user DESC,
        list_transform(folder_structure, lambda f: (
            f IS NOT NULL, f.folder_name IS NOT NULL, f.folder_name,
            f.folder_level IS NOT NULL, f.folder_level)) DESC NULLS LAST) = 1)
{SELECT_STORED_FOLDERS}"""

HIERARCHY_ERRORS = f"""{_WITH_LOOKUPS}
SELECT projectid, if(start_id IS NULL, 'unknown_project', error) AS reason,
    CASE WHEN error = 'missing_ancestor' THEN parent_id END AS missing_id,
    (SELECT count(*) FROM project_hierarchy stored WHERE stored.projectid = requested.projectid)
        AS stored_rows
FROM requested LEFT JOIN ends ON start_id = projectid AND start_type = 'project'
WHERE reason IS NOT NULL"""

PROJECT_ID_CORRECTIONS = f"""WITH {REQUESTED_IDS_CTE},
projects AS (SELECT node_id FROM org_nodes WHERE node_type = 'project'),
mistyped AS (SELECT projectid FROM requested ANTI JOIN projects ON node_id = projectid),
closest AS (
    SELECT *, damerau_levenshtein(lower(projectid), lower(node_id))::INT AS slips
    FROM mistyped, projects WHERE slips <= 1
    QUALIFY slips = min(slips) OVER (PARTITION BY projectid))
SELECT projectid, min(node_id) AS suggested_id, slips, min(node_id) <> max(node_id) AS ambiguous
FROM mistyped LEFT JOIN closest USING (projectid) GROUP BY projectid, slips"""

WRITE_ERRORS = f"""
SELECT 'ProjectId:' || replace(replace(projectid, chr(13), '\\r'), chr(10), '\\n')
    || '|Error Message:' || reason AS line
FROM ({HIERARCHY_ERRORS})"""

HIERARCHY_DRIFT = f"""WITH RECURSIVE {TREE_CTES},
today AS (SELECT projectid, organization_name, {FOLDER_STRUCTURE_EXPR} FROM places),
stored AS (
    SELECT projectid, organization_name, coalesce(list_filter(folder_structure,
        lambda f: f.folder_name IS NOT NULL OR f.folder_level IS NOT NULL), []) AS folders
    FROM project_hierarchy),
projects AS (
    SELECT node_id AS projectid, true AS in_tree FROM org_nodes WHERE node_type = 'project')
SELECT projectid,
    CASE WHEN count(in_tree) = 0 THEN 'deleted'
        WHEN count(today.projectid) = 0 THEN 'unresolved'
        WHEN count(stored.projectid) = 0 THEN 'missing'
        WHEN bool_and(stored.organization_name = today.organization_name
            AND list_sort(list_distinct(folders)) IS NOT DISTINCT FROM list_sort(folder_structure))
            THEN 'current'
        ELSE 'stale' END AS status,
    count(stored.projectid) AS stored_rows
FROM projects FULL JOIN stored USING (projectid) LEFT JOIN today USING (projectid)
GROUP BY 1"""

EXISTING_PROJECTS = f"""WITH {REQUESTED_IDS_CTE}
SELECT projectid, count(*) AS stored_rows
FROM requested JOIN project_hierarchy USING (projectid) GROUP BY projectid"""

SCAN_PROJECT_IDS = f"WITH {REQUESTED_IDS_CTE} SELECT * FROM requested"

UNNEST_FOLDERS = """
SELECT projectid, organization_name, folder.folder_level, folder.folder_name, create_user,
    create_timestamp
FROM project_hierarchy, unnest(folder_structure) AS folders(folder)"""

ANCESTRY_TO_JSON = f"""{_WITH_LOOKUPS}
SELECT projectid, '{{"project":' || to_json(projectid)
    || if(org_id IS NULL, '', ',"organization":' || to_json(organization_name))
    || ',"folder_hierarchy":' || to_json(list_transform(folder_names, lambda name, level:
        struct_pack(folder_name := coalesce(name, ''), folder_level := level)))
    || '}}' AS document
FROM places SEMI JOIN requested USING (projectid)"""

PARSE_ANCESTRY_JSON = f"WITH {REPLY_ENTRIES_CTES} SELECT * FROM entries"

LOOKUP_FOLDER_NAMES = f"""WITH {REPLY_ENTRIES_CTES}, {VALID_REPLIES_CTE}
SELECT projectid, generate_subscripts(folder_names, 1) AS folder_level,
    unnest(folder_names) AS folder_name, response_id
FROM good_replies"""

LOOKUP_ORG_NAMES = f"""WITH {REPLY_ENTRIES_CTES}, {VALID_REPLIES_CTE}
SELECT projectid, organization_name, response_id FROM good_replies"""

LOAD_NDJSON = rf"""WITH {_JSON_OBJECTS_CTE}
SELECT regexp_replace(fullkey, '^\$\.|\[[0-9]+\]|"', '', 'g') AS field_path,
    CASE WHEN bool_and(type = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(type IN ('BIGINT', 'UBIGINT') AND try_cast(atom AS BIGINT) IS NOT NULL)
            THEN 'bigint'
        WHEN bool_and(type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        ELSE 'string' END AS field_type,
    count(*) AS value_count
FROM objects, json_tree(document) WHERE type NOT IN ('OBJECT', 'ARRAY', 'NULL')
GROUP BY field_path"""
