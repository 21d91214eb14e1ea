"""Shared CTEs and SQL fragments, in the DuckDB dialect."""


def strip_whitespace_sql(expr: str) -> str:
    """Return SQL that trims Unicode whitespace from ``expr``, treating null as an empty string."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return (
        f"regexp_replace(coalesce({expr}, ''), '^{whitespace}|{whitespace}$', '', 'g')"
    )


BILLED_CTE = """billed AS (
    SELECT *, project.id AS projectid, project.name AS project_name,
        project.ancestry_numbers AS ancestry_numbers,
        list_filter(string_split(project.ancestry_numbers, '/'), lambda id: id <> '') AS ids,
        cost::DECIMAL(28, 6) AS amount,
        coalesce(list_sum(list_transform(
            list_filter(credits, lambda c: c.name IS NOT NULL),
            lambda c: c.amount::DECIMAL(28, 6))), 0) AS credited,
        usage_start_time::DATE AS usage_date,
        date_trunc('month', usage_start_time)::DATE AS usage_month
    FROM billing)"""

COST_ROW_COLUMNS = (
    "projectid, project_name, cost, usage_start_time, usage_end_time, ancestry_numbers"
)

# ``walk`` has one row per node and hop toward the root, ``ends`` has each node's last hop, and
# ``chains`` has the hops of projects that reach a root. Requires WITH RECURSIVE.
TREE_CTES = """walk AS (
    SELECT node_id AS start_id, node_type AS start_type, 0 AS hop, *, [node_id] AS seen
    FROM org_nodes
    UNION ALL
    SELECT start_id, start_type, hop + 1, parent.*, list_append(seen, parent.node_id)
    FROM walk JOIN org_nodes parent ON parent.node_id = walk.parent_id
    WHERE NOT list_contains(seen, parent.node_id)),
ends AS (
    SELECT *, CASE WHEN list_contains(seen, parent_id) THEN 'cycle'
        WHEN parent_id IS NOT NULL THEN 'missing_ancestor' END AS error
    FROM walk QUALIFY hop = max(hop) OVER (PARTITION BY start_id)),
chains AS (
    SELECT start_id AS projectid, hop, node_id, node_type, display_name FROM walk
    WHERE start_type = 'project' AND start_id IN (SELECT start_id FROM ends WHERE error IS NULL)),
places AS (
    SELECT projectid,
        first(node_id ORDER BY hop DESC) FILTER (node_type = 'organization') AS org_id,
        coalesce(first(display_name ORDER BY hop DESC) FILTER (node_type = 'organization'), '')
            AS organization_name,
        coalesce(list(node_id ORDER BY hop DESC) FILTER (node_type = 'folder'), []) AS folder_ids,
        coalesce(list(display_name ORDER BY hop DESC) FILTER (node_type = 'folder'), [])
            AS folder_names
    FROM chains GROUP BY projectid)"""

REQUESTED_IDS_CTE = f"""requested AS (
    SELECT DISTINCT {strip_whitespace_sql("line")} AS projectid FROM project_list WHERE projectid <> '')"""

FOLDER_STRUCTURE_EXPR = """list_transform(
    folder_names, lambda name, level: {'folder_name': name, 'folder_level': level}
) AS folder_structure"""

REFRESH_AUDIT_COLUMNS = (
    "'refresh' AS create_user, TIMESTAMP '2019-09-01' AS create_timestamp"
)

LOOKUP_CTE = f"""fresh AS (
    SELECT projectid, organization_name, {FOLDER_STRUCTURE_EXPR}, {REFRESH_AUDIT_COLUMNS}
    FROM places SEMI JOIN requested USING (projectid))"""

UPSERT_CTE = """stored AS (
    SELECT * FROM project_hierarchy ANTI JOIN fresh USING (projectid)
    UNION ALL SELECT * FROM fresh)"""

REPLY_ENTRIES_CTES = """parsed AS (
    SELECT response_id, projectid, fetched_at,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.ancestor[*]') AS items
    FROM (SELECT DISTINCT * FROM ancestry_responses)),
entries AS (
    SELECT response_id, projectid, fetched_at, (position - 1)::INT AS hop,
        item ->> '$.resourceId.type' AS ancestor_type, item ->> '$.resourceId.id' AS ancestor_id
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position
        FROM parsed))"""

VALID_REPLIES_CTE = """good_replies AS (
    SELECT response_id, projectid, fetched_at,
        coalesce(first(display_name ORDER BY hop DESC) FILTER (ancestor_type = 'organization'), '')
            AS organization_name,
        coalesce(list(display_name ORDER BY hop DESC) FILTER (ancestor_type = 'folder'), [])
            AS folder_names
    FROM entries LEFT JOIN org_nodes ON node_id = ancestor_id AND node_type = ancestor_type
    GROUP BY response_id, projectid, fetched_at
    HAVING count(*) FILTER (ancestor_type IN ('folder', 'organization') AND node_id IS NULL) = 0)"""

SELECT_STORED_FOLDERS = """
SELECT projectid, organization_name, folder.folder_level, folder.folder_name,
    create_user, create_timestamp
FROM stored LEFT JOIN unnest(folder_structure) AS folders(folder) ON true"""

SOURCE_HIERARCHY_CTE = "stored AS (SELECT * FROM project_hierarchy)"

# Dashboard line items, left-joined to the hierarchy in the ``stored`` CTE.
DASHBOARD_CTES = """ledger AS (
    SELECT billing_account_id, service.id AS service_id, sku.id AS sku_id, usage_start_time,
        usage_end_time, project.id AS project_id, project.name AS project_name, line_cost AS cost,
        currency, usage.amount AS usage_amount, cost_metric_type, credit_amount,
        invoice.month AS invoice_month, cost_type
    FROM (
        SELECT *, cost AS line_cost, ' Gross' AS cost_metric_type, 0::DOUBLE AS credit_amount
        FROM billing
        UNION ALL
        SELECT billing.*, 0, credit.name, credit.amount
        FROM billing, unnest(credits) AS listed(credit) WHERE credit.name IS NOT NULL)),
levels AS (
    SELECT organization_name, projectid,
        max(folder.folder_name) FILTER (folder.folder_level = 1) AS svp,
        max(folder.folder_name) FILTER (folder.folder_level = 2) AS vp,
        max(folder.folder_name) FILTER (folder.folder_level = 3) AS sr_dir,
        max(folder.folder_name) FILTER (folder.folder_level = 4) AS dir
    FROM stored LEFT JOIN unnest(folder_structure) AS folders(folder) ON true
    GROUP BY organization_name, projectid),
lines AS (
    SELECT ledger.*, levels.* EXCLUDE (projectid)
    FROM ledger LEFT JOIN levels ON project_id = projectid)"""

_STRIPPED_LABEL_COLUMNS = ",\n        ".join(
    f"{strip_whitespace_sql(f'sheet.{column}')} AS {column}"
    for column in (
        "projectid",
        "resource",
        "resourceid",
        "sub_resource_id",
        "zone",
        "label",
    )
)

SOURCE_SHEET_CTE = "sheet AS (SELECT * FROM label_sheet)"

RESOURCE_KEY_COLUMNS = "kind, projectid, resourceid, sub_resource_id, zone"

# Validates the label requests in the ``sheet`` CTE and upserts them to produce ``updated``.
LABEL_CTES = f"""cleaned AS (
    SELECT row_no, {_STRIPPED_LABEL_COLUMNS},
        CASE WHEN coalesce(sheet.sub_resource, '') = '' THEN '_NULL_'
            ELSE {strip_whitespace_sql("sheet.sub_resource")} END AS sub_resource
    FROM sheet
    WHERE coalesce(sheet.projectid, sheet.resource, sheet.resourceid, sheet.sub_resource,
        sheet.sub_resource_id, sheet.zone, sheet.label) IS NOT NULL),
requests AS (
    SELECT *, string_split(label, ':') AS parts,
        ['project', 'compute engine', 'storage', 'bigtable', 'bigquery'] AS known_types,
        CASE WHEN len(parts) = 2 THEN {strip_whitespace_sql("parts[1]")} END AS label_key,
        CASE WHEN len(parts) = 2 THEN {strip_whitespace_sql("parts[2]")} END AS label_value,
        CASE WHEN NOT list_contains(known_types, lower(resource)) THEN 'unknown_resource'
            WHEN list_contains(known_types, resource) AND projectid = '' THEN 'missing_projectid'
            WHEN list_contains(known_types[2:], resource) AND resourceid = ''
                THEN 'missing_resourceid'
            WHEN resource = 'compute engine' AND zone = '' THEN 'missing_zone'
            WHEN resource = 'bigquery' AND sub_resource IN ('table', 'view')
                AND sub_resource_id = '' THEN 'missing_sub_resource_id'
            WHEN len(parts) <> 2 THEN 'malformed_label' END AS reason,
        CASE WHEN resource = 'project' THEN 'project'
            WHEN resource = 'compute engine' THEN 'instance'
            WHEN resource = 'storage' THEN 'bucket'
            WHEN resource = 'bigtable' THEN 'kv_instance'
            WHEN resource = 'bigquery' AND sub_resource = '_NULL_' THEN 'dataset'
            WHEN resource = 'bigquery' AND sub_resource IN ('table', 'view') THEN 'table'
            END AS kind
    FROM cleaned),
applying AS (
    SELECT owned.*, row_no, label_key, label_value
    FROM requests asked JOIN cloud_resources owned
        ON asked.kind = owned.kind
        AND if(asked.kind = 'project', asked.projectid, asked.resourceid)
            = if(owned.kind = 'project', owned.projectid, owned.resourceid)
    WHERE reason IS NULL
        AND (asked.kind = 'bucket' OR asked.projectid = owned.projectid)
        AND (asked.kind <> 'instance' OR asked.zone = owned.zone)
        AND (asked.kind <> 'table' OR asked.sub_resource_id = owned.sub_resource_id)),
winning AS (
    SELECT * FROM applying QUALIFY row_no = max(row_no) OVER (PARTITION BY {RESOURCE_KEY_COLUMNS}, label_key)),
present AS (
    SELECT {RESOURCE_KEY_COLUMNS}, unnest(map_keys(labels)) AS label_key, unnest(map_values(labels)), NULL
    FROM cloud_resources),
merged AS (
    SELECT {RESOURCE_KEY_COLUMNS}, label_key, label_value, row_no FROM winning
    UNION ALL
    SELECT * FROM present ANTI JOIN winning USING ({RESOURCE_KEY_COLUMNS}, label_key)),
updated AS (
    SELECT {RESOURCE_KEY_COLUMNS}, label_key, label_value, row_no
    FROM cloud_resources LEFT JOIN merged USING ({RESOURCE_KEY_COLUMNS}))"""

MEMBER_CTES = """latest AS (
    SELECT id_no, modelcode, arg_max(r_bb, seq) AS r_bb FROM member_scores
    WHERE id_no IS NOT NULL AND modelcode IS NOT NULL AND r_bb IS NOT NULL
    GROUP BY id_no, modelcode),
member_objects AS (
    SELECT id_no,
        '{' || coalesce(string_agg(
            to_json(modelcode) || ':' || to_json(r_bb), ',' ORDER BY modelcode), '') || '}'
            AS document,
        last_seq, count(modelcode)::INT AS model_count
    FROM (SELECT id_no, max(seq) AS last_seq FROM member_scores GROUP BY id_no)
    LEFT JOIN latest USING (id_no)
    WHERE id_no IS NOT NULL
    GROUP BY id_no, last_seq)"""
