"""SQL reference queries for the plans in ``folders``."""

from tallytree.plans.common_sql import (
    BILLED_CTE,
    COST_ROW_COLUMNS,
    REFRESH_AUDIT_COLUMNS,
)

_LEVELS = (1, 2, 3, 4)
_COLUMN_PREFIXES = ("organization", *(f"folder_level_{level}" for level in _LEVELS))


def _repeat_for_levels(template: str, separator: str = ", ") -> str:
    """Render a SQL template once per folder level and join the results with ``separator``.

    ``{n}`` is the level number, ``{own}`` its column prefix and ``{parent}`` its parent's prefix.
    """
    return separator.join(
        template.format(
            n=level, own=_COLUMN_PREFIXES[level], parent=_COLUMN_PREFIXES[level - 1]
        )
        for level in _LEVELS
    )


_SELECT_LONG_ROWS = _repeat_for_levels(
    """SELECT projectid, organization_id, organization_name, {own}_id AS folder_id,
        {own}_name AS folder_name, CASE WHEN {own}_id IS NOT NULL THEN '{n}' END AS level,
        {parent}_id AS parent_folder_id, {parent}_name AS parent_folder_name FROM wide""",
    "\n    UNION ALL ",
)
_NAME_JOINS = _repeat_for_levels(
    "LEFT JOIN names n{n} ON n{n}.level = {n} AND n{n}.id = {own}_id", " "
)
_NAME_COLUMNS = "organization_name, " + _repeat_for_levels("{own}_name")
_SPARSE_COLUMNS = _repeat_for_levels(
    "CASE WHEN level = '{n}' THEN folder_name END AS {own}"
)
_SELECT_PIVOT = f"""
SELECT projectid, organization_name,
    {_repeat_for_levels("max(folder_name) FILTER (level = '{n}') AS {own}")}
FROM long GROUP BY projectid, organization_name"""
_CHARGE_COLUMNS = "cost, usage_start_time, usage_end_time, projectid, project_name"


def _build_dimension_ctes(min_folders: int) -> str:
    """Build the CTEs that derive the ``wide`` and ``long`` dimensions from billing data."""
    return f"""WITH {BILLED_CTE},
names AS (
    SELECT level, id, arg_max(name, seq) AS name FROM name_updates
    WHERE name IS NOT NULL GROUP BY level, id),
bare AS (
    SELECT DISTINCT projectid, ids[1] AS organization_id, {_repeat_for_levels("ids[{n} + 1] AS {own}_id")}
    FROM billed WHERE len(ids) > {min_folders}),
wide AS (
    SELECT bare.*, n0.name AS organization_name, {_repeat_for_levels("n{n}.name AS {own}_name")}
    FROM bare LEFT JOIN names n0 ON n0.level = 0 AND n0.id = organization_id {_NAME_JOINS}),
long AS ({_SELECT_LONG_ROWS})"""


_DEEP = _build_dimension_ctes(4)
_ANY_DEPTH = _build_dimension_ctes(0)

BUILD_DIMENSIONS = f"{_DEEP} SELECT * FROM long"

BUILD_WIDE_DIM = f"{_DEEP} SELECT * FROM wide"

UPDATE_NAMES = f"{_ANY_DEPTH} SELECT * FROM wide"

UNNAMED_FOLDERS = f"""{_ANY_DEPTH},
path_ids AS (
    SELECT projectid, amount, unnest(ids) AS id, (generate_subscripts(ids, 1) - 1)::INT AS level
    FROM billed)
SELECT level, id, display_name AS suggested_name, count(DISTINCT projectid) AS project_count,
    sum(amount)::DOUBLE AS cost
FROM path_ids ANTI JOIN names USING (level, id) LEFT JOIN org_nodes ON node_id = id
WHERE level <= 4 GROUP BY ALL"""

UNPIVOT_WIDE_DIM = f"{_ANY_DEPTH} SELECT * FROM long"

PIVOT_LONG_DIM = _DEEP + _SELECT_PIVOT

CREATE_TABLE_AS = _ANY_DEPTH + _SELECT_PIVOT

PROJECT_DIMENSION = (
    f"{_DEEP} SELECT projectid, {_NAME_COLUMNS}, {REFRESH_AUDIT_COLUMNS} FROM wide"
)

LEVEL_CASE = (
    f"{_DEEP} SELECT projectid, level, folder_name, {_SPARSE_COLUMNS} FROM long"
)

PROJECTS_PER_FOLDER = f"""{_DEEP}
SELECT level, parent_folder_id, folder_id, parent_folder_name, folder_name,
    count(DISTINCT projectid) AS project_count
FROM long GROUP BY ALL"""

DISTINCT_MEMBERS = f"{_DEEP} SELECT DISTINCT parent_folder_name, folder_name FROM long"

COST_BY_WIDE_DIM = f"{_DEEP} SELECT {_CHARGE_COLUMNS}, {_NAME_COLUMNS} FROM billed JOIN wide USING (projectid)"

COST_BY_LONG_DIM = f"""{_DEEP}
SELECT {_CHARGE_COLUMNS}, organization_name, folder_name, level, parent_folder_name
FROM billed JOIN long USING (projectid)"""

FILTER_BY_VALUE = f"""{_DEEP}
SELECT folder_id, sum(amount)::DOUBLE AS total_cost, count(DISTINCT projectid) AS project_count
FROM billed JOIN long USING (projectid) WHERE level IN ('1', '2') GROUP BY folder_id"""


def _build_level_joins_sql(join_type: str) -> str:
    """Build the cost-by-level query with one join of type ``join_type`` per folder level."""
    join_template = """ JOIN folders f{n} ON f{n}.owner = projectid AND f{n}.organization_id = ids[1]
    AND f{n}.level = '{n}' AND f{n}.folder_id = ids[{n} + 1]"""
    return f"""{_DEEP},
folders AS (
    SELECT DISTINCT projectid AS owner, organization_id, organization_name, level, folder_id,
        folder_name
    FROM long)
SELECT {COST_ROW_COLUMNS}, f1.organization_name, {_repeat_for_levels("f{n}.folder_name AS {own}")}
FROM billed {_repeat_for_levels(join_type + join_template, " ")}
WHERE ancestry_numbers IS NOT NULL"""


COST_BY_LEVEL_JOINS = _build_level_joins_sql("INNER")

COST_BY_LEVEL_JOINS_OUTER = _build_level_joins_sql("LEFT")

COST_BY_ANY_LEVEL = f"""{_DEEP}
SELECT {COST_ROW_COLUMNS}, organization_name, folder_id, folder_name, level, parent_folder_id,
    parent_folder_name
FROM billed JOIN (SELECT DISTINCT * FROM long) USING (projectid)
WHERE organization_id = ids[1] AND folder_id IN (ids[2], ids[3], ids[4], ids[5])"""

SPARSE_LEVEL_COLUMNS = f"""{_DEEP}
SELECT cost, projectid, organization_name, {_SPARSE_COLUMNS}
FROM billed JOIN long USING (projectid) WHERE folder_name IS NOT NULL ORDER BY projectid"""

ORDER_BY_PROJECT = SPARSE_LEVEL_COLUMNS

COST_BY_FOLDER = f"""{_DEEP}
SELECT folder_name, sum(amount)::DOUBLE AS total_cost, count(DISTINCT projectid) AS project_count
FROM billed JOIN long USING (projectid) GROUP BY folder_name"""

RECONCILE_ROLLUP = f"""{_DEEP},
pairs AS (SELECT folder_id, parent_folder_id, amount FROM billed JOIN long USING (projectid)),
own AS (SELECT folder_id, sum(amount) AS amount FROM pairs GROUP BY folder_id),
children AS (
    SELECT parent_folder_id, sum(amount) AS below, count(DISTINCT folder_id) AS folders
    FROM pairs GROUP BY parent_folder_id)
SELECT folder_id, amount::DOUBLE AS total, coalesce(below, 0)::DOUBLE AS children_total,
    coalesce(folders, 0) AS child_count, (amount - coalesce(below, 0))::DOUBLE AS difference
FROM own LEFT JOIN children ON parent_folder_id = folder_id"""
