"""Reference SQL for the ``members`` plans, excluding estimates and predictions."""

from tallytree.plans.common_sql import MEMBER_CTES

_NEW_CELLS_CTE = """new_cells AS (
    SELECT encode(id_no) AS row_key, encode('offers') AS family, encode('category') AS qualifier,
        encode(document) AS value
    FROM member_objects)"""

_HEX_COLUMNS = """hex(row_key) AS row_key_hex, hex(family) AS family_hex,
    hex(qualifier) AS qualifier_hex, hex(value) AS value_hex"""

_STORED_SCORES_CTES = """cell_texts AS (
    SELECT try(decode(row_key)) AS id_no, try(decode(value)) AS text FROM member_cells
    WHERE family = encode('offers') AND qualifier = encode('category')),
cell_objects AS (
    SELECT id_no,
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{]') THEN text END AS body
    FROM cell_texts),
stored_scores AS (
    SELECT id_no, entry.key AS modelcode, entry.value ->> '$' AS r_bb,
        CASE WHEN body IS NULL THEN 'malformed' WHEN entry.key IS NULL THEN 'empty' ELSE 'ok' END
            AS status
    FROM cell_objects LEFT JOIN json_each(body) entry ON true
    QUALIFY row_number() OVER (PARTITION BY id_no, entry.key ORDER BY entry.id DESC) = 1)"""

_SCORES_CTE = r"""scores AS (
    SELECT id_no, modelcode, try_cast(r_bb AS DOUBLE) AS score FROM latest
    WHERE regexp_full_match(r_bb, '[0-9]+(\.[0-9]+)?'))"""

MEMBER_CELLS_LOAD = f"""WITH {MEMBER_CTES}, {_NEW_CELLS_CTE}
SELECT {_HEX_COLUMNS} FROM member_cells ANTI JOIN new_cells USING (row_key, family, qualifier)
UNION ALL
SELECT {_HEX_COLUMNS} FROM new_cells"""

ENCODE_CELLS = (
    f"WITH {MEMBER_CTES}, {_NEW_CELLS_CTE} SELECT {_HEX_COLUMNS} FROM new_cells"
)

WRITE_CELLS = f"WITH {MEMBER_CTES} SELECT id_no, document FROM member_objects"

MEMBER_DOCUMENTS = (
    f"WITH {MEMBER_CTES} SELECT id_no, document, last_seq FROM member_objects"
)

GROUP_BY_MEMBER = f"""WITH {MEMBER_CTES}, gathered AS (
    SELECT id_no, list({{modelcode: modelcode, seq: seq, r_bb: r_bb}} ORDER BY modelcode) AS entries
    FROM (SELECT id_no, modelcode, max(seq) AS seq, arg_max(r_bb, seq) AS r_bb FROM member_scores
        WHERE modelcode IS NOT NULL AND r_bb IS NOT NULL GROUP BY ALL)
    GROUP BY id_no)
SELECT id_no, model_count, last_seq, coalesce(to_json(entries)::VARCHAR, '[]') AS rows
FROM member_objects LEFT JOIN gathered USING (id_no)"""

MEMBER_SCORE_HISTORY = """WITH followed AS (
    SELECT *, modelcode IS NOT NULL AND r_bb IS NOT NULL AS usable,
        lead(seq) OVER (PARTITION BY id_no, modelcode, r_bb IS NULL ORDER BY seq) AS next_seq
    FROM (SELECT DISTINCT * FROM member_scores WHERE id_no IS NOT NULL))
SELECT id_no, row_number() OVER (PARTITION BY id_no ORDER BY seq) AS place, seq, modelcode, r_bb,
    CASE WHEN NOT usable THEN 'unusable' WHEN next_seq IS NULL THEN 'current' ELSE 'replaced' END
        AS status,
    if(usable, next_seq, NULL) AS replaced_by
FROM followed"""

SCAN_SQL_FILE = "SELECT seq, id_no, modelcode, r_bb FROM member_scores"

KEY_MEMBER_ROWS = f"{SCAN_SQL_FILE} WHERE id_no IS NOT NULL"

READ_MEMBER_CELLS = f"WITH {_STORED_SCORES_CTES} SELECT * FROM stored_scores"

MEMBER_SCORE_CHANGES = f"""WITH {MEMBER_CTES}, {_STORED_SCORES_CTES}
SELECT id_no, modelcode,
    CASE WHEN stored_scores.r_bb IS NULL THEN 'add' WHEN latest.r_bb IS NULL THEN 'remove'
        ELSE 'change' END AS action,
    stored_scores.r_bb AS old_value, latest.r_bb AS new_value
FROM latest FULL JOIN stored_scores USING (id_no, modelcode)
WHERE old_value IS DISTINCT FROM new_value AND id_no IN (SELECT id_no FROM member_objects)"""

TOP_OFFERS_PER_MEMBER = f"""WITH {MEMBER_CTES}, {_SCORES_CTE}
SELECT id_no, row_number() OVER (PARTITION BY id_no ORDER BY score DESC, modelcode)::INT AS place,
    modelcode, score
FROM scores QUALIFY place <= 3"""

MODEL_TOP_DECILE = f"""WITH {MEMBER_CTES}, {_SCORES_CTE}
SELECT modelcode, id_no, score,
    rank() OVER (PARTITION BY modelcode ORDER BY score DESC) AS score_rank,
    count(*) OVER (PARTITION BY modelcode) AS scored_members
FROM scores QUALIFY score_rank <= ceil(scored_members / 10)"""
