"""DuckDB reference queries for testing the ``plants`` reports."""

from sensorloom.sources.platform_sql import newest

_LINKS = f"""
    entities AS {newest("entity_updates", "entity_id")},
    links AS (SELECT e.entity_id, p.entity_id AS parent
              FROM entities e LEFT JOIN entities p ON e.parent_id = p.entity_id)"""

ENTITY_ROOTS = f"""
WITH RECURSIVE {_LINKS},
rooted AS (
    SELECT entity_id, entity_id AS root_id, 0 AS depth FROM links WHERE parent IS NULL
    UNION ALL
    SELECT l.entity_id, root_id, depth + 1 FROM links l JOIN rooted r ON parent = r.entity_id
)
SELECT entity_id, root_id, depth, root_id IS NULL AS cyclic
FROM links LEFT JOIN rooted USING (entity_id)
"""

ENTITY_SUBTREE_ROLLUP = f"""
WITH RECURSIVE {_LINKS},
subtrees AS (
    SELECT entity_id AS top, entity_id FROM links
    UNION
    SELECT top, l.entity_id FROM links l JOIN subtrees s ON parent = s.entity_id
)
SELECT top AS entity_id, count(DISTINCT s.entity_id) AS entity_count,
       count(DISTINCT cid) AS component_count, count(log_offset) AS readings,
       max(on_ms) AS newest_on_ms
FROM subtrees s LEFT JOIN components USING (entity_id) LEFT JOIN metrics USING (cid) GROUP BY top
"""
