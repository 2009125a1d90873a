-- Fields added, removed or changed between consecutive declared versions of a stream.
WITH f AS (SELECT DISTINCT ON (stream_name, schema_version, field_path) * FROM declared_fields),
v AS (SELECT DISTINCT stream_name, schema_version FROM f),
pairs AS (SELECT a.stream_name, a.schema_version FROM v a JOIN v b
          ON a.stream_name = b.stream_name AND b.schema_version = a.schema_version - 1),
cur AS (SELECT f.* FROM f JOIN pairs USING (stream_name, schema_version)),
prev AS (SELECT f.stream_name, f.schema_version + 1 AS schema_version, f.field_path, f.data_type, f.nullable,
                f.precision, f.scale FROM f JOIN pairs p ON p.stream_name = f.stream_name
                AND p.schema_version = f.schema_version + 1),
j AS (
  SELECT coalesce(c.stream_name, p.stream_name) AS stream_name,
         coalesce(c.schema_version, p.schema_version) AS schema_version,
         coalesce(c.field_path, p.field_path) AS field_path,
         CASE WHEN p.field_path IS NULL THEN 'added' WHEN c.field_path IS NULL THEN 'removed'
              WHEN c.data_type IS DISTINCT FROM p.data_type OR c.precision IS DISTINCT FROM p.precision
                   OR c.scale IS DISTINCT FROM p.scale THEN 'type_changed'
              WHEN c.nullable IS DISTINCT FROM p.nullable THEN 'nullability_changed' END AS change,
         c.nullable AS cur_nullable
  FROM cur c FULL JOIN prev p ON c.stream_name = p.stream_name AND c.schema_version = p.schema_version
       AND c.field_path = p.field_path
)
SELECT stream_name, schema_version, field_path, change,
       CASE WHEN change = 'added' AND coalesce(cur_nullable, false) THEN 'append_with_merge'
            ELSE 'overwrite_schema' END AS write_rule
FROM j WHERE change IS NOT NULL
