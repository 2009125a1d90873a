-- Catalog identifier, catalog and location of each configured table.
SELECT stream_name, nullif(catalog_name, '') AS catalog,
       CASE WHEN database_name IS NULL OR database_name = ''
            THEN regexp_replace(table_name, '[^A-Za-z0-9_]', '_', 'g')
            ELSE regexp_replace(database_name, '[^A-Za-z0-9_]', '_', 'g') || '.'
                 || regexp_replace(table_name, '[^A-Za-z0-9_]', '_', 'g') END AS table_ident,
       path AS location
FROM stream_configs WHERE table_name IS NOT NULL AND table_name <> ''
